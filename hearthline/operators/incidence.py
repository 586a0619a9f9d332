"""Distributional analysis of tax reforms: revenue cost, impact by decile and inequality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hearthline.execution import collect_summary, materialize
from hearthline.functions.aggregates import share_where, weighted_mean
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.money import to_dollars
from hearthline.functions.scalars import recode
from hearthline.operators.quantiles import (
    dollar_bracket,
    exact_weight,
    weighted_percentile,
    weight_distribution,
)
from hearthline.operators.resources import reform_resources, scenario_resources
from hearthline.operators.results import unit_tax_changes
from hearthline.parameters import BASELINE

DECILES = 10


def reform_cost(
    units: DataFrame, results: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Return each reform's federal revenue loss by state and filing status, with ``all`` rows for subtotals.

    Only units with a known tax under both the baseline and the reform are included, using the head's weight.
    """
    metrics = {
        "n_units": "count(*)",
        "base_revenue": to_dollars("sum(wt_p * base_cents)"),
        "reform_revenue": to_dollars("sum(wt_p * reform_cents)"),
        "cost": to_dollars("sum(wt_p * (base_cents - reform_cents))"),
    }
    grouping_sets = [
        ("scenario", "st", "mars"),
        ("scenario", "st"),
        ("scenario", "mars"),
        ("scenario",),
    ]
    costs = (
        unit_tax_changes(units, results, baseline)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*alias_columns(**metrics))
    )
    labels = alias_columns(
        state="coalesce(CAST(st AS STRING), 'all')",
        filing_status="coalesce(CAST(mars AS STRING), 'all')",
    )
    return costs.select("scenario", *labels, *metrics)


def reform_target_efficiency(
    members: DataFrame, results: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Return families' weighted dollar gains and target efficiency (Beckerman, 1979) per reform and state.

    ``share_to_poor`` is the share going to families poor at baseline. ``share_closing_gap`` excludes spillover above
    the poverty line. Each SPM unit counts once, at its members' mean weight; units with no gain are excluded.
    """
    families = (
        reform_resources(members, results, ["st", "wt"], baseline)
        .groupBy("scenario", "st", "spm_id")
        .agg(
            *alias_columns(
                weight="avg(wt)",
                gain="max(resources_cents - base_resources_cents)",
                shortfall="max(threshold_cents) - max(base_resources_cents)",
            )
        )
    )
    metrics = alias_columns(
        n_gaining_units="count(*)",
        total_gain=to_dollars("sum(weight * gain)"),
        share_to_poor=share_where("shortfall > 0", "weight * gain"),
        share_closing_gap="sum(weight * least(gain, greatest(shortfall, 0))) / sum(weight * gain)",
    )
    return families.where("gain > 0").groupBy("scenario", "st").agg(*metrics)


def income_decile(units: DataFrame) -> Column:
    """Return an expression for the national ``agi`` decile among ``units``, using the head's weight.

    Equal incomes share a decile. Only the ten lower bounds are collected to the driver.
    """
    distribution = weight_distribution(
        units, [], "agi", exact_weight("wt_p"), dollar_bracket
    )
    decile = alias_columns(
        decile=f"CAST(least(1 + ({DECILES} * below) DIV nullif(total, 0), {DECILES}) AS INT)"
    )
    bounds = collect_summary(
        distribution.groupBy(*decile).agg(F.min("value")), DECILES, "deciles"
    )
    conditions = {
        decile_no: col("agi") >= lower_bound
        for decile_no, lower_bound in sorted(bounds, reverse=True)
    }
    return recode(conditions) if bounds else lit(1)


def winners_losers_by_decile(
    units: DataFrame, results: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Return the mean tax change and the shares of units paying less and more, per reform and income decile.

    Deciles are computed over all units, with or without results, so a unit's decile is the same in every scenario.
    """
    incomes = materialize(units.select("taxid", "agi", "wt_p"))
    changes = unit_tax_changes(
        with_columns(incomes, decile=income_decile(incomes)), results, baseline
    )
    return changes.groupBy("scenario", "decile").agg(
        *alias_columns(
            n_units="count(*)",
            min_agi="min(agi)",
            max_agi="max(agi)",
            mean_change=to_dollars(weighted_mean("reform_cents - base_cents", "wt_p")),
            winner_share=share_where("reform_cents < base_cents", "wt_p"),
            loser_share=share_where("reform_cents > base_cents", "wt_p"),
        )
    )


def resource_inequality(members: DataFrame, results: DataFrame) -> DataFrame:
    """Return the Gini coefficient, p10, p50 and p90 of the resource-to-threshold ratio per scenario and state.

    The Gini's pairwise sum is computed from cumulative weights: each value contributes in proportion to
    the weight below it minus the weight above it.
    """
    persons = scenario_resources(members, results, ["st", "perwt"]).where(
        "threshold_cents > 0"
    )
    ratio = "greatest(resources_cents, 0) / threshold_cents"
    distribution = weight_distribution(
        persons, ["scenario", "st"], ratio, exact_weight("perwt")
    )
    gini_numerator = "sum(weight * value * (2 * below + weight - total))"
    return distribution.groupBy("scenario", "st").agg(
        *alias_columns(
            n_persons="sum(n)",
            gini=f"round(try_divide({gini_numerator}, sum(weight) * sum(weight * value)), 9)",
            p10=weighted_percentile(10),
            p50=weighted_percentile(50),
            p90=weighted_percentile(90),
        )
    )
