"""Population-weighted poverty rates, gaps and transitions.

Persons with unknown poverty status are included in every denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number, try_divide

from hearthline.functions.aggregates import share_where, sum_where, weighted_mean
from hearthline.functions.expressions import Expression, with_columns, alias_columns
from hearthline.functions.groups import IS_CHILD, UNKNOWN, age_group, race_group
from hearthline.functions.money import to_cents, to_dollars
from hearthline.functions.scalars import recode
from hearthline.operators.resources import (
    after_local_tax,
    aftertax_resources,
    reform_resources,
    scenario_resources,
)
from hearthline.operators.results import filter_scenarios
from hearthline.operators.tabulation import stack_breakdowns, weighted_count, with_share
from hearthline.parameters import BASELINE

LOCAL_TAX_PERCENTS = range(11)
# Lower bound of each resource band above the lowest, as a percentage of the poverty threshold.
NEED_BAND_STARTS = (50, 100, 150, 200, 400)


def poverty_rates(members: DataFrame, results: DataFrame) -> DataFrame:
    """Compute poverty, deep-poverty and unknown-status rates per scenario, overall and by state, year, age and race."""
    persons = scenario_resources(
        members, results, ["st", "survey_year", "age", "race", "hispanic", "perwt"]
    )
    total_exprs = {
        "n_persons": "count(*)",
        "population": "sum(perwt)",
        "poor": sum_where("poor = 1", "perwt"),
        "deep": sum_where("deep = 1", "perwt"),
        "unknown": sum_where("poor IS NULL", "perwt"),
    }
    group_cols = alias_columns(age_recode=age_group(), race_recode=race_group(UNKNOWN))
    subtotals = persons.groupBy("scenario", "st", "survey_year", *group_cols).agg(
        *alias_columns(**total_exprs)
    )
    breakdowns = {
        "all": "'all'",
        "state": "CAST(st AS STRING)",
        "year": "survey_year",
        "age": "age_recode",
        "race": "race_recode",
    }
    rate_exprs = alias_columns(
        n_persons="sum(n_persons)",
        population="sum(population)",
        poverty_rate="sum(poor) / sum(population)",
        deep_rate="sum(deep) / sum(population)",
        unknown_rate="sum(unknown) / sum(population)",
    )
    stacked = stack_breakdowns(subtotals, breakdowns, "breakdown", "group_label")
    return stacked.groupBy("scenario", "breakdown", "group_label").agg(*rate_exprs)


def resource_to_need_bands(members: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the population in each resource-to-threshold band per scenario and age group.

    Bands capture what a poverty rate misses: gains that leave a family below the threshold, and families just above it.
    Each band is labeled by its lower bound, ``from_percent``; band 0 includes negative resources.
    Persons without a positive threshold are excluded.
    """
    persons = scenario_resources(members, results, ["age", "perwt"]).where(
        "threshold_cents > 0"
    )
    band_conditions = {
        start: f"100 * resources_cents >= {start} * threshold_cents"
        for start in reversed(NEED_BAND_STARTS)
    }
    banded = with_columns(
        persons, age_recode=age_group(), from_percent=recode(band_conditions, default=0)
    )
    bands = weighted_count(banded, ["scenario", "age_recode", "from_percent"])
    group_population = F.sum("population").over(
        Window.partitionBy("scenario", "age_recode")
    )
    return with_columns(bands, share=col("population") / group_population)


def status_shares(persons: DataFrame) -> DataFrame:
    """Compute the weighted share of persons in each poverty status: ``poor``, ``not_poor`` or ``unknown``."""
    status = recode({"poor": "poor = 1", "not_poor": "poor = 0"}, default="unknown")
    return with_share(
        weighted_count(with_columns(persons, status=status), ["status"]), "population"
    )


def aftertax_poverty_shares(
    members: DataFrame, results: DataFrame, scenario: str
) -> DataFrame:
    """Compute one scenario's :func:`status_shares` for members of kept units from the calculator's after-tax income."""
    return status_shares(aftertax_resources(members, results, [scenario], ["perwt"]))


def poverty_gap_by_state(members: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the poverty gap (total shortfall below the threshold) per scenario and state.

    Each SPM unit is counted once, at its members' mean weight. Surpluses do not offset other units' shortfalls.
    """
    return aggregate_gaps_by_state(scenario_resources(members, results, ["st", "wt"]))


def aggregate_spm_units(outcomes: DataFrame, **extra_aggs: Expression) -> DataFrame:
    """Aggregate scenario resources to each SPM unit's ``weight``, ``resources`` and ``threshold``.

    ``outcomes`` must include ``st`` and ``wt``.
    """
    agg_exprs = alias_columns(
        weight="avg(wt)",
        resources="max(resources_cents)",
        threshold="max(threshold_cents)",
        **extra_aggs,
    )
    return outcomes.groupBy("scenario", "st", "spm_id").agg(*agg_exprs)


def aggregate_gaps_by_state(outcomes: DataFrame) -> DataFrame:
    """Compute :func:`poverty_gap_by_state` from scenario resources that include ``st`` and ``wt``."""
    spm_units = aggregate_spm_units(outcomes)
    poor_units = sum_where("resources < threshold", "weight")
    gap = to_dollars(
        sum_where("resources < threshold", "weight * (threshold - resources)")
    )
    return spm_units.groupBy("scenario", "st").agg(
        *alias_columns(
            n_spm_units="count(*)",
            poor_units=poor_units,
            gap=gap,
            mean_gap=try_divide(gap, poor_units),
            total_resources=to_dollars("sum(weight * resources)"),
        )
    )


def poverty_transitions(
    members: DataFrame, results: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Compute weighted counts of baseline-to-reform poverty status transitions per reform and age group."""

    def classify_status(prefix: str) -> Column:
        conditions = {
            "unknown": f"{prefix}poor IS NULL",
            "deep": f"{prefix}deep = 1",
            "poor": f"{prefix}poor = 1",
        }
        return recode(conditions, default="not_poor")

    persons = reform_resources(members, results, ["age", "perwt"], baseline)
    transitions = with_columns(
        persons,
        age_recode=age_group(),
        base_status=classify_status("base_"),
        reform_status=classify_status(""),
    )
    return weighted_count(
        transitions, ["scenario", "age_recode", "base_status", "reform_status"]
    )


def top_areas_child_poverty_drop(
    members: DataFrame, results: DataFrame, top_n: int = 3, baseline: str = BASELINE
) -> DataFrame:
    """Return the ``top_n`` areas per reform and state by net number of children lifted out of poverty."""
    children = reform_resources(
        members, results, ["st", "puma", "age", "perwt"], baseline
    ).where(IS_CHILD)
    # Cast to decimal so that equal and opposite weights cancel exactly and areas with equal totals tie.
    weighted_reduction = "CAST(perwt * (base_poor - poor) AS DECIMAL(28, 12))"
    metrics = {
        "children": "sum(perwt)",
        "net_lifted": sum_where("base_poor != poor", weighted_reduction).cast("double"),
        "base_rate": share_where("base_poor = 1", "perwt"),
        "reform_rate": share_where("poor = 1", "perwt"),
    }
    areas = (
        children.groupBy("scenario", "st", "puma")
        .agg(*alias_columns(**metrics))
        .where("net_lifted > 0")
    )
    rank = row_number().over(
        Window.partitionBy("scenario", "st").orderBy(desc("net_lifted"), "puma")
    )
    return areas.select(
        "scenario", "st", rank.alias("area_rank"), "puma", *metrics
    ).where(col("area_rank") <= top_n)


def local_tax_sweep(
    members: DataFrame,
    results: DataFrame,
    tax_percents: Sequence[int] = LOCAL_TAX_PERCENTS,
    baseline: str = BASELINE,
) -> DataFrame:
    """Compute baseline poverty and the newly poor population after a flat local cash income tax, per state and rate."""
    persons = scenario_resources(
        members, filter_scenarios(results, baseline), ["st", "perwt", "spm_totval"]
    )
    _, poor_after_tax = after_local_tax("resources_cents", col("tax_pct"))
    outcomes = with_columns(
        with_columns(persons, tax_pct=explode(lit(list(tax_percents)))),
        poor_after_tax=poor_after_tax,
    )
    return outcomes.groupBy("st", "tax_pct").agg(
        *alias_columns(
            n_poor="count_if(poor_after_tax)",
            poverty_rate=share_where("poor_after_tax", "perwt"),
            newly_poor=sum_where("poor_after_tax AND poor = 0", "perwt"),
        )
    )


def published_poverty_agreement(
    members: DataFrame, results: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Compare the recomputed baseline with published resources and poverty status per state and year."""
    passthrough_cols = ["st", "survey_year", "perwt", "spm_resources"]
    persons = scenario_resources(
        members, filter_scenarios(results, baseline), passthrough_cols
    )
    published = with_columns(persons, published_cents=to_cents("spm_resources")).dropna(
        subset=["published_cents", "poor"]
    )
    published_poor = "(published_cents < threshold_cents)"
    return published.groupBy("st", "survey_year").agg(
        *alias_columns(
            n_persons="count(*)",
            published_rate=share_where(published_poor, "perwt"),
            recomputed_rate=share_where("poor = 1", "perwt"),
            agreement=share_where(f"{published_poor} = (poor = 1)", "perwt"),
            mean_abs_difference=to_dollars(
                weighted_mean("abs(resources_cents - published_cents)", "perwt")
            ),
        )
    )
