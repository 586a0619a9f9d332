"""Estimates with sampling errors derived from the 80 replicate weights.

Each estimate is computed once per weight. A single aggregation reduces persons to a few rows of 81 totals,
and only those rows are exploded to long format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
)

from hearthline.functions.expressions import (
    Expression,
    column,
    with_columns,
    let,
    alias_columns,
)
from hearthline.functions.groups import UNKNOWN, age_group, race_group
from hearthline.functions.replicates import (
    N_REPLICATES,
    Z_90,
    packed_weights,
    standard_error,
    sum_weights,
)
from hearthline.functions.scalars import row_mean, row_quantile
from hearthline.operators.linking import with_replicate_weights
from hearthline.operators.quantiles import replicate_medians
from hearthline.operators.resources import reform_resources, scenario_resources
from hearthline.operators.results import filter_scenarios
from hearthline.parameters import BASELINE
from hearthline.sources.schemas import SURVEY_KEY


def weighted_respondents(survey: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the ``weights`` array from a batch or streaming survey, deduplicated by person."""
    return survey.select(
        *SURVEY_KEY, *columns, packed_weights().alias("weights")
    ).dropDuplicates(list(SURVEY_KEY))


def replicate_means(
    persons: DataFrame, group_cols: Sequence[str], indicator: Expression
) -> DataFrame:
    """Compute each group's weighted mean of a low-cardinality indicator for each weight in the ``weights`` array.

    Returns ``n_persons``, ``n_flagged`` (persons with a nonzero indicator) and the ``estimates`` array.
    A null indicator is treated as 0. An estimate is null when the group's weights sum to 0.
    """
    level = coalesce(column(indicator), lit(0)).alias("level")
    totals = persons.groupBy(*group_cols, level).agg(
        *alias_columns(n="count(*)", weights=sum_weights("weights"))
    )
    agg_exprs = alias_columns(
        n_persons="sum(n)",
        n_flagged="sum(if(level != 0, n, 0))",
        estimate="try_divide(sum(level * weight), sum(weight))",
    )
    exploded = totals.repartition(*group_cols).select(
        *group_cols, "level", "n", posexplode("weights").alias("replicate", "weight")
    )
    return (
        exploded.groupBy(*group_cols, "replicate")
        .agg(*agg_exprs)
        .groupBy(*group_cols, "n_persons", "n_flagged")
        .agg(_collect_estimates())
    )


def _collect_estimates() -> Column:
    """Collect a group's ``estimate`` values into an array indexed by ``replicate``, with null for missing entries."""
    by_replicate = map_from_entries(collect_list(struct("replicate", "estimate")))
    replicates = sequence(lit(0), lit(N_REPLICATES))
    return let(
        by_replicate, lambda lookup: transform(replicates, lambda index: lookup[index])
    ).alias("estimates")


def replicate_interval_by_race(
    outcomes: DataFrame,
    survey: DataFrame,
    probabilities: tuple[float, float] = (0.025, 0.975),
) -> DataFrame:
    """Compute the mean and two quantiles of the 80 replicate baseline poverty rates per race group.

    ``outcomes`` are person outcomes with ``link_id``. The interval is the spread of the replicates, about half
    as wide as one from :func:`poverty_rate_with_error`. Groups with no persons in poverty are excluded.
    """
    persons = with_columns(outcomes, race_recode=coalesce("race_recode", lit(UNKNOWN)))
    estimates = replicate_means(
        with_replicate_weights(persons, survey), ["race_recode"], "base_pov"
    )
    rates = with_columns(
        estimates.where("n_flagged > 0"), rates=f"slice(estimates, 2, {N_REPLICATES})"
    )
    low, high = probabilities
    interval_cols = alias_columns(
        ci_low=row_quantile("rates", low),
        est=row_mean("rates"),
        ci_high=row_quantile("rates", high),
    )
    return rates.select("race_recode", *interval_cols)


def poverty_rate_with_error(
    persons: DataFrame, survey: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the poverty rate, standard error and 90 percent margin of error per group.

    ``persons`` must include ``poor`` and ``link_id``.
    """
    estimates = replicate_means(
        with_replicate_weights(persons, survey), group_cols, "poor"
    )
    rates = estimates.select(
        *group_cols,
        "n_persons",
        *alias_columns(
            poverty_rate="estimates[0]", std_error=standard_error("estimates")
        ),
    )
    return with_columns(rates, margin_90=Z_90 * col("std_error"))


def area_poverty_standard_errors(
    members: DataFrame, results: DataFrame, survey: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Compute :func:`poverty_rate_with_error` for each area under the baseline."""
    persons = scenario_resources(
        members, filter_scenarios(results, baseline), ["puma", "link_id"]
    )
    return poverty_rate_with_error(persons, survey, ["puma"])


def group_poverty_standard_errors(
    members: DataFrame, results: DataFrame, survey: DataFrame
) -> DataFrame:
    """Compute :func:`poverty_rate_with_error` for each scenario, age group and race group."""
    persons = scenario_resources(
        members, results, ["age", "race", "hispanic", "link_id"]
    )
    recoded = with_columns(
        persons, age_recode=age_group(), race_recode=race_group(UNKNOWN)
    )
    return poverty_rate_with_error(
        recoded, survey, ["scenario", "age_recode", "race_recode"]
    )


def reform_effect_significance(
    members: DataFrame, results: DataFrame, survey: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Compute the poverty rate change per reform and state, and whether it exceeds its 90 percent margin of error.

    Differences are paired by person, so sampling error common to both scenarios cancels out.
    """
    persons = with_replicate_weights(
        reform_resources(members, results, ["st", "link_id"], baseline), survey
    )
    estimates = replicate_means(persons, ["scenario", "st"], "poor - base_poor")
    changes = estimates.select(
        "scenario",
        "st",
        *alias_columns(
            rate_change="estimates[0]", std_error=standard_error("estimates")
        ),
    )
    return with_columns(changes, significant=f"abs(rate_change) > {Z_90}D * std_error")


def median_income_with_error(survey: DataFrame) -> DataFrame:
    """Compute the exact weighted median personal income and its standard error per state."""
    persons = weighted_respondents(survey.where("pincp IS NOT NULL"), "st", "pincp")
    estimates = (
        replicate_medians(persons, ["st"], "pincp")
        .groupBy("st", "n_persons")
        .agg(_collect_estimates())
    )
    return estimates.select(
        "st",
        "n_persons",
        *alias_columns(
            median_income="estimates[0]", std_error=standard_error("estimates")
        ),
    )
