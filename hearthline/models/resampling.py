"""Stratified sampling and bootstrap resampling of whole households.

Randomness comes from hashing the household id with the seed. It does not depend on row order or
partitioning, so a retried task samples the same households.
"""

from __future__ import annotations

from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright, xxhash64

from hearthline.execution import materialize, get_shuffle_partitions
from hearthline.functions.aggregates import sum_where
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.operators.quantiles import weighted_percentile, weight_distribution
from hearthline.skew import broadcast_if_small
from hearthline.sources.schemas import PERSON_KEY, SURVEY_KEY

DEFAULT_SEED = 2018
DEFAULT_RESAMPLES = 500

_HASH_BUCKET_BITS = 10
# A Poisson(1) count exceeds this less than once in a billion draws.
_MAX_MULTIPLICITY = 11


def sample_households(
    linked: DataFrame, percent: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``percent`` of each state's households, rounded up, and return their members with ``sample_weight``.

    A household is selected if its seeded hash (``lottery``) is at or below the state's ``percent``-th percentile.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"cannot draw {percent} percent of the households")
    aggregations = alias_columns(
        stratum="min(st)", members="collect_list(struct(pernum, perwt))"
    )
    # For a given seed this hash is collision-free on 64-bit values, so no two households tie.
    households = materialize(
        with_columns(
            linked.groupBy("serial").agg(*aggregations),
            lottery=xxhash64(lit(seed), "serial"),
        )
    )
    cutoffs = (
        weight_distribution(households, ["stratum"], "lottery", "1", _hash_bucket)
        .groupBy("stratum")
        .agg(
            *alias_columns(
                cutoff=weighted_percentile(percent),
                n_households="sum(n)",
                n_drawn=f"(sum(n) * {percent} + 99) DIV 100",
            )
        )
    )
    sampled = households.join(broadcast_if_small(cutoffs), "stratum").where(
        "lottery <= cutoff"
    )
    return sampled.selectExpr("*", "inline(members)").select(
        *PERSON_KEY,
        "stratum",
        "n_households",
        "n_drawn",
        *alias_columns(sample_weight="perwt * n_households / n_drawn"),
    )


def _hash_bucket(lottery: Column) -> Column:
    """Bucket a hash by its leading bits. Hashes are uniform, so each stratum splits into evenly sized buckets."""
    return shiftright(lottery, 64 - _HASH_BUCKET_BITS)


def bootstrap_poverty_error(
    poverty: DataFrame, resamples: int = DEFAULT_RESAMPLES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute each state's published poverty rate, with a standard error from resampling its households.

    Uses the Poisson bootstrap: in each resample every household gets an independent Poisson(1) multiplicity.
    Draws are aggregated map-side, so only states times resamples rows are shuffled.
    """
    persons = poverty.select(
        *SURVEY_KEY,
        "st",
        "wt",
        *alias_columns(is_poor="spm_resources < spm_povthreshold"),
    ).distinct()
    households = persons.groupBy("st", "serialno").agg(
        *alias_columns(weight="sum(wt)", poor=sum_where("is_poor", "wt"))
    )
    # Repartition explicitly: size-based partitioning does not account for each row exploding into hundreds of draws.
    repartitioned = households.repartition(
        get_shuffle_partitions(poverty.sparkSession), "serialno"
    )
    seeded = repartitioned.select(
        "st", "weight", "poor", xxhash64(lit(seed), "st", "serialno").alias("ticket")
    )

    # Resample 0 is the original sample.
    exploded = with_columns(seeded, resample=f"explode(sequence(0, {resamples}))")
    draws = with_columns(exploded, draw="xxhash64(ticket, resample)")
    resampled = with_columns(
        draws, times=f"if(resample = 0, 1, {_poisson_inverse_cdf('draw')})"
    )
    rates = resampled.groupBy("st", "resample").agg(
        *alias_columns(
            n_households="count(*)",
            rate="try_divide(sum(times * poor), sum(times * weight))",
        )
    )
    return rates.groupBy("st").agg(
        *alias_columns(
            n_households="max(n_households)",
            poverty_rate="max(CASE WHEN resample = 0 THEN rate END)",
            std_error="stddev(CASE WHEN resample > 0 THEN rate END)",
        )
    )


def _poisson_inverse_cdf(draw_column: str) -> str:
    """Build a SQL expression that maps a uniform 64-bit integer to a Poisson(1) count using the inverse CDF."""
    cdf = accumulate(exp(-1) / factorial(count) for count in range(_MAX_MULTIPLICITY))
    when_clauses = " ".join(
        f"WHEN {draw_column} < {int((p - 0.5) * 2**64)}L THEN {count}"
        for count, p in enumerate(cdf)
    )
    return f"CASE {when_clauses} ELSE {_MAX_MULTIPLICITY} END"
