"""Summary statistics for profiling a single person file before linking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    struct,
    xxhash64,
)

from hearthline.functions.expressions import alias_columns
from hearthline.operators.quantiles import (
    dollar_bracket,
    weighted_percentile,
    weight_distribution,
)
from hearthline.operators.tabulation import stack_breakdowns
from hearthline.sources.schemas import INCOME_SOURCES, SURVEY_KEY

INCOME_PERCENTS = (10, 25, 50, 75, 90, 99)
# 2^14 HyperLogLog registers give a relative standard error of 0.8 percent.
SKETCH_SIZE_BITS = 14


def income_quantiles(
    survey: DataFrame, percentiles: Sequence[int] = INCOME_PERCENTS
) -> DataFrame:
    """Compute weighted percentiles of each income source among its recipients, by state.

    Whole-dollar amounts have low cardinality, so aggregating by value is exact and as compact as a sketch.
    """
    income_cols = ("pincp", *INCOME_SOURCES)
    persons = survey.select(*SURVEY_KEY, "st", "pwgtp", *income_cols).distinct()
    incomes = stack_breakdowns(
        persons, {name: name for name in income_cols}, "income_source", "amount"
    )
    group_cols = ["st", "income_source"]
    quantiles = array(
        *(
            struct(*alias_columns(pct=lit(pct), amount=weighted_percentile(pct)))
            for pct in percentiles
        )
    )
    return (
        weight_distribution(
            incomes.where("amount != 0"), group_cols, "amount", "pwgtp", dollar_bracket
        )
        .groupBy(*group_cols)
        .agg(*alias_columns(n_recipients="sum(n)", amounts=quantiles))
        .select(*group_cols, "n_recipients", inline("amounts"))
        .select(*group_cols, "pct", "n_recipients", "amount")
    )


def sample_sizes(poverty: DataFrame) -> DataFrame:
    """Count rows and estimate distinct households and SPM units at the area, state and national levels.

    HyperLogLog sketches are built once per area, then merged to roll up to the state and national levels.
    """
    area_sketches = poverty.groupBy("st", "puma").agg(
        *alias_columns(
            n_rows="count(*)",
            households=hll_sketch_agg(xxhash64("serialno"), SKETCH_SIZE_BITS),
            spm_units=hll_sketch_agg("spm_id", SKETCH_SIZE_BITS),
        )
    )
    stacked = stack_breakdowns(
        area_sketches,
        {"area": "puma", "state": "st", "nation": "0"},
        "geo_level",
        "geo_code",
    )
    return stacked.groupBy("geo_level", "geo_code").agg(
        *alias_columns(
            n_rows="sum(n_rows)",
            households=_estimate_distinct_count("households"),
            spm_units=_estimate_distinct_count("spm_units"),
        )
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    merged = hll_union_agg(sketch_col)
    # An unmerged sketch's estimate depends on update order. Union it with itself to make it order-independent.
    return hll_sketch_estimate(hll_union(merged, merged))
