"""Build reform report tables. Callers must filter persons to the reporting area after aggregating taxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthline.functions.aggregates import sum_or_zero, weighted_mean
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.groups import IS_CHILD, income_band, income_band_label
from hearthline.functions.money import CENTS_PER_DOLLAR, to_cents
from hearthline.functions.scalars import if_else
from hearthline.functions.text import format_percent
from hearthline.operators.tabulation import frequency, histogram, with_share
from hearthline.operators.unit_records import UNIT_KEY

# Member columns that person outcomes must retain for :func:`spm_unit_summary`.
SUMMARY_INPUTS = ("puma", "wt", "spm_povthreshold", "spm_resources")


def spm_unit_summary(outcomes: DataFrame) -> DataFrame:
    """Aggregate person outcomes to one row per SPM unit, with its published, baseline and reform resources.

    ``closedgap_resources`` falls back to the published value for units that are poor under the reform.
    """
    units = outcomes.groupBy("spm_id").agg(
        *alias_columns(
            n_members="count(*)",
            wt="sum(wt)",
            threshold="max(spm_povthreshold)",
            published_resources="max(spm_resources)",
            base_resources="max(base_resources)",
            reform_resources="max(reform_resources)",
        )
    )
    closed_gap = if_else(
        "reform_resources < threshold",
        col("published_resources"),
        col("reform_resources"),
    )
    return with_columns(units, closedgap_resources=closed_gap)


def compute_reform_impact(spm_units: DataFrame) -> DataFrame:
    """Return one row with the poverty gap and total resources before and after the reform.

    Takes the output of :func:`spm_unit_summary`. Each unit is counted once, using its members' mean weight.
    """
    weight = "wt / n_members"
    base_gap, reform_gap = (
        sum_or_zero(f"{weight} * greatest(threshold - {scenario}_resources, 0)")
        for scenario in ("base", "reform")
    )
    base_total, reform_total = (
        sum_or_zero(f"{weight} * {scenario}_resources")
        for scenario in ("base", "reform")
    )
    return spm_units.agg(
        *alias_columns(
            n_spm_units="count(*)",
            base_gap=base_gap,
            reform_gap=reform_gap,
            gap_difference=base_gap - reform_gap,
            base_total=base_total,
            reform_total=reform_total,
            total_difference=reform_total - base_total,
        )
    )


def subsidy_profile(persons: DataFrame) -> DataFrame:
    """Summarise housing subsidy recipients by income band: population, share, mean monthly subsidy and mean income."""
    bands = (
        persons.where("spm_caphousesub > 0")
        .groupBy(income_band("spm_totval").alias("band_order"))
        .agg(
            *alias_columns(
                population="sum(wt)",
                monthly_subsidy=weighted_mean("spm_caphousesub", "wt") / 12,
                mean_income=weighted_mean("spm_totval", "wt"),
            )
        )
    )
    return with_share(bands, "population")


def compare_to_benchmark(profile: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Join a :func:`subsidy_profile` to the benchmark shares, add labels and sort by income band.

    Benchmark shares are displayed to the nearest two percent.
    """
    # Remove floating-point error first so that a share of exactly 28.5 percent rounds half to even.
    share_percent = F.round(100 * col("share"), 10)
    return (
        profile.join(benchmark, "band_order", "left")
        .select(
            "band_order",
            income_band_label("band_order").alias("inc_groups"),
            "population",
            "monthly_subsidy",
            "mean_income",
            "share",
            format_percent(share_percent).alias("share_text"),
            "benchmark_pct",
            format_percent("benchmark_pct", accuracy=2).alias("benchmark_text"),
        )
        .orderBy("band_order")
    )


def resource_change_histogram(outcomes: DataFrame) -> DataFrame:
    """Bin persons by published resources minus reform resources. ``outcomes`` must include ``spm_resources``."""
    difference = to_cents("spm_resources") - to_cents("reform_resources")
    return histogram(outcomes, difference, per_unit=CENTS_PER_DOLLAR).drop("weight")


def population_with_children(members: DataFrame) -> DataFrame:
    """Count tax units by their weighted number of persons, which is set to 0 for units without children."""
    # The inner cast removes floating-point summation error, which could change how the outer cast rounds.
    weighted_persons = f"CAST(CAST(if(any({IS_CHILD}), sum(perwt), 0) AS DECIMAL(25, 9)) AS DECIMAL(18, 2))"
    units = members.groupBy(*UNIT_KEY).agg(
        *alias_columns(weighted_persons=weighted_persons)
    )
    return frequency(units, ["weighted_persons"], "n_units")
