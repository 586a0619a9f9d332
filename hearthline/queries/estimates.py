"""Weighted estimates of poverty, cost and distribution, and their sampling error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.functions.groups import in_area
from hearthline.operators import (
    area_report,
    benefits,
    decomposition,
    gap_financing,
    incidence,
    poverty,
    profiles,
    sampling_error,
)
from hearthline.operators.filing_units import build_unit_members
from hearthline.operators.resources import person_outcomes
from hearthline.parameters import DEFAULT_AREA
from hearthline.queries.tables import Tables


def poverty_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute poverty and deep-poverty rates per scenario: overall and by state, year, age group and race group."""
    tables = Tables(spark, tables_dir)
    return poverty.poverty_rates(tables.members, tables.results)


def resource_to_need_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the distribution of resources relative to the poverty line, by scenario and age group."""
    tables = Tables(spark, tables_dir)
    return poverty.resource_to_need_bands(tables.members, tables.results)


def poverty_gap_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the total amount needed to lift all poor families to the poverty line, by scenario and state."""
    tables = Tables(spark, tables_dir)
    return poverty.poverty_gap_by_state(tables.members, tables.results)


def gap_closing_tax_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the lowest flat tax rate on cash income that would close the poverty gap, by scenario and state."""
    tables = Tables(spark, tables_dir)
    return gap_financing.gap_closing_tax_rate(tables.members, tables.results)


def poverty_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how many children, adults and seniors enter or exit poverty and deep poverty under each reform."""
    tables = Tables(spark, tables_dir)
    return poverty.poverty_transitions(tables.members, tables.results)


def poverty_change_by_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose the change from cash poverty to final poverty into taxes, benefits and costs, with no residual."""
    tables = Tables(spark, tables_dir)
    return decomposition.poverty_change_by_component(tables.members, tables.results)


def top_areas_child_poverty_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three areas in each state where a reform lifts the most children out of poverty."""
    tables = Tables(spark, tables_dir)
    return poverty.top_areas_child_poverty_drop(tables.members, tables.results)


def local_tax_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute baseline poverty by state under a flat local income tax of 0 to 10 percent."""
    tables = Tables(spark, tables_dir)
    return poverty.local_tax_sweep(tables.members, tables.results)


def reform_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each reform's cost in federal revenue by state and filing status, with subtotals."""
    tables = Tables(spark, tables_dir)
    return incidence.reform_cost(tables.units, tables.results)


def reform_target_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much of each reform's transfer to families reaches the poor, and how much reduces the poverty gap."""
    tables = Tables(spark, tables_dir)
    return incidence.reform_target_efficiency(tables.members, tables.results)


def winners_losers_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each reform's mean tax change, winners and losers by national income decile."""
    tables = Tables(spark, tables_dir)
    return incidence.winners_losers_by_decile(tables.units, tables.results)


def resource_inequality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure inequality in family resource-to-need ratios, by scenario and state."""
    tables = Tables(spark, tables_dir)
    return incidence.resource_inequality(tables.members, tables.results)


def replicate_interval_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute baseline poverty by race group in the reporting area, with the spread of the replicate estimates."""
    files, results = Tables(spark, tables_dir).area_inputs
    outcomes = person_outcomes(
        build_unit_members(files), results, keep=["puma", "link_id"]
    )
    return sampling_error.replicate_interval_by_race(
        outcomes.where(in_area(DEFAULT_AREA)), files.survey
    )


def area_poverty_standard_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each area's baseline poverty rate, with its standard error and margin of error."""
    tables = Tables(spark, tables_dir)
    return sampling_error.area_poverty_standard_errors(
        tables.members, tables.results, tables.files.survey
    )


def group_poverty_standard_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each scenario's poverty rate by age and race group, with its standard error and margin of error."""
    tables = Tables(spark, tables_dir)
    return sampling_error.group_poverty_standard_errors(
        tables.members, tables.results, tables.files.survey
    )


def reform_effect_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test whether each reform's effect on a state's poverty rate is statistically significant."""
    tables = Tables(spark, tables_dir)
    return sampling_error.reform_effect_significance(
        tables.members, tables.results, tables.files.survey
    )


def median_income_with_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact weighted median personal income by state, with its standard error."""
    return sampling_error.median_income_with_error(
        Tables(spark, tables_dir).read("acs_person")
    )


def subsidy_profile_vs_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the reporting area's housing-subsidy recipients by income band with external benchmark shares."""
    tables = Tables(spark, tables_dir)
    profile = area_report.subsidy_profile(tables.residents)
    return area_report.compare_to_benchmark(profile, tables.read("band_benchmark"))


def resource_change_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a histogram of published resources minus resources under the reform."""
    tables = Tables(spark, tables_dir)
    outcomes = person_outcomes(tables.members, tables.results, keep=["spm_resources"])
    return area_report.resource_change_histogram(outcomes)


def population_with_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tabulate tax units by their weighted person count when a child is present."""
    return area_report.population_with_children(Tables(spark, tables_dir).members)


def benefit_poverty_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how many persons each benefit keeps out of poverty and each cost pushes into poverty, by age group."""
    return benefits.benefit_poverty_impact(Tables(spark, tables_dir).read("spm_person"))


def child_benefit_to_halve_poverty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the minimum annual payment per child that halves child poverty in each state, and its cost."""
    return benefits.child_benefit_to_halve_poverty(
        Tables(spark, tables_dir).read("spm_person")
    )


def approx_income_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate weighted percentiles of each income type by state."""
    return profiles.income_quantiles(Tables(spark, tables_dir).read("acs_person"))


def approx_sample_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate counts of sampled households and resource-sharing units by area, by state and nationally."""
    return profiles.sample_sizes(Tables(spark, tables_dir).read("spm_person"))
