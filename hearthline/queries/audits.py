"""Data quality checks for record linkage, the unit build and the calculator results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.execution import new_scratch_path
from hearthline.operators import (
    diagnostics,
    filing_units,
    kinship,
    linking,
    poverty,
    revision_timing,
)
from hearthline.operators.results import result_coverage, get_scenario_names
from hearthline.operators.unit_records import validate_units
from hearthline.plans.protected_tables import run_protected_table
from hearthline.queries.tables import Tables


def link_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize linkage outcomes for all rows of the three person files, by file and year."""
    return diagnostics.link_audit(Tables(spark, tables_dir).files)


def unlinked_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each input record that failed to link, with the reason, for reporting to the data provider."""
    return linking.unlinked_rows(Tables(spark, tables_dir).files)


def link_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute linkage rates for children, adults and seniors in each state."""
    return diagnostics.link_rates(Tables(spark, tables_dir).files)


def pointer_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report invalid partner and parent pointers."""
    return kinship.pointer_audit(Tables(spark, tables_dir).read("ipums_person"))


def check_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the persons who could not be assigned a filing role."""
    return filing_units.check_roles(Tables(spark, tables_dir).members)


def tax_unit_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each unit's members, taxpayers first, with their assignment rule and share of the unit's income."""
    return diagnostics.tax_unit_rosters(Tables(spark, tables_dir).members)


def unit_diagnostics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return frequency tables for reviewing a unit build."""
    return diagnostics.unit_diagnostics(Tables(spark, tables_dir).members)


def publish_protected_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish person counts by state, filing role and marital status, with all totals and no derivable small cells."""
    return run_protected_table(
        Tables(spark, tables_dir).members, new_scratch_path(spark, "protected-table")
    )


def dependent_householder_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the sizes of families whose householder is assigned to a dependents-only unit."""
    return diagnostics.dependent_householder_sizes(Tables(spark, tables_dir).members)


def unpartnered_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile persons who live with family but without a partner, by family size, by subfamily and overall."""
    return diagnostics.unpartnered_profile(Tables(spark, tables_dir).members)


def population_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the age distribution and weighted population of the linked file."""
    return diagnostics.population_age_profile(Tables(spark, tables_dir).linked)


def income_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum income by state and income type, split between valid and rejected units."""
    return diagnostics.income_reconciliation(Tables(spark, tables_dir).members)


def unit_overlap_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the overlap between tax units and resource-sharing units."""
    return diagnostics.unit_overlap_profile(Tables(spark, tables_dir).members)


def result_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report units with no calculator result, and results with no matching exported unit."""
    tables = Tables(spark, tables_dir)
    return result_coverage(
        validate_units(tables.members),
        tables.results,
        get_scenario_names(tables.results),
    )


def published_poverty_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the recomputed baseline with published resources and poverty status, by state and year."""
    tables = Tables(spark, tables_dir)
    return poverty.published_poverty_agreement(tables.members, tables.results)


def results_in_force_at_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the result for the person's unit as of each revision's issue time, and the unit's next run."""
    tables = Tables(spark, tables_dir)
    return revision_timing.get_results_as_of_revisions(
        tables.files, tables.read("acs_revision"), tables.results
    )


def runs_during_revision_transit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report calculator runs computed between a revision's issue time and arrival time, by state."""
    inputs = map(
        Tables(spark, tables_dir).read,
        ("acs_person", "ipums_person", "acs_revision", "scenario_result"),
    )
    return revision_timing.runs_during_transit(*inputs)
