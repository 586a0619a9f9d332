"""Queries that build tax units from the person files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.execution import new_scratch_path
from hearthline.operators import filing_units, kinship, sensitivity, unit_records
from hearthline.parameters import DEFAULT_RULES
from hearthline.plans.person_link import run_person_link
from hearthline.plans.state_packages import run_state_packages
from hearthline.plans.unit_build import run_unit_build
from hearthline.queries.tables import Tables
from hearthline.sources.schemas import PERSON_KEY, TAX_UNIT_SCHEMA
from hearthline.sources.state_store import StateStore


def build_calculator_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full unit build and return the numbered records exported for the calculator."""
    return run_unit_build(
        spark,
        Tables(spark, tables_dir).person_paths,
        new_scratch_path(spark, "unit-build"),
    ).units()


def build_state_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the person files by state, build a study package for each state, and return the manifest."""
    work_dir = new_scratch_path(spark, "state-packages")
    store = StateStore(spark, f"{work_dir}/store")
    store.load(Tables(spark, tables_dir).person_paths)
    return (
        run_state_packages(store, None, f"{work_dir}/packages")
        .manifest()
        .drop("package")
    )


def link_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link and store the three person files, and return the main columns for each linked person."""
    persons = run_person_link(
        spark,
        Tables(spark, tables_dir).person_paths,
        new_scratch_path(spark, "person-link"),
    )
    id_cols = ("survey_year", "serialno", "st", "puma", "spm_id")
    return persons.select(
        *PERSON_KEY, *id_cols, "age", "mar", "relate", "pincp", "perwt", "wt", "pwgtp"
    )


def classify_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each person's five dependency test results, matching rule and flags."""
    persons = filing_units.classify_dependency(Tables(spark, tables_dir).linked)
    dependency_tests = filing_units.dependency_tests(DEFAULT_RULES)
    return persons.select(
        *PERSON_KEY, *dependency_tests, "dependent_rule", "flag_18", "flag_inc", "blind"
    )


def assign_tax_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign provisional tax units, splitting off independent adults and moving students to a parent's unit."""
    persons = filing_units.assign_tax_units(
        filing_units.classify_dependency(Tables(spark, tables_dir).linked)
    )
    return persons.select(
        *PERSON_KEY,
        "taxsize",
        "dependent_flag",
        "pop_flag",
        "mom_flag",
        "subfam",
        "taxid",
    )


def assign_filing_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each person's final tax unit, filing role and credit eligibility."""
    eligibility_cols = ("dsi_eligible", "eic_eligible", "ctc_eligible")
    members = Tables(spark, tables_dir).members
    return members.select(
        *PERSON_KEY, "taxid", "dependent_flag2", "dephh", "payer_id", *eligibility_cols
    )


def screen_tax_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and return all tax units, with a rejection reason for each invalid one."""
    return unit_records.validate_units(Tables(spark, tables_dir).members)


def tax_unit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all variables for each valid tax unit before nulls are filled with zero.

    Keeping the nulls distinguishes an absent spouse from a spouse with no income.
    """
    return Tables(spark, tables_dir).units.selectExpr(*TAX_UNIT_SCHEMA.names)


def unit_filer_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid tax unit's head attributes, spouse attributes and weights."""
    units = Tables(spark, tables_dir).units
    return units.select(
        "taxid",
        "flpdyr",
        *unit_records.HEAD_COLUMN_MAP,
        *unit_records.SPOUSE_COLUMN_MAP,
        "wt",
        "s006",
    )


def unit_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid tax unit's income by source, with earnings split between head and spouse."""
    derived_cols = (
        "e00200_working",
        "e00900_working",
        "agi",
        "agi_working",
        "e00200p",
        "e00900p",
    )
    return Tables(spark, tables_dir).units.select(
        "taxid",
        *unit_records.EARNINGS_COLUMN_MAP,
        *unit_records.OTHER_INCOME_COLUMN_MAP,
        *derived_cols,
    )


def unit_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid tax unit's dependent counts, age group counts and filing status."""
    dependent_cols = ("xtot", "elderly_dependents", "eic_working", "eic", "n24")
    age_group_cols = ("nu06", "nu13", "nu1820", "n21")
    return Tables(spark, tables_dir).units.select(
        "taxid", "unit_size", *dependent_cols, *age_group_cols, "dsi", "mars"
    )


def filing_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise tax unit counts and income by state and filing status."""
    return unit_records.summarize_by_filing_status(Tables(spark, tables_dir).units)


def dependency_rule_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how tax units change under alternative partner income and student age limits."""
    return sensitivity.dependency_rule_sensitivity(Tables(spark, tables_dir).linked)


def lookup_relatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the age and income of each person's partner, mother and father."""
    attributes = {"age": "age", "income": "pincp"}
    persons = kinship.lookup_relatives(Tables(spark, tables_dir).linked, attributes)
    return persons.select(
        *PERSON_KEY,
        *(
            f"{relative}_{name}"
            for relative in kinship.POINTER_COLUMNS
            for name in attributes
        ),
    )


def kinship_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each person's kinship group and ancestor count within their household."""
    return kinship.kinship_groups(Tables(spark, tables_dir).read("ipums_person"))
