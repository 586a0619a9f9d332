"""Queries that join calculator results back to tax units, families and persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.execution import run_concurrently, new_scratch_path
from hearthline.functions.groups import in_area
from hearthline.operators import area_report, resources, uncorrected
from hearthline.operators.filing_units import build_unit_members
from hearthline.operators.results import attach_scenarios, get_scenario_names
from hearthline.parameters import (
    BASELINE,
    DEFAULT_AREA,
    DEFAULT_STATE,
    BuildOptions,
    DependencyRules,
)
from hearthline.plans.reform_report import run_reform_report
from hearthline.plans.result_store import ResultStore
from hearthline.plans.scenario_comparison import run_comparison, run_single_reform
from hearthline.plans.scenario_report import run_scenario_report
from hearthline.plans.state_study import run_state_study
from hearthline.plans.unit_build import run_unit_build
from hearthline.queries.tables import Tables
from hearthline.sources.schemas import PERSON_KEY

SINGLE_REFORM = "reform_b"
WIDER_DEPENDENCY = BuildOptions(
    rules=DependencyRules(income_limit=10_000, student_max_age=25)
)
SCENARIO_PREFIXES = {
    "base_": BASELINE,
    "reform_a_": "reform_a",
    "reform_b_": "reform_b",
}


def compare_baseline_reform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a unit build, compare the baseline and the reform on it, and return each person's outcomes."""
    tables = Tables(spark, tables_dir)
    work_dir = new_scratch_path(spark, "comparison")
    run_unit_build(
        spark,
        tables.person_paths,
        f"{work_dir}/build",
        person_format="parquet",
        listings=False,
    )
    return run_comparison(
        spark,
        f"{work_dir}/build",
        tables.path("scenario_result"),
        f"{work_dir}/outcomes",
    )


def single_reform_poverty_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the share of persons by poverty status under one reform, using the calculator's after-tax incomes."""
    tables = Tables(spark, tables_dir)
    return run_single_reform(
        spark, tables.person_paths, tables.path("scenario_result"), SINGLE_REFORM
    )


def reform_impact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reform report for the reporting area and return its poverty gaps and resource totals."""
    tables = Tables(spark, tables_dir)
    results_path = tables.path("scenario_result")
    benchmark_path = tables.path("band_benchmark")
    return run_reform_report(
        spark,
        tables.person_paths,
        results_path,
        benchmark_path,
        new_scratch_path(spark, "reform-report"),
    )


def state_study_with_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one state's study up to the calculator export, resume with the results, and return its poverty rates."""
    tables = Tables(spark, tables_dir)
    work_dir = new_scratch_path(spark, "state-study")
    run_state_study(spark, tables.person_paths, work_dir, DEFAULT_STATE)
    return run_state_study(
        spark,
        tables.person_paths,
        work_dir,
        DEFAULT_STATE,
        tables.path("scenario_result"),
    ).rates


def report_from_saved_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a build with relaxed dependency limits, upsert the results, and report every scenario from both outputs."""
    tables = Tables(spark, tables_dir)
    build_dir, store_dir, output_dir = (
        new_scratch_path(spark, name)
        for name in ("build", "results", "scenario-report")
    )
    run_concurrently(
        spark,
        lambda: run_unit_build(
            spark,
            tables.person_paths,
            build_dir,
            WIDER_DEPENDENCY,
            "parquet",
            listings=False,
        ),
        lambda: ResultStore(spark, store_dir).merge(tables.results),
    )
    return run_scenario_report(spark, build_dir, store_dir, output_dir)


def attach_scenarios_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each valid tax unit with every scenario's tax and after-tax income in wide format."""
    tables = Tables(spark, tables_dir)
    return attach_scenarios(
        tables.units.select("taxid", "agi", "mars"), tables.results, SCENARIO_PREFIXES
    )


def spm_unit_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum federal tax by scenario and SPM (resource-sharing) unit, counting each tax unit once."""
    tables = Tables(spark, tables_dir)
    return resources.spm_unit_tax(tables.members, tables.results)


def scenario_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute family resources and poverty status per person and scenario."""
    tables = Tables(spark, tables_dir)
    persons = resources.scenario_resources(tables.members, tables.results)
    return persons.select(
        "scenario", *PERSON_KEY, "spm_id", "tax", "resources", "poor", "deep"
    )


def spm_unit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the reporting area's SPM units, with their resources before and after the reform."""
    files, results = Tables(spark, tables_dir).area_inputs
    outcomes = resources.person_outcomes(
        build_unit_members(files), results, keep=area_report.SUMMARY_INPUTS
    )
    return area_report.spm_unit_summary(outcomes.where(in_area(DEFAULT_AREA)))


def uncorrected_reform_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the area's poverty gap and resource totals at person level, to reconcile with earlier reports."""
    tables = Tables(spark, tables_dir)
    scenarios = get_scenario_names(tables.results)
    files, results = tables.area_inputs
    return uncorrected.uncorrected_reform_figures(
        build_unit_members(files), results, scenarios, in_area(DEFAULT_AREA)
    )


def uncorrected_poverty_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute one reform's poverty shares, adding unit amounts once per member, to reconcile with earlier reports."""
    tables = Tables(spark, tables_dir)
    return uncorrected.uncorrected_poverty_shares(
        tables.members, tables.results, SINGLE_REFORM
    )


def uncorrected_subsidy_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the area's subsidy profile using the overall means in every band, to reconcile with earlier reports."""
    return uncorrected.uncorrected_subsidy_profile(Tables(spark, tables_dir).residents)
