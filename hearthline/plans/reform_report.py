"""Build the full report for one reform in one reporting area."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.execution import materialize, run_concurrently
from hearthline.functions.groups import in_area
from hearthline.key_list import KeyList
from hearthline.operators import area_report
from hearthline.operators.linking import prefilter_by_serialno
from hearthline.operators.resources import (
    OUTCOME_COLUMNS,
    OUTCOME_KEYS,
    person_outcomes,
)
from hearthline.operators.sampling_error import replicate_interval_by_race
from hearthline.parameters import (
    DEFAULT_AREA,
    DEFAULT_COMPARISON,
    DEFAULT_RULES,
    Area,
    Comparison,
    DependencyRules,
)
from hearthline.plans.result_store import read_results
from hearthline.plans.unit_build import SavedBuild, read_members
from hearthline.sources.person_files import PersonPaths
from hearthline.sources.schemas import BAND_BENCHMARK_SCHEMA
from hearthline.sources.tables import read_table, write_csv
from hearthline.sources.versions import VersionedFolder

_REPORT_INPUTS = (
    *area_report.SUMMARY_INPUTS,
    "link_id",
    "age",
    "perwt",
    "spm_totval",
    "spm_caphousesub",
)


def run_reform_report(
    spark: SparkSession,
    source: PersonPaths | SavedBuild,
    results_path: str,
    benchmark_path: str,
    output_dir: str,
    area: Area = DEFAULT_AREA,
    comparison: Comparison = DEFAULT_COMPARISON,
    rules: DependencyRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the report tables as CSV, all derived from the same person outcomes, and return the summary metrics.

    If ``source`` is a saved build, the exported units are reused. Otherwise, units are built from the person files
    using ``rules``.
    """
    members, survey = read_members(spark, source, rules)
    results = read_results(spark, results_path)
    benchmark = read_table(spark, benchmark_path, BAND_BENCHMARK_SCHEMA)

    outcomes = materialize(
        person_outcomes(members, results, comparison, _REPORT_INPUTS)
    )
    residents = outcomes.where(in_area(area))
    spm_units = area_report.spm_unit_summary(residents)
    subsidies = area_report.subsidy_profile(residents)
    metrics = materialize(area_report.compute_reform_impact(spm_units))

    def compute_intervals() -> DataFrame:
        return replicate_interval_by_race(
            residents, prefilter_by_serialno(survey, KeyList(residents, "link_id"))
        )

    table_builders: dict[str, Callable[[], DataFrame]] = {
        "replicate_interval_by_race": compute_intervals,
        "resource_change_histogram": lambda: area_report.resource_change_histogram(
            outcomes
        ).orderBy("bin"),
        "subsidy_profile_vs_benchmark": lambda: area_report.compare_to_benchmark(
            subsidies, benchmark
        ),
        "population_with_children": lambda: area_report.population_with_children(
            outcomes
        ),
        "person_outcomes": lambda: outcomes.select(*OUTCOME_KEYS, *OUTCOME_COLUMNS),
        "spm_unit_summary": lambda: spm_units,
        "figures": lambda: metrics,
    }

    with VersionedFolder(spark, output_dir).publish(
        **asdict(area), **asdict(comparison)
    ) as draft:

        def write_report_table(name: str) -> None:
            write_csv(table_builders[name](), draft.table(name))

        run_concurrently(
            spark, *(partial(write_report_table, name) for name in table_builders)
        )
    return metrics
