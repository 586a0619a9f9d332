"""Join calculator results to persons and compute poverty status before and after a reform."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from hearthline.execution import materialize, run_concurrently, wide_rows
from hearthline.operators.poverty import aftertax_poverty_shares
from hearthline.operators.resources import OUTCOME_COLUMNS, person_outcomes
from hearthline.operators.results import (
    attach_scenarios,
    get_results_with_run_counts,
    filter_scenarios,
    result_coverage,
    with_taxid,
)
from hearthline.operators.unit_records import validate_units
from hearthline.parameters import (
    DEFAULT_COMPARISON,
    DEFAULT_RULES,
    Comparison,
    DependencyRules,
)
from hearthline.plans.result_store import read_results
from hearthline.plans.unit_build import SavedBuild, read_members
from hearthline.skew import deduplicate_hot_key_rows
from hearthline.sources.person_files import PersonPaths
from hearthline.sources.tables import write_csv
from hearthline.sources.versions import VersionedFolder


def run_comparison(
    spark: SparkSession,
    build_dir: str,
    results_path: str,
    output_dir: str,
    comparison: Comparison = DEFAULT_COMPARISON,
) -> DataFrame:
    """Compare two scenarios on the persons and units of a saved build, and return the person outcomes.

    Publishes ``person_outcomes``, which holds the outcomes plus all person and unit columns (the unit's ``wt`` is renamed
    to ``unit_wt``), and ``result_coverage``, which lists units without a result and results without a unit.
    """
    build = SavedBuild(spark, build_dir)
    scenarios = sorted({comparison.baseline, comparison.reform})

    def load_latest_results() -> DataFrame:
        runs = deduplicate_hot_key_rows(
            with_taxid(filter_scenarios(read_results(spark, results_path), *scenarios)),
            "taxid",
        )
        return materialize(get_results_with_run_counts(runs.repartition("taxid")))

    persons, units, latest_results = run_concurrently(
        spark, build.keyed_persons, build.keyed_units, load_latest_results
    )
    metadata = {"build": build.version.path, **asdict(comparison)}
    with wide_rows(spark), VersionedFolder(spark, output_dir).publish(
        **metadata
    ) as draft:

        def write_outcomes() -> DataFrame:
            bucket_key = build.bucket_key
            scenario_by_prefix = {"base_": comparison.baseline, "": comparison.reform}
            outcomes = materialize(
                person_outcomes(persons, latest_results, comparison, keep=bucket_key)
            )
            enriched_persons = build.persons_with(
                units.withColumnRenamed("wt", "unit_wt"),
                attach_scenarios(
                    units.select("taxid", *bucket_key),
                    latest_results,
                    scenario_by_prefix,
                ),
                outcomes.select("taxid", "pernum", *bucket_key, *OUTCOME_COLUMNS),
            )
            write_csv(enriched_persons, draft.table("person_outcomes"))
            return outcomes.drop(*bucket_key)

        def write_coverage() -> None:
            write_csv(
                result_coverage(validate_units(persons), latest_results, scenarios),
                draft.table("result_coverage"),
            )

        return run_concurrently(spark, write_outcomes, write_coverage)[0]


def run_single_reform(
    spark: SparkSession,
    source: PersonPaths | SavedBuild,
    results_path: str,
    scenario: str,
    rules: DependencyRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the weighted share of persons in each poverty status under one scenario. No baseline is required."""
    members, _ = read_members(spark, source, rules)
    return aftertax_poverty_shares(members, read_results(spark, results_path), scenario)
