"""Resumable pipeline that computes poverty rates for one state from the person files.

The calculator runs externally and may take days. Run the study without results to export the calculator input,
then rerun it with the same work directory once the results are available.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from hearthline.errors import InputError
from hearthline.functions.aggregates import content_digest, share_where, sum_or_zero
from hearthline.functions.expressions import alias_columns
from hearthline.operators.filing_units import check_roles, build_unit_members
from hearthline.operators.resources import scenario_resources
from hearthline.operators.results import (
    explode_scenarios,
    get_scenario_names,
    with_amounts,
)
from hearthline.operators.scope import filter_files_by_state
from hearthline.operators.unit_records import (
    assign_record_ids,
    build_unit_records,
    fill_numeric_nulls,
)
from hearthline.parameters import DEFAULT_OPTIONS, BuildOptions
from hearthline.plans.result_store import read_results
from hearthline.sources.calculator_files import (
    read_calculator_input,
    write_calculator_input,
)
from hearthline.sources.person_files import PersonFiles, PersonPaths
from hearthline.sources.schemas import PERSON_KEY
from hearthline.sources.tables import save_table, write_table
from hearthline.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StudyProgress:
    """The calculator input path and, if results were provided, the ``rates`` per scenario."""

    calculator_file: str
    rates: DataFrame | None = None


def run_state_study(
    spark: SparkSession,
    paths: PersonPaths,
    work_dir: str,
    state: int,
    results_path: str | None = None,
    options: BuildOptions = DEFAULT_OPTIONS,
) -> StudyProgress:
    """Run the ``persons`` and ``units`` stages, plus ``outcomes`` and ``rates`` if ``results_path`` is set.

    Completed stages are reused, which keeps record IDs stable; interrupted stages are rerun. The last two stages
    are also rerun when the results change. A work directory is tied to one state, input and rule set.
    """
    options = replace(options, state=state)
    stages = _StageCache(spark, work_dir, settings=asdict(paths) | asdict(options))

    def save_persons(path: str) -> None:
        members = build_unit_members(
            filter_files_by_state(PersonFiles.read(spark, paths), state), options.rules
        )
        check_roles(save_table(members, path), options.strict_roles)

    persons_path = stages.ensure("persons", save_persons)
    persons = spark.read.parquet(persons_path)

    def export_units(path: str) -> None:
        write_calculator_input(
            fill_numeric_nulls(assign_record_ids(build_unit_records(persons, options))),
            path,
        )

    calculator_file = stages.ensure("units", export_units, source=persons_path)
    if results_path is None:
        return StudyProgress(calculator_file)

    results = read_results(spark, results_path)

    def save_outcomes(path: str) -> None:
        outcomes = scenario_resources(persons, results, [*PERSON_KEY, "perwt"])
        write_table(
            outcomes.select(
                "scenario", *PERSON_KEY, "perwt", "tax", "resources", "poor", "deep"
            ),
            path,
        )

    (results_digest,) = results.agg(content_digest(results.columns)).first()
    outcomes_path = stages.ensure(
        "outcomes", save_outcomes, source=f"{persons_path} with {results_digest}"
    )

    def save_rates(path: str) -> None:
        units = read_calculator_input(spark, calculator_file)
        write_table(
            _compute_poverty_rates(spark.read.parquet(outcomes_path), units, results),
            path,
        )

    return StudyProgress(
        calculator_file,
        spark.read.parquet(stages.ensure("rates", save_rates, source=outcomes_path)),
    )


@dataclass(frozen=True)
class _StageCache:
    spark: SparkSession
    work_dir: str
    settings: dict

    def ensure(
        self, name: str, write_fn: Callable[[str], None], source: str | None = None
    ) -> str:
        """Return the stage's table path, writing the table unless the latest version has the same ``source``."""
        folder = VersionedFolder(self.spark, f"{self.work_dir}/{name}")
        if latest_version := folder.latest():
            metadata = folder.notes(latest_version)
            if metadata["settings"] != self.settings:
                raise InputError(
                    f"{self.work_dir} holds a study with other options or files: {metadata['settings']}"
                )
            if metadata["source"] == source:
                log.info("reusing stage %s from %s", name, latest_version.path)
                return latest_version.table(name)
        with folder.publish(settings=self.settings, source=source) as draft:
            write_fn(draft.table(name))
        return draft.table(name)


def _compute_poverty_rates(
    outcomes: DataFrame, units: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one row per scenario, even for an empty state. Persons and units are counted in a single aggregation."""
    scenarios = get_scenario_names(results)
    unit_rows = with_amounts(units.select("taxid"), results, scenarios).select(
        "scenario", "taxid", "amount"
    )
    placeholder_rows = explode_scenarios(
        units.sparkSession.range(0, 1, numPartitions=1), scenarios
    ).select("scenario")
    return (
        outcomes.unionByName(unit_rows, allowMissingColumns=True)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("scenario")
        .agg(
            *alias_columns(
                n_persons="count(pernum)",
                n_units="count(taxid)",
                n_units_with_tax="count(amount)",
                population=sum_or_zero("perwt"),
                poverty_rate=share_where("poor = 1", "perwt"),
                deep_rate=share_where("deep = 1", "perwt"),
            )
        )
    )
