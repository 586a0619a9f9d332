"""Load the calculator's result files and join them to the export on record ID.

Record IDs must come from the saved export. In a rebuilt table, the same IDs would refer to different units.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from hearthline.errors import ResultFileError
from hearthline.execution import materialize, run_concurrently
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.operators.filing_units import IS_HEAD, UNIT_CODES
from hearthline.operators.resources import person_outcomes
from hearthline.operators.results import (
    AMOUNTS,
    current_value,
    filter_scenarios,
    with_taxid,
)
from hearthline.parameters import DEFAULT_COMPARISON, Comparison
from hearthline.plans.survey_refresh import UnitRegister
from hearthline.plans.unit_build import SavedBuild
from hearthline.sources.calculator_files import read_calculator_result
from hearthline.sources.schemas import PERSON_KEY, SCENARIO_RESULT_SCHEMA
from hearthline.sources.tables import save_table
from hearthline.sources.versions import VersionedFolder

# The source of the record IDs: a saved build, or a register that has refreshed one.
Export = SavedBuild | UnitRegister


def open_export(spark: SparkSession, export_dir: str) -> Export:
    """Open the unit register in ``export_dir``, falling back to the saved build if the register is empty."""
    register = UnitRegister(spark, export_dir)
    return SavedBuild(spark, export_dir) if register.is_empty() else register


def join_results_to_persons(
    build: Export, result_files: Mapping[str, str]
) -> DataFrame:
    """Return one row per person in the build, with their unit's ``recid`` and its amounts from each result file.

    ``result_files`` maps a column prefix to a path. Members of rejected units are retained with nulls.
    """
    units, results = _read_validated_results(build, result_files)
    for prefix, result in results.items():
        units = units.join(
            result.withColumnsRenamed({name: prefix + name for name in AMOUNTS}),
            "recid",
            "left",
        )
    persons = build.persons().select(*PERSON_KEY, "taxid")
    return persons.join(units, "taxid", "left").select(
        *persons.columns, *units.drop("taxid").columns
    )


def load_scenario_results(
    build: Export, result_files: Mapping[str, str], computed_at: datetime
) -> DataFrame:
    """Load result files, keyed by scenario name, into the results schema used by the scenario jobs.

    Results for units that were removed after being exported are dropped.
    """
    exported_ids, results = _read_validated_results(build, result_files)
    heads = build.persons().where(f"kept AND {IS_HEAD}").select("taxid", "serial", "st")
    unioned = reduce(
        DataFrame.union,
        (
            with_columns(result, scenario=lit(scenario))
            for scenario, result in results.items()
        ),
    )
    with_metadata = with_columns(
        unioned.join(exported_ids.join(heads, "taxid"), "recid"),
        unit_code=f"CAST(taxid % {UNIT_CODES} AS INT)",
        computed_at=lit(computed_at),
        received_at=current_timestamp(),
    )
    return materialize(with_metadata.selectExpr(*SCENARIO_RESULT_SCHEMA.names))


def run_outcome_update(
    build: Export,
    results: DataFrame,
    output_dir: str,
    comparison: Comparison = DEFAULT_COMPARISON,
) -> DataFrame:
    """Publish and return ``person_outcomes``: each current person's resources and poverty from the latest results.

    Each row also has the unit's ``recid``, its baseline and reform taxes, and its latest ``computed_at``, which
    identifies units pending recalculation. These columns are null for rejected units.
    """
    scenario_by_col = {
        "base_combined": comparison.baseline,
        "combined": comparison.reform,
    }
    latest_tax_exprs = {
        name: current_value("combined", scenario)
        for name, scenario in scenario_by_col.items()
    }
    results_by_unit = with_taxid(
        filter_scenarios(results, *scenario_by_col.values())
    ).groupBy("taxid")
    taxes = results_by_unit.agg(
        *alias_columns(computed_at="max(computed_at)", **latest_tax_exprs)
    )
    units = build.units().select("taxid", "recid").join(taxes, "taxid", "left")
    outcomes = person_outcomes(build.persons(), results, comparison).join(
        units, "taxid", "left"
    )
    output = outcomes.select(
        *PERSON_KEY,
        *units.columns,
        "base_resources",
        "reform_resources",
        "base_pov",
        "reform_pov",
    )
    with VersionedFolder(build.spark, output_dir).publish() as draft:
        return save_table(output, draft.table("person_outcomes"))


def _read_validated_results(
    build: Export, result_files: Mapping[str, str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the export's ``recid`` to ``taxid`` mapping and a validated DataFrame for each result file."""
    exported_ids, highest_recid = run_concurrently(
        build.spark,
        lambda: materialize(build.units().select("recid", "taxid")),
        build.highest_recid,
    )
    read_tasks = (
        partial(_read_validated_result, build.spark, path, highest_recid)
        for path in result_files.values()
    )
    return exported_ids, dict(
        zip(result_files, run_concurrently(build.spark, *read_tasks), strict=True)
    )


def _read_validated_result(
    spark: SparkSession, path: str, highest_recid: int
) -> DataFrame:
    result = read_calculator_result(spark, path)
    validate_record_ids(result, path, highest_recid)
    return result


def validate_record_ids(result: DataFrame, path: str, highest_recid: int) -> None:
    """Raise :class:`ResultFileError` if a file contains a duplicate ``recid`` or one that was never assigned."""
    recid_counts = with_columns(
        result.groupBy("recid").count(),
        known=f"(recid BETWEEN 1 AND {highest_recid}) IS TRUE",
    )
    if invalid_row := recid_counts.where("count > 1 OR NOT known").first():
        reason = (
            f"occurs {invalid_row['count']} times"
            if invalid_row.known
            else "is not in the export"
        )
        raise ResultFileError(f"{path}: RECID {invalid_row.recid} {reason}")
