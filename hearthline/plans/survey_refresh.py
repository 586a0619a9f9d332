"""Apply revisions to the survey file and incrementally refresh the stored tax units."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthline.execution import materialize, run_concurrently, wide_rows
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.replicates import REPLICATE_COLUMNS
from hearthline.functions.scalars import recode
from hearthline.key_list import KeyList
from hearthline.operators.filing_units import UNIT_CODES, build_unit_members
from hearthline.operators.ordering import with_sequential_id
from hearthline.operators.revisions import merge_revisions
from hearthline.operators.scope import filter_files_by_state
from hearthline.operators.unit_records import (
    UNIT_KEY,
    assign_record_ids,
    build_unit_records,
    fill_numeric_nulls,
)
from hearthline.parameters import DEFAULT_OPTIONS, BuildOptions
from hearthline.plans.revised_files import RevisedFiles
from hearthline.plans.unit_build import SavedBuild
from hearthline.sources import schemas
from hearthline.sources.calculator_files import write_calculator_input
from hearthline.sources.keyed_table import KeyedTable
from hearthline.sources.person_files import PersonFiles
from hearthline.sources.schemas import (
    BOOLEAN,
    CALCULATOR_INPUT_SCHEMA,
    LONG,
    TAX_UNIT_SCHEMA,
    UNIT_MEMBER_SCHEMA,
    required,
)
from hearthline.sources.tables import read_table, save_table
from hearthline.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_REPORTED_EFFECTS = ("inserted", "updated", "deleted")
_STORED_UNIT_SCHEMA = StructType(
    CALCULATOR_INPUT_SCHEMA.fields
    + required(LONG, "serial")
    + required(BOOLEAN, "removed")
)
_STORED_MEMBER_SCHEMA = StructType(
    [
        field
        for field in UNIT_MEMBER_SCHEMA
        if field.name not in ("serialno", *REPLICATE_COLUMNS)
    ]
)


@dataclass(frozen=True)
class RevisedSurvey:
    """The stored ``persons``, each with its applied ``revision_id``, and the insert, update and delete counts."""

    persons: DataFrame
    counts: dict[str, int]


def run_survey_revision(
    spark: SparkSession, survey_path: str, revisions_path: str, output_dir: str
) -> RevisedSurvey:
    """Publish the revised survey file as ``survey``. The inputs are not modified."""
    survey = read_table(spark, survey_path, schemas.SURVEY_PERSON_SCHEMA)
    merged = merge_revisions(
        survey, read_table(spark, revisions_path, schemas.SURVEY_REVISION_SCHEMA)
    )
    revised = merged.where("effect NOT IN ('deleted', 'absent')").drop("effect")
    counts_df = merged.agg(
        *alias_columns(
            **{name: f"count_if(effect = '{name}')" for name in _REPORTED_EFFECTS}
        )
    )
    with VersionedFolder(spark, output_dir).publish() as draft:
        persons, counts = run_concurrently(
            spark, lambda: save_table(revised, draft.table("survey")), counts_df.first
        )
        draft.notes.update(counts.asDict())
    log.info("revised %s: %s", survey_path, draft.notes)
    return RevisedSurvey(persons, draft.notes)


class UnitRegister:
    """Persistent tables of the calculator's tax units and their members, with stable record IDs.

    Removed units are soft-deleted, and their record IDs are never reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        register_dir: str,
        options: BuildOptions = DEFAULT_OPTIONS,
    ) -> None:
        self.spark = spark
        self._root = register_dir
        self._units = KeyedTable(
            spark,
            f"{register_dir}/units",
            _STORED_UNIT_SCHEMA,
            UNIT_KEY,
            sorted_by="serial",
        )
        self._persons = KeyedTable(
            spark, f"{register_dir}/persons", _STORED_MEMBER_SCHEMA, ["serial"]
        )
        self._exports = VersionedFolder(spark, f"{register_dir}/to_recalculate")
        self._options = options

    @classmethod
    def from_build(cls, build: SavedBuild, register_dir: str) -> UnitRegister:
        """Open a register with the build's options. If empty, seed it with the build's persons, units and record IDs."""
        register = cls(build.spark, register_dir, build.options)
        if register.is_empty():
            register._fill(build.persons(), build.units())
        return register

    def is_empty(self) -> bool:
        return self._units.folder.latest() is None

    @property
    def recalculation_file(self) -> str:
        """The calculator input path for the units added or updated by the last refresh that made changes."""
        return self._exports.current().table("calculator_input")

    def highest_recid(self) -> int:
        """Return the highest record ID assigned so far, which may belong to a removed unit."""
        return self._units.notes()["highest_recid"]

    def units(self) -> DataFrame:
        """Return the current units, zero-filled, with ``recid``."""
        return (
            self._units.read()
            .where("NOT removed")
            .selectExpr(*CALCULATOR_INPUT_SCHEMA.names)
        )

    def persons(self) -> DataFrame:
        """Return the current linked persons with their unit, role and flags, excluding replicate weights."""
        return self._persons.read().where("pernum IS NOT NULL")

    def persons_with(self, unit_df: DataFrame) -> DataFrame:
        """Left-join :meth:`persons` on ``taxid`` to a DataFrame with one row per unit."""
        return self.persons().join(unit_df.hint("merge"), "taxid", "left")

    def refresh(self, files: PersonFiles, revisions: DataFrame) -> DataFrame:
        """Rebuild the households affected by ``revisions``, upsert the changes, and return one row per changed unit.

        ``files`` are the unrevised files and are only read by the first refresh. Revisions are cumulative, and
        reapplying them is a no-op. The export is published before the units table is updated, so a failure between
        the two steps can repeat an export but never lose one (at-least-once delivery).
        """
        files = files.in_state(self._options.state)
        if self.is_empty():
            all_members = self._members_of(
                filter_files_by_state(files, self._options.state)
            )
            self._fill(
                all_members,
                fill_numeric_nulls(
                    assign_record_ids(build_unit_records(all_members, self._options))
                ),
            )
        affected = RevisedFiles(files, self._root).apply(revisions)
        members = self._members_of(affected.files)
        # Add a placeholder row per household so the upsert also replaces the old members of a now-empty household.
        households = members.unionByName(
            affected.serials.values, allowMissingColumns=True
        )
        changes, _ = run_concurrently(
            self.spark,
            lambda: self._changes(members, affected.serials),
            lambda: self._persons.upsert(households),
        )

        (max_changed_recid,) = changes.agg(F.max("recid")).first()
        if max_changed_recid or self._exports.latest() is None:
            with self._exports.publish() as draft:
                to_recalculate = changes.where("new IS NOT NULL").select(
                    "recid", "new.*"
                )
                write_calculator_input(to_recalculate, draft.table("calculator_input"))
        if max_changed_recid:
            latest_units = with_columns(changes, unit="coalesce(new, old)").select(
                "recid", "change_kind", "unit.*"
            )
            self._store(
                latest_units,
                "change_kind = 'removed'",
                max(max_changed_recid, self.highest_recid()),
            )

        report_fields = {"agi": "agi", "mars": "mars", "size": "unit_size"}
        diff_columns = {
            f"{side}_{name}": f"{side}.{source}"
            for name, source in report_fields.items()
            for side in ("old", "new")
        }
        return changes.select(
            "taxid", "recid", "change_kind", *alias_columns(**diff_columns)
        )

    def _members_of(self, files: PersonFiles) -> DataFrame:
        return materialize(
            build_unit_members(files, self._options.rules).selectExpr(
                *_STORED_MEMBER_SCHEMA.names
            )
        )

    def _fill(self, members: DataFrame, units: DataFrame) -> None:
        with wide_rows(self.spark):
            _, n_units = run_concurrently(
                self.spark,
                lambda: self._persons.upsert(members, version=0),
                units.count,
            )
            self._store(units, removed="false", highest_recid=n_units)

    def _store(self, units: DataFrame, removed: str, highest_recid: int) -> None:
        rows = with_columns(units, serial=f"taxid DIV {UNIT_CODES}", removed=removed)
        self._units.upsert(rows, highest_recid=highest_recid)

    def _changes(self, members: DataFrame, serials: KeyList) -> DataFrame:
        """Return the ``recid`` and the ``old`` and ``new`` records of each changed unit in the given households."""
        record_expr = f"struct({', '.join(TAX_UNIT_SCHEMA.names)})"
        stored = (
            self._units.read(matching=serials)
            .where("NOT removed")
            .select("taxid", "recid", *alias_columns(old=record_expr))
        )
        rebuilt = fill_numeric_nulls(build_unit_records(members, self._options)).select(
            "taxid", *alias_columns(new=record_expr)
        )
        change_kind = recode(
            {"added": "old IS NULL", "removed": "new IS NULL"}, default="changed"
        )
        # Materialize before filtering: pushing a predicate on this many columns into an empty join overwhelms the optimizer.
        joined = materialize(stored.join(rebuilt, "taxid", "full"))
        changes = with_columns(
            joined.where("old IS DISTINCT FROM new"), change_kind=change_kind
        )
        new_units = changes.where("old IS NULL").drop("recid")
        new_units_with_ids = with_sequential_id(
            new_units, ["taxid"], "recid", start=self.highest_recid() + 1
        )
        return changes.where("old IS NOT NULL").unionByName(new_units_with_ids)
