"""Store the person files and their revisions so that individual households can be read without a full scan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hearthline.execution import materialize, run_concurrently
from hearthline.functions.expressions import with_columns
from hearthline.functions.replicates import REPLICATE_COLUMNS
from hearthline.key_list import KeyList
from hearthline.operators.linking import RELATIONSHIP_ID, link_id
from hearthline.operators.revisions import (
    REVISION_ORDER,
    get_latest_revisions,
    apply_revisions,
)
from hearthline.sources.keyed_table import KeyedTable
from hearthline.sources.person_files import PersonFiles
from hearthline.sources.schemas import (
    LONG,
    SURVEY_KEY,
    SURVEY_REVISION_SCHEMA,
    required,
)
from hearthline.sources.sorted_tables import get_or_create_sorted_tables

_FILES = ("survey", "relationships", "poverty")
_REVISION = StructType(
    [f for f in SURVEY_REVISION_SCHEMA if f.name not in REPLICATE_COLUMNS]
    + required(LONG, "link_id")
)


@dataclass(frozen=True)
class AffectedHouseholds:
    """The ``serials`` of the affected households and the revised ``files`` for all their members."""

    serials: KeyList
    files: PersonFiles


class RevisedFiles:
    """A stored copy of the person files, together with each person's latest revision.

    ``files`` are copied under ``root`` once, sorted by key and without the replicate weights, which units do not need.
    Deletions are kept as tombstones, so a late-arriving older revision has no effect.
    """

    def __init__(self, files: PersonFiles, root: str) -> None:
        self._spark = files.survey.sparkSession
        self._stored = get_or_create_sorted_tables(
            self._spark,
            f"{root}/files",
            lambda: _get_tables_with_sort_keys(files),
            distinct=True,
        )
        self._revisions = KeyedTable(
            self._spark,
            f"{root}/revisions",
            _REVISION,
            SURVEY_KEY,
            REVISION_ORDER,
            "link_id",
        )

    def apply(
        self, revisions: DataFrame, version: int | None = None
    ) -> AffectedHouseholds:
        """Upsert ``revisions`` and return the affected households. Revising one person can change other members' units."""
        latest_revisions = materialize(
            with_columns(
                get_latest_revisions(revisions.drop(*REPLICATE_COLUMNS)),
                link_id=link_id(),
            )
        )

        def find_affected_keys() -> tuple[KeyList, KeyList]:
            serials = KeyList(
                KeyList(latest_revisions, "link_id").seek(
                    self._stored["relationships"]
                ),
                "serial",
            )
            return serials, KeyList(serials.seek(self._stored["roster"]), "link_id")

        (serials, member_keys), _ = run_concurrently(
            self._spark,
            find_affected_keys,
            lambda: self._revisions.upsert(latest_revisions, version),
        )
        files = PersonFiles(*(member_keys.seek(self._stored[name]) for name in _FILES))
        return AffectedHouseholds(
            serials, apply_revisions(files, self._revisions.read(matching=member_keys))
        )


def _get_tables_with_sort_keys(files: PersonFiles) -> dict[str, tuple[DataFrame, str]]:
    relationships = with_columns(files.relationships, link_id=link_id(*RELATIONSHIP_ID))
    return {
        "survey": (
            with_columns(files.survey.drop(*REPLICATE_COLUMNS), link_id=link_id()),
            "link_id",
        ),
        "relationships": (relationships, "link_id"),
        "poverty": (with_columns(files.poverty, link_id=link_id()), "link_id"),
        "roster": (relationships.select("serial", "link_id"), "serial"),
    }
