"""A merge-on-read Parquet table with append-only upserts and periodic compaction."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank
from pyspark.sql.types import StructType

from hearthline.key_list import KeyList
from hearthline.sources.schemas import LONG, required
from hearthline.sources.sorted_tables import write_sorted
from hearthline.sources.tables import create_empty_df, write_table
from hearthline.sources.versions import Version, VersionedFolder

MAX_LIVE_VERSIONS = 16


class KeyedTable:
    """A table that stores each upsert as an incremental version and returns the latest rows per key on read.

    Rows are ranked by the ``newest_by`` columns, then by version, so a late-arriving stale row never
    overwrites a newer one. A key may have several rows, which are replaced together. Once there are
    ``max_live_versions``, the next upsert compacts the table into a full snapshot that readers start from.
    Versions are sorted by ``sorted_by``, if given, so that key lookups can avoid a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        sorted_by: str | None = None,
        max_live_versions: int = MAX_LIVE_VERSIONS,
    ) -> None:
        self.folder = VersionedFolder(spark, root)
        self._spark = spark
        self._schema = schema
        self._key = key
        self._newest_by = newest_by
        self._sorted_by = sorted_by
        self._max_live_versions = max_live_versions

    def read(
        self, matching: KeyList | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows, or those that were current before version ``before``.

        ``matching`` filters rows before versions are merged, so its column must be functionally dependent on the key.
        """
        live_versions = self._live_versions(before)
        df = self._scan(live_versions, matching)
        return (self._newest(df) if len(live_versions) > 1 else df).selectExpr(
            *self._schema.names
        )

    def history(
        self, matching: KeyList | None = None, before: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include superseded rows not yet removed by compaction. Requires no shuffle."""
        return self._scan(self._live_versions(before), matching).selectExpr(
            *self._schema.names
        )

    def notes(self, before: int | None = None) -> dict[str, Any]:
        """Return the metadata of the latest upsert, optionally before version ``before``; empty if there is none."""
        latest = self.folder.latest(before)
        return self.folder.notes(latest) if latest else {}

    def upsert(
        self, df: DataFrame, version: int | None = None, **metadata: Any
    ) -> None:
        """Upsert ``df``, which must not contain conflicting updates to a key. Repeating a ``version`` is a no-op."""
        if version is not None and self.folder.has_reached(version):
            return
        live_versions = self._live_versions()
        should_compact = len(live_versions) >= self._max_live_versions
        with self.folder.publish(
            version,
            live_versions=1 if should_compact else len(live_versions) + 1,
            **metadata,
        ) as draft:
            versioned_df = df.selectExpr(
                *self._schema.names, f"{draft.number}L AS _version"
            )
            if should_compact:
                versioned_df = self._newest(
                    versioned_df.unionByName(self._scan(live_versions))
                )
            if self._sorted_by:
                write_sorted(versioned_df, self._sorted_by, draft.table("rows"))
            else:
                write_table(versioned_df, draft.table("rows"))

    def _live_versions(self, before: int | None = None) -> list[Version]:
        versions = self.folder.newest_first(before)
        if (latest := next(versions, None)) is None:
            return []
        return [
            latest,
            *islice(versions, self.folder.notes(latest)["live_versions"] - 1),
        ]

    def _scan(
        self, versions: Sequence[Version], matching: KeyList | None = None
    ) -> DataFrame:
        storage_schema = StructType(self._schema.fields + required(LONG, "_version"))
        if not versions:
            return create_empty_df(self._spark, storage_schema)
        df = self._spark.read.schema(storage_schema).parquet(
            *(version.table("rows") for version in versions)
        )
        return df if matching is None else matching.seek(df)

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy(*self._key).orderBy(
            *map(desc, (*self._newest_by, "_version"))
        )
        return (
            df.withColumn("_age", rank().over(recency_window))
            .where("_age = 1")
            .drop("_age")
        )
