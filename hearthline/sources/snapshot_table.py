"""A Parquet table that is small enough to be fully rewritten on each update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthline.sources.tables import cast_to_schema, create_empty_df, write_table
from hearthline.sources.versions import VersionedFolder


class SnapshotTable:
    """A table that stores a full snapshot per version. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.folder = VersionedFolder(spark, root)
        self._spark = spark
        self._schema = schema

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the latest one before version ``before``."""
        if (version := self.folder.latest(before)) is None:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(version.table("rows"))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Cast ``df`` to the table's schema and publish it as a new snapshot. Repeating a ``version`` is a no-op."""
        if version is not None and self.folder.has_reached(version):
            return
        with self.folder.publish(version) as draft:
            write_table(cast_to_schema(df, self._schema), draft.table("rows"))
