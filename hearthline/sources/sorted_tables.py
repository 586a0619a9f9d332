"""Parquet tables in key order, from which a :class:`~hearthline.key_list.KeyList` reads only the pages it needs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.execution import run_concurrently, wide_rows
from hearthline.skew import deduplicate_hot_key_rows
from hearthline.sources.versions import VersionedFolder

PAGE_ROWS = 1000


def write_sorted(df: DataFrame, key: str, path: str, distinct: bool = False) -> None:
    """Write a new directory in which each Parquet file and page covers a range of ``key``. Hot keys can span files.

    ``distinct`` deduplicates in the same shuffle. Use it for tables with few distinct rows per key.
    """
    if distinct:
        partitioned_df = (
            deduplicate_hot_key_rows(df, key).repartitionByRange(key).distinct()
        )
    else:
        partitioned_df = df.repartitionByRange(key, F.hash(*df.columns))
    partitioned_df.sortWithinPartitions(key).write.option(
        "parquet.page.row.count.limit", PAGE_ROWS
    ).parquet(path)


def get_or_create_sorted_tables(
    spark: SparkSession,
    root: str,
    build_tables: Callable[[], Mapping[str, tuple[DataFrame, str]]],
    distinct: bool = False,
) -> dict[str, DataFrame]:
    """Return the tables under ``root`` by name. If none exist, ``build_tables`` supplies their data and sort keys."""
    folder = VersionedFolder(spark, root)
    if folder.latest() is None:
        with wide_rows(spark), folder.publish() as draft:
            tables = build_tables()
            draft.notes.update(
                tables={name: df.schema.toDDL() for name, (df, _) in tables.items()}
            )
            write_tasks = (
                partial(write_sorted, *df_and_key, draft.table(name), distinct)
                for name, df_and_key in tables.items()
            )
            run_concurrently(spark, *write_tasks)
    version = folder.current()
    schemas = folder.notes(version)["tables"]
    return {
        name: spark.read.schema(schema).parquet(version.table(name))
        for name, schema in schemas.items()
    }
