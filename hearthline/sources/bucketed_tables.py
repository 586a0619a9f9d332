"""Read and write bucketed Parquet directories, which can be joined on the bucket key without a shuffle.

Spark stores bucketing metadata in its catalog, so a directory is registered as an external table only while it is being
written or opened. Any later session can read it given the bucket key and bucket count. The files are ordinary Parquet.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthline.sources.filesystem import FileSystem


def save_bucketed(
    df: DataFrame, path: str, bucket_key: str, n_buckets: int
) -> DataFrame:
    """Write ``df`` to a new bucketed directory and read it back.

    If the partitioning of ``df`` matches the bucketing, one file is written per bucket.
    """
    spark = df.sparkSession
    with _temporary_table_name(spark) as table_name:
        df.write.bucketBy(n_buckets, bucket_key).saveAsTable(
            table_name, "parquet", path=FileSystem(spark, path).qualified(path)
        )
    return read_bucketed(spark, path, df.schema, bucket_key, n_buckets)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, bucket_key: str, n_buckets: int
) -> DataFrame:
    """Read a directory written by :func:`save_bucketed` with the same ``bucket_key`` and ``n_buckets``.

    An empty table has no data files.
    """
    columns_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    escaped_path = (
        FileSystem(spark, path)
        .qualified(path)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        storage_ddl = f"USING parquet CLUSTERED BY ({bucket_key}) INTO {n_buckets} BUCKETS LOCATION '{escaped_path}'"
        spark.sql(f"CREATE TABLE {table_name} ({columns_ddl}) {storage_ddl}")
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its data files intact."""
    table_name = f"hearthline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
