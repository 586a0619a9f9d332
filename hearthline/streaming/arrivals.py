"""Streaming Parquet file sources and table replay for backfills."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from hearthline.execution import new_scratch_path
from hearthline.sources.tables import conform_to_schema

REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``landing_dir`` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream an existing table in ``num_batches`` or slightly more micro-batches to backfill a new streaming job.

    A table with enough files and a matching schema is read in place. Otherwise, its rows are first copied into
    batch-sized files in the shared scratch directory.
    """
    source_df = spark.read.parquet(path)
    conformed_df = conform_to_schema(source_df, schema, path)
    if conformed_df is not source_df or len(source_df.inputFiles()) < num_batches:
        path = new_scratch_path(spark, "replay")
        conformed_df.write.option(
            "maxRecordsPerFile", ceil(conformed_df.count() / num_batches)
        ).parquet(path)
        source_df = spark.read.schema(schema).parquet(path)
    return read_file_stream(
        spark, path, schema, max(len(source_df.inputFiles()) // num_batches, 1)
    )


def replay_in_order(
    df: DataFrame, timestamp_col: str, num_batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Backfill a job that requires its input ordered by ``timestamp_col``.

    The table's time range is split into equal intervals. After each is appended to the landing directory, a stream
    over that same directory is yielded. The job should process all available data before requesting the next interval.
    """
    spark = df.sparkSession
    landing_dir = new_scratch_path(df.sparkSession, "replay")
    min_micros, max_micros = df.agg(
        unix_micros(F.min(timestamp_col)), unix_micros(F.max(timestamp_col))
    ).first()
    if min_micros is None:
        return
    bounds = sorted(
        {
            min_micros + (max_micros + 1 - min_micros) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    for start, end in pairwise(timestamp_micros(lit(bound)) for bound in bounds):
        df.where((col(timestamp_col) >= start) & (col(timestamp_col) < end)).write.mode(
            "append"
        ).parquet(landing_dir)
        yield read_file_stream(spark, landing_dir, df.schema)
