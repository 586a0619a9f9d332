"""The national poverty file, partitioned by state so that a state study reads only one partition."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from hearthline.execution import materialize, run_concurrently
from hearthline.functions.expressions import with_columns
from hearthline.functions.text import NULL_TEXT
from hearthline.sources.filesystem import FileSystem
from hearthline.sources.schemas import POVERTY_PERSON_SCHEMA
from hearthline.sources.tables import (
    FileFormat,
    create_empty_df,
    read_table,
    write_table,
)
from hearthline.sources.versions import VersionedFolder

STORED_FORMATS: tuple[FileFormat, ...] = ("parquet", "csv")
_SCHEMA_WITHOUT_STATE = StructType(
    [field for field in POVERTY_PERSON_SCHEMA if field.name != "st"]
)


def store_poverty_extract(
    spark: SparkSession, source_path: str, store_dir: str
) -> None:
    """Deduplicate the poverty file at ``source_path`` and write it as Parquet and CSV, partitioned by state.

    Range partitioning by state and household gives a small state one file and a large one several, written in parallel.
    """
    df = materialize(
        read_table(spark, source_path, POVERTY_PERSON_SCHEMA)
        .distinct()
        .repartitionByRange("st", "serialno")
    )
    with VersionedFolder(spark, store_dir).publish() as draft:
        run_concurrently(
            spark,
            *(
                partial(write_table, df, draft.table(fmt), fmt, ["st"])
                for fmt in STORED_FORMATS
            ),
        )


def load_state(
    spark: SparkSession, store_dir: str, state: int, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Read one state's partition from a stored extract without listing the other partitions."""
    partition_path = (
        f"{VersionedFolder(spark, store_dir).current().table(file_format)}/st={state}"
    )
    if not FileSystem(spark, partition_path).exists(partition_path):
        return create_empty_df(spark, POVERTY_PERSON_SCHEMA)
    df = read_table(spark, partition_path, _SCHEMA_WITHOUT_STATE, file_format)
    # IDs are never null, so one that is read as null must be a literal match for the null marker.
    restored_df = with_columns(
        df, st=lit(state), serialno=coalesce("serialno", lit(NULL_TEXT))
    )
    return restored_df.selectExpr(*POVERTY_PERSON_SCHEMA.names)
