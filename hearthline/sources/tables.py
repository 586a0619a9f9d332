"""Read and write Parquet and CSV tables, enforcing a declared schema on read."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType, StructField, StructType

from hearthline.errors import SchemaError
from hearthline.functions.text import NULL_TEXT

FileFormat = Literal["parquet", "csv"]

CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_TEXT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps each declared type to the source types that can be safely upcast to it.
_SAFE_UPCASTS = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "string": {"int", "bigint"},
    "timestamp": {"timestamp_ntz"},
}


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: FileFormat | None = None,
) -> DataFrame:
    """Read the declared columns from a file or directory. Paths ending in ``.csv`` default to CSV.

    Raises :class:`SchemaError` for a missing column, which Spark would otherwise read as all nulls.
    """
    if (file_format or _infer_format(path)) == "csv":
        return scan_csv(spark, path, schema)
    return conform_to_schema(spark.read.parquet(path), schema, path)


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Return ``df`` with exactly the declared columns and types. Name matching is case-insensitive."""
    expected_fields = [(field.name, field.dataType) for field in schema]
    actual_fields = [(field.name, field.dataType) for field in df.schema]
    if actual_fields == expected_fields:
        return df
    actual_types = {name.lower(): data_type for name, data_type in actual_fields}
    _require_columns(list(actual_types), schema, source)
    for name, data_type in expected_fields:
        if not _is_compatible_type(actual_types[name], data_type):
            raise SchemaError(
                f"{source}: {name} is {actual_types[name].simpleString()}, not {data_type.simpleString()}"
            )
    return cast_to_schema(df.toDF(*(name.lower() for name in df.columns)), schema)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files that share the same header. ``NA`` and empty fields are null.

    With a schema, columns are matched by name, extra columns are ignored and a malformed value fails the read.
    Without one, types are inferred in an extra pass.
    """
    if schema is None:
        return spark.read.csv(path, inferSchema=True, **CSV_OPTIONS)
    header = spark.read.csv(path, **CSV_OPTIONS).columns
    source_names = {name.lower(): name for name in header}
    _require_columns(list(source_names), schema, path)
    expected_types = {field.name: field.dataType for field in schema}
    read_schema = StructType(
        [
            StructField(name, expected_types.get(name.lower(), StringType()))
            for name in header
        ]
    )
    df = spark.read.csv(
        path, read_schema, mode="FAILFAST", enforceSchema=False, **CSV_OPTIONS
    )
    return df.selectExpr(*(f"{source_names[name]} AS {name}" for name in schema.names))


def write_table(
    df: DataFrame,
    path: str,
    file_format: FileFormat = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a new directory of part files, failing if the path exists. CSV output has a header and ``NA`` for null."""
    options = CSV_OPTIONS if file_format == "csv" else {}
    df.write.format(file_format).options(**options).partitionBy(*partition_by).save(
        path
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV part files, each with a header."""
    write_table(df, path, "csv")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, truncating its lineage."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).where("false")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from rows computed on the driver and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def _infer_format(path: str) -> FileFormat:
    return "csv" if path.rstrip("/").removesuffix(".gz").endswith(".csv") else "parquet"


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or actual.simpleString() in _SAFE_UPCASTS.get(
        expected.simpleString(), ()
    )


def _require_columns(
    actual_columns: Sequence[str], schema: StructType, source: str
) -> None:
    if missing := [name for name in schema.names if name not in actual_columns]:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing)}")
