"""Build tables from Python rows and compare tables ignoring row order."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.queries.tables import SCHEMAS


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts or from tuples in column order. Dict keys not in the schema are ignored."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(row_dicts, schema))


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all standard tables as Parquet files. Tables that are not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the standard tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def to_sorted_tuples(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order that tolerates floating-point error."""
    rows = (
        [tuple(row.values()) for row in records(table)]
        if isinstance(table, DataFrame | pa.Table)
        else table
    )

    def sort_key(row: tuple) -> list:
        non_float_keys = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return [
            non_float_keys,
            [round(value, 4) for value in row if isinstance(value, float)],
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row}, expected {expected_row}"


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-9)
    return a == b


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed within the context."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_and_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    with patch.object(df_class, "checkpoint", record_and_checkpoint):
        yield plans


def read_csv_rows(csv_dir: Path | str) -> list[dict[str, str]]:
    """Read the rows of all CSV files in a directory without using Spark."""
    return [
        row
        for path in sorted(Path(csv_dir).glob("*.csv"))
        for row in csv.DictReader(StringIO(path.read_text()))
    ]


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
