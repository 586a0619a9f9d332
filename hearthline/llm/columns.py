"""Helpers for adding columns to DataFrames with arbitrary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns.

    The generator blocks predicate pushdown, so an expensive ``struct`` is evaluated once however its fields are used.
    """
    tmp_col = unique_column_name(df, "fields")
    packed = df.withColumn(tmp_col, explode(array(struct)))
    return packed.withColumns(
        {field: col(tmp_col)[field] for field in packed.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
