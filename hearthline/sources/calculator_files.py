"""Read and write the CSV files exchanged with the external tax calculator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.sources.schemas import (
    CALCULATOR_INPUT_SCHEMA,
    CALCULATOR_RESULT_SCHEMA,
    TAX_UNIT_SCHEMA,
)
from hearthline.sources.tables import scan_csv, write_csv

# Column names that the calculator expects in upper or mixed case.
CALCULATOR_COLUMN_NAMES = (
    "RECID",
    "TAXID",
    "FLPDYR",
    "MAR_p",
    "EIC_working",
    "XTOT",
    "DSI",
    "EIC",
    "AGI",
    "AGI_working",
    "MARS",
)


def write_calculator_input(numbered_units: DataFrame, path: str) -> None:
    """Write the calculator input file, where ``RECID`` is the record number and ``TAXID`` is the tax unit ID."""
    write_csv(
        rename_to_calculator_columns(
            numbered_units.selectExpr(*CALCULATOR_INPUT_SCHEMA.names)
        ),
        path,
    )


def write_unit_listing(units: DataFrame, path: str) -> None:
    """Write units without record numbers: ``RECID`` holds the unit's ``taxid``."""
    write_csv(
        rename_to_calculator_columns(
            units.selectExpr(*TAX_UNIT_SCHEMA.names).withColumnRenamed("taxid", "recid")
        ),
        path,
    )


def read_calculator_input(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported calculator input file, with lower-case column names."""
    return scan_csv(spark, path, CALCULATOR_INPUT_SCHEMA)


def read_calculator_result(spark: SparkSession, path: str) -> DataFrame:
    """Read ``recid``, ``combined`` and ``aftertax_income`` from one scenario's result file."""
    return scan_csv(spark, path, CALCULATOR_RESULT_SCHEMA)


def rename_to_calculator_columns(units: DataFrame) -> DataFrame:
    """Rename columns to the casing that the calculator expects."""
    rename_map = {name.lower(): name for name in CALCULATOR_COLUMN_NAMES}
    return units.toDF(*(rename_map.get(name, name) for name in units.columns))
