"""Replicate weights and successive-difference variance estimation (Fay and Train, 1995).

Files store the 80 weights as separate columns. Within a plan they are packed into one array, which halves
their shuffle size and keeps rows narrow enough for whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

N_REPLICATES = 80
REPLICATE_COLUMNS = tuple(f"pwgtp{number}" for number in range(1, N_REPLICATES + 1))
VARIANCE_FACTOR = 4 / N_REPLICATES
Z_90 = 1.645


def packed_weights() -> Column:
    """Return an array with the full-sample weight ``pwgtp`` at index 0 and replicate weight r at index r."""
    return expr(f"array(pwgtp, {', '.join(REPLICATE_COLUMNS)})")


def unpacked_weights(weights_col: str) -> list[str]:
    """Return ``selectExpr`` expressions that unpack the array ``weights_col`` into the 80 replicate columns."""
    return [
        f"{weights_col}[{index}] AS {replicate}"
        for index, replicate in enumerate(REPLICATE_COLUMNS, start=1)
    ]


def with_packed_weights(df: DataFrame) -> DataFrame:
    """Replace the 80 replicate columns with ``weights``, packed in the smallest integer type that fits each row."""
    magnitude = "greatest(array_max(weights), ~array_min(weights), 0)"
    downcast_weights = expr(
        f"struct(if({magnitude} < 128, CAST(weights AS array<tinyint>), NULL) AS bytes, "
        f"if({magnitude} >= 128 AND {magnitude} < 32768, CAST(weights AS array<smallint>), NULL) AS shorts, "
        f"if({magnitude} >= 32768, weights, NULL) AS ints)"
    )
    return (
        df.withColumn("weights", packed_weights())
        .drop(*REPLICATE_COLUMNS)
        .withColumn("weights", downcast_weights)
    )


def with_weight_columns(df: DataFrame) -> DataFrame:
    """Restore the replicate columns for writing. This is the inverse of :func:`with_packed_weights`."""
    packed = expr(
        "coalesce(CAST(weights.bytes AS array<int>), CAST(weights.shorts AS array<int>), weights.ints)"
    )
    return (
        df.withColumn("weights", packed)
        .selectExpr("*", *unpacked_weights("weights"))
        .drop("weights")
    )


def replicate_sum() -> Column:
    """Sum the 80 replicate columns per row, as a checksum to verify that a job preserved them."""
    return expr(
        f"aggregate(array({', '.join(REPLICATE_COLUMNS)}), 0L, (total, weight) -> total + weight)"
    )


def sum_weights(weights_col: str) -> Column:
    """Sum the packed array ``weights_col`` element-wise across rows."""
    return expr(
        f"array({', '.join(f'sum({weights_col}[{index}])' for index in range(N_REPLICATES + 1))})"
    )


def standard_error(estimates_col: str) -> Column:
    """Compute the standard error from the array ``estimates_col``, which holds one estimate per packed weight.

    The result is null if any estimate is null.
    """
    sum_of_squares = f"aggregate({estimates_col}, 0D, (total, estimate) -> total + pow(estimate - {estimates_col}[0], 2))"
    return expr(f"sqrt({VARIANCE_FACTOR}D * {sum_of_squares})")
