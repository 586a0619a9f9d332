"""Helpers for defining named columns from ``Column`` objects or Spark SQL strings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, transform

Expression = Column | str


def column(expression: Expression) -> Column:
    """Convert ``expression`` to a ``Column``. Strings, including plain column names, are parsed as Spark SQL."""
    return expr(expression) if isinstance(expression, str) else expression


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it several times."""
    return transform(array(value), body)[0]


def alias_columns(**named_exprs: Expression) -> list[Column]:
    """Return one aliased column per keyword argument, in order, for use in ``select`` and ``agg``."""
    return [
        (
            expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in named_exprs.items()
    ]


def with_columns(df: DataFrame, /, **named_exprs: Expression) -> DataFrame:
    """Add or replace one column per keyword argument. All expressions resolve against the input columns."""
    return df.withColumns(
        {name: column(expression) for name, expression in named_exprs.items()}
    )
