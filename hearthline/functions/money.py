"""Monetary arithmetic in integer cents.

Poverty status is a strict comparison of a sum with a threshold. With floating point, a family exactly at the
threshold could fall on either side depending on summation order. Integer cents keep the comparison exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from hearthline.functions.expressions import Expression, column

CENTS_PER_DOLLAR = 100


def to_cents(col_name: str) -> Column:
    """Convert a dollar column to integer cents."""
    return expr(_to_cents_sql(col_name))


def net_cents(add_cols: Sequence[str], subtract_cols: Sequence[str] = ()) -> Column:
    """Add and subtract dollar columns and return the net amount in cents, treating nulls as 0."""
    terms = [f"+ coalesce({_to_cents_sql(col_name)}, 0)" for col_name in add_cols]
    terms += [f"- coalesce({_to_cents_sql(col_name)}, 0)" for col_name in subtract_cols]
    return expr(" ".join(terms))


def to_dollars(amount_in_cents: Expression) -> Column:
    """Convert cents to the double nearest to the exact dollar amount."""
    return column(amount_in_cents) / float(CENTS_PER_DOLLAR)


def _to_cents_sql(col_name: str) -> str:
    return f"CAST(rint({col_name} * {CENTS_PER_DOLLAR}) AS BIGINT)"
