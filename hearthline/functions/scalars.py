"""Row-level conditional and arithmetic expressions with explicit null handling."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    floor,
    get,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from hearthline.functions.expressions import Expression, column


def recode(conditions: Mapping[object, Expression], default: object = None) -> Column:
    """Return the first key whose condition is true, or ``default``. Null conditions are treated as false."""
    (first_value, first_condition), *remaining = conditions.items()
    result = when(column(first_condition), first_value)
    for value, condition in remaining:
        result = result.when(column(condition), value)
    return result if default is None else result.otherwise(default)


def if_else(condition: Expression, if_true: object, if_false: object) -> Column:
    """Return ``if_true`` or ``if_false`` depending on ``condition``, or null if the condition is null."""
    predicate = column(condition)
    return when(predicate, if_true).when(~predicate, if_false)


def is_in(value: Expression, members: Collection, negate: bool = False) -> Column:
    """Test membership, never returning null. A ``range`` matches whole numbers only, so 0.5 is not in ``range(2)``."""
    value = column(value)
    if isinstance(members, range) and members.step == 1:
        predicate = value.between(members.start, members.stop - 1) & (
            value == floor(value)
        )
    else:
        predicate = value.isin(list(members))
    is_member = predicate.eqNullSafe(True)
    return ~is_member if negate else is_member


def row_sum(*terms: Expression) -> Column:
    """Sum several columns row-wise, treating nulls as 0."""
    zero = lit(0)
    return reduce(operator.add, (coalesce(column(term), zero) for term in terms))


def row_mean(values: Expression) -> Column:
    """Return the mean of an array, or null if any element is null."""
    values = column(values)
    return try_divide(
        aggregate(values, lit(0.0), lambda total, value: total + value), size(values)
    )


def row_quantile(values: Expression, probability: float) -> Column:
    """Return an array's quantile, linearly interpolated at rank 1 + (n - 1) p, or null if any element is null."""
    sorted_values = sort_array(column(values))
    position = (size(sorted_values) - 1) * probability
    lower, upper = (
        get(sorted_values, round_fn(position).cast("int")) for round_fn in (floor, ceil)
    )
    has_no_nulls = get(sorted_values, 0).isNotNull()
    return when(has_no_nulls, lower + (position - floor(position)) * (upper - lower))
