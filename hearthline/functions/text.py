"""String expressions for formatting and parsing identifiers, labels and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    rint,
    trim,
    when,
)
from pyspark.sql.types import DataType

from hearthline.functions.expressions import Expression, column

NULL_TEXT = "NA"


def zero_pad(value: Expression, width: int) -> Column:
    """Left-pad with zeros to ``width``. Longer values are not truncated."""
    text = column(value).cast("string")
    return lpad(text, greatest(length(text), lit(width)), lit("0"))


def concat_text(*values: Expression, separator: str = "") -> Column:
    """Concatenate values as strings, rendering nulls as ``NA`` so that they stay visible in labels."""
    return concat_ws(
        separator,
        *(coalesce(column(value).cast("string"), lit(NULL_TEXT)) for value in values),
    )


def matches(text: Expression, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression. Null input returns false."""
    return column(text).rlike(rf"\A(?:{pattern})\z").eqNullSafe(True)


def to_number(text: Expression, data_type: DataType | str = "bigint") -> Column:
    """Parse an optional minus sign and ASCII digits after trimming spaces. Invalid input or overflow returns null."""
    text = trim(column(text))
    return when(matches(text, "-?[0-9]+"), text.try_cast(data_type))


def format_percent(percent: Expression, accuracy: int = 1) -> Column:
    """Format a percentage like ``36%``, rounded half to even to a multiple of ``accuracy``."""
    rounded = rint(column(percent) / accuracy).cast("bigint") * accuracy
    return concat(rounded.cast("string"), lit("%"))
