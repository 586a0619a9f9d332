"""Demographic and geographic dimensions for reporting estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, element_at, lit, when

from hearthline.functions.expressions import Expression, column
from hearthline.functions.scalars import is_in, recode
from hearthline.parameters import Area

UNKNOWN = "Unknown"
IS_CHILD = "age < 18"
IS_SENIOR = "age > 65"
AGE_GROUPS = ("Child", "Adult", "Senior")

# Published race label -> condition on the poverty file's `race` and `hispanic` codes.
RACE_GROUPS = {
    "White (Non-Hispanic)": "hispanic = 0 AND race = 1",
    "Black (Non-Hispanic)": "hispanic = 0 AND race = 2",
    "Asian (Non-Hispanic)": "hispanic = 0 AND race = 3",
    "Other (Non-Hispanic)": "hispanic = 0 AND race = 4",
    "Hispanic (Any Race)": "hispanic = 1",
}

# Published income band labels in ascending order. The third omits its leading dollar sign to match existing reports.
INCOME_BAND_LABELS = (
    "$1 - $4,999",
    "$5,000 - $9,999",
    "10,000 - $14,999",
    "$15,000 - $19,999",
    "$20,000 or more",
)
INCOME_BAND_WIDTH = 5000


def in_area(area: Area) -> Column:
    """Return whether ``puma`` is in the reporting area."""
    return col("puma").between(area.first_puma, area.last_puma)


def age_group() -> Column:
    """Map ``age`` to ``Child``, ``Adult`` or ``Senior``."""
    return recode({"Child": IS_CHILD, "Senior": IS_SENIOR}, default="Adult")


def race_group(default: str | None = None) -> Column:
    """Map ``race`` and ``hispanic`` to a race label, using ``default`` for unmapped codes."""
    return recode(RACE_GROUPS, default)


def income_band(income: Expression) -> Column:
    """Return the 1-based income band number.

    Bounded bands match whole dollars only. Negative amounts, fractional amounts below the top band and nulls go to an
    extra band after the top one.
    """
    income = column(income)
    top_band = len(INCOME_BAND_LABELS)
    bounded_range = range((top_band - 1) * INCOME_BAND_WIDTH)
    return (
        when(is_in(income, bounded_range), (income / INCOME_BAND_WIDTH).cast("int") + 1)
        .when(income > bounded_range[-1], top_band)
        .otherwise(top_band + 1)
    )


def income_band_label(band: Expression) -> Column:
    """Return the label for a band number from :func:`income_band`."""
    return element_at(lit([*INCOME_BAND_LABELS, UNKNOWN]), column(band))
