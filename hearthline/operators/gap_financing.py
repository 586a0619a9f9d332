"""Compute the flat tax rate on cash income needed to raise every family to the poverty line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lead, lit

from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.money import to_cents, to_dollars
from hearthline.operators.poverty import aggregate_spm_units
from hearthline.operators.resources import scenario_resources

FULL_RATE_BP = 10_000
_GROUP_KEY = ("scenario", "st")


def gap_closing_tax_rate(members: DataFrame, results: DataFrame) -> DataFrame:
    """Return the lowest ``rate_bp`` (basis points) whose revenue closes the poverty gap, per scenario and state.

    Families pushed into poverty by the tax also receive a transfer, and negative income yields a refund. The rate,
    ``revenue``, ``cost`` and ``recipient_units`` are null if no rate up to 100% suffices. ``gap`` is the cost at rate 0.

    The rate is solved in closed form. A family's recipient status changes at no more than one rate. Between these
    breakpoints, revenue and cost are both linear, so their intersection can be computed directly.
    """
    resources = scenario_resources(members, results, ["st", "wt", "spm_totval"])
    intervals = _build_rate_intervals(
        aggregate_spm_units(
            resources, cash=coalesce(F.max(to_cents("spm_totval")), lit(0))
        )
    )
    # Round off floating-point division error so that revenue exactly equal to cost counts as sufficient.
    break_even_rate = f"round({FULL_RATE_BP} * shortfall / others_cash, 8)"
    min_rate = (
        f"CASE WHEN others_cash > 0 THEN greatest(first_rate, ceil(least({break_even_rate}, {FULL_RATE_BP + 1})))"
        f" WHEN if(others_cash = 0, shortfall <= 0, first_rate <= {break_even_rate}) THEN first_rate END"
    )
    candidates = with_columns(
        with_columns(intervals, rate=min_rate),
        rate="CASE WHEN rate < end_rate THEN rate END",
    )
    return candidates.groupBy(*_GROUP_KEY).agg(
        *alias_columns(
            gap=to_dollars("min_by(shortfall, first_rate)"),
            rate_bp="CAST(min(rate) AS INT)",
            revenue=to_dollars(
                f"min_by((cash + others_cash) * rate / {FULL_RATE_BP}, rate)"
            ),
            cost=to_dollars(f"min_by(shortfall + cash * rate / {FULL_RATE_BP}, rate)"),
            recipient_units="min_by(weight, rate)",
        )
    )


def _build_rate_intervals(families: DataFrame) -> DataFrame:
    """Return rate intervals with fixed recipients, their ``weight``, and weighted ``shortfall`` and ``cash`` in cents.

    Each group has at most one interval per rate. Sums use decimals so that removing a recipient cancels exactly.
    """
    breakpoint_rate = (
        f"CASE WHEN shortfall <= 0 AND cash > 0 THEN -{FULL_RATE_BP} * shortfall DIV cash + 1"
        f" WHEN shortfall > 0 AND cash < 0 THEN ({FULL_RATE_BP} * shortfall - 1) DIV -cash + 1 END"
    )
    initial_event = "struct(0L AS first_rate, if(shortfall > 0, 1, 0) AS sign)"
    breakpoint_event = (
        f"struct({breakpoint_rate} AS first_rate, if(cash > 0, 1, -1) AS sign)"
    )
    events = with_columns(
        families,
        shortfall="threshold - resources",
        weight="CAST(weight AS DECIMAL(22, 12))",
    )
    events = events.selectExpr(
        "*", f"inline(array({initial_event}, {breakpoint_event}))"
    ).where(f"first_rate <= {FULL_RATE_BP}")
    amounts = {
        "weight": "sign",
        "shortfall": "sign * coalesce(shortfall, 0)",
        "cash": "sign * cash",
    }
    amounts["others_cash"] = "(if(first_rate = 0, 1, 0) - sign) * cash"
    deltas = events.groupBy(*_GROUP_KEY, "first_rate").agg(
        *alias_columns(
            **{
                name: f"sum(weight * CAST({amount} AS DECIMAL(15, 0)))"
                for name, amount in amounts.items()
            }
        )
    )
    rate_window = Window.partitionBy(*_GROUP_KEY).orderBy("first_rate")
    running_totals = {
        name: F.sum(name).over(rate_window).cast("double") for name in amounts
    }
    return with_columns(
        deltas,
        **running_totals,
        end_rate=lead("first_rate", default=FULL_RATE_BP + 1).over(rate_window),
    )
