"""Decompose the change from cash poverty to final poverty into contributions from taxes, benefits and costs.

Leave-one-out effects are not additive: if either of two benefits is enough to lift a family out of poverty, both
appear to have no effect. A component's Shapley value is its marginal effect averaged over all orderings of the
components, and these values are additive (Shorrocks, 2013).

A poverty rate is a weighted mean over persons, so its Shapley values are the means of the per-person values. A zero
component affects neither a person's status nor the other components' values. Only subsets of each person's non-zero
components are therefore enumerated, and enumeration is skipped if no subset can cross the poverty line. Results are
partially aggregated before a single shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from hearthline.functions.aggregates import sum_where
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.money import net_cents
from hearthline.operators.resources import scenario_resources
from hearthline.sources.schemas import BENEFITS, COSTS

# The factorial of any larger number overflows a 64-bit integer.
MAX_COMPONENTS = 20
DECIMALS = 12


def poverty_change_by_component(
    members: DataFrame, results: DataFrame, by: Sequence[str] = ("st",)
) -> DataFrame:
    """Return each component's ``contribution`` to ``final_rate`` minus ``cash_rate``, per scenario and group.

    The components are federal ``tax``, the five benefits and the three costs, with nulls treated as 0. A negative
    contribution lowers poverty. Persons without a threshold never count as poor but remain in the denominator.
    """
    persons = scenario_resources(
        members, results, keep=(*by, "perwt", "spm_totval", *BENEFITS, *COSTS)
    )
    components = {"tax": expr("resources_cents - pretax_cents")}
    components |= {name: net_cents([name]) for name in BENEFITS} | {
        name: net_cents([], [name]) for name in COSTS
    }
    margin = net_cents(["spm_totval"]) - col("threshold_cents")
    contributions = compute_shapley_contributions(
        persons, ["scenario", *by], margin, components, "perwt"
    )
    return contributions.withColumnsRenamed(
        {"rate_before": "cash_rate", "rate_after": "final_rate"}
    )


def compute_shapley_contributions(
    df: DataFrame,
    by: Sequence[str],
    margin: Column,
    components: Mapping[str, Column],
    weight: str,
) -> DataFrame:
    """Return each component's exact ``contribution`` to the change from ``rate_before`` to ``rate_after``, per group.

    The rate is the weighted share of rows whose ``margin`` is negative after adding a subset of the components.
    Components must be non-null integers. A null margin never counts as negative.
    """
    if not 0 < len(components) <= MAX_COMPONENTS:
        raise ValueError(f"there must be from 1 to {MAX_COMPONENTS} components")
    amounts = [f"amount_{index}" for index in range(len(components))]
    inputs = df.select(
        *by,
        *alias_columns(
            weight=weight, margin=margin, **dict(zip(amounts, components.values()))
        ),
    )
    min_margin, max_margin = (
        " + ".join(["margin", *(f"{func}({a}, 0)" for a in amounts)])
        for func in ("least", "greatest")
    )
    flagged = with_columns(inputs, can_cross=f"{min_margin} < 0 AND {max_margin} >= 0")
    masked = with_columns(
        flagged, **{amount: f"if(can_cross, {amount}, 0)" for amount in amounts}
    )

    # Encode each subset as a bitmask over the row's non-zero amounts, in order.
    bit_positions = [
        " + ".join(["0", *(f"CAST({a} != 0 AS INT)" for a in amounts[:n])])
        for n in range(len(amounts) + 1)
    ]
    indexed = with_columns(
        masked,
        n_used=bit_positions[-1],
        **{f"{amount}_bit": bit for amount, bit in zip(amounts, bit_positions)},
    )
    subsets = with_columns(
        indexed, subset="explode(sequence(0, shiftleft(1, n_used) - 1))"
    )
    membership_bits = {amount: f"getbit(subset, {amount}_bit)" for amount in amounts}
    subset_size = "bit_count(subset)"
    evaluated = with_columns(
        subsets,
        is_short=" + ".join(
            [
                "margin",
                *(f"{bit} * {amount}" for amount, bit in membership_bits.items()),
            ]
        )
        + " < 0",
        # Shapley weights: the fractions of orderings in which a given component completes this subset or is added next.
        just_after=f"weight * factorial({subset_size} - 1) * factorial(n_used - {subset_size}) / factorial(n_used)",
        just_before=f"weight * factorial({subset_size}) * factorial(n_used - {subset_size} - 1) / factorial(n_used)",
    )
    effects = {
        amount: sum_where(
            f"is_short AND {amount} != 0", f"if({bit} = 1, just_after, -just_before)"
        )
        for amount, bit in membership_bits.items()
    }
    totals = evaluated.groupBy(*by).agg(
        *alias_columns(
            everybody=sum_where("subset = 0", "weight"),
            short_before=sum_where("is_short AND subset = 0", "weight"),
            short_after=sum_where(f"is_short AND {subset_size} = n_used", "weight"),
            **effects,
        )
    )
    effect_structs = (
        struct(*alias_columns(component=lit(name), effect=amount))
        for name, amount in zip(components, amounts)
    )
    return totals.select("*", inline(array(*effect_structs))).select(
        *by,
        "component",
        *alias_columns(
            rate_before="short_before / everybody", rate_after="short_after / everybody"
        ),
        F.round(col("effect") / col("everybody"), DECIMALS).alias("contribution"),
    )
