"""Measure the impact of benefits on published poverty. Requires only the poverty file, not tax results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.execution import materialize
from hearthline.functions.aggregates import share_where, sum_where
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.groups import IS_CHILD, age_group
from hearthline.functions.money import CENTS_PER_DOLLAR, to_cents, net_cents
from hearthline.operators.quantiles import (
    dollar_bracket,
    exact_weight,
    weighted_percentile,
    weight_distribution,
)
from hearthline.operators.tabulation import stack_breakdowns
from hearthline.skew import salted_join
from hearthline.sources.schemas import BENEFITS, COSTS, SURVEY_KEY


def with_shortfall(poverty: DataFrame) -> DataFrame:
    """Deduplicate persons with known poverty status and add ``shortfall``: threshold minus resources, in cents."""
    valid_persons = poverty.dropna(subset=["spm_resources", "spm_povthreshold"])
    return with_columns(
        valid_persons,
        shortfall=to_cents("spm_povthreshold") - to_cents("spm_resources"),
    ).dropDuplicates(list(SURVEY_KEY))


def benefit_poverty_impact(poverty: DataFrame) -> DataFrame:
    """Compute poverty rates with and without each benefit or cost, by age group.

    ``lifted`` and ``pushed`` are the weighted numbers of persons that the component moves out of and into poverty.
    """
    contributions = {name: net_cents([name]) for name in BENEFITS} | {
        name: -net_cents([name]) for name in COSTS
    }
    persons = with_columns(with_shortfall(poverty), age_recode=age_group())
    poor_with = "shortfall > 0"
    poor_without = "shortfall + contribution > 0"
    return (
        stack_breakdowns(persons, contributions, "component", "contribution")
        .groupBy("component", "age_recode")
        .agg(
            *alias_columns(
                rate_with=share_where(poor_with, "wt"),
                rate_without=share_where(poor_without, "wt"),
                lifted=sum_where(f"{poor_without} AND NOT {poor_with}", "wt"),
                pushed=sum_where(f"{poor_with} AND NOT {poor_without}", "wt"),
            )
        )
    )


def child_benefit_to_halve_poverty(poverty: DataFrame) -> DataFrame:
    """Return each state's minimum whole-dollar annual payment per child that halves child poverty, and its cost.

    The payment that lifts a child out of poverty follows from the family's shortfall and number of children.
    The weighted median of those payments halves child poverty, so no search is needed.
    """
    children = materialize(
        with_shortfall(poverty.where(IS_CHILD))
        .groupBy("spm_id", "st", "shortfall")
        .agg(*alias_columns(n="count(*)", wt=F.sum(exact_weight("wt"))))
    )
    families = children.groupBy("spm_id", "st").agg(
        *alias_columns(cents_per_dollar_paid=f"sum(n) * {CENTS_PER_DOLLAR}")
    )
    poor_children = salted_join(
        children.where("shortfall > 0"),
        families,
        ["spm_id", "st"],
        spread_by="shortfall",
    )
    required_payment = (
        "(shortfall + cents_per_dollar_paid - 1) DIV cents_per_dollar_paid"
    )
    payments = weight_distribution(
        poor_children, ["st"], required_payment, "wt", dollar_bracket
    )
    poor_weights = {
        "poor_before": F.sum("weight"),
        "poor_after": sum_where("2 * below >= total", "weight"),
    }
    median_payments = payments.groupBy("st").agg(
        *alias_columns(
            payment=weighted_percentile(50),
            **{name: weight.cast("double") for name, weight in poor_weights.items()},
        )
    )
    states = (
        children.groupBy("st")
        .agg(*alias_columns(children="double(sum(wt))"))
        .join(median_payments, "st", "left")
        .fillna(0)
    )
    return states.select(
        "st",
        "poor_before",
        "payment",
        "poor_after",
        *alias_columns(cost="payment * children"),
    )
