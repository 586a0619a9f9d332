"""Uncorrected person-level metrics, for reconciling earlier reports with the corrected ones.

Unit-level amounts are repeated on every member's row, so summing over persons overcounts them. These functions
reproduce that error deliberately so that legacy figures can be traced. Do not publish their output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hearthline.functions.aggregates import strict_sum, sum_or_zero, weighted_mean
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.money import to_cents, to_dollars, net_cents
from hearthline.operators.area_report import subsidy_profile
from hearthline.operators.poverty import status_shares
from hearthline.operators.resources import (
    outcome_columns,
    materialize_members,
    compute_unit_overlaps,
)
from hearthline.operators.results import with_amounts
from hearthline.operators.tabulation import with_totals
from hearthline.skew import salted_join
from hearthline.sources.schemas import BENEFITS, EXPENSES


def uncorrected_reform_figures(
    members: DataFrame,
    results: DataFrame,
    scenarios: Sequence[str],
    report_filter: Column,
) -> DataFrame:
    """Return the uncorrected poverty gap and resource totals per scenario for members matching ``report_filter``.

    Reproduces four errors: (1) Tax units with equal tax in an SPM unit are counted once. (2) One member with a missing
    result nulls the SPM unit's entire tax. (3) The gap is unweighted, summed per person, and nets surpluses against
    shortfalls. (4) Total resources are inflated by the square of the unit size. ``n_differing`` counts the persons
    whose resources are affected by the first two.
    """
    persons = materialize_members(
        with_columns(members, in_report=report_filter), ["in_report", "wt"]
    )
    overlaps = compute_unit_overlaps(persons, results, scenarios)
    distinct_tax_amounts = overlaps.groupBy("spm_id", "scenario", "amount").agg(
        *alias_columns(n_tax_units="count(*)")
    )
    taxes = distinct_tax_amounts.groupBy("spm_id", "scenario").agg(
        *alias_columns(
            tax_by_value=strict_sum("amount"),
            tax_by_unit=sum_or_zero("amount * n_tax_units"),
        )
    )
    persons_with_taxes = salted_join(
        persons.where("in_report"), taxes, ["spm_id"], spread_by="taxid"
    )
    spm_totals = (
        with_columns(persons_with_taxes, **outcome_columns("tax_by_value"))
        .groupBy("scenario", "spm_id")
        .agg(
            *alias_columns(
                n_persons="count(*)",
                n_poor="count_if(poor = 1)",
                n_differing="count_if(coalesce(tax_by_value, 0) != tax_by_unit)",
                net_gap=strict_sum("threshold_cents - resources_cents"),
                net_gap_known=sum_or_zero("threshold_cents - resources_cents"),
                total_resources="sum(wt) * count(*) * sum(resources_cents)",
            )
        )
    )
    return spm_totals.groupBy("scenario").agg(
        *alias_columns(
            n_persons="sum(n_persons)",
            n_poor="sum(n_poor)",
            n_differing="sum(n_differing)",
            net_gap=to_dollars(strict_sum("net_gap")),
            net_gap_known=to_dollars("sum(net_gap_known)"),
            total_resources=to_dollars("sum(total_resources)"),
        )
    )


def uncorrected_poverty_shares(
    members: DataFrame, results: DataFrame, scenario: str
) -> DataFrame:
    """Return after-tax poverty shares, counting income and benefits once per member instead of once per tax unit."""
    persons = with_amounts(
        members.where("kept"), results, [scenario], "aftertax_income"
    )
    row_resources = expr("coalesce(amount, 0)") + net_cents(BENEFITS, EXPENSES)
    unit_resources = F.sum(row_resources).over(Window.partitionBy("taxid"))
    return status_shares(
        with_columns(
            persons, poor=(unit_resources < to_cents("spm_povthreshold")).cast("int")
        )
    )


def uncorrected_subsidy_profile(persons: DataFrame) -> DataFrame:
    """Return the subsidy profile with each band's means replaced by the pooled means over all recipients."""
    pooled_means = {
        mean_col: weighted_mean(mean_col, "population")
        for mean_col in ("monthly_subsidy", "mean_income")
    }
    return with_totals(subsidy_profile(persons), **pooled_means)
