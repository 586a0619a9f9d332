"""Recompute family resources and poverty status under policy scenarios.

Taxes belong to tax units and resources to resource-sharing (SPM) units. The relationship is many-to-many, so a
tax is counted once for each SPM unit that shares members with its tax unit, rather than once per person.
SPM units can be arbitrarily large, so they are only aggregated or joined with salting to avoid skew.
Scenarios are held in long format, so cost is linear in their number. They are collected into an array only for
the join to persons.

Functions that return persons take ``keep``, the member columns to pass through. Members are pruned to the
required columns and materialized once, because both the tax totals and the output read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hearthline.execution import materialize, run_concurrently
from hearthline.functions.expressions import Expression, with_columns, alias_columns
from hearthline.functions.groups import age_group, race_group
from hearthline.functions.money import CENTS_PER_DOLLAR, to_cents, to_dollars, net_cents
from hearthline.operators.results import (
    explode_scenarios,
    get_reform_names,
    get_scenario_names,
    collect_in_scenario_order,
    with_amounts,
)
from hearthline.parameters import BASELINE, DEFAULT_COMPARISON, Comparison
from hearthline.skew import salted_join
from hearthline.sources.schemas import BENEFITS, EXPENSES, PERSON_KEY

LOCAL_TAX_PERCENT = 3

OUTCOME_COLUMNS = (
    "base_hh_tax",
    "reform_hh_tax",
    "base_resources",
    "reform_resources",
    "base_pov",
    "reform_pov",
    "base_deeppov",
    "reform_deeppov",
    "spm_deeppov",
    "local_base_resources",
    "local_reform_pov",
    "race_recode",
    "age_recode",
)
OUTCOME_KEYS = (*PERSON_KEY, "taxid", "spm_id")


def materialize_members(members: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Materialize each member's unit columns, ``pretax_cents``, ``threshold_cents`` and the ``keep`` columns."""
    columns = dict.fromkeys(["taxid", "spm_id", "kept", "pretax_cents", *keep])
    return materialize(
        members.select(*columns, to_cents("spm_povthreshold").alias("threshold_cents"))
    )


def compute_unit_overlaps(
    members: DataFrame,
    results: DataFrame,
    scenarios: Sequence[str],
    amount_col: str = "combined",
) -> DataFrame:
    """Count shared members (``n_members``) per scenario, tax unit and SPM unit, and add ``amount`` for kept units."""
    overlaps = members.groupBy("taxid", "spm_id", "kept").agg(
        *alias_columns(n_members="count(*)")
    )
    return with_columns(
        with_amounts(overlaps, results, scenarios, amount_col),
        amount="CASE WHEN kept THEN amount END",
    )


def with_spm_totals(persons: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Add a ``totals`` array to materialized members: their SPM unit's sum of known tax unit amounts per scenario."""
    scenario_totals = overlaps.groupBy("spm_id", "scenario_no").agg(
        *alias_columns(total="sum(amount)")
    )
    spm_totals = scenario_totals.groupBy("spm_id").agg(
        collect_in_scenario_order("total").alias("totals")
    )
    return salted_join(persons, spm_totals, ["spm_id"], spread_by="taxid")


def spm_unit_tax(members: DataFrame, results: DataFrame) -> DataFrame:
    """Compute federal ``tax`` and the number of members with unknown tax per scenario and SPM unit."""
    agg_exprs = alias_columns(
        n_members="sum(n_members)",
        n_tax_units="count_if(kept)",
        n_unmatched="sum(if(amount IS NULL, n_members, 0))",
        tax=to_dollars("sum(amount)"),
    )
    return (
        compute_unit_overlaps(members, results, get_scenario_names(results))
        .groupBy("scenario", "spm_id")
        .agg(*agg_exprs)
    )


def outcome_columns(tax_cents: str, prefix: str = "") -> dict[str, Expression]:
    """Build tax, resource and poverty flag expressions from an SPM unit's tax.

    A unit whose resources equal the threshold is not poor.
    """
    resources = f"(pretax_cents - coalesce({tax_cents}, 0))"
    return {
        f"{prefix}tax": to_dollars(tax_cents),
        f"{prefix}resources": to_dollars(resources),
        f"{prefix}resources_cents": resources,
        f"{prefix}poor": f"CAST({resources} < threshold_cents AS INT)",
        f"{prefix}deep": f"CAST(2 * {resources} < threshold_cents AS INT)",
    }


def scenario_resources(
    members: DataFrame,
    results: DataFrame,
    keep: Sequence[str] = PERSON_KEY,
    stored: bool = False,
) -> DataFrame:
    """Compute ``tax``, ``resources`` and the ``poor`` and ``deep`` flags per member and scenario in ``results``.

    Members of rejected units are retained and assigned their SPM unit's known taxes. Flags are null if the threshold
    is null. Set ``stored`` when the output is reused: it materializes one row per member, with an array of the
    taxes for all scenarios.
    """
    persons, scenarios = run_concurrently(
        members.sparkSession,
        lambda: materialize_members(members, keep),
        lambda: get_scenario_names(results),
    )
    return resources_for_scenarios(persons, results, scenarios, stored)


def resources_for_scenarios(
    persons: DataFrame,
    results: DataFrame,
    scenarios: Sequence[str],
    stored: bool = False,
) -> DataFrame:
    """Compute :func:`scenario_resources` for materialized members in each of ``scenarios``, even without results."""
    with_taxes = _with_taxes(persons, results, scenarios)
    exploded = explode_scenarios(
        materialize(with_taxes) if stored else with_taxes, scenarios
    )
    return with_columns(exploded, **outcome_columns("totals[scenario_no]"))


def reform_resources(
    members: DataFrame,
    results: DataFrame,
    keep: Sequence[str],
    baseline: str = BASELINE,
) -> DataFrame:
    """Compute :func:`scenario_resources` for each reform, with baseline values in columns prefixed ``base_``."""
    persons, reforms = run_concurrently(
        members.sparkSession,
        lambda: materialize_members(members, keep),
        lambda: get_reform_names(results, baseline),
    )
    exploded = explode_scenarios(
        _with_taxes(persons, results, [baseline, *reforms]), reforms
    )
    return with_columns(
        exploded,
        **outcome_columns("totals[0]", "base_"),
        **outcome_columns("totals[scenario_no + 1]"),
    )


def person_outcomes(
    members: DataFrame,
    results: DataFrame,
    comparison: Comparison = DEFAULT_COMPARISON,
    keep: Sequence[str] = (),
    local_tax_percent: int = LOCAL_TAX_PERCENT,
) -> DataFrame:
    """Return one row per member with :data:`OUTCOME_COLUMNS`, comparing a baseline with a reform.

    ``local_base_resources`` and ``local_reform_pov`` describe a third case, the baseline with a flat local
    tax on cash income. ``spm_deeppov`` flags deep poverty based on the published resources.
    """
    passthrough_cols = (
        *PERSON_KEY,
        "age",
        "race",
        "hispanic",
        "spm_totval",
        "spm_resources",
        *keep,
    )
    with_taxes = _with_taxes(
        materialize_members(members, passthrough_cols),
        results,
        [comparison.baseline, comparison.reform],
    )
    compared = with_columns(
        with_taxes,
        **outcome_columns("totals[0]", "base_"),
        **outcome_columns("totals[1]", "reform_"),
    )
    local_resources, local_poor = after_local_tax(
        "base_resources_cents", lit(local_tax_percent)
    )
    outcomes = with_columns(
        compared,
        base_hh_tax="base_tax",
        reform_hh_tax="reform_tax",
        base_pov="base_poor",
        reform_pov="reform_poor",
        base_deeppov="base_deep",
        reform_deeppov="reform_deep",
        spm_deeppov=(2 * to_cents("spm_resources") < col("threshold_cents")).cast(
            "int"
        ),
        local_base_resources=local_resources,
        local_reform_pov=local_poor.cast("int"),
        race_recode=race_group(),
        age_recode=age_group(),
    )
    return outcomes.selectExpr(*dict.fromkeys([*OUTCOME_KEYS, *OUTCOME_COLUMNS, *keep]))


def after_local_tax(resources_cents: str, tax_percent: Column) -> tuple[Column, Column]:
    """Return resources in dollars and a poverty flag after a whole-percent tax on cash income."""
    hundredths_of_cents = 100 * col(resources_cents) - tax_percent * net_cents(
        ["spm_totval"]
    )
    return hundredths_of_cents / (
        100.0 * CENTS_PER_DOLLAR
    ), hundredths_of_cents < 100 * col("threshold_cents")


def aftertax_resources(
    members: DataFrame,
    results: DataFrame,
    scenarios: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Compute ``resources`` and ``poor`` from the calculator's after-tax income, per scenario and kept-unit member.

    After-tax income replaces cash income and all taxes, so it is adjusted only for benefits and expenses.
    """
    amount_cols = alias_columns(
        transfer_cents=net_cents(BENEFITS, EXPENSES),
        threshold_cents=to_cents("spm_povthreshold"),
    )
    persons = materialize(
        members.where("kept").select("taxid", "spm_id", "kept", *keep, *amount_cols)
    )
    with_income = with_spm_totals(
        persons, compute_unit_overlaps(persons, results, scenarios, "aftertax_income")
    )
    resources = "(transfer_cents + coalesce(totals[scenario_no], 0))"
    outcome_exprs = {
        "resources": to_dollars(resources),
        "poor": f"CAST({resources} < threshold_cents AS INT)",
    }
    return with_columns(explode_scenarios(with_income, scenarios), **outcome_exprs)


def _with_taxes(
    persons: DataFrame, results: DataFrame, scenarios: Sequence[str]
) -> DataFrame:
    return with_spm_totals(persons, compute_unit_overlaps(persons, results, scenarios))
