"""Select the calculator's current results and join them to tax units.

*Results* are rows matching :data:`~hearthline.sources.schemas.SCENARIO_RESULT_SCHEMA`, including reruns and
duplicates, or rows from a :class:`~hearthline.plans.result_store.ResultStore`.
A unit's *current* result in a scenario is its most recently computed run, even if the amounts are null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from hearthline.execution import collect_summary
from hearthline.functions.expressions import (
    Expression,
    column,
    with_columns,
    alias_columns,
)
from hearthline.functions.money import to_cents
from hearthline.functions.scalars import recode
from hearthline.operators.filing_units import UNIT_CODES
from hearthline.parameters import BASELINE

RESULT_KEY = ("scenario", "taxid")
# RESULT_KEY reordered for sorts and sort-merge joins, which are fast only with a high-cardinality leading column.
RESULT_SORT_KEY = ("taxid", "scenario")
AMOUNTS = ("combined", "aftertax_income")
MAX_SCENARIOS = 100_000


def with_taxid(results: DataFrame) -> DataFrame:
    """Derive ``taxid`` from ``serial`` and ``unit_code`` if the column is missing."""
    return (
        results
        if "taxid" in results.columns
        else with_columns(results, taxid=f"serial * {UNIT_CODES} + unit_code")
    )


def filter_scenarios(results: DataFrame, *scenarios: str) -> DataFrame:
    """Filter results to the given scenarios."""
    return results.where(col("scenario").isin(*scenarios))


def get_scenario_names(results: DataFrame) -> list[str]:
    """Return the sorted, distinct scenario names in ``results``."""
    rows = collect_summary(
        results.select("scenario").distinct(), MAX_SCENARIOS, "scenarios"
    )
    return sorted(row.scenario for row in rows)


def get_reform_names(results: DataFrame, baseline: str = BASELINE) -> list[str]:
    """Return the non-baseline scenario names, or an empty list if there are no baseline results to compare with."""
    names = get_scenario_names(results)
    return [name for name in names if name != baseline] if baseline in names else []


def explode_scenarios(df: DataFrame, scenarios: Sequence[str]) -> DataFrame:
    """Explode each row into one row per scenario, adding ``scenario`` and its zero-based index ``scenario_no``."""
    names = lit(list(scenarios)).cast("array<string>")
    return df.select("*", posexplode(names).alias("scenario_no", "scenario"))


def get_current_results(results: DataFrame) -> DataFrame:
    """Return the current result per scenario and unit, with its earliest run's timestamp as ``first_computed_at``."""
    return get_latest_runs(
        with_columns(with_taxid(results), first_computed_at="computed_at")
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate batches of rows with the :func:`get_current_results` schema to the latest per scenario and unit."""
    latest_exprs = {name: f"max_by({name}, computed_at)" for name in ("st", *AMOUNTS)}
    timestamp_exprs = {
        "computed_at": "max(computed_at)",
        "first_computed_at": "min(first_computed_at)",
    }
    return runs.groupBy(*RESULT_KEY).agg(
        *alias_columns(**latest_exprs, **timestamp_exprs)
    )


def get_results_with_run_counts(results: DataFrame) -> DataFrame:
    """Return current amounts and ``n_runs`` per scenario and unit. Input that has ``n_runs`` is returned unchanged."""
    if "n_runs" in results.columns:
        return results
    runs = with_taxid(results).select(*RESULT_KEY, *AMOUNTS, "computed_at").distinct()
    latest_exprs = {name: f"max_by({name}, computed_at)" for name in AMOUNTS}
    return runs.groupBy(*RESULT_SORT_KEY).agg(
        *alias_columns(
            **latest_exprs, computed_at="max(computed_at)", n_runs="count(*)"
        )
    )


def current_value(value: Expression, scenario: str) -> Column:
    """Build an aggregate expression that selects ``value`` from a unit's latest run of ``scenario``."""
    return max_by(column(value), when(col("scenario") == scenario, col("computed_at")))


def with_amounts(
    units: DataFrame,
    results: DataFrame,
    scenarios: Sequence[str],
    amount_col: str = "combined",
) -> DataFrame:
    """Apply :func:`explode_scenarios` and add the current ``amount`` in cents by ``taxid``, or null if missing."""
    grouped_runs = with_taxid(filter_scenarios(results, *scenarios)).groupBy(
        *RESULT_SORT_KEY
    )
    current_amounts = grouped_runs.agg(
        max_by(to_cents(amount_col), "computed_at").alias("amount")
    )
    return explode_scenarios(units, scenarios).join(
        current_amounts.hint("merge"), list(RESULT_SORT_KEY), "left"
    )


def collect_in_scenario_order(col_name: str) -> Column:
    """Collect ``col_name`` into an array ordered by ``scenario_no``. Expects one row per scenario in each group."""
    return sort_array(collect_list(struct("scenario_no", col_name)))[col_name]


def attach_scenarios(
    units: DataFrame, results: DataFrame, prefixes: Mapping[str, str]
) -> DataFrame:
    """Left-join current amounts to each unit. ``prefixes`` maps output column prefixes to scenario names."""
    agg_exprs = {
        prefix + name: current_value(name, scenario)
        for prefix, scenario in prefixes.items()
        for name in AMOUNTS
    }
    pivoted = (
        with_taxid(filter_scenarios(results, *prefixes.values()))
        .groupBy("taxid")
        .agg(*alias_columns(**agg_exprs))
    )
    return units.join(pivoted, "taxid", "left")


def unit_tax_changes(
    units: DataFrame, results: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Return the taxes ``base_cents`` and ``reform_cents`` per unit and reform ``scenario`` where both are non-null."""
    reforms = get_reform_names(results, baseline)
    baseline_taxes = with_amounts(units, results, [baseline]).select(
        *units.columns, *alias_columns(base_cents="amount")
    )
    joined = with_amounts(baseline_taxes, results, reforms).withColumnRenamed(
        "amount", "reform_cents"
    )
    return joined.where("base_cents IS NOT NULL AND reform_cents IS NOT NULL")


def result_coverage(
    screened_units: DataFrame, results: DataFrame, scenarios: Sequence[str]
) -> DataFrame:
    """Reconcile units with results, returning ``problem`` and ``n_runs`` for each mismatched scenario and ``taxid``.

    ``screened_units`` must include ``taxid`` and ``status``. Kept units require a complete result; other units
    should have no result.
    """
    expected = explode_scenarios(screened_units, scenarios).select(
        *RESULT_KEY, *alias_columns(kept="status = 'kept'")
    )
    joined = with_columns(
        expected.join(
            get_results_with_run_counts(filter_scenarios(results, *scenarios)),
            list(RESULT_SORT_KEY),
            "full",
        ),
        n_runs="coalesce(n_runs, 0)",
        failed="combined IS NULL OR aftertax_income IS NULL",
    )
    problem_conditions = {
        "no_result": "kept AND n_runs = 0",
        "null_amount": "kept AND failed",
        "rejected_unit": "NOT kept AND n_runs > 0",
        "unknown_unit": "kept IS NULL",
    }
    return joined.select(
        *RESULT_KEY, recode(problem_conditions).alias("problem"), "n_runs"
    ).where("problem IS NOT NULL")
