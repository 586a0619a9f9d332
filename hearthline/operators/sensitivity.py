"""Sensitivity analysis of tax unit assignment under different dependency limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, first, lit, struct

from hearthline.functions.aggregates import sum_or_zero, sum_where
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.operators.filing_units import (
    IS_HEAD,
    IS_NON_PAYER,
    assign_filing_roles,
    assign_tax_units,
    dependency_tests,
    explain_dependency,
)
from hearthline.parameters import DependencyRules
from hearthline.sources.schemas import PERSON_KEY

REPORTED_LIMITS = ("income_limit", "student_max_age")
DEFAULT_RULE_SETS = tuple(
    DependencyRules(income_limit=income_limit, student_max_age=student_max_age)
    for income_limit in (4300, 5000, 10000)
    for student_max_age in (23, 25)
)


def dependency_rule_sensitivity(
    linked_persons: DataFrame, rule_sets: Sequence[DependencyRules] = DEFAULT_RULE_SETS
) -> DataFrame:
    """For each rule set, count the units and the persons whose unit or role differs from the first rule set.

    All rule sets share one shuffle. Most households have the same dependency test results under every rule set,
    so they are built once and counted towards each. Only the remaining households are rebuilt per rule set.
    """
    person_window = Window.partitionBy(*PERSON_KEY).orderBy("rule_set")
    with_baseline = with_columns(
        _members_by_rule_set(linked_persons, rule_sets),
        first_taxid=first("taxid").over(person_window),
        first_role=first("payer_id").over(person_window),
    )
    metrics = {
        "n_kept": "count_if(kept AND opens_unit)",
        "n_rejected": "count_if(NOT kept AND opens_unit)",
        "weighted_units": sum_where(f"kept AND {IS_HEAD}", "perwt"),
        "n_non_payers": f"count_if({IS_NON_PAYER})",
        "n_moved": "count_if(taxid != first_taxid)",
        "n_role_changed": "count_if(payer_id IS DISTINCT FROM first_role)",
    }
    applicable_rule_sets = (
        f"explode(if(sensitive, array(rule_set), sequence(0, {len(rule_sets) - 1})))"
    )
    totals = with_columns(
        with_baseline.groupBy("rule_set", "sensitive").agg(*alias_columns(**metrics)),
        rule_set=applicable_rule_sets,
    )

    limit_cols = {
        name: lit([getattr(rules, name) for rules in rule_sets])[col("id")]
        for name in REPORTED_LIMITS
    }
    rule_sets_df = linked_persons.sparkSession.range(
        0, len(rule_sets), numPartitions=1
    ).select(*alias_columns(rule_set="id", **limit_cols))
    sum_exprs = alias_columns(**{name: sum_or_zero(name) for name in metrics})
    return (
        rule_sets_df.join(totals, "rule_set", "left")
        .groupBy("rule_set", *limit_cols)
        .agg(*sum_exprs)
        .drop("rule_set")
    )


def _members_by_rule_set(
    linked_persons: DataFrame, rule_sets: Sequence[DependencyRules]
) -> DataFrame:
    """Assign units and roles under rule set 0 for all households, and under every rule set for ``sensitive`` ones."""
    tests = array(
        *(struct(*alias_columns(**dependency_tests(rules))) for rules in rule_sets)
    )
    tests_differ = " OR ".join(
        f"tests[{index}] != tests[0]" for index in range(len(rule_sets))
    )
    households = with_columns(
        with_columns(linked_persons, tests=tests),
        sensitive=expr(f"any({tests_differ})").over(Window.partitionBy("serial")),
    )
    variants = households.selectExpr(
        "*", "posexplode(if(sensitive, tests, slice(tests, 1, 1))) AS (rule_set, test)"
    )
    with_dependency = explain_dependency(variants.select("*", "test.*"))

    variant_cols = ("rule_set",)
    members = assign_filing_roles(
        assign_tax_units(with_dependency, variant_cols), variant=variant_cols
    )
    first_pernum = F.min("pernum").over(
        Window.partitionBy("serial", *variant_cols, "taxid")
    )
    return with_columns(members, opens_unit=col("pernum") == first_pernum)
