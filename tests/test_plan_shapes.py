"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from hearthline.queries.catalog import all_queries
from hearthline.queries.tables import Tables
from tests.support.frames import physical_plan, stored_plans


def get_shuffle_keys(plan: str) -> list[str]:
    exchanges = re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in exchanges)


def test_unit_build_shuffles_once_per_file_and_once_by_household(spark, sample_dir):
    plan = physical_plan(Tables(spark, sample_dir).units)
    assert get_shuffle_keys(plan) == ["link_id", "link_id", "link_id", "serial"]
    assert "Broadcast" not in plan and "SinglePartition" not in plan


def test_rule_sets_share_household_shuffle(spark, sample_dir):
    shuffle_keys = get_shuffle_keys(
        physical_plan(all_queries()["dependency_rule_sensitivity"](spark, sample_dir))
    )
    assert [key for key in shuffle_keys if "serial" in key] == ["serial"]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = physical_plan(all_queries()["screen_tax_units"](spark, sample_dir))
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert "pincp" in read_schemas and not re.search("pwgtp|wagp|spm_", read_schemas)
    assert plan.count("StringContains(serialno,HU)") == 2
    assert "SortAggregate" not in plan


def test_state_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(st,42)" in physical_plan(
        Tables(spark, sample_dir).files.in_state(42).poverty
    )


@pytest.mark.parametrize(
    "name",
    [
        "scenario_resources",
        "resource_inequality",
        "median_income_with_error",
        "impute_medical_expenses",
        "paste_by_position",
        "kinship_groups",
        "bootstrap_poverty_error",
        "infer_csv_schema",
        "gap_closing_tax_rate",
        "results_in_force_at_revision",
        "runs_during_revision_transit",
        "poverty_change_by_component",
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, awkward_dir, name
):
    with stored_plans(spark) as plans:
        plans.append(physical_plan(all_queries()[name](spark, awkward_dir)))
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python|Pandas|Arrow",
        "\n".join(plans),
    )
