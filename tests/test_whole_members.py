"""Test linking full person records and building their units in a single shuffle, using synthetic households."""

from __future__ import annotations

from hearthline.execution import METHOD_LIMIT_SETTING, wide_rows
from hearthline.functions.replicates import with_weight_columns
from hearthline.operators.filing_units import build_unit_members, build_full_members
from hearthline.operators.linking import HOUSEHOLD_LINK_KEY, with_file_columns
from hearthline.parameters import DEFAULT_RULES
from hearthline.plans.state_packages import run_state_packages
from hearthline.skew import deduplicate_hot_key_rows
from hearthline.sources.schemas import UNIT_MEMBER_SCHEMA
from hearthline.sources.state_store import StateStore
from tests.support.frames import assert_same_rows, to_sorted_tuples
from tests.support.households import (
    make_person,
    make_person_files,
    write_person_tables,
    make_weighted_persons,
)
from tests.support.stages import BYTES_SHUFFLED, logged_stages


def test_full_members_match_unit_members_with_file_columns(spark):
    boundary_weights = [
        (127, -128),
        (128, 0),
        (0, -129),
        (32_767, -32_768),
        (32_768, 1),
        (2**31 - 1, -(2**31)),
    ]
    persons = [
        make_person(n, pwgtp1=high, pwgtp80=low)
        for n, (high, low) in enumerate(boundary_weights, start=1)
    ]
    # Household 7 spans two survey IDs, and person 9 has an ambiguous join key.
    persons += [
        make_person(7),
        make_person(8, 2, age=4) | {"serial": 7},
        make_person(9),
        make_person(9, serialno="2018HUx0000009"),
    ]
    files = make_person_files(spark, [*persons, persons[0]])
    members_df = build_full_members(
        files, DEFAULT_RULES, {"home": HOUSEHOLD_LINK_KEY}, 3
    ).localCheckpoint()
    expected_df = with_file_columns(build_unit_members(files), files.survey).select(
        *UNIT_MEMBER_SCHEMA.names
    )
    assert_same_rows(
        with_weight_columns(members_df).select(*UNIT_MEMBER_SCHEMA.names), expected_df
    )
    assert (
        to_sorted_tuples(members_df.where("serial = 7").select("home", "taxsize"))
        == [(120180000007, 2)] * 2
    )


def test_state_packages_shuffle_replicate_weights_once(spark, tmp_path):
    persons = make_weighted_persons(1000)
    store = StateStore(spark, str(tmp_path / "store"))
    store.load(write_person_tables(spark, tmp_path / "tables", persons).person_paths)
    with logged_stages(spark, tmp_path / "events") as stages:
        packages = run_state_packages(store, None, str(tmp_path / "packages"))
    assert to_sorted_tuples(packages.manifest().select("n_linked", "n_kept")) == [
        (1000, 1000)
    ]
    assert sum(stage[BYTES_SHUFFLED] > 80 * len(persons) for stage in stages) == 1


def test_hot_key_deduplication_removes_only_exact_duplicates(spark):
    skewed_df = spark.range(50_002).selectExpr(
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE 7 END AS key", "id % 2 AS value"
    )
    assert_same_rows(
        deduplicate_hot_key_rows(skewed_df, "key"), [(None, 0), (1, 1), (7, 0), (7, 1)]
    )


def test_nested_wide_rows_restores_session_config_on_outermost_exit(spark):
    with wide_rows(spark):
        with wide_rows(spark):
            pass
        assert spark.conf.get(METHOD_LIMIT_SETTING) == "8000"
    assert spark.conf.get(METHOD_LIMIT_SETTING, None) is None
