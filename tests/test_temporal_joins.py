"""Test as-of and interval joins against nested-loop references, and both revision audits against hand-computed results."""

from __future__ import annotations

import operator
from datetime import timedelta
from random import Random

import pytest

from hearthline.operators.revision_timing import (
    get_results_as_of_revisions,
    runs_during_transit,
)
from hearthline.operators.temporal import as_of_join, count_covering_intervals
from hearthline.sources.schemas import SCENARIO_RESULT_SCHEMA, SURVEY_REVISION_SCHEMA
from tests.support.frames import assert_same_rows, make_df, settings, to_sorted_tuples
from tests.support.households import (
    START,
    make_person,
    make_person_files,
    result,
    make_revision,
)
from tests.support.stages import MAX_TASK_SHUFFLE_ROWS, ROWS_SHUFFLED, logged_stages

MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "13"}


def generate_skewed_events(rng: Random, count: int) -> list[tuple]:
    """Generate (key, time, value) rows with a hot key, many tied times, and null keys and times."""
    keys = ("hot", "hot", "hot", "hot", "a", "z", None)
    times = (*range(25), 12, 12, 12, None)
    return [
        (rng.choice(keys), rng.choice(times), rng.randrange(30)) for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("direction", "inclusive", "best_by", "is_eligible"),
    [
        ("backward", True, None, operator.le),
        ("backward", False, "version", operator.lt),
        ("forward", True, "version", operator.ge),
        ("forward", False, None, operator.gt),
    ],
)
def test_as_of_join_matches_nested_loop(
    spark, direction, inclusive, best_by, is_eligible
):
    rng = Random(4)
    rows = generate_skewed_events(rng, 300) * 2 + [("alone", 5, 0)]
    events = generate_skewed_events(rng, 40)
    expected = []
    for key, row_time, value in rows:
        key_events = [
            event[1:]
            for event in events
            if event[0] == key and None not in (key, row_time, event[1])
        ]
        ranked = sorted(
            (event[bool(best_by)], *event)
            for event in key_events
            if is_eligible(event[0], row_time)
        )
        expected.append(
            (
                key,
                row_time,
                value,
                *(ranked[-(direction == "backward")][1:] if ranked else (None, None)),
            )
        )
    left_df = make_df(spark, rows, "key STRING, time INT, row INT")
    right_df = make_df(spark, events, "key STRING, seen INT, version INT")
    with settings(spark, MANY_PARTITIONS_CONF):
        joined_df = as_of_join(
            left_df,
            right_df,
            ["key"],
            "time",
            "seen",
            ["seen", "version"],
            direction,
            inclusive,
            best_by,
        )
        assert_same_rows(joined_df, expected)


def test_count_covering_intervals_matches_nested_loop(spark):
    rng = Random(5)
    rows = generate_skewed_events(rng, 400)
    intervals = generate_skewed_events(rng, 200)
    non_null_intervals = [interval for interval in intervals if None not in interval]
    expected = [
        (
            *row,
            sum(
                None not in row and row[0] == k and a <= row[1] < b
                for k, a, b in non_null_intervals
            ),
        )
        for row in rows
    ]
    input_dfs = make_df(spark, rows, "key STRING, time INT, value INT"), make_df(
        spark, intervals, "key STRING, a INT, b INT"
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(
            count_covering_intervals(*input_dfs, ["key"], "time", "a", "b", "n"),
            expected,
        )


def test_interval_count_splits_hot_key_across_tasks_without_row_explosion(
    spark, tmp_path
):
    points_df = spark.range(20_000).selectExpr("1 AS key", "0L AS time")
    intervals_df = spark.range(1, 5001).selectExpr("1 AS key", "-id AS a", "id AS b")
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}), logged_stages(
        spark, tmp_path / "events"
    ) as stages:
        counts_df = count_covering_intervals(
            points_df, intervals_df, ["key"], "time", "a", "b", "n"
        )
        assert to_sorted_tuples(counts_df.groupBy("n").count()) == [(5000, 20_000)]
    assert max(stage[ROWS_SHUFFLED] for stage in stages) == 30_000
    assert 0 < max(stage[MAX_TASK_SHUFFLE_ROWS] for stage in stages) < 30_000 / 4


def test_results_as_of_revisions_use_latest_run_already_received(spark):
    tax_unit_id = 100_100
    persons = [make_person(1), make_person(1, 2, age=5), make_person(2)]
    runs = [
        result(tax_unit_id, 10.0, hour=1, delay=4),
        result(tax_unit_id, 20.0, hour=2, delay=1),
        result(tax_unit_id, None, hour=7),
        result(tax_unit_id, 40.0, "credit", hour=8),
    ]
    revisions = [
        make_revision(1, persons[0], hour=2.5, arrival=7),
        make_revision(2, persons[1], "delete", hour=3, arrival=3),
        make_revision(3, persons[1], hour=6, arrival=8),
        make_revision(4, persons[0], hour=900, arrival=900),
        make_revision(5, persons[0] | {"serialno": "2018hu0000001"}, hour=6),
    ]
    input_dfs = make_df(spark, revisions * 2, SURVEY_REVISION_SCHEMA), make_df(
        spark, runs * 2, SCENARIO_RESULT_SCHEMA
    )
    run_times = {hour: START + timedelta(hours=hour) for hour in (2, 7, 8)}
    assert to_sorted_tuples(
        get_results_as_of_revisions(make_person_files(spark, persons), *input_dfs)
    ) == [
        (1, "baseline", tax_unit_id, None, None, None),
        (1, "credit", tax_unit_id, None, None, run_times[8]),
        (2, "baseline", tax_unit_id, run_times[2], 20.0, run_times[7]),
        (2, "credit", tax_unit_id, None, None, run_times[8]),
        (3, "baseline", tax_unit_id, run_times[2], 20.0, None),
        (3, "credit", tax_unit_id, None, None, None),
        (4, "baseline", tax_unit_id, run_times[7], None, None),
        (4, "credit", tax_unit_id, run_times[8], 40.0, None),
        (5, "baseline", None, None, None, None),
        (5, "credit", None, None, None, None),
    ]


def test_transit_interval_includes_start_and_excludes_end(spark):
    persons = [make_person(1), make_person(2), make_person(3, st=1)]
    revisions = [
        make_revision(1, persons[0], hour=1, arrival=3),
        make_revision(2, persons[1], "delete", hour=2, arrival=500),
        make_revision(3, make_person(9), "delete", hour=0, arrival=500),
        make_revision(4, persons[2], hour=2, arrival=2),
    ]
    runs = [result(100_100, 0.0, hour=hour) for hour in (0, 1, 2, 3)] + [
        result(100_100, 0.0, hour=2.5, st=1)
    ]
    files = make_person_files(spark, persons)
    input_dfs = make_df(spark, revisions * 2, SURVEY_REVISION_SCHEMA), make_df(
        spark, runs * 2, SCENARIO_RESULT_SCHEMA
    )
    counts_df = runs_during_transit(files.survey, files.relationships, *input_dfs)
    assert to_sorted_tuples(counts_df) == [
        ("baseline", 1, 1, 0, 0, 0, 0),
        ("baseline", 42, 4, 3, 4, 2, 2),
    ]
