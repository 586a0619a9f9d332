"""Tests for sessionizing synthetic calculator runs across micro-batches."""

from __future__ import annotations

from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthline.queries.catalog import get_sql
from hearthline.sources.schemas import SCENARIO_RESULT_SCHEMA
from hearthline.streaming.arrivals import read_file_stream
from hearthline.streaming.sessions import CalculatorSessions
from tests.support.faults import interrupt_publishing
from tests.support.frames import (
    make_arrow_table,
    assert_same_rows,
    records,
    run_sql,
    to_sorted_tuples,
)
from tests.support.households import START, result

MICROSECOND_IN_HOURS = 1 / 3_600_000_000


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes a result file to the landing directory and returns a stream over all its files."""
    file_counter = count()
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_batch(*rows: dict):
        pq.write_table(
            make_arrow_table(rows, SCENARIO_RESULT_SCHEMA),
            landing_dir / f"{next(file_counter)}.parquet",
        )
        return read_file_stream(spark, str(landing_dir), SCENARIO_RESULT_SCHEMA)

    return write_batch


def to_hour_offsets(sessions_df) -> list[tuple]:
    spans = (
        (row["first_run"], row["last_run"], row["n_runs"])
        for row in records(sessions_df)
    )
    return sorted(
        (*(round((ts - START) / timedelta(hours=1), 2) for ts in timestamps), n_runs)
        for *timestamps, n_runs in spans
    )


def test_delayed_run_merges_sessions_and_expired_sessions_close(
    spark, tmp_path, deliver
):
    job = CalculatorSessions(spark, str(tmp_path / "work"))
    initial_runs = [
        result(1, 0.0, hour=hour) for hour in (0, 0.5, 1 + MICROSECOND_IN_HOURS, 10, 11)
    ]
    assert to_hour_offsets(job.catch_up(deliver(*initial_runs))) == [
        (0, 0.5, 2),
        (1, 1, 1),
        (10, 10, 1),
        (11, 11, 1),
    ]
    assert job.closed.read().isEmpty()

    run_at_cutoff = result(2, 0.0, hour=10.5, delay=24)
    late_run = result(3, None, hour=0.75, delay=24 + MICROSECOND_IN_HOURS)
    sessions_df = job.catch_up(
        deliver(initial_runs[-1], run_at_cutoff, late_run, late_run)
    )
    assert to_sorted_tuples(sessions_df.select("session_no", "n_runs", "n_failed")) == [
        (0, 1, 1),
        (1, 2, 0),
        (2, 1, 0),
        (3, 3, 0),
    ]
    assert to_hour_offsets(job.closed.read()) == [
        (0, 0.5, 2),
        (1, 1, 1),
    ] and to_hour_offsets(job.output.read()) == [(10, 11, 3)]
    assert [row["unit_code"] for row in records(job.late.read())] == [3]

    query = job.start(
        deliver(result(4, 0.0, hour=2), result(5, 0.0, hour=100)), availableNow=True
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert (
        to_hour_offsets(job.output.read()) == [(100, 100, 1)]
        and job.closed.read().count() == 3
    )
    assert [row["unit_code"] for row in records(job.misordered.read())] == [4]


def test_restart_after_crash_matches_batch_result(
    spark, awkward_dir, tmp_path, deliver
):
    rows = (
        pq.read_table(f"{awkward_dir}/scenario_result.parquet")
        .sort_by("received_at")
        .to_pylist()
    )
    first_split = len(rows) // 3
    second_split = len(rows) * 4 // 5
    job = CalculatorSessions(spark, str(tmp_path / "work"))
    output_before_crash = job.catch_up(deliver(*rows[:first_split])).toArrow()
    with interrupt_publishing(job.output.folder.root), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        job.catch_up(deliver(*rows[first_split:second_split]))
    assert_same_rows(job.read(), output_before_crash)

    restarted_job = CalculatorSessions(spark, str(tmp_path / "work"))
    expected = run_sql(awkward_dir, get_sql("stream_calculator_sessions"))
    assert_same_rows(restarted_job.catch_up(deliver(*rows[second_split:])), expected)
    assert restarted_job.misordered.read().isEmpty()
