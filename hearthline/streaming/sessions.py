"""Sessionize calculator runs as their results arrive, keeping streaming state bounded."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    expr,
    make_interval,
    row_number,
    unix_micros,
    window,
)
from pyspark.sql.types import StructType

from hearthline.execution import materialize, run_concurrently
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.sources.keyed_table import KeyedTable
from hearthline.sources.schemas import (
    INT,
    LONG,
    SCENARIO_RESULT_SCHEMA,
    STRING,
    TIMESTAMP,
    required,
)
from hearthline.sources.snapshot_table import SnapshotTable
from hearthline.streaming.job import StreamJob

_GROUP_COLUMNS = ("scenario", "st")
_RUN_KEY = ("scenario", "serial", "unit_code", "computed_at")
_SESSIONS_SCHEMA = StructType(
    required(STRING, "scenario")
    + required(INT, "st")
    + required(TIMESTAMP, "first_run", "last_run")
    + required(LONG, "n_runs", "n_failed")
)
_RUN_AGGREGATES = {
    "first_run": "min(computed_at)",
    "last_run": "max(computed_at)",
    "n_runs": "count(*)",
    "n_failed": "count_if(combined IS NULL)",
}
_SESSION_MERGE_AGGREGATES = {
    "first_run": "min(first_run)",
    "last_run": "max(last_run)",
    "n_runs": "sum(n_runs)",
    "n_failed": "sum(n_failed)",
}


@dataclass(frozen=True)
class SessionRules:
    """Sessionization settings: maximum inactivity ``gap``, allowed ``lateness`` and watermark delay (``disorder``)."""

    gap: timedelta = timedelta(minutes=30)
    lateness: timedelta = timedelta(hours=24)
    disorder: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        if min(self.gap, self.disorder) < timedelta(seconds=1):
            raise ValueError("the gap and the disorder must be at least a second")


class CalculatorSessions(StreamJob):
    """Sessionize runs per scenario and state, from a stream of results ordered by ``received_at``.

    A watermark on ``received_at`` lets Spark evict deduplication state. Each batch merges its runs into the open
    sessions, so a delayed run may merge two of them. Once no run within the allowed ``lateness`` can extend a
    session, it moves to ``closed`` and later batches no longer read it.

    No row is silently dropped. Runs that exceed the allowed lateness go to ``late``. Rows behind the watermark cannot be
    deduplicated, so they are excluded from the counts and go to ``misordered``; an ordered stream has no such rows.
    """

    def __init__(
        self, spark: SparkSession, work_dir: str, rules: SessionRules = SessionRules()
    ) -> None:
        super().__init__(
            work_dir, SnapshotTable(spark, f"{work_dir}/open", _SESSIONS_SCHEMA)
        )
        self.closed = KeyedTable(
            spark,
            f"{work_dir}/closed",
            _SESSIONS_SCHEMA,
            [*_GROUP_COLUMNS, "first_run"],
        )
        self.late = KeyedTable(
            spark, f"{work_dir}/late", SCENARIO_RESULT_SCHEMA, _RUN_KEY
        )
        self.misordered = KeyedTable(
            spark, f"{work_dir}/misordered", SCENARIO_RESULT_SCHEMA, _RUN_KEY
        )
        self._gap, self._lateness, self._disorder = map(
            _to_microseconds, (rules.gap, rules.lateness, rules.disorder)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        watermarked_df = stream_df.withWatermark(
            "received_at", f"{self._disorder} microseconds"
        )
        deduplicated_df = watermarked_df.dropDuplicates([*_RUN_KEY, "received_at"])
        return with_columns(stream_df, is_first_copy="false").union(
            with_columns(deduplicated_df, is_first_copy="true")
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        watermark = self.closed.notes(before=version).get("watermark", 0)
        df = materialize(
            batch_df.where(f"is_first_copy = (unix_micros(received_at) > {watermark})")
        )
        max_received_at, n_out_of_order = df.agg(
            unix_micros(F.max("received_at")), count_if(~df.is_first_copy)
        ).first()
        if max_received_at is None:
            return
        if n_out_of_order:
            self.misordered.upsert(df.where("NOT is_first_copy").distinct(), version)
        watermark = max(watermark, max_received_at - self._disorder)
        runs = df.where("is_first_copy")
        is_late = expr(
            f"unix_micros(received_at) - unix_micros(computed_at) > {self._lateness}"
        )
        sessions = materialize(
            self._merged(runs.where(~is_late), self.output.read(before=version))
        )
        is_closed = expr(
            f"unix_micros(last_run) + {self._gap} <= {watermark - self._lateness}"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.late.upsert(runs.where(is_late), version),
            lambda: self.closed.upsert(
                sessions.where(is_closed), version, watermark=watermark
            ),
        )
        self.output.replace(sessions.where(~is_closed), version)

    def read(self) -> DataFrame:
        """Return all sessions, with ``session_no`` assigned chronologically from 1. Session 0 aggregates the late runs."""
        latest_version = self.output.folder.latest()
        next_version = latest_version.number + 1 if latest_version else 0
        sessions = self.closed.read(before=next_version).union(
            self.output.read(next_version)
        )
        numbered_df = with_columns(
            sessions,
            session_no=row_number().over(
                Window.partitionBy(*_GROUP_COLUMNS).orderBy("first_run")
            ),
        )
        late_df = (
            self.late.read(before=next_version)
            .groupBy(*_GROUP_COLUMNS)
            .agg(*alias_columns(**_RUN_AGGREGATES, session_no="0"))
        )
        return numbered_df.unionByName(late_df).select(
            *_GROUP_COLUMNS, "session_no", *_RUN_AGGREGATES
        )

    def _merged(self, runs: DataFrame, open_sessions: DataFrame) -> DataFrame:
        """Merge runs into the open sessions. Runs in one gap-sized tumbling window share a session, so they are pre-aggregated."""
        tumbling_window = window("computed_at", f"{self._gap} microseconds")
        partial_sessions = (
            runs.groupBy(*_GROUP_COLUMNS, tumbling_window)
            .agg(*alias_columns(**_RUN_AGGREGATES))
            .drop("window")
            .union(open_sessions)
        )
        duration_seconds = f"CAST(unix_micros(last_run) - unix_micros(first_run) + {self._gap} AS DECIMAL(18, 0)) * 0.000001"
        session_window = F.session_window(
            "first_run", make_interval(secs=expr(duration_seconds))
        )
        return (
            partial_sessions.groupBy(*_GROUP_COLUMNS, session_window)
            .agg(*alias_columns(**_SESSION_MERGE_AGGREGATES))
            .select(*_SESSIONS_SCHEMA.names)
        )


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
