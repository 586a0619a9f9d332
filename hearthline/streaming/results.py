"""Streaming jobs over the calculator's output. Each job consumes a stream of scenario results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from hearthline.execution import materialize
from hearthline.functions.aggregates import sum_or_zero
from hearthline.functions.expressions import with_columns, alias_columns
from hearthline.functions.money import to_cents, to_dollars
from hearthline.key_list import KeyList
from hearthline.operators.results import (
    RESULT_KEY,
    get_current_results,
    current_value,
    filter_scenarios,
    get_latest_runs,
    with_taxid,
)
from hearthline.parameters import DEFAULT_COMPARISON, Comparison
from hearthline.sources.keyed_table import KeyedTable
from hearthline.sources.schemas import (
    CURRENT_RESULT_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    optional,
    required,
)
from hearthline.sources.snapshot_table import SnapshotTable
from hearthline.streaming.job import StreamJob, sum_by_key

SECONDS_PER_HOUR = 3600
LATE_AFTER_SECONDS = 3600

_RUNS_SCHEMA = StructType(
    CURRENT_RESULT_SCHEMA.fields + required(TIMESTAMP, "first_computed_at")
)
_TOTALS_SCHEMA = StructType(
    required(STRING, "scenario")
    + required(INT, "st")
    + required(LONG, "n_units", "n_rerun", "n_failed")
    + required(DecimalType(28, 0), "tax_cents")
)
_ARRIVALS_SCHEMA = StructType(
    required(STRING, "scenario")
    + required(TIMESTAMP, "hour_start")
    + required(LONG, "n_results", "n_late", "max_delay_seconds")
)
_PAIRS_SCHEMA = StructType(
    required(LONG, "taxid")
    + optional(DOUBLE, "base_combined", "reform_combined", "tax_change")
    + required(TIMESTAMP, "ready_at")
)


class ResultTotals(StreamJob):
    """Aggregate units, reruns, failures and total tax per scenario and state, using each unit's latest run.

    A rerun must retract the previous run's contribution, which a streaming aggregation cannot do. Instead, each
    batch looks up the stored runs for its units and applies the delta to the totals.
    """

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        super().__init__(
            work_dir, SnapshotTable(spark, f"{work_dir}/totals", _TOTALS_SCHEMA)
        )
        self._runs = KeyedTable(
            spark, f"{work_dir}/runs", _RUNS_SCHEMA, RESULT_KEY, sorted_by="taxid"
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        new_runs = materialize(get_current_results(batch_df))
        stored_runs = self._runs.read(
            matching=KeyList(new_runs, "taxid"), before=version
        )
        previous_runs = materialize(
            stored_runs.join(new_runs, list(RESULT_KEY), "left_semi")
        )
        latest_runs = get_latest_runs(previous_runs.unionByName(new_runs))
        self._runs.upsert(latest_runs, version)
        dfs = [
            self.output.read(before=version),
            _aggregate_runs(latest_runs, sign=1),
            _aggregate_runs(previous_runs, sign=-1),
        ]
        self.output.replace(
            sum_by_key(
                dfs, ["scenario", "st"], ["n_units", "n_rerun", "n_failed", "tax_cents"]
            ),
            version,
        )

    def read(self) -> DataFrame:
        totals = self.output.read().where("n_units > 0")
        return with_columns(
            totals, total_tax=to_dollars("CAST(tax_cents AS DOUBLE)")
        ).drop("tax_cents")


def _aggregate_runs(runs: DataFrame, sign: int) -> DataFrame:
    return runs.groupBy("scenario", "st").agg(
        *alias_columns(
            n_units=f"{sign} * count(*)",
            n_rerun=f"{sign} * count_if(first_computed_at < computed_at)",
            n_failed=f"{sign} * count_if(combined IS NULL)",
            tax_cents=sum_or_zero((sign * to_cents("combined")).cast("decimal(18, 0)")),
        )
    )


class ResultArrivals(StreamJob):
    """Aggregate result counts and arrival delays per scenario and UTC hour of computation. Includes superseded runs."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        super().__init__(
            work_dir, SnapshotTable(spark, f"{work_dir}/hours", _ARRIVALS_SCHEMA)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        computed_seconds = "unix_seconds(computed_at)"
        runs = with_columns(
            with_taxid(stream_df).dropDuplicates([*RESULT_KEY, "computed_at"]),
            hour_start=f"timestamp_seconds({computed_seconds} - pmod({computed_seconds}, {SECONDS_PER_HOUR}))",
            delay="floor((unix_micros(received_at) - unix_micros(computed_at)) / 1000000)",
        )
        is_late = f"delay > {LATE_AFTER_SECONDS}"
        return runs.groupBy("scenario", "hour_start").agg(
            *alias_columns(
                n_results="count(*)",
                n_late=f"count_if({is_late})",
                max_delay_seconds="max(delay)",
            )
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.output.replace(batch_df, version)


class ScenarioPairs(StreamJob):
    """Maintain each unit's baseline tax, reform tax and their difference, once both results have arrived.

    One state row per unit holds the latest run of each scenario, whereas a stream-stream join would retain every run.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        comparison: Comparison = DEFAULT_COMPARISON,
    ) -> None:
        super().__init__(
            work_dir, KeyedTable(spark, f"{work_dir}/pairs", _PAIRS_SCHEMA, ["taxid"])
        )
        self._sides = {"base": comparison.baseline, "reform": comparison.reform}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_values = {
            f"{prefix}_{name}": current_value(name, scenario)
            for prefix, scenario in self._sides.items()
            for name in ("combined", "received_at")
        }
        units = (
            with_taxid(filter_scenarios(stream_df, *self._sides.values()))
            .groupBy("taxid")
            .agg(*alias_columns(**latest_values))
        )
        return with_columns(
            units.where(
                "base_received_at IS NOT NULL AND reform_received_at IS NOT NULL"
            ),
            tax_change=to_dollars(
                to_cents("reform_combined") - to_cents("base_combined")
            ),
            ready_at="greatest(base_received_at, reform_received_at)",
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.output.upsert(batch_df, version)
