"""Base class for streaming jobs, with checkpointing and idempotent commits."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hearthline.functions.expressions import alias_columns
from hearthline.sources.keyed_table import KeyedTable
from hearthline.sources.snapshot_table import SnapshotTable


class StreamJob(ABC):
    """A streaming job that maintains the ``output`` table under ``work_dir``.

    After a restart, Spark replays any unfinished micro-batch from the checkpoint with the same batch id. Tables
    are versioned by that id and skip versions already committed, so each row is applied exactly once.
    Jobs set no watermark unless documented otherwise, so late rows are always included.
    """

    output_mode = "append"

    def __init__(self, work_dir: str, output: KeyedTable | SnapshotTable) -> None:
        self.work_dir = work_dir
        self.output = output

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def commit(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch from :meth:`transform` to the job's tables. ``output`` must be written last."""

    def read(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""
        return self.output.read()

    def start(self, stream_df: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start or resume the job, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit_once)
        )
        writer = writer.option("checkpointLocation", f"{self.work_dir}/checkpoint")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def _commit_once(self, batch_df: DataFrame, batch_id: int) -> None:
        # Version 0 is reserved for a table's initial contents.
        version = batch_id + 1
        if self.output.folder.has_reached(version):
            # Already committed, but the batch must still be consumed for streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.commit(batch_df, version)


def sum_by_key(
    dfs: Sequence[DataFrame], key_columns: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Union stored totals with signed deltas and sum ``sum_columns`` by ``key_columns``."""
    union_df = reduce(
        DataFrame.union, (df.select(*key_columns, *sum_columns) for df in dfs)
    )
    return union_df.groupBy(*key_columns).agg(
        *alias_columns(**{name: f"sum({name})" for name in sum_columns})
    )
