"""Helpers and limits for eager execution: checkpointing, bounded collects and concurrent actions."""

from __future__ import annotations

import re
import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from hearthline.errors import SummaryTooLargeError

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
WIDE_ROW_SETTINGS = {
    # The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
    METHOD_LIMIT_SETTING: "8000",
    # For wider scans, whole-stage codegen emits one large method that is slower than separate operators.
    "spark.sql.codegen.maxFields": "40",
}

_wide_row_blocks: Counter[SparkSession] = Counter()
_wide_row_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if needed.

    ``spark.checkpoint.dir`` must be set on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hearthline-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    active_dir = sc.getCheckpointDir()
    if active_dir is None or urlsplit(checkpoint_dir).path not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for temporary output."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(
    spark: SparkSession, n_rows: int, rows_per_partition: int
) -> int:
    """Return a multiple of the core count that keeps the mean partition size within ``rows_per_partition``."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(ceil(n_rows / (cores * rows_per_partition)), 1)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that it is not recomputed on reuse or after an executor is lost.

    A checkpoint blocks column pruning, so select the required columns first.
    """
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen on wide rows to avoid methods that are JIT-compiled late or not at all.

    Contexts may nest and overlap; the last to exit restores the config. Limits already set on the session are kept.
    """
    with _wide_row_lock:
        uses_defaults = all(
            spark.conf.get(name, None) is None for name in WIDE_ROW_SETTINGS
        )
        if should_override := uses_defaults or spark in _wide_row_blocks:
            for name, value in WIDE_ROW_SETTINGS.items():
                spark.conf.set(name, value)
            _wide_row_blocks[spark] += 1
    try:
        yield
    finally:
        if should_override:
            with _wide_row_lock:
                _wide_row_blocks[spark] -= 1
                if not _wide_row_blocks[spark]:
                    del _wide_row_blocks[spark]
                    for name in WIDE_ROW_SETTINGS:
                        spark.conf.unset(name)


def collect_summary(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a summary of bounded size to the driver, raising if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise SummaryTooLargeError(f"expected at most {max_rows} {description}")
    return rows


def ship_module_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs use task slots left idle by large ones."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
