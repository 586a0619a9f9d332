"""Collect per-stage input and shuffle metrics from the Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

ROWS_READ = "internal.metrics.input.recordsRead"
ROWS_SHUFFLED = "internal.metrics.shuffle.write.recordsWritten"
BYTES_SHUFFLED = "internal.metrics.shuffle.write.bytesWritten"
MAX_TASK_SHUFFLE_ROWS = "most rows that one task read from a shuffle"


@contextmanager
def logged_stages(spark: SparkSession, folder: Path) -> Iterator[list[Counter]]:
    """Create ``folder`` and log Spark events to it. The yielded list is populated with per-stage metrics on exit."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    stage_metrics: list[Counter] = []
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield stage_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    max_task_rows: Counter = Counter()
    for event in map(json.loads, (folder / "block").read_text().splitlines()):
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            max_task_rows |= {
                event["Stage ID"]: event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
            }
        elif event["Event"] == "SparkListenerStageCompleted":
            stage_metrics.append(
                Counter(
                    {
                        metric["Name"]: metric["Value"]
                        for metric in event["Stage Info"]["Accumulables"]
                    }
                )
            )
            stage_metrics[-1][MAX_TASK_SHUFFLE_ROWS] = max_task_rows[
                event["Stage Info"]["Stage ID"]
            ]
