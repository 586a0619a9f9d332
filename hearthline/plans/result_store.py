"""Store each unit's latest result per scenario, upserted from the calculator's daily deliveries."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hearthline.execution import collect_summary
from hearthline.functions.aggregates import content_digest
from hearthline.operators.filing_units import UNIT_CODES
from hearthline.operators.results import RESULT_SORT_KEY, get_current_results
from hearthline.sources.keyed_table import KeyedTable
from hearthline.sources.schemas import CURRENT_RESULT_SCHEMA, SCENARIO_RESULT_SCHEMA
from hearthline.sources.tables import read_table
from hearthline.sources.versions import VersionedFolder

DELIVERIES_PER_COMMIT = 7
MAX_DELIVERIES = 100_000
# The UTC arrival date, independent of the session time zone.
_DELIVERY_DATE = (
    "date_from_unix_date(CAST(floor(unix_seconds(received_at) / 86400) AS INT))"
)


class ResultStore:
    """A table of the latest results, loaded by delivery. A delivery is the batch of results received on one UTC date.

    A run replaces a stored one only if it was computed later, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self._table = KeyedTable(
            spark,
            store_dir,
            CURRENT_RESULT_SCHEMA,
            RESULT_SORT_KEY,
            newest_by=["computed_at"],
        )

    def read(self) -> DataFrame:
        """Return the latest result for each scenario and ``taxid``."""
        return self._table.read()

    def merged_deliveries(self) -> dict[str, str]:
        """Return each delivery's content digest as of its last merge, keyed by ISO date."""
        return self._table.notes().get("deliveries", {})

    def merge(
        self, results: DataFrame, deliveries_per_commit: int = DELIVERIES_PER_COMMIT
    ) -> list[date]:
        """Upsert the new or changed deliveries in ``results`` in date order, and return their dates.

        A backlog is committed in batches. Each commit records its deliveries along with their rows,
        so after an interruption the next call resumes from the first unmerged delivery.
        """
        merged_digests = self.merged_deliveries()
        deliveries = results.groupBy(expr(_DELIVERY_DATE)).agg(
            content_digest(results.columns)
        )
        digests = dict(collect_summary(deliveries, MAX_DELIVERIES, "deliveries"))
        pending_days = sorted(
            day
            for day, digest in digests.items()
            if merged_digests.get(day.isoformat()) != digest
        )
        for batch in batched(pending_days, deliveries_per_commit):
            merged_digests |= {day.isoformat(): digests[day] for day in batch}
            self._table.upsert(
                get_current_results(
                    results.where(reduce(or_, map(_received_on, batch)))
                ),
                deliveries=merged_digests,
            )
        return pending_days


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read results from ``path``, which is either a table of deliveries or a :class:`ResultStore` directory."""
    if VersionedFolder(spark, path).latest() is None:
        return read_table(spark, path, SCENARIO_RESULT_SCHEMA)
    return (
        ResultStore(spark, path)
        .read()
        .withColumn("serial", expr(f"taxid DIV {UNIT_CODES}"))
    )


def _received_on(day: date) -> Column:
    """Build a filter for one UTC day, as a range on ``received_at`` so predicate pushdown can skip other days."""
    start = datetime.combine(day, time(), UTC)
    return (col("received_at") >= start) & (
        col("received_at") < start + timedelta(days=1)
    )
