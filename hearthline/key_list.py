"""Filter large tables by a key set of any size."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.execution import materialize
from hearthline.skew import BROADCAST_MAX_IDS, BloomFilter, salted_join

MAX_RANGES = 64
# Maximum number of keys collected to build range predicates. Larger key sets leave few Parquet pages to skip.
MAX_RANGE_KEYS = 10_000


class KeyList:
    """Materialized distinct values of an integer key column. The key count determines the filtering strategy."""

    def __init__(self, df: DataFrame, key: str) -> None:
        self.key = key
        self.values = materialize(df.select(key).dropna().distinct())
        self._length = self.values.count()

    def keep(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` with the key set. Exact duplicate rows may be dropped."""
        if self._length <= BROADCAST_MAX_IDS:
            return self.sift(df)
        candidates = materialize(self.sift(df).distinct())
        return salted_join(
            candidates,
            self.values.hint("merge"),
            [self.key],
            spread_by="*",
            how="left_semi",
        )

    def sift(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` by the key set without a shuffle.

        Key sets too large to broadcast use a bounded-size Bloom filter, which keeps all rows of false-positive keys.
        """
        if self._length <= BROADCAST_MAX_IDS:
            return df.join(self.values.hint("broadcast"), self.key, "left_semi")
        return self._bloom_filter.sift(df)

    def seek(self, sorted_df: DataFrame) -> DataFrame:
        """Apply :meth:`keep` to Parquet data sorted by key, pushing down range predicates to skip pages."""
        return self.keep(sorted_df.where(self._in_ranges))

    @cached_property
    def _in_ranges(self) -> str:
        """SQL predicate that covers the keys with at most ``MAX_RANGES`` ranges, split at the largest gaps."""
        keys_df = self.values
        if self._length > MAX_RANGE_KEYS:
            min_key, max_key = keys_df.agg(F.min(self.key), F.max(self.key)).first()
            return f"{self.key} >= {min_key} AND {self.key} <= {max_key}"
        if not (keys := sorted(key for (key,) in keys_df.collect())):
            return "false"
        indices_by_gap_desc = sorted(
            range(1, len(keys)), key=lambda i: keys[i - 1] - keys[i]
        )
        starts = [0, *sorted(indices_by_gap_desc[: MAX_RANGES - 1])]
        ranges = zip(starts, [*starts[1:], len(keys)], strict=True)
        return " OR ".join(
            f"{self.key} >= {keys[start]} AND {self.key} <= {keys[end - 1]}"
            for start, end in ranges
        )

    @cached_property
    def _bloom_filter(self) -> BloomFilter:
        return BloomFilter(self.values, self.key, self._length)
