"""Filter URLs using allowlist/blocklist rules and association rules mined from labelled URLs.

Each URL is a transaction of its host, path and query tokens plus its label. FP-growth finds the frequent itemsets,
and those that predict the label "blocked" with high confidence become rules.

FP-growth enumerates every subset of a frequent itemset, which is intractable for a long, repeated URL. Since only
minimal rules are needed, its first steps (splitting into one conditional pattern base per token) run on DataFrames,
and tokens that cannot lead to a minimal rule are pruned after each step. Pruning loses no rules, of any length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from hearthline.execution import collect_summary, materialize, get_shuffle_partitions
from hearthline.llm.columns import with_struct_fields
from hearthline.skew import join_lookup

# Mined rules are shipped to every task, so exceeding this limit raises an error.
MAX_RULES = 500_000
# A pattern base is split further while any of its transactions is longer than this. Affects performance only.
TOKEN_SPLIT_THRESHOLD = 10
_LABEL = "blocked"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule that matches a host and its subdomains when the URL path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MinedRule:
    """An association rule that blocks URLs containing all of ``tokens``.

    ``support`` and ``confidence`` are the count and fraction of matching labelled URLs that were blocked.
    """

    tokens: tuple[str, ...]
    support: int
    confidence: float


class InvertedIndex:
    """Index for finding the ``itemsets`` contained in a transaction. Each itemset is keyed by its rarest item."""

    def __init__(self, itemsets: Sequence[Sequence[Hashable]]) -> None:
        self._itemsets = itemsets
        item_counts = Counter(item for itemset in itemsets for item in itemset)
        self._postings: dict[Hashable, list[int]] = defaultdict(list)
        for idx, itemset in enumerate(itemsets):
            self._postings[min(itemset, key=item_counts.get)].append(idx)

    def held_by(self, transaction: Iterable[Hashable]) -> list[int]:
        """Return the indices of the itemsets that are subsets of ``transaction``, in ascending order."""
        items = set(transaction)
        candidates = (idx for item in items for idx in self._postings.get(item, ()))
        return sorted(
            idx for idx in candidates if items.issuperset(self._itemsets[idx])
        )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``. Empty if absent."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Extract distinct lowercase alphanumeric tokens, prefixed as in ``host:shop``, ``path:cart`` or ``query:id``."""

    def tokenize_part(part_name: str, group: int) -> Column:
        tokens = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{part_name}:"), token))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_rules(
    labelled: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    min_support: float = 0.001,
    min_count: int = 8,
    min_confidence: float = 0.95,
) -> list[MinedRule]:
    """Mine the minimal token sets that predict a blocked URL, using every row with a non-null label.

    A rule must match at least ``min_count`` blocked URLs, making up at least ``min_support`` of all labelled URLs.
    There is no limit on URL or rule length, and duplicate rows are counted individually. Itemsets are counted and
    pruned in Spark, and only rules are collected to the driver.
    """
    tokens = url_tokens(url_col).alias("tokens")
    is_blocked = col(label_col).cast("boolean").alias("blocked")
    tokenized = (
        labelled.select(tokens, is_blocked)
        .dropna()
        .withColumn("url", monotonically_increasing_id())
    )
    urls = materialize(tokenized.withColumn("prefix", lit("")))
    min_freq = max(min_count, ceil(min_support * urls.count()), 1)
    transactions = materialize(
        reduce(
            DataFrame.union,
            _build_conditional_pattern_bases(urls, min_freq, min_confidence),
        )
    )
    if (n_transactions := transactions.count()) < min_freq:
        return []
    fp_growth = FPGrowth(
        minSupport=(min_freq - 0.5) / n_transactions,
        numPartitions=get_shuffle_partitions(urls.sparkSession),
    )
    itemsets = fp_growth.fit(transactions).freqItemsets

    antecedent = array_sort(
        array_distinct(split(array_join(array_remove("items", _LABEL), " "), " "))
    )
    support = F.max(when(array_contains("items", _LABEL), col("freq")))
    by_antecedent = itemsets.where(col("items") != lit([_LABEL])).groupBy(
        antecedent.alias("tokens")
    )
    candidates = by_antecedent.agg(
        support.alias("support"), (support / F.max("freq")).alias("confidence")
    )
    return _collect_minimal_rules(
        materialize(candidates.where(col("confidence") >= min_confidence))
    )


def judge_urls(
    pages: DataFrame,
    mined_rules: Sequence[MinedRule],
    listed_rules: Sequence[ListedRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching listed ``rule``, the best ``mined_rule`` and the ``verdict``.

    Listed rules take precedence, with ties broken by input order. Otherwise a URL is blocked if any mined rule matches,
    and the highest-confidence one is reported. A null URL, or one without ``://``, has an empty host and path and is
    allowed.
    """
    ranked = [
        rule.tokens
        for rule in sorted(
            mined_rules, key=lambda r: (-r.confidence, -r.support, r.tokens)
        )
    ]
    index = InvertedIndex(ranked)

    @arrow_udf("string")
    def find_best_match(tokens: pa.Array) -> pa.Array:
        matches = map(index.held_by, tokens.to_pylist())
        return pa.array(
            [
                " & ".join(ranked[indices[0]]) if indices else None
                for indices in matches
            ],
            pa.string(),
        )

    fields = [
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
        find_best_match(url_tokens(url_col)).alias("mined_rule"),
    ]
    fallback = _verdict_struct(
        None, when(col("mined_rule").isNull(), "allow").otherwise("block")
    )
    longest_first = sorted(listed_rules, key=lambda rule: -len(rule.name))
    verdicts = [
        when(_matches_rule(rule), _verdict_struct(rule.name, lit(rule.verdict)))
        for rule in longest_first
    ]
    return with_struct_fields(
        with_struct_fields(pages, struct(*fields)), coalesce(*verdicts, fallback)
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _matches_rule(rule: ListedRule) -> Column:
    return concat(lit("."), "host").endswith(f".{rule.host}") & col("path").startswith(
        rule.path
    )


def _verdict_struct(rule_name: str | None, verdict: Column) -> Column:
    return struct(lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict"))


def _build_conditional_pattern_bases(
    bases: DataFrame, min_freq: int, min_confidence: float
) -> Iterator[DataFrame]:
    """Yield transactions in which every minimal rule is an itemset with the same counts as in the original URLs.

    The pattern base for a ``prefix`` contains the URLs with those tokens, each projected to the tokens that sort after
    them. Each item combines a prefix and a token, which keeps the bases disjoint.
    """
    while True:
        pruned = materialize(_prune_pattern_bases(bases, min_freq, min_confidence))
        oversized = pruned.where(size("items") > TOKEN_SPLIT_THRESHOLD).select(
            "prefix", lit(True).alias("crowded")
        )
        if oversized.isEmpty():
            yield _with_label_item(pruned)
            return
        pruned = join_lookup(pruned, oversized.distinct(), ["prefix"], "url")
        needs_split = col("crowded").isNotNull() & col("alone").isNull()
        yield _with_label_item(pruned.where(~needs_split))
        extended = pruned.where(needs_split).select(
            "url", "blocked", "items", posexplode("items").alias("at", "prefix")
        )
        suffix_tokens = expr(
            "transform(slice(items, at + 2, size(items)), item -> substring_index(item, ' ', -1))"
        )
        bases = extended.select(
            "url", "blocked", "prefix", suffix_tokens.alias("tokens")
        )


def _prune_pattern_bases(
    bases: DataFrame, min_freq: int, min_confidence: float
) -> DataFrame:
    """Prune each pattern base and return the remaining ``items`` per URL.

    A token is dropped if it is infrequent among the base's blocked URLs or excludes none of its allowed URLs. A token
    that completes a rule needs no extension, so it becomes a single-item transaction, marked by ``alone``.
    """
    exploded = bases.select(
        "prefix", "url", "blocked", explode("tokens").alias("token")
    )
    exploded = exploded.withColumn("item", ltrim(concat_ws(" ", "prefix", "token")))
    n_allowed = count_if(~col("blocked"))
    item_counts = exploded.groupBy("prefix", "item").agg(
        count_if("blocked").alias("support"), n_allowed.alias("allowed")
    )
    base_counts = bases.groupBy("prefix").agg(n_allowed.alias("allowed_in_base"))
    frequent = join_lookup(
        item_counts.where(col("support") >= min_freq), base_counts, ["prefix"], "item"
    )
    is_rule = col("support") / (col("support") + col("allowed")) >= min_confidence
    candidates = frequent.where(is_rule | (col("allowed") < col("allowed_in_base")))
    pruned = join_lookup(
        exploded,
        candidates.select("item", when(is_rule, col("item")).alias("alone")),
        ["item"],
        "url",
        "inner",
    )
    return pruned.groupBy("prefix", "url", "blocked", "alone").agg(
        sort_array(collect_list("item")).alias("items")
    )


def _with_label_item(transactions: DataFrame) -> DataFrame:
    items = when(col("blocked"), array_append("items", _LABEL)).otherwise(col("items"))
    return transactions.select(items.alias("items"))


def _collect_minimal_rules(rules: DataFrame) -> list[MinedRule]:
    """Collect the rules that are not a superset of another rule.

    Nearly all redundant rules extend another rule by one token, and those are filtered out before collecting.
    """
    subsets = rules.select("tokens", explode("tokens").alias("left_out"))
    subsets = subsets.select(
        "tokens", array_remove("tokens", col("left_out")).alias("shorter")
    )
    redundant = subsets.join(
        rules.select(col("tokens").alias("shorter")).hint("merge"),
        "shorter",
        "left_semi",
    )
    rows = sorted(
        collect_summary(
            rules.join(redundant.hint("merge"), "tokens", "left_anti"),
            MAX_RULES,
            "URL rules",
        )
    )
    index = InvertedIndex([row.tokens for row in rows])
    return [
        MinedRule(tuple(tokens), *metrics)
        for tokens, *metrics in rows
        if len(index.held_by(tokens)) == 1
    ]
