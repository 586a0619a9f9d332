"""Test URL filtering and rule mining. All URLs are synthetic."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthline.llm.queries import classify_urls
from hearthline.llm.url_filter import (
    InvertedIndex,
    ListedRule,
    MinedRule,
    judge_urls,
    mine_rules,
)
from tests.llm.corpus import add_conflicting_columns, write_corpus
from tests.support.frames import make_df, records

LABELLED_URL_SCHEMA = "url STRING, blocked BOOLEAN"
LISTED_RULES = [ListedRule("block", "net"), ListedRule("allow", "example.net", "/en/")]


def get_url_verdicts(spark, urls, mined=(), listed=()) -> list[dict]:
    pages_df = add_conflicting_columns(
        make_df(spark, enumerate(urls), "n INT, url STRING"), "host", "rule", "verdict"
    )
    return sorted(
        records(judge_urls(pages_df, mined, listed)), key=lambda row: row["n"]
    )


def brute_force_rules(
    paths: list[set[str]], labels: list[bool], min_confidence: float
) -> dict[tuple, MinedRule]:
    """Find minimal rules by enumerating itemsets of any size that occur in at least eight blocked paths."""
    token_bitmaps = {
        token: sum(1 << n for n, path in enumerate(paths) if token in path)
        for token in set().union(*paths)
    }
    blocked_bitmap = sum(label << n for n, label in enumerate(labels))
    rules, covered_itemsets, candidates = (
        {},
        set(),
        {(token,): bitmap for token, bitmap in token_bitmaps.items()},
    )
    while candidates := {
        tokens: bitmap
        for tokens, bitmap in candidates.items()
        if (bitmap & blocked_bitmap).bit_count() >= 8
    }:
        for tokens, bitmap in candidates.items():
            support = (bitmap & blocked_bitmap).bit_count()
            n_matched = bitmap.bit_count()
            if covered_itemsets.intersection(combinations(tokens, len(tokens) - 1)):
                covered_itemsets.add(tokens)
            elif support >= min_confidence * n_matched:
                covered_itemsets.add(tokens)
                rules[tokens] = MinedRule(
                    tuple(f"path:{t}" for t in tokens), support, support / n_matched
                )
        candidates = {
            (*tokens, t): bitmap & token_bitmaps[t]
            for tokens, bitmap in candidates.items()
            for t in token_bitmaps
            if t > tokens[-1]
        }
    return rules


def test_longest_matching_listed_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.NET/en/A?x=/1#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?q=/": ("a.net", "", None, "allow"),
        "http://É.planet/x\ny://z.net/": ("É.planet", "/x\ny://z.net/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "a.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = get_url_verdicts(spark, cases, listed=LISTED_RULES)
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(cases.values())


def test_mined_rules_match_brute_force_search(spark):
    random = Random(0)
    vocabulary = "free bets news shop win blog".split()
    paths = [set(random.sample(vocabulary, 3)) for _ in range(400)]
    true_labels = [
        {"free", "bets"} <= path or {"win", "shop", "blog"} <= path for path in paths
    ]
    noisy_labels = [
        true_label != (random.random() < 0.03) for true_label in true_labels
    ]
    rows = [
        ("x:///" + "/".join(path), label)
        for path, label in zip(paths, noisy_labels, strict=True)
    ]
    expected = brute_force_rules(paths, noisy_labels, 0.85)
    mined_rules = mine_rules(
        make_df(spark, [*rows, (None, True), ("x:///free", None)], LABELLED_URL_SCHEMA),
        min_confidence=0.85,
    )
    assert set(mined_rules) == set(expected.values()) and len(mined_rules) == 2

    urls = [
        "http://a.org/Free-BETS",
        "http://a.org/free",
        "http://free.org/bets",
        "http://example.net/en/free/bets",
    ]
    assert [
        row["verdict"]
        for row in get_url_verdicts(spark, urls, mined_rules, LISTED_RULES)
    ] == ["block", "allow", "allow", "allow"]


@pytest.mark.parametrize("n_tokens", [4, 6, 13])
def test_mines_rules_of_arbitrary_length(spark, n_tokens):
    tokens = [f"t{n:02d}" for n in range(n_tokens)]
    allowed_rows = [
        ("x:///" + "/".join(subset), False)
        for subset in combinations(tokens, n_tokens - 1)
    ]
    mined_rules = mine_rules(
        make_df(
            spark,
            [("x:///" + "/".join(tokens), True)] * 10 + allowed_rows,
            LABELLED_URL_SCHEMA,
        )
    )
    assert mined_rules == [
        MinedRule(tuple(f"path:{token}" for token in tokens), 10, 1.0)
    ]


def test_mines_all_path_tokens_of_duplicated_long_url(spark):
    long_url = "http://a.org/" + "/".join(f"t{n}" for n in range(60))
    mined_rules = mine_rules(
        make_df(
            spark,
            [(long_url, True)] * 30 + [("http://a.org/", False)] * 60,
            LABELLED_URL_SCHEMA,
        )
    )
    assert {rule.tokens for rule in mined_rules} == {(f"path:t{n}",) for n in range(60)}


@pytest.mark.parametrize(
    "lengths", [(15,), (4, 9, 15), (6,) * 99 + (18,)], ids=["long", "mixed", "few long"]
)
def test_counts_itemsets_without_truncating_long_urls(spark, lengths):
    random = Random(2)
    vocabulary = [f"t{n:02d}" for n in range(22)]
    paths = [random.sample(vocabulary, lengths[n % len(lengths)]) for n in range(300)]
    token_sets = list(map(set, paths))
    labels = [
        {"t00", "t21"} <= path or {"t03", "t10", "t20"} <= path or random.random() < 0.3
        for path in token_sets
    ]
    expected = brute_force_rules(token_sets, labels, 0.875)
    rows = [
        ("x:///" + "/".join(path), label)
        for path, label in zip(paths, labels, strict=True)
    ]
    assert ("t00", "t21") in expected
    assert set(
        mine_rules(make_df(spark, rows, LABELLED_URL_SCHEMA), min_confidence=0.875)
    ) == set(expected.values())


def test_mines_only_discriminative_token_from_very_long_urls(spark):
    long_url = "http://a.org/" + "/".join(f"t{n}" for n in range(3000))
    rows = [(f"{long_url}?bets", True), (long_url, False)] * 10
    assert mine_rules(make_df(spark, rows, LABELLED_URL_SCHEMA)) == [
        MinedRule(("query:bets",), 10, 1.0)
    ]


@pytest.mark.parametrize(("n_urls", "n_tokens"), [(150, 11), (6, 40)])
def test_mined_rules_classify_duplicate_urls_with_common_tokens(
    spark, n_urls, n_tokens
):
    random = Random(3)
    vocabulary = [f"t{n:03d}" for n in range(400)]
    blocked_paths = [random.sample(vocabulary, n_tokens) for _ in range(n_urls)]
    allowed_paths = [random.sample(vocabulary, 11) for _ in range(500)]
    rows = [
        ("http://a.org/" + "/".join(path), path in blocked_paths)
        for path in blocked_paths * 8 + allowed_paths
    ]
    mined_rules = mine_rules(
        make_df(spark, rows, LABELLED_URL_SCHEMA), min_confidence=1.0
    )
    verdicts = [
        row["verdict"]
        for row in get_url_verdicts(spark, [url for url, _ in rows], mined_rules)
    ]
    assert verdicts == ["block" if is_blocked else "allow" for _, is_blocked in rows]


def test_classify_urls_learns_multi_token_rule_from_page_labels(spark, tmp_path):
    random = Random(4)
    sites = ("shop", "blog", "win")
    topics = ("free", "news", "prize")
    pages = [(random.choice(sites), random.choice(topics)) for _ in range(900)]
    listed_rule_cases = {
        "http://a.example.net/fr/": ("net/", "block"),
        "http://a.example.net/en/": ("example.net/en/", "allow"),
        "http://example.com/de/": ("example.com/de/", "block"),
        "http://win.example.org/fr/prize": ("org/fr/", "allow"),
        None: (None, "allow"),
    }
    urls = [
        *(
            f"http://{site}.example.org/{topic}/{n}.html"
            for n, (site, topic) in enumerate(pages)
        ),
        *listed_rule_cases,
    ]
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    labels = [
        {"doc_id": n, "quality": 1, "toxic": int(page == ("win", "prize"))}
        for n, page in enumerate(pages[:300])
    ]
    actual = records(
        classify_urls(spark, write_corpus(tmp_path, [], labels)).orderBy("page_id")
    )
    expected = [
        (None, "block" if page == ("win", "prize") else "allow") for page in pages
    ]
    assert [(row["rule"], row["verdict"]) for row in actual] == [
        *expected,
        *listed_rule_cases.values(),
    ]


def test_inverted_index_matches_full_rule_scan(spark):
    random = Random(1)
    tokens = [f"path:{letter}" for letter in "abcdefghij"]
    rules = [
        MinedRule(
            tuple(random.sample(tokens, random.randint(2, 3))), 9, random.random()
        )
        for _ in range(20)
    ]
    index = InvertedIndex([rule.tokens for rule in rules])
    paths = list(combinations(tokens, 4))
    urls = ["x:///" + "/".join(path).replace("path:", "") for path in paths]
    for path, row in zip(paths, get_url_verdicts(spark, urls, rules), strict=True):
        matching_rules = [rule for rule in rules if set(rule.tokens) <= set(path)]
        best_rule = max(matching_rules, key=lambda rule: rule.confidence, default=None)
        assert [rules[rule_id] for rule_id in index.held_by(path)] == matching_rules
        assert row["mined_rule"] == (best_rule and " & ".join(best_rule.tokens))


def test_empty_tables(spark):
    assert (
        mine_rules(make_df(spark, [], LABELLED_URL_SCHEMA))
        == []
        == get_url_verdicts(spark, [])
    )
