"""Test periodic run detection on synthetic texts against a brute-force scan of every lag and word position."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm.periodic_runs import (
    RepetitionConfig,
    find_runs,
    lag_scan,
    find_candidate_segments,
)
from hearthline.llm.queries import repetition_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support.frames import physical_plan


def reference_runs(
    words: list, config: RepetitionConfig = RepetitionConfig()
) -> list[tuple[int, int, int]]:
    periods = {}
    for lag in range(1, len(words) // config.min_repeats + 1):
        start = 0
        for i in range(len(words) - lag + 1):
            if i == len(words) - lag or words[i] != words[i + lag]:
                if i + lag - start >= max(config.min_words, config.min_repeats * lag):
                    periods.setdefault((start, i + lag - start), lag)
                start = i + 1
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_segments(words: list[int], start: int, end: int) -> list[tuple[int, int]]:
    counts = Counter(words[start:end])
    rare_index = next((i for i in range(start, end) if counts[words[i]] < 4), None)
    if rare_index is None:
        return [(start, end - start)] if end - start >= 6 else []
    return reference_segments(words, start, rare_index) + reference_segments(
        words, rare_index + 1, end
    )


def run_lag_scan(
    words: list[int], config: RepetitionConfig = RepetitionConfig()
) -> list[tuple[int, int, int]]:
    word_ids = np.array(words, np.int64)
    segments = find_candidate_segments(word_ids, np.array([0, len(words)]), config)
    return [tuple(run) for run in lag_scan(word_ids, *segments, config).T.tolist()]


def repeats_strategy(patterns: st.SearchStrategy) -> st.SearchStrategy:
    pattern_counts = st.lists(st.tuples(patterns, st.integers(1, 6)), max_size=4)
    return pattern_counts.map(
        lambda pairs: [word for pattern, count in pairs for word in pattern * count][
            :400
        ]
    )


NESTED_REPEATS = repeats_strategy(
    repeats_strategy(st.lists(st.integers(0, 9), max_size=4))
)


@settings(max_examples=400, deadline=None)
@given(
    NESTED_REPEATS,
    st.sampled_from(
        [RepetitionConfig(), RepetitionConfig(1, 3), RepetitionConfig(20, 5)]
    ),
)
def test_lag_scan_matches_reference(words, config):
    assert run_lag_scan(words, config) == reference_runs(words, config)


@settings(max_examples=200, deadline=None)
@given(NESTED_REPEATS)
def test_segments_are_split_until_no_rare_words_remain(words):
    starts, lengths = find_candidate_segments(
        np.array(words, np.int64), np.array([0, len(words)]), RepetitionConfig()
    )
    assert list(
        zip(starts.tolist(), lengths.tolist(), strict=True)
    ) == reference_segments(words, 0, len(words))


def test_lag_scan_handles_polynomial_hash_collisions_and_square_rich_sequences():
    thue_morse = [bin(n).count("1") % 2 for n in range(1 << 14)]
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 10_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    assert run_lag_scan(thue_morse) == run_lag_scan(fibonacci) == []
    assert (0, 4 << 11, 1 << 11) in run_lag_scan(thue_morse[: 1 << 11] * 4)


def test_handles_long_texts_with_no_splits_or_cascading_splits():
    assert run_lag_scan([7] * 300_000) == [(0, 300_000, 1)]
    assert run_lag_scan(list(range(70_000)) * 4) == [(0, 280_000, 70_000)]
    assert (
        run_lag_scan([start + step for start in range(50_000) for step in range(4)])
        == []
    )


def test_find_runs_adds_runs_and_collapsed_text(spark):
    rng = Random(0)
    texts = [
        " ".join(rng.choices(["a", "A", "é", "a\x00"][: 2 + n % 3], k=n))
        for n in range(200)
    ]
    texts += [
        "a a a",
        "a a a",
        f"{generate_text(1, 40)} {'go\tto\nbed ' * 9}",
        *EDGE_CASE_TEXTS[:-1],
    ]
    rows = by_id(
        find_runs(
            add_conflicting_columns(make_documents_df(spark, texts), "runs", "start")
        )
    )
    assert sum(len(row["runs"]) for row in rows) > 100
    for row, text in zip(rows, texts, strict=True):
        words = split_words(text)
        expected_runs = reference_runs(words)
        dropped_indices = {
            i
            for start, length, period in expected_runs
            for i in range(start + period, start + length)
        }
        assert [tuple(run.values()) for run in row["runs"]] == expected_runs
        assert row["collapsed"] == " ".join(
            word for i, word in enumerate(words) if i not in dropped_indices
        )
        assert (row["text"], row["start"], row["fields"]) == (text, "mine", "mine")


def test_report_selects_first_run_with_most_repeats(spark):
    docs = make_documents_df(
        spark,
        ["x " + "a b c " * 5 + "d e " * 7 + "f " * 7 + "y", None, EDGE_CASE_TEXTS[-1]],
    )
    report = repetition_report(docs.union(docs.where("doc_id = 0")))
    serialized_runs = b"1,15,3\n16,14,2\n30,7,1\n"
    collapsed = b"x a b c d e f y"
    empty_digest = sha256().hexdigest()
    first_row = (
        0,
        3,
        16,
        14,
        2,
        7000,
        sha256(serialized_runs).hexdigest(),
        sha256(collapsed).hexdigest(),
    )
    assert [tuple(row.values()) for row in by_id(report)] == [
        first_row,
        first_row,
        (1, 0, None, None, None, None, empty_digest, empty_digest),
        (
            2,
            0,
            None,
            None,
            None,
            None,
            empty_digest,
            sha256(EDGE_CASE_TEXTS[-1].encode()).hexdigest(),
        ),
    ]
    assert "Exchange" not in physical_plan(report)


def test_empty_input_returns_no_rows_and_min_repeats_of_two_is_rejected(spark):
    assert repetition_report(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="three times"):
        RepetitionConfig(min_repeats=2)
