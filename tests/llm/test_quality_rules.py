from __future__ import annotations

from collections import Counter
from random import Random
from statistics import mean

import numpy as np
import pytest

from hearthline.llm.batches import TextBlock
from hearthline.llm.ngrams import hash_words
from hearthline.llm.quality_rules import (
    QualityModel,
    Thresholds,
    fit_quality_model,
    score_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support.frames import make_df, physical_plan

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_corrupted_text(seed: int) -> str:
    """Generate text with one of three types of corruption, selected by the seed."""
    text = generate_text(seed, 80)
    return [
        text.replace(" ", "$$$ "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
    ][seed % 3]


def measures_of(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark,
        [generate_text(n, 80) if n % 4 else make_corrupted_text(n) for n in range(240)],
    )
    labels = [(n, int(n % 4 > 0), 0) for n in range(240)] + [
        (0, 1, 0),
        (1, None, 0),
        (None, 1, 0),
        (999, 0, 0),
    ]
    return fit_quality_model(
        add_conflicting_columns(docs.union(docs), "good"),
        make_df(spark, labels * 2, LABEL_SCHEMA),
        max_rows=200,
    )


def test_metrics_match_reference_counts(spark, model):
    rng = Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("ab#é \n", k=rng.randrange(150))) for _ in range(200)
    ]
    scored = by_id(
        score_quality(
            add_conflicting_columns(make_documents_df(spark, texts), "kept", "n_words"),
            model,
        )
    )
    assert [tuple(row[column] for column in METRIC_COLUMNS) for row in scored] == list(
        map(measures_of, texts)
    )
    assert scored[0]["base_failed"] and not scored[0]["kept"]


def test_thresholds_are_inclusive(spark, model):
    distinct_words = [f"w{n}" for n in range(60)]
    texts = [
        distinct_words[:49],
        distinct_words[:50],
        distinct_words[:45] + distinct_words[:15],
        distinct_words[:44] + distinct_words[:15],
    ]
    scored = by_id(
        score_quality(
            make_documents_df(spark, map(" ".join, texts)),
            model,
            Thresholds(min_probability=0),
        )
    )
    assert (
        [row["kept"] for row in scored]
        == [not row["base_failed"] for row in scored]
        == [False, True, True, False]
    )


def test_filters_held_out_documents_in_single_udf_pass(spark, model):
    docs = add_conflicting_columns(
        make_documents_df(
            spark,
            [
                generate_text(n, 80) if n % 2 else make_corrupted_text(n)
                for n in range(1000, 1100)
            ],
        ),
        "kept",
    )
    filtered_df = filter_by_quality(docs, model)
    assert by_id(filtered_df) == by_id(docs)[1::2]
    assert physical_plan(filter_by_quality(docs, model)).count(") ArrowEvalPython") == 1


def test_probabilities_are_calibrated_under_noisy_labels(spark):
    rng = Random(1)
    docs = make_documents_df(
        spark,
        [
            generate_text(n, 60) if n % 2 else make_corrupted_text(3 * n)
            for n in range(1400)
        ],
    )
    labels = make_df(
        spark,
        [(n, int(rng.random() < (0.8 if n % 2 else 0.3)), 0) for n in range(1200)],
        LABEL_SCHEMA,
    )
    scored = by_id(score_quality(docs, fit_quality_model(docs, labels)))
    held_out_probs = [row["quality_probability"] for row in scored[1200:]]
    assert (mean(held_out_probs[0::2]), mean(held_out_probs[1::2])) == pytest.approx(
        (0.3, 0.8), abs=0.1
    )


@pytest.mark.parametrize(
    ("labels", "kept"),
    [([], True), ([(0, 1, 0)], True), ([(0, 0, 0), (1, 0, 0)], False)],
)
def test_single_class_or_empty_labels_give_constant_prediction(spark, labels, kept):
    docs = make_documents_df(spark, [generate_text(1, 80), None, generate_text(2, 80)])
    fitted_model = fit_quality_model(docs, make_df(spark, labels, LABEL_SCHEMA))
    assert [row["kept"] for row in by_id(score_quality(docs, fitted_model))] == [
        kept,
        False,
        kept,
    ]


def test_probabilities_match_reference_sum_over_hashed_ngrams(spark):
    def word_bucket(*ngram: str) -> int:
        return int(
            hash_words(TextBlock.of([" ".join(ngram)]))
            .ngrams(len(ngram))
            .buckets(18)[0]
        )

    def character_bucket(ngram: str) -> int:
        return (
            sum(
                ord(character) * 0x9E3779B9 ** (3 - i)
                for i, character in enumerate(ngram)
            )
            % 2**32
            >> 14
        )

    model = QualityModel(np.random.default_rng(0).normal(size=2**18), 0.3)
    texts = [*EDGE_CASE_TEXTS[3:-2], make_corrupted_text(1)]
    for text, row in zip(
        texts, by_id(score_quality(make_documents_df(spark, texts), model)), strict=True
    ):
        words = split_words(text)
        counts = Counter(
            [*map(word_bucket, words), *map(word_bucket, words, words[1:])]
        )
        counts.update(character_bucket(text[i : i + 3]) for i in range(len(text) - 2))
        logit = 0.3 + sum(
            model.weights[bucket] * (n / counts.total()) ** 0.5
            for bucket, n in counts.items()
        )
        assert row["quality_probability"] == pytest.approx(
            1 / (1 + np.exp(-logit)), abs=1e-4
        )
