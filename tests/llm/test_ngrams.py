from __future__ import annotations

import subprocess
import sys

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from hearthline.llm.batches import TextBlock
from hearthline.llm.fitting import minimize_lbfgs
from hearthline.llm.ngrams import hash_shingles, word_count, hash_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    shingles_of,
    split_words,
)

TEXTS = st.lists(st.none() | st.text("abAé\x00 \n\t", max_size=40), max_size=6)


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = [word for text in texts for word in split_words(text)]
    hashes = hash_words(TextBlock.of(texts))
    assert hashes.counts().tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values, strict=True)))
        == len(set(words))
        == len(set(hashes.values))
    )


@given(TEXTS)
def test_distinct_shingle_counts_match_reference(texts):
    hashes = hash_shingles(TextBlock.of(texts), 5).distinct()
    assert hashes.counts().tolist() == [len(shingles_of(text)) for text in texts]
    assert len(set(hashes.values)) == len(set().union(*map(shingles_of, texts)))


def test_word_count_handles_edge_case_texts(spark):
    rows = by_id(
        make_documents_df(spark, EDGE_CASE_TEXTS).select(
            "doc_id", word_count("text").alias("n")
        )
    )
    assert [row["n"] for row in rows] == [
        len(split_words(text)) for text in EDGE_CASE_TEXTS
    ]


def test_pickled_task_runs_without_package_installed():
    task = cloudpickle.dumps(
        lambda: hash_words(TextBlock.of(["two words"])).counts().tolist()
    )
    script = "import pickle, sys; sys.modules['hearthline'] = None; print(pickle.load(sys.stdin.buffer)())"
    assert (
        subprocess.run(
            [sys.executable, "-c", script], input=task, capture_output=True
        ).stdout.strip()
        == b"[2]"
    )


def test_lbfgs_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])
    solution = minimize_lbfgs(
        lambda x: (curvature @ (x - optimum) ** 2 / 2, curvature * (x - optimum)),
        np.zeros(3),
        steps=50,
    )
    assert np.allclose(solution, optimum, atol=1e-3)
