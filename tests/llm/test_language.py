from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hearthline.llm.batches import TextBlock
from hearthline.llm.language import (
    WINDOW_BYTES,
    LanguageModel,
    fit_language_model,
    compute_gradients,
    identify_language,
)
from hearthline.llm.sampling import sample_excerpts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support.frames import make_df

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "aa": "ka lo mi ren sut",
    "bb": "ak ol im ner tus",
    "cc": "да ло ми жен сут",
}


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 200, "bb": 30, "cc": 30}
    rows = [
        (generate_text(n, 70, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(doc_counts[lang])
    ]
    rows += [(None, "zz"), ("123", "zz"), ("unlabelled", None)]
    return fit_language_model(
        add_conflicting_columns(
            make_df(spark, rows * 2, "text STRING, lang STRING"), "window"
        ),
        steps=120,
    )


def test_identifies_language_of_held_out_texts(spark, model):
    cases = [
        (generate_text(n, 5 + n % 90, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(1000, 1060)
    ]
    cases += [(text.upper(), lang) for text, lang in cases]
    predictions = by_id(
        identify_language(make_documents_df(spark, [text for text, _ in cases]), model)
    )
    assert model.languages == list(SYLLABLES)
    assert (
        np.mean(
            [
                row["lang_pred"] == lang
                for row, (_, lang) in zip(predictions, cases, strict=True)
            ]
        )
        > 0.98
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = (
        generate_text(1, 2000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 6000, SYLLABLES["bb"])
    )
    (row,) = by_id(identify_language(make_documents_df(spark, [text]), model))
    assert (row["lang_pred"], row["score"]) == ("bb", pytest.approx(0.75, abs=0.03))


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = by_id(
        identify_language(
            add_conflicting_columns(
                make_documents_df(spark, EDGE_CASE_TEXTS * 2), "score"
            ),
            model,
        )
    )
    assert [
        row["doc_id"]
        for row in predictions[: len(EDGE_CASE_TEXTS)]
        if row["lang_pred"] == "und"
    ] == [0, 1, 2, 9]
    scores = [row["score"] for row in predictions]
    assert (
        scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
        and 0 == min(scores) < max(scores) <= 1
    )


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    untrained = fit_language_model(make_documents_df(spark, []))
    assert (
        by_id(identify_language(make_documents_df(spark, ["text"]), untrained))[0][
            "lang_pred"
        ]
        == "und"
    )


def test_gradients_match_finite_differences_and_lookup_tables_match_convolution():
    rng = np.random.default_rng(0)
    params = [rng.normal(0, 0.3, shape) for shape in ((256, 8), (32, 6), 6, (6, 3), 3)]
    network = LanguageModel("abc", *params)
    windows = rng.integers(0, 256, (5, WINDOW_BYTES + 3), np.uint8)
    classes = np.array([0, 1, 2, 0, 1])
    assert np.allclose(network.respond(windows), network.convolve(windows)[1])

    def compute_loss():
        return -np.log(
            network.classify(network.pool(network.convolve(windows)[1]))[
                np.arange(5), classes
            ]
        ).mean()

    for param, gradient in zip(
        params, compute_gradients(network, windows, classes), strict=True
    ):
        baseline_loss = compute_loss()
        perturbation = rng.normal(0, 1e-7, param.shape)
        param += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        param -= perturbation


def test_heavily_duplicated_text_does_not_drop_its_language_from_training(spark):
    rows = [
        (generate_text(n, 70, SYLLABLES[lang]), lang)
        for lang, n_docs in (("aa", 200), ("cc", 30))
        for n in range(n_docs)
    ]
    duplicates_df = spark.range(1_000_000).select(
        lit(generate_text(99, 8, SYLLABLES["cc"])), lit("cc")
    )
    docs = make_df(spark, rows, "text STRING, lang STRING").union(duplicates_df)
    assert fit_language_model(docs, max_windows=200, steps=1).languages == ["aa", "cc"]


def test_training_excerpts_are_sampled_uniformly_across_text(spark):
    texts_df = make_df(
        spark,
        [("a", "".join(f"{n:05d}" for n in range(20_000))), ("b", "é😀")],
        "label STRING, text STRING",
    )
    sample = sample_excerpts(texts_df, n_chars=5, max_excerpts=2000, seed="test")
    counts, _ = np.histogram(
        [int(excerpt) for label, excerpt in sample if label == "a"],
        bins=4,
        range=(0, 20_000),
    )
    assert ("b", "é😀") in sample and counts == pytest.approx([250] * 4, abs=60)


def test_predictions_match_reference_forward_pass_and_ties_pick_first_language(model):
    texts = [
        generate_text(n, 3 + 9 * n, " ".join(SYLLABLES.values())) for n in range(8)
    ]
    predictions = model.predict(TextBlock.of(texts))
    for text, lang, score in zip(
        texts, predictions["lang_pred"], predictions["score"], strict=True
    ):
        encoded = f" {text.lower()} ".encode()
        probabilities = 0
        for start in range(0, len(encoded), WINDOW_BYTES):
            window = list(
                encoded[start : start + WINDOW_BYTES + 3].ljust(
                    WINDOW_BYTES + 3, b"\xff"
                )
            )
            responses = [
                model.embedding[window[i : i + 4]].ravel() @ model.filters
                for i in range(WINDOW_BYTES)
            ]
            pooled = np.maximum(np.max(responses, axis=0) + model.filter_bias, 0)
            exp_logits = np.exp(
                (pooled @ model.output + model.output_bias).astype(float)
            )
            probabilities += (
                exp_logits
                / exp_logits.sum()
                * len(encoded[start : start + WINDOW_BYTES])
                / len(encoded)
            )
        assert (lang, score) == (
            model.languages[probabilities.argmax()],
            pytest.approx(probabilities.max(), abs=1e-3),
        )
    uniform_model = replace(
        model, output=0 * model.output, output_bias=0 * model.output_bias
    )
    assert list(uniform_model.predict(TextBlock.of(["да ло"]))["lang_pred"]) == ["aa"]
