"""Test PII detection and redaction. All names, addresses, numbers and credentials are fictitious."""

from __future__ import annotations

import re
from dataclasses import replace
from functools import cache
from hashlib import sha1
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm.batches import TextBlock
from hearthline.llm.pii import bootstrap_tagger, detect_pii, redact
from hearthline.llm.pii_examples import generate_examples
from hearthline.llm.pii_lexicon import extract_dictionary_words
from hearthline.llm.pii_patterns import find_pattern_spans
from hearthline.llm.pii_tagger import build_token_graph
from hearthline.llm.queries import standard_tagger
from hearthline.llm.skip_chain import Graph, SkipChainField
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"a_@.-+ (0é",
    "@b.c",
    "1.2",
    "255",
    "256",
    ".007",
    "4111 1111",
    "11111111",
    "+49",
    "\n",
]


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            int(d)
            for i, digit in enumerate(digits[::-1])
            for d in str(int(digit) * (1 + i % 2))
        )
        % 10
        == 0
    )


def reference_matches(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 9 <= len(digits) <= 15,
        ),
    }
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@cache
def trained(spark, seed: int, train):
    docs = add_conflicting_columns(
        make_documents_df(
            spark, [None, "", *(generate_text(n, 120) for n in range(300))]
        ),
        "label",
        "key",
        "rate",
    )
    return train(docs, seed=seed)


@pytest.fixture(params=[bootstrap_tagger, standard_tagger])
def train(request):
    return request.param


@pytest.fixture
def tagger(spark, train):
    return trained(spark, 0, train)


def extract_tagged_text(tagger, text: str) -> list[str]:
    return [
        text[span.start : span.end] for span in tagger.spans(TextBlock.of([text]))[0]
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_matches(text)


def test_pattern_matching_avoids_quadratic_time_on_long_runs():
    text = "a" * 500_000 + "@ " + "1" * 300_000 + " " + "0" * 9000 + ".1.1.1"
    assert find_pattern_spans(text) == [("ip", 800_003, 809_009)]


def test_message_passing_is_exact_on_tree_and_approximate_on_cycle():
    rng = np.random.default_rng(0)
    features = np.arange(1, 6, dtype=np.uint64)
    crf = SkipChainField(
        features, rng.normal(size=(3, 6)), rng.normal(0, 0.5, (3, 3)), 0.8 * np.eye(3)
    )
    for skip_edges, tolerance in (([[0], [3]], 1e-5), ([[0, 2], [3, 4]], 0.01)):
        graph = Graph(
            np.zeros(5, int),
            features[None, :],
            np.array([[0, 1, 3], [1, 2, 4]]),
            np.array(skip_edges),
        )
        exact = np.zeros((3, 5))
        for labels in map(np.array, product(range(3), repeat=5)):
            score = (
                crf.weights[labels, range(5)].sum()
                + crf.chain[*labels[graph.chain]].sum()
            )
            exact[labels, range(5)] += np.exp(
                score + crf.skip[*labels[graph.skips]].sum()
            )
        assert np.allclose(
            crf.marginals(graph), exact / exact.sum(axis=0), atol=tolerance
        )


def test_skip_edges_propagate_names_to_distant_mentions_only_within_document(tagger):
    uncued_text = f"{generate_text(1, 3000)} lo Okonkwo mi. {generate_text(2, 3000)} ren OKONKWO va."
    text = f"Ka Dr. Okonkwo lo. {uncued_text}"
    assert extract_tagged_text(tagger, text) == ["Okonkwo", "Okonkwo", "OKONKWO"]
    assert tagger.spans(TextBlock.of([text, uncued_text]))[1] == []
    assert extract_tagged_text(
        replace(tagger, field=replace(tagger.field, skip=0 * tagger.field.skip)), text
    ) == ["Okonkwo"]


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_common_words_after_cues_are_not_tagged(spark, seed, train):
    sentences = [
        "Please contact the office about the form. We hope the answer is yes.",
        "Hi there, is there a bus?",
        "Dear all,",
        "Hello world,",
        "The password is required.",
        "Hello World, said the program. Dear Customer, your order has shipped.",
        "Please contact technical support or contact reception.",
        "The password is generated automatically. Your password is confidential, and the password is too short.",
        "The treaty was signed by both parties, and signed by several ministers.",
        "Hi everyone, hello neighbours, dear cousins, welcome.",
        "Author: unknown. Your passport number is printed inside, and my name is not important.",
    ]
    assert [
        extract_tagged_text(trained(spark, seed, train), sentence)
        for sentence in sentences
    ] == [[]] * len(sentences)


def test_dictionary_excludes_mostly_capitalised_words():
    tokens = [
        b"a",
        b" John",
        b" the",
        b" Brown",
        b"ing",
        b" brown",
        b" john",
        b" stolen",
        b" HTML",
        b" \xc3",
        b" Rome",
    ]
    assert extract_dictionary_words(tokens) == {"brown", "stolen"}


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_dictionary_distinguishes_rare_words_from_names_and_secrets(spark, seed):
    expected = {
        "Dear Applicant, thank you for writing.": [],
        "Please contact Human Resources before Friday.": [],
        "The letter was signed by Senior Management.": [],
        "The password is stolen.": [],
        "My name is spelled differently there.": [],
        "Dear Agnieszka, thank you for writing.": ["Agnieszka"],
        "Please contact Priya Stone before Friday.": ["Priya Stone"],
        "We asked Dr. Stone, who threw a stone.": ["Stone"],
        "password: sunshine": ["sunshine"],
    }
    assert {
        text: extract_tagged_text(trained(spark, seed, standard_tagger), text)
        for text in expected
    } == expected


def test_skip_edges_propagate_to_name_variants(tagger):
    variants = "Lo mi Okonkwos ren Okonkow va Okonkwo-Smith, dor Konkwo sut."
    assert extract_tagged_text(tagger, f"Ka Dr. Okonkwo lo. {variants}") == [
        "Okonkwo",
        "Okonkwos",
        "Okonkow",
        "Okonkwo-Smith",
    ]
    assert extract_tagged_text(tagger, variants) == []


def test_message_passing_ignores_common_word_repeats_and_suppresses_weak_mentions(
    tagger,
):
    assert extract_tagged_text(
        tagger, "Ask Dr. Strong today. Then Strong made strong tea."
    ) == ["Strong", "Strong"]
    weak_mention = 'Ka password = "administrator" lo.'
    assert extract_tagged_text(tagger, weak_mention) == ["administrator"]
    assert (
        extract_tagged_text(
            tagger, weak_mention + " Mi the administrator ren an administrator va." * 2
        )
        == []
    )


@pytest.mark.parametrize("name", ["राहुल", "𠮷田", "Jose\u0301"])
def test_name_spans_include_combining_marks_and_non_bmp_characters(tagger, name):
    assert extract_tagged_text(tagger, f"Ka Dr. {name} lo.") == [name]


def test_token_graph_has_one_node_per_token():
    text = "log in with letmein Ka Ka Ka Ka 田中 محمد"
    nodes = build_token_graph(TextBlock.of([text]))
    assert [
        text[start:end] for start, end in zip(nodes.start, nodes.end, strict=True)
    ] == text.split()


# The passwords and names are fictitious test data.
@pytest.mark.parametrize(
    ("cue", "entity"),
    [
        ('password = "{}"', "letmein"),
        ("my password is {}", "letmein"),
        ("Dr. {}", "Okonkwo"),
        ("dr. {}", "okonkwo"),
        ("my name is {}", "ada okonkwo"),
        ("Dr. {}", "محمود"),
    ],
)
@pytest.mark.parametrize(("n_before", "n_after"), [(0, 0), (0, 1), (1, 0), (20, 20)])
def test_uncapitalised_mentions_are_tagged_when_document_contains_cue(
    tagger, cue, entity, n_before, n_after
):
    uncued_text = f"{generate_text(1, 50)} log in with {entity.lower()} va. "
    text = (
        f"{uncued_text * n_before}Ka {cue.format(entity)}, lo. {uncued_text * n_after}"
    )
    assert (
        extract_tagged_text(tagger, text)
        == [entity.lower()] * n_before + [entity] + [entity.lower()] * n_after
    )
    assert tagger.spans(TextBlock.of([uncued_text, text, uncued_text])) == [
        [],
        *tagger.spans(TextBlock.of([text])),
        [],
    ]


def test_redacts_repeated_mentions_in_lowercase(spark, tagger):
    # The name and password are fictitious test data.
    text = 'Ka Dr. Okonkwo lo. password = "letmein" mi, ren okonkwo va: log in with letmein'
    masked = 'Ka Dr. <NAME> lo. password = "<SECRET>" mi, ren <NAME> va: log in with <SECRET>'
    assert redact(make_documents_df(spark, [text]), tagger).first()["text"] == masked


def test_pruned_message_passing_matches_thresholded_marginals(tagger):
    examples = generate_examples(
        [generate_text(n, 200) for n in range(100)], 100, seed=2
    )
    graph = build_token_graph(
        TextBlock.of(text for text, _ in examples), tagger.ordinary
    ).graph
    for thresholds in map(
        np.array, ([np.inf, 0.95, 0.8, 0.95], [np.inf, 0.01, 0.01, 0.01], [0.5] * 4)
    ):
        assert np.array_equal(
            tagger.field.reaches(graph, thresholds),
            tagger.field.marginals(graph) >= thresholds[:, None],
        )


def test_uppercase_alone_does_not_imply_name(tagger):
    texts = [
        f"{generate_text(n, 4).lower()[:-1]} {word} va."
        for n in range(100)
        for word in ("HTML", "WARNING", "IMPORTANT")
    ]
    nodes = build_token_graph(TextBlock.of(texts), tagger.ordinary)
    is_uppercase = [
        texts[text_index][start].isupper()
        for text_index, start in zip(nodes.graph.owner, nodes.start, strict=True)
    ]
    non_pii_probs = tagger.field.marginals(nodes.graph)[0, is_uppercase]
    assert (non_pii_probs > 0.5).mean() > 0.9


def test_detects_assigned_secrets_regardless_of_surrounding_text(tagger):
    secrets = [sha1(bytes([n])).hexdigest() for n in range(30)]
    for prefix, suffix in (
        ("", ""),
        ("lo. ", " Kami"),
        ("va$$$ ", "### lo"),
        ("mi\n", "\nren"),
    ):
        assert [
            extract_tagged_text(tagger, f'{prefix}token = "{secret}"{suffix}')
            for secret in secrets
        ] == [[s] for s in secrets]
        assert not any(
            extract_tagged_text(tagger, f"{prefix}commit {secret}{suffix}")
            for secret in secrets
        )


def test_detects_held_out_entities_and_does_not_tag_clean_texts(tagger):
    clean_texts = [generate_text(n, 200) for n in range(1000, 1300)]
    examples = generate_examples(clean_texts, 300, seed=1)

    def get_tagged_positions(spans_per_text):
        return {
            (n, kind, offset)
            for n, spans in enumerate(spans_per_text)
            for kind, *bounds in spans
            for offset in range(*bounds)
        }

    expected = get_tagged_positions(spans for _, spans in examples)
    predicted = get_tagged_positions(
        tagger.spans(TextBlock.of(text for text, _ in examples))
    )
    assert len(predicted & expected) > 0.98 * len(predicted) and len(
        predicted & expected
    ) > 0.8 * len(expected)
    assert not any(tagger.spans(TextBlock.of(clean_texts)))


def test_spans_use_code_point_offsets_and_are_redacted_with_placeholders(spark, tagger):
    text = 'é😀 Ann9@example.org, 192.0.2.1 lo +4222222222222 mi token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" va'
    docs = add_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, text, text]), "spans"
    )
    *edge_case_rows, _, row = by_id(detect_pii(docs, tagger))
    assert [
        (span["kind"], text[span["start"] : span["end"]][:9]) for span in row["spans"]
    ] == [
        ("email", "Ann9@exam"),
        ("ip", "192.0.2.1"),
        ("card", "422222222"),
        ("phone", "+42222222"),
        ("secret", "9f8e7d6c5"),
    ]
    assert [row["spans"] for row in edge_case_rows] == [[]] * len(EDGE_CASE_TEXTS)
    masked = 'é😀 <EMAIL>, <IP> lo <PHONE> mi token = "<SECRET>" va'
    assert [row["text"] for row in by_id(redact(docs, tagger))] == [
        *EDGE_CASE_TEXTS,
        masked,
        masked,
    ]


@pytest.mark.parametrize("text", ["", "-", "lower case only", "A"])
def test_block_with_few_or_no_tokens_has_no_spans(tagger, text):
    assert extract_tagged_text(tagger, text) == []
