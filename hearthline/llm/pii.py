"""Detect and redact PII, using regexes for fixed formats and a skip-chain conditional random field for the rest."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from hearthline.llm.batches import TextBlock, release_memory, make_text_udf
from hearthline.llm.columns import with_struct_fields
from hearthline.llm.pii_examples import generate_examples
from hearthline.llm.pii_lexicon import find_ordinary_words
from hearthline.llm.pii_patterns import Span, find_pattern_spans
from hearthline.llm.pii_tagger import Tagger
from hearthline.llm.sampling import sample_excerpts

MAX_TRAINING_PASSAGES = 2500
PASSAGE_CHARS = 250


def bootstrap_tagger(
    docs: DataFrame,
    text: str = "text",
    max_passages: int = MAX_TRAINING_PASSAGES,
    passage_chars: int = PASSAGE_CHARS,
    seed: int = 0,
    dictionary: Collection[str] = (),
) -> Tagger:
    """Train a tagger without labeled data by inserting synthetic entities into sampled passages.

    Samples up to ``max_passages`` passages of ``passage_chars`` characters from anywhere in the documents. The tagger
    detects entities introduced by a context cue, such as a title or field name, and their other mentions in the same
    text. If labeled data is available, ``Tagger.fit`` can learn more from it.

    ``dictionary`` lists lowercase words to treat as ordinary vocabulary regardless of their corpus frequency. This lets
    the tagger distinguish "Dear Applicant" from a greeting that contains a name.
    """
    texts_df = docs.select(lit("").alias("label"), col(text).alias("text"))
    passages = [
        passage
        for _, passage in sample_excerpts(
            texts_df, passage_chars, max_passages, f"personal-data-{seed}"
        )
    ]
    ordinary_words = find_ordinary_words(passages).union(dictionary)
    tagger = Tagger.fit(
        generate_examples(passages, max_passages, seed, ordinary_words), ordinary_words
    )
    release_memory()
    return tagger


def detect_pii(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` (in code points) of each detected entity.

    Spans are sorted by kind (email, ip, card, phone, name, secret, id), then position. Overlapping regex matches of
    different kinds are all included. Tagger spans fully covered by regex matches are dropped. Null text has no spans.
    """

    def detect_block(block: TextBlock) -> dict:
        return {
            "spans": [
                list(map(tuple, spans)) for spans in _find_all_spans(block, tagger)
            ]
        }

    return with_struct_fields(
        docs,
        make_text_udf(
            detect_block, "spans array<struct<kind: string, start: int, end: int>>"
        )(text),
    )


def redact(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``. Overlapping spans share one placeholder.

    Null text stays null, and texts are never truncated. All rows (including duplicates) and other columns are preserved.
    """

    def redact_block(block: TextBlock) -> list[str | None]:
        texts_with_spans = zip(
            block.strings, _find_all_spans(block, tagger), strict=True
        )
        return [
            _mask_spans(original, spans) if spans else None
            for original, spans in texts_with_spans
        ]

    redacted_col = coalesce(make_text_udf(redact_block, "string")(text), text)
    return with_struct_fields(docs, struct(redacted_col.alias(text)))


def _find_all_spans(block: TextBlock, tagger: Tagger) -> list[list[Span]]:
    return [
        _merge_pattern_matches(text, tagger_spans)
        for text, tagger_spans in zip(block.strings, tagger.spans(block), strict=True)
    ]


def _merge_pattern_matches(text: str, tagger_spans: list[Span]) -> list[Span]:
    pattern_spans = find_pattern_spans(text)
    if not (pattern_spans and tagger_spans):
        return pattern_spans + tagger_spans
    match_mask = bytearray(len(text))
    for _, start, end in pattern_spans:
        match_mask[start:end] = b"\x01" * (end - start)
    return pattern_spans + [
        span for span in tagger_spans if not all(match_mask[span.start : span.end])
    ]


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
