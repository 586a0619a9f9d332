from __future__ import annotations

import os
from collections import Counter
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthline.llm import bpe
from hearthline.llm.batches import TextBlock
from hearthline.llm.tables import DEFAULT_TOKENIZER, read_vocabulary
from hearthline.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"ab1.' \n\t\r\x1c\x85\xa0\u180e \u3000é汉😀",
    " ",
    " ",
    "  ",
    "'ll",
    "'s",
    " the",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|end"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=40, max_size=200).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return read_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


def expected_ids(tokenizer: Tokenizer, texts: list[str | None]) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, max_size=3), st.integers(2, 40))
def test_chunked_encoding_matches_whole_text_encoding(
    vocabulary, library, texts, mean_bytes
):
    encoded = bpe.ChunkEncoder(vocabulary, {}, mean_bytes).encode(TextBlock.of(texts))
    assert encoded.to_pylist() == expected_ids(library, texts)


def test_edge_case_and_shared_texts_match_reference_tokenizer_and_round_trip(
    spark, vocabulary, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 1_100_000 + "x",
        *(f"{generate_text(n, 7 * n)} {generate_text(0, 900)}" for n in range(1, 6)),
    ]
    encoded_df = bpe.encode(
        add_conflicting_columns(
            make_documents_df(spark, texts), "ids", "known", "text_key"
        ),
        vocabulary,
        mean_bytes=200,
    )
    rows = by_id(
        encoded_df.select(
            "doc_id", "ids", bpe.decode("ids", vocabulary).alias("decoded")
        )
    )
    assert [row["ids"] for row in rows] == expected_ids(library, texts)
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]


def test_shared_passage_reuses_cached_encoding_at_any_offset(
    spark, vocabulary, library
):
    texts = [f"{generate_text(n, n)} {generate_text(0, 5000)}" for n in (3, 10, 25)]
    shared_chunks_df, _ = bpe.encode_shared_chunks(
        make_documents_df(spark, texts[:2]), vocabulary
    )
    chunk_cache = {
        (row.chunk_a, row.chunk_b): row.ids for row in shared_chunks_df.collect()
    }
    with patch.object(vocabulary, "encode", wraps=vocabulary.encode) as encode_spy:
        ids = bpe.ChunkEncoder(vocabulary, chunk_cache, bpe.MEAN_CHUNK_BYTES).encode(
            TextBlock.of(texts[2:])
        )
    assert ids.to_pylist() == expected_ids(library, texts[2:])
    assert (
        sum(len(call.args[0]) for call in encode_spy.call_args_list) < len(texts[2]) / 4
    )


def test_shared_chunks_are_encoded_once_regardless_of_count_and_length(
    spark, vocabulary, library, tmp_path
):
    class LoggingVocabulary(Vocabulary):
        def encode(self, utf8: bytes) -> list[int]:
            with open(tmp_path / f"{os.getpid()}.log", "a") as log:
                print(utf8.hex(), file=log)
            return vocabulary.encode(utf8)

        def __reduce__(self) -> tuple:
            return type(self), (self.tokens, {})

    texts = [f"{generate_text(n % 110, 700)} {n}" for n in range(330)] + [
        generate_text(n, 700) for n in range(200, 220)
    ] * 2
    texts += (
        ["x" * 9000] * 2
        + [generate_text(300, 50)] * 3000
        + [generate_text(301, 100) * 5]
    )
    bounds_per_text = bpe.chunk_bounds(TextBlock.of(texts), 64)
    chunk_counts = Counter(
        text[start:end]
        for text, bounds in zip(texts, bounds_per_text, strict=True)
        for start, end in pairwise(bounds)
    )
    rows = by_id(
        bpe.encode(
            make_documents_df(spark, texts),
            LoggingVocabulary(vocabulary.tokens, {}),
            mean_bytes=64,
        )
    )
    assert [row["ids"] for row in rows] == expected_ids(library, texts)
    call_counts = Counter(
        line for log in tmp_path.glob("*.log") for line in log.read_text().splitlines()
    )
    times_encoded = [
        call_counts[chunk.encode().hex()]
        for chunk, n in chunk_counts.items()
        if n > 1 and len(chunk) > 32
    ]
    assert len(times_encoded) > 4096 and set(times_encoded) == {1}


def test_boundary_repair_window_expands_until_tokens_align():
    # This synthetic vocabulary merges word pairs, so a chunk boundary shifts every token after it.
    pair_vocabulary = Vocabulary(
        [bytes([byte]) for byte in range(256)] + [b" a a"], {" a a": 256}
    )
    texts = [(generate_text(n, 3) + " a" * 21 + " end. ") * 4 for n in range(30)]
    encoded = bpe.ChunkEncoder(pair_vocabulary, {}, mean_bytes=16).encode(
        TextBlock.of(texts)
    )
    assert encoded.to_pylist() == [
        pair_vocabulary.encode(text.encode()) for text in texts
    ]


def test_decode_matches_reference_tokenizer_for_all_tokens_and_invalid_sequences(
    vocabulary, library
):
    sequences = [[token_id] for token_id in range(library.get_vocab_size())] + [
        [],
        [47249, 64],
        [64, 99_999, 65],
    ]
    decoded = vocabulary.decode(pa.array([*sequences, None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        *library.decode_batch(sequences, skip_special_tokens=False),
        "",
    ]


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark, vocabulary):
    assert bpe.encode(make_documents_df(spark, []), vocabulary).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary("word_bpe_49k.json")
