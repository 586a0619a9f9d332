"""A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The byte-level pre-tokenizer regex, minus the lookahead that leaves a whitespace run's last character to the next token.
# The lookahead needs backtracking, which is slow and overflows on long runs, so the text is split there beforehand.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
_WHITESPACE_RUN_END = re.compile(f"[{WHITE_SPACE}][{WHITE_SPACE}][^{WHITE_SPACE}]")


class Vocabulary:
    """A BPE encoder and decoder that matches the ``tokenizers`` library, including its handling of added tokens."""

    def __init__(self, tokens: list[bytes], added: dict[str, int]) -> None:
        self.tokens = tokens
        self._added = added

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a tokenizer file from the submitting machine. Raises :class:`ValueError` for unsupported tokenizers."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(
                f"{path} is no plain byte-level BPE tokenizer with ids in merge order"
            )
        byte_decoder = _build_byte_decoder()
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab_items = spec["model"]["vocab"].items()
        tokens = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in vocab_items
            if token not in added
        }
        tokens |= {token_id: token.encode() for token, token_id in added.items()}
        return cls(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)], added
        )

    def encode(self, utf8: bytes) -> list[int]:
        leading_text, *rest = self._added_token.split(utf8.decode(errors="replace"))
        ids = self._encode_ordinary(leading_text)
        for i in range(0, len(rest), 2):
            ids += [self._added[rest[i]], *self._encode_ordinary(rest[i + 1])]
        return ids

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text. Unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.tokens))
        token_bytes = self._spellings.take(
            np.where(is_unknown, len(self.tokens), flat_ids)
        )
        _, offsets, data = token_bytes.buffers()
        row_ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        texts = np.split(
            np.frombuffer(data, np.uint8), np.frombuffer(offsets, np.int64)[row_ends]
        )[:-1]
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    def _encode_ordinary(self, text: str) -> list[int]:
        ids, start = [], 0
        for match in _WHITESPACE_RUN_END.finditer(text):
            ids += self._merger.encode_ordinary(text[start : match.start() + 1])
            start = match.start() + 1
        return ids + self._merger.encode_ordinary(text[start:])

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        added_ids = set(self._added.values())
        ranks = {
            token: token_id
            for token_id, token in enumerate(self.tokens)
            if token and token_id not in added_ids
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _added_token(self) -> re.Pattern[str]:
        longest_first = sorted(self._added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.tokens, b""], pa.large_binary())

    def __reduce__(self) -> tuple:
        """Exclude cached properties from pickling; each task rebuilds them lazily."""
        return Vocabulary, (self.tokens, self._added)


def _build_byte_decoder() -> dict[str, int]:
    """Build the character-to-byte map. Printable Latin-1 bytes encode as themselves, the rest in order from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported = [spec.get("normalizer"), pre_tokenizer.get("add_prefix_space")]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token.get(name)
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if any(unsupported):
        return False
    merged_ids = [
        model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)]
        for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)
