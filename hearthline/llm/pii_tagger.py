"""Tag context-dependent PII (names, secrets and ID numbers) with a skip-chain conditional random field (CRF).

A token is a run of letters, marks, digits and underscores, including internal hyphens. Each token is a node in the CRF.
Chain edges link tokens separated by one space. Skip edges link case-insensitive repeats and spelling variants of a
token within one text, so evidence from "Dr. Okonkwo" propagates to distant mentions such as "okonkwo" and "Okonkwos".
Each skip edge type has its own potential, which allows "brown" to remain untagged after "Dr. Brown".
"""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

import numpy as np

from hearthline.llm.batches import TextBlock, find_segment_indices
from hearthline.llm.ngrams import (
    GOLDEN_RATIO_64,
    combine_hashes,
    hash_spans,
    mix64,
    find_true_runs,
)
from hearthline.llm.pii_lexicon import COMMON_WORDS, TITLES, WORD_ENDINGS, variant_keys
from hearthline.llm.pii_patterns import Span
from hearthline.llm.skip_chain import Graph, SkipChainField

TAGGED_KINDS = ("name", "secret", "id")
# Confidence threshold per entity kind. Lower for secrets: a missed one does the most harm, and few tokens resemble one.
MIN_PROBABILITIES = (0.95, 0.8, 0.95)

_LABELS = ("other", *TAGGED_KINDS)
_LETTER = 1
_CAPITAL = 2
_DIGIT = 4
_JOINER = 8
_CASELESS = 16
_LENGTH_BINS = (2, 3, 5, 8, 12, 20)
# During training, annotated tokens in a text that share a label and a prefix of this length count as one entity.
_STEM_LETTERS = 3
# Unicode has no letters beyond its first four planes.
_N_CHARACTERS = 0x40000
# Skip edge types: repeated rare word, repeated ordinary word (same or different capitalisation), and spelling variant.
_SKIP_KINDS = _RARE, _ORDINARY, _ORDINARY_RECASED, _VARIANT = range(4)


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class and to lowercase code point (truncated to 16 bits)."""
    characters = np.arange(_N_CHARACTERS, dtype=np.uint32).view("<U1")
    is_mark = np.array(
        [
            unicodedata.category(chr(code_point)) in ("Mn", "Mc")
            for code_point in range(_N_CHARACTERS)
        ]
    )
    # Exclude variation selectors, which follow emoji. Combining accents count as cased letters, which they attach to.
    is_mark[0xFE00:0xFE10], is_accent = False, (characters >= "\u0300") & (
        characters < "\u0370"
    )
    class_masks = {
        _CAPITAL: np.strings.isupper(characters),
        _LETTER: np.strings.islower(characters) | is_accent,
        _CASELESS: np.strings.isalpha(characters) | is_mark,
        _DIGIT: np.strings.isdecimal(characters),
        _JOINER: characters == "_",
    }
    classes = np.select(list(class_masks.values()), list(class_masks)).astype(np.uint8)
    return classes, np.strings.lower(characters).view(np.uint32).astype(np.uint16)


_CLASS, _LOWER = _build_character_tables()


@dataclass(frozen=True)
class TokenGraph:
    """Token graph for ``texts``. Each node has character offsets and a mention key shared by repeats in its text."""

    texts: Sequence[str]
    graph: Graph
    mention: np.ndarray
    start: np.ndarray
    end: np.ndarray
    is_ordinary: np.ndarray
    is_capitalised: np.ndarray

    def linked(self, is_anchor: np.ndarray) -> tuple[Graph, np.ndarray]:
        """Return the graph with skip edges added, and a per-node group key shared by the nodes they connect.

        ``is_anchor`` marks the mentions that are confidently tagged from local context alone.
        """
        groups = self._with_variants(is_anchor)
        heads, tails = skips = _build_skip_edges(groups, is_anchor)
        kind_masks = {
            _VARIANT: self.mention[heads] != self.mention[tails],
            _RARE: ~self.is_ordinary[heads],
            _ORDINARY: self.is_capitalised[heads] == self.is_capitalised[tails],
        }
        kinds = np.select(
            list(kind_masks.values()), list(kind_masks), _ORDINARY_RECASED
        )
        # A spelling variant only provides evidence about the anchor mention it resembles.
        is_valid = (kinds != _VARIANT) | is_anchor[heads]
        return (
            replace(self.graph, skips=skips[:, is_valid], skip_kinds=kinds[is_valid]),
            groups,
        )

    def is_certain(self, confident: np.ndarray) -> np.ndarray:
        """Return a mask of confident mentions whose labels are fixed. Lowercase ordinary words can be relabelled."""
        return confident & (self.is_capitalised | ~self.is_ordinary)

    def spelling(self, node: int) -> str:
        return self.texts[self.graph.owner[node]][self.start[node] : self.end[node]]

    def _with_variants(self, is_anchor: np.ndarray) -> np.ndarray:
        """Return the mention keys, giving each rare capitalised variant of a capitalised anchor that anchor's key."""
        owners, groups, anchor_mentions = self.graph.owner, self.mention.copy(), {}

        def get_keys(node: int) -> list[tuple]:
            return [
                (owners[node], key) for key in sorted(variant_keys(self.spelling(node)))
            ]

        for node in np.flatnonzero(is_anchor & self.is_capitalised):
            anchor_mentions |= dict.fromkeys(get_keys(node), self.mention[node])
        is_candidate = (
            self.is_capitalised
            & ~self.is_ordinary
            & ~np.isin(self.mention, self.mention[is_anchor])
        )
        for node in np.flatnonzero(
            is_candidate & np.isin(owners, [owner for owner, _ in anchor_mentions])
        ):
            groups[node] = next(
                (
                    anchor_mentions[key]
                    for key in get_keys(node)
                    if key in anchor_mentions
                ),
                groups[node],
            )
        return groups


@dataclass(frozen=True)
class Tagger:
    """PII tagger holding a fitted CRF (``field``) and the sorted hashes of the corpus's ``ordinary`` words."""

    field: SkipChainField
    ordinary: np.ndarray
    min_probabilities: Sequence[float] = MIN_PROBABILITIES

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        ordinary: Collection[str] = COMMON_WORDS,
    ) -> Tagger:
        """Train on texts fully annotated with spans of ``TAGGED_KINDS``."""
        ordinary_hashes = _word_hashes(ordinary)
        nodes = build_token_graph(
            TextBlock.of(text for text, _ in examples), ordinary_hashes
        )
        labels = [
            next(
                (
                    _LABELS.index(span.kind)
                    for span in examples[owner][1]
                    if span.start <= start < span.end
                ),
                0,
            )
            for owner, start in zip(
                nodes.graph.owner.tolist(), nodes.start.tolist(), strict=True
            )
        ]
        targets = np.array(labels, np.int64)
        # Multiple-instance learning: one mention is enough to detect an entity, but every non-PII token must be negative.
        bags, entities = np.arange(len(targets)), {}
        for node in np.flatnonzero(targets):
            stem = nodes.spelling(node).lower()[:_STEM_LETTERS]
            bags[node] = entities.setdefault(
                (nodes.graph.owner[node], targets[node], stem), node
            )
        chain_tagger = cls(
            SkipChainField.fit(nodes.graph, targets, len(_LABELS), bags),
            ordinary_hashes,
        )
        anchors = chain_tagger._convincing(nodes.graph) & (
            np.arange(len(_LABELS))[:, None] == targets
        )
        skip_graph, _ = nodes.linked(anchors.any(axis=0))
        return cls(
            chain_tagger.field.with_agreement(
                skip_graph, targets, nodes.is_certain(anchors), len(_SKIP_KINDS)
            ),
            ordinary_hashes,
        )

    def spans(self, block: TextBlock) -> list[list[Span]]:
        """Return each text's entity spans, ordered by kind and position. Same-kind tokens one space apart are merged.

        Cycles in the graph overcount weak evidence, for example in repeated lines, so an entity needs an anchor: a
        mention that meets its kind's ``min_probabilities`` threshold without skip edges. Unless the anchor is a
        lowercase ordinary word, its label is fixed however many mentions lack context, and those are conditioned on it.
        """
        spans_by_text: list[list[Span]] = [[] for _ in block.texts]
        chain_graph = build_token_graph(block, self.ordinary).graph
        confident = self._convincing(chain_graph)
        anchor_owners = np.unique(chain_graph.owner[confident.any(axis=0)])
        if not len(anchor_owners):
            return spans_by_text
        # Edges never cross texts, so omitting texts without an anchor cannot change the result.
        nodes = build_token_graph(
            TextBlock([block.texts[owner] for owner in anchor_owners]), self.ordinary
        )
        confident = confident[:, np.isin(chain_graph.owner, anchor_owners)]
        skip_graph, groups = nodes.linked(confident.any(axis=0))
        marginals = self.field.marginals(skip_graph, given=nodes.is_certain(confident))
        for kind, probabilities, is_anchor in zip(
            TAGGED_KINDS, marginals[1:], confident[1:], strict=True
        ):
            has_anchor = np.isin(groups, groups[is_anchor])
            for node in np.flatnonzero(has_anchor & (probabilities > 0.5)):
                owner = anchor_owners[nodes.graph.owner[node]]
                spans = spans_by_text[owner]
                text = block.strings[owner]
                start = int(nodes.start[node])
                end = int(nodes.end[node])
                if spans and (spans[-1].kind, spans[-1].end + 1, text[start - 1]) == (
                    kind,
                    start,
                    " ",
                ):
                    start = spans.pop().start
                spans.append(Span(kind, start, end))
        return spans_by_text

    def _convincing(self, chain_graph: Graph) -> np.ndarray:
        """Return a (label, node) mask of entity predictions that meet their threshold from local context alone."""
        return self.field.reaches(
            chain_graph, np.array([np.inf, *self.min_probabilities])
        )


def build_token_graph(
    block: TextBlock, ordinary_hashes: np.ndarray = np.empty(0, np.uint64)
) -> TokenGraph:
    """Build a graph with one node per token and chain edges only. :meth:`TokenGraph.linked` adds the skip edges."""
    tokens = _Tokens(block)
    mentions = combine_hashes(tokens.word, tokens.owner)
    occurs_lowercase = tokens.classes == _LETTER
    occurs_lowercase[~occurs_lowercase] = _isin_sorted(
        mentions[~occurs_lowercase], np.sort(mentions[occurs_lowercase])
    )
    is_ordinary = _isin_sorted(tokens.word, ordinary_hashes)
    chain_tails = np.flatnonzero(tokens.follows_space)
    chain_edges = np.stack([chain_tails - 1, chain_tails])
    features = _extract_features(
        tokens, occurs_lowercase, is_ordinary, _follows_repeat(mentions)
    )
    graph = Graph(tokens.owner, features, chain_edges, chain_edges[:, :0])
    start, end = (
        position - tokens.offsets[tokens.owner]
        for position in (tokens.start, tokens.end)
    )
    return TokenGraph(
        block.strings,
        graph,
        mentions,
        start,
        end,
        is_ordinary,
        tokens.initial == _CAPITAL,
    )


def _word_hashes(words: Collection[str]) -> np.ndarray:
    return np.unique(_Tokens(TextBlock.of([" ".join(words)])).word)


def _isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    return (
        np.append(sorted_hashes, np.uint64(0))[np.searchsorted(sorted_hashes, hashes)]
        == hashes
    )


class _Tokens:
    """The tokens of a text block, stored as parallel arrays."""

    def __init__(self, block: TextBlock) -> None:
        code_points, self.offsets = block.code_points()
        classes = _CLASS.take(code_points, mode="clip")
        self._lower_bytes = _LOWER.take(code_points, mode="clip").view(np.uint8)
        in_token = classes > 0
        hyphens = np.flatnonzero(code_points == ord("-"))
        internal_hyphens = hyphens[in_token[hyphens - 1] & in_token[hyphens + 1]]
        in_token[internal_hyphens], classes[internal_hyphens] = True, _JOINER
        self.start, self.end = find_true_runs(in_token)
        self.owner = find_segment_indices(self.start, self.offsets)
        self.word = self._hash(self.start, self.end)
        self._gap_start = np.maximum(
            np.append(0, self.end)[:-1], self.offsets[self.owner]
        )
        self._gap_end = np.minimum(
            np.append(self.start, len(code_points))[1:], self.offsets[self.owner + 1]
        )
        self.classes = np.bitwise_or.reduceat(classes, self.start)
        self.initial = classes[self.start]
        self.shape = self.initial.astype(np.uint16) << 8 | self.classes
        self.follows_space = (self.start - self._gap_start == 1) & (
            code_points[self.start - 1] == ord(" ")
        )
        self.follows_space &= self._gap_start > self.offsets[self.owner]

    def gaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of the punctuation and whitespace before and after each token."""
        return self._hash(self._gap_start, self.start), self._hash(
            self.end, self._gap_end
        )

    def look_inflected(self) -> np.ndarray:
        """Return a mask of lowercase words longer than four characters that end in one of ``WORD_ENDINGS``."""
        last_letters = self._lower_bytes.view(np.uint16).take(
            self.end - np.array([[3], [2], [1]]), mode="clip"
        )
        has_suffix = np.zeros(len(self.end), bool)
        for suffix in WORD_ENDINGS:
            has_suffix |= (
                last_letters[-len(suffix) :]
                == np.frombuffer(suffix.encode(), np.uint8)[:, None]
            ).all(axis=0)
        return has_suffix & (self.classes == _LETTER) & (self.end - self.start > 4)

    def beside(self, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hash and shape at ``offset`` from each token, or 0 where that falls outside its text."""
        indices = np.arange(len(self.owner)) + offset
        in_bounds = (
            (indices >= 0)
            & (indices < len(indices))
            & (np.roll(self.owner, -offset) == self.owner)
        )
        return (
            np.roll(self.word, -offset) * in_bounds,
            np.roll(self.shape, -offset) * in_bounds,
        )

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hash_spans(self._lower_bytes, 2 * starts, 2 * ends)


def _build_skip_edges(mentions: np.ndarray, is_anchor: np.ndarray) -> np.ndarray:
    """Link each repeated mention to the previous and the first mention in its group, with anchors ordered first.

    This keeps any two mentions in a group within two hops, using fewer than two edges per node.
    """
    order = np.lexsort((~is_anchor, mentions))
    positions = np.arange(len(order))
    is_repeat = np.append(False, np.diff(mentions[order]) == 0)[: len(order)]
    group_starts = np.maximum.accumulate(np.where(is_repeat, 0, positions))
    needs_start_edge = positions > group_starts + 1
    heads = np.concatenate([positions[is_repeat] - 1, group_starts[needs_start_edge]])
    tails = np.concatenate([positions[is_repeat], positions[needs_start_edge]])
    return order[np.stack([heads, tails])]


def _follows_repeat(mentions: np.ndarray) -> np.ndarray:
    """Flag tokens whose preceding token also occurs elsewhere in the text and so may be a complete entity by itself."""
    _, inverse, counts = np.unique(mentions, return_inverse=True, return_counts=True)
    return np.roll(counts[inverse] > 1, 1)


def _extract_features(
    tokens: _Tokens,
    occurs_lowercase: np.ndarray,
    is_ordinary: np.ndarray,
    follows_repeat: np.ndarray,
) -> np.ndarray:
    word, shape = tokens.word, tokens.shape
    length_bin = np.digitize(tokens.end - tokens.start, _LENGTH_BINS)
    gap_before, gap_after = tokens.gaps()
    (word_before, shape_before), (word_after, shape_after) = tokens.beside(
        -1
    ), tokens.beside(1)
    (second_before, _), (third_before, _) = tokens.beside(-2), tokens.beside(-3)
    follows_title = np.isin(word_before, _word_hashes(TITLES))
    is_common_word = _isin_sorted(word, _word_hashes(COMMON_WORDS))
    follows_ordinary = np.roll(is_ordinary, 1) & tokens.follows_space
    templates = [
        (),
        (occurs_lowercase, shape),
        (is_ordinary, shape, gap_before),
        (is_ordinary, tokens.look_inflected(), word_before, tokens.initial),
        (is_ordinary, is_common_word, gap_before, tokens.initial),
        (follows_title, tokens.initial),
        (follows_title, tokens.initial, is_ordinary),
        (word,),
        (word == word_before, word == word_after),
        (shape, length_bin),
        (gap_before, shape, shape_before),
        (gap_after, shape, shape_after),
        (word_before, gap_before),
        (word_before, gap_before, shape),
        (word_before, shape),
        (second_before, word_before),
        (second_before, shape_before, gap_before, shape),
        (third_before, second_before, shape_before),
        (third_before, second_before, tokens.follows_space & (shape == shape_before)),
        (follows_ordinary, shape_before, shape),
        (follows_ordinary, is_ordinary, tokens.follows_space, shape_before, shape),
        (follows_repeat & tokens.follows_space, gap_before, shape_before),
    ]
    features = np.empty((len(templates), len(word)), np.uint64)
    features[:] = mix64(np.arange(1, len(templates) + 1, dtype=np.uint64))[:, None]
    for row, template in zip(features, templates, strict=True):
        for component in template:
            row *= GOLDEN_RATIO_64
            row += component.astype(np.uint64, copy=False)
        row[:] = mix64(row)
    return features
