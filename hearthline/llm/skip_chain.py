"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Skip edges introduce cycles, so both training and inference compute marginals with loopy belief propagation
(sum-product). Arrays have one row per label, which keeps sums over labels fast.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from hearthline.llm.fitting import minimize_adam
from hearthline.llm.ngrams import combine_hashes

# Fixed so that a text's result does not depend on the other texts in its batch.
NUM_ITERATIONS = 6
# The model would memorize rarer features, such as one example's name, instead of learning the surrounding context.
_MIN_TEXTS_PER_FEATURE = 6
_L2_PENALTY = 0.2
# Small enough that its exponential does not overflow float32.
_MAX_AGREEMENT = 64.0
_SLOT_BITS = 18


@dataclass(frozen=True)
class Graph:
    """CRF input: each node's text index (``owner``), a row of hashes per feature template, and edge heads and tails.

    ``skip_kinds`` classifies each skip edge by the relation between its two mentions.
    """

    owner: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skips: np.ndarray
    skip_kinds: np.ndarray | int = 0

    def skips_of_kind(self, kind: int) -> np.ndarray:
        return self.skips[
            :, np.broadcast_to(self.skip_kinds == kind, self.skips.shape[1])
        ]


@dataclass(frozen=True)
class SkipChainField:
    """CRF log potentials for (label, feature) pairs, chain-edge transitions and skip-edge label agreement.

    ``skip`` has one table per kind of skip edge. Its agreement weight is tied across labels. Otherwise a token could
    be assigned a label just because it is frequent.
    """

    known_features: np.ndarray
    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        n_labels: int,
        bag_ids: np.ndarray,
        steps: int = 60,
    ) -> SkipChainField:
        """Maximize the L2-regularized likelihood of ``labels``, using beliefs to approximate the exact marginals.

        Nodes with the same bag ID count as one example, each weighted by the probability of its true label. This avoids
        learning the incidental context of an uninformative mention. Skip edges are fitted by :meth:`with_agreement`.
        """
        graph = replace(graph, skips=graph.skips[:, :0], skip_kinds=0)
        vocab = np.unique(
            np.concatenate(
                [_select_frequent_features(row, graph.owner) for row in graph.features]
            )
        )
        parameters = [
            np.zeros((n_labels, width), np.float32)
            for width in (len(vocab) + 1, n_labels, n_labels)
        ]
        model = cls(vocab, *parameters)
        columns = model._columns(graph)
        one_hot = np.eye(n_labels, dtype=np.float32).take(labels, axis=1)
        heads, tails = graph.chain
        true_heads = one_hot[:, heads]
        true_tails = one_hot[:, tails]
        # Initialize the first template to the log label priors. From zero, most steps would be spent learning those.
        log_counts = np.log1p(one_hot.sum(axis=1, keepdims=True))
        model.weights[:, np.setdiff1d(columns[0], len(vocab))] = (
            log_counts - log_counts.mean()
        )

        def compute_gradients() -> list[np.ndarray]:
            scores, (chain, _) = model._pass_messages(
                graph, model._local_scores(columns)
            )
            beliefs = _softmax(scores)
            true_label_probs = (beliefs * one_hot).sum(axis=0) + np.finfo(
                np.float32
            ).tiny
            node_weights = (
                true_label_probs / np.bincount(bag_ids, true_label_probs)[bag_ids]
            )
            errors = (beliefs - one_hot) * node_weights
            d_weights = np.stack(
                [
                    sum(np.bincount(row, error, len(vocab) + 1) for row in columns)
                    for error in errors
                ]
            )
            d_weights[:, -1] = 0
            edge_weights = np.minimum(node_weights[heads], node_weights[tails])
            d_chain = (
                chain.expected_pairs(scores, edge_weights)
                - (true_heads * edge_weights) @ true_tails.T
            )
            return [
                d_weights + _L2_PENALTY * model.weights,
                d_chain + _L2_PENALTY * model.chain,
            ]

        minimize_adam([model.weights, model.chain], compute_gradients, steps, rate=0.3)
        return model

    def with_agreement(
        self, graph: Graph, labels: np.ndarray, given: np.ndarray, n_kinds: int
    ) -> SkipChainField:
        """Fit the agreement weight for each kind of skip edge, treating the labels marked in ``given`` as observed.

        Bisection finds the maximum likelihood, where the expected number of disagreeing skip edges equals the count in
        ``labels``. A pseudocount of 0.5 keeps the weight finite when no edge disagrees.
        """
        unary = self._local_scores(self._columns(graph), given)
        n_disagreements = np.array(
            [
                np.not_equal(*labels[graph.skips_of_kind(kind)]).sum()
                for kind in range(n_kinds)
            ]
        )
        identity = np.eye(len(self.chain), dtype=np.float32)
        low = np.zeros(n_kinds, np.float32)
        high = np.full(n_kinds, _MAX_AGREEMENT, np.float32)
        while high[0] - low[0] > 0.25:
            mid = (low + high) / 2
            scores, (_, *skips) = replace(
                self, skip=mid[:, None, None] * identity
            )._pass_messages(graph, unary)
            is_too_low = [
                edges.expected_pairs(scores)[identity == 0].sum() for edges in skips
            ] > n_disagreements + 0.5
            low = np.where(is_too_low, mid, low)
            high = np.where(is_too_low, high, mid)
        return replace(self, skip=high[:, None, None] * identity)

    def marginals(self, graph: Graph, given: np.ndarray | None = None) -> np.ndarray:
        """Return the probability of each label at each node. ``given`` is a same-shaped mask of observed labels."""
        return _softmax(
            self._pass_messages(graph, self._local_scores(self._columns(graph), given))[
                0
            ]
        )

    def reaches(self, graph: Graph, thresholds: np.ndarray) -> np.ndarray:
        """Return whether each marginal, computed without skip edges, is at least its label's threshold.

        A message raises a label's odds against label 0 by a bounded amount and propagates one edge per iteration. Edges
        far from every node that could reach its threshold therefore cannot affect the result and are pruned.
        """
        unary, (heads, tails) = self._local_scores(self._columns(graph)), graph.chain
        max_log_odds = unary - unary[0]
        for endpoints, potentials in ((heads, self.chain), (tails, self.chain.T)):
            n_edges = np.bincount(endpoints, minlength=unary.shape[1]).astype(
                np.float32
            )
            max_log_odds += (potentials - potentials[0]).max(
                axis=1, keepdims=True
            ) * n_edges
        # Subtract a tolerance for rounding error.
        threshold_log_odds = (
            np.log(thresholds / np.maximum(1 - thresholds, 0.01)) - 0.01
        )
        candidates = max_log_odds >= threshold_log_odds.astype(np.float32)[:, None]
        in_subgraph = candidates.any(axis=0)
        for _ in range(NUM_ITERATIONS):
            chain = graph.chain[
                :, np.flatnonzero(in_subgraph.take(heads) | in_subgraph.take(tails))
            ]
            in_subgraph[chain] = True
        nodes = np.flatnonzero(in_subgraph)
        subgraph = Graph(
            graph.owner[nodes],
            graph.features[:0, nodes],
            np.searchsorted(nodes, chain),
            graph.skips[:, :0],
        )
        candidates[:, nodes] &= (
            _softmax(self._pass_messages(subgraph, unary.take(nodes, axis=1))[0])
            >= thresholds[:, None]
        )
        return candidates

    def _columns(self, graph: Graph) -> list[np.ndarray]:
        """Map each template's features to columns of ``weights``. Unknown features map to the last, all-zero column.

        Features are looked up by their leading bits, falling back to binary search when known features collide.
        """
        shift = np.uint64(64 - _SLOT_BITS)
        unknown_idx = len(self.known_features)
        padded_vocab = np.append(self.known_features, np.uint64(0))
        slots = self.known_features >> shift
        slot_to_idx = np.full(1 << _SLOT_BITS, unknown_idx, np.int32)
        slot_to_idx[slots] = np.arange(unknown_idx)
        slot_to_idx[slots[1:][np.diff(slots) == 0]] = -1
        columns = []
        for features in graph.features:
            indices = slot_to_idx.take((features >> shift).view(np.int64)).astype(
                np.int64
            )
            collisions = np.flatnonzero(indices < 0)
            indices[collisions] = np.searchsorted(
                self.known_features, features[collisions]
            )
            columns.append(
                np.maximum(
                    indices, unknown_idx * (padded_vocab.take(indices) != features)
                )
            )
        return columns

    def _local_scores(
        self, columns: list[np.ndarray], given: np.ndarray | None = None
    ) -> np.ndarray:
        weights_by_feature = np.ascontiguousarray(self.weights.T)
        unary = np.ascontiguousarray(
            sum(weights_by_feature.take(row, axis=0) for row in columns).T
        )
        if given is not None:
            unary[given.any(axis=0) & ~given] = -np.inf
        return unary

    def _pass_messages(
        self, graph: Graph, unary: np.ndarray
    ) -> tuple[np.ndarray, list[_EdgeGroup]]:
        """Run belief propagation and return the node log beliefs and the edge groups with their final messages."""
        skip_potentials = np.exp(self.skip).reshape(-1, *self.chain.shape)
        edge_groups = [_EdgeGroup(*graph.chain, np.exp(self.chain))]
        edge_groups += [
            _EdgeGroup(*graph.skips_of_kind(kind), table)
            for kind, table in enumerate(skip_potentials)
        ]
        # Propagate observed labels first. Otherwise uninformative mentions reinforce each other before evidence arrives.
        evidence = np.where(np.isinf(unary), unary, 0)
        scores = sum(
            (edges.send(evidence) for edges in edge_groups[1:] if len(edges)), unary
        )
        for _ in range(NUM_ITERATIONS):
            scores = sum(
                (edges.send(scores) for edges in edge_groups if len(edges)), unary
            )
        return scores, edge_groups


class _EdgeGroup:
    """Edges that share a potential table, along with their latest log messages."""

    def __init__(
        self, heads: np.ndarray, tails: np.ndarray, potentials: np.ndarray
    ) -> None:
        self._heads = heads
        self._tails = tails
        self._potentials = potentials
        self._ends = np.concatenate([heads, tails])
        self._to_heads = self._to_tails = np.zeros(
            (len(potentials), len(heads)), np.float32
        )

    def __len__(self) -> int:
        return len(self._heads)

    def send(self, scores: np.ndarray) -> np.ndarray:
        """Update the messages from the node log beliefs and return the sum of incoming messages per node."""
        head_probs, tail_probs = self._without_own_messages(scores)
        self._to_heads, self._to_tails = np.log(self._potentials @ tail_probs), np.log(
            self._potentials.T @ head_probs
        )
        messages = np.hstack([self._to_heads, self._to_tails])
        return np.array(
            [np.bincount(self._ends, row, scores.shape[1]) for row in messages],
            np.float32,
        )

    def expected_pairs(
        self, scores: np.ndarray, edge_weights: np.ndarray | float = 1.0
    ) -> np.ndarray:
        head_probs, tail_probs = self._without_own_messages(scores)
        normalizers = (head_probs * (self._potentials @ tail_probs)).sum(axis=0)
        return self._potentials * (
            (head_probs * (edge_weights / normalizers)) @ tail_probs.T
        )

    def _without_own_messages(
        self, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        head_probs = _softmax(scores.take(self._heads, axis=1) - self._to_heads)
        return head_probs, _softmax(scores.take(self._tails, axis=1) - self._to_tails)


def _select_frequent_features(features: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    _, distinct_indices = np.unique(
        combine_hashes(features, text_ids), return_index=True
    )
    unique_features, doc_freq = np.unique(
        features[distinct_indices], return_counts=True
    )
    return unique_features[doc_freq >= _MIN_TEXTS_PER_FEATURE]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
