"""A maximum-entropy next-symbol model with feature hashing and a class-factored softmax.

Symbols are the leaves of a tree whose nodes have `width` children, encoded as `node * width +
child`. The first `width` nodes are the classes, and each child is a symbol or another node. A
symbol's probability is its class probability times that of each child on its path (Goodman, 2001),
so it costs one softmax of `width` terms per level. Each context feature is hashed to a row of
weights, one per term (Mikolov et al., 2011).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np

from tillwise.llm import arrays

# Lags of the context symbols in each feature: a bigram, a trigram, and two skip-bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))
# The extra feature is the previous symbol's class, which is informative even for rare or unseen symbols.
FEATURE_COUNT = len(FEATURES) + 1
TOKENS_AT_ONCE, ROWS_AT_ONCE = 1 << 10, 1 << 12
# Features are correlated, so each takes only a fraction of the step that would be optimal in isolation.
STEP_SIZE = 0.5
# Precision of the Gaussian prior on each weight. Keeps the weights of rare features near zero.
PRIOR_PRECISION = 8.0


@dataclass(frozen=True)
class MaxEnt:
    """Model parameters. With zero weights, this reduces to the unigram model `counts[node, child]`.

    `parents` holds, for each non-class node, the flat index of its parent's slot in `counts`.
    `weights` has a block of rows per feature, first for predicting classes and then for children.
    """

    counts: np.ndarray
    parents: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, rows_per_feature: int, parents: Sequence[int] = ()
    ) -> Self:
        """Create a model with zero-initialized weights."""
        shape = 2 * FEATURE_COUNT * rows_per_feature, counts.shape[1]
        return cls(counts, np.asarray(parents, np.int64), np.zeros(shape, np.float32))

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability, given the preceding symbols in its text."""
        log_probs = np.zeros(len(symbols))
        for token_idx, _, targets, terms in self._softmaxes(symbols, offsets):
            log_probs[token_idx] += np.log(
                terms[np.arange(len(terms)), targets] / np.einsum("ij->i", terms)
            )
        return log_probs

    def add_gradient(
        self, symbols: np.ndarray, offsets: np.ndarray, gradient_counts: np.ndarray
    ) -> None:
        """Accumulate each weight's observed (`gradient_counts[0]`) and expected (`[1]`) counts.

        Their difference is the gradient of the log likelihood. The expectation is estimated with
        one sample per softmax, which keeps the update sparse and integer-valued. Samples are seeded
        by a hash of the text and position, so task retries are deterministic.
        """
        lengths = np.diff(offsets)
        seeds = np.repeat(
            arrays.segment_sums(arrays.splitmix64(symbols), offsets), lengths
        )
        seeds += arrays.expand_ranges(0, lengths).view(np.uint64)
        observed, expected = gradient_counts.reshape(2, -1)
        for token_idx, rows, targets, terms in self._softmaxes(symbols, offsets):
            uniform = (
                arrays.splitmix64(seeds[token_idx] ^ rows[0].view(np.uint64) << 32)
                >> 40
            ) / 2**24
            row_offsets = rows * self.counts.shape[1]
            np.add.at(observed, (row_offsets + targets).ravel(), 1)
            np.add.at(
                expected,
                (row_offsets + _draw(terms, uniform.astype(np.float32))).ravel(),
                1,
            )

    def stepped(self, gradient_counts: np.ndarray, curvature: np.ndarray) -> Self:
        """Return the model after a gradient step scaled by the running `curvature` (updated in place)."""
        weights = self.weights.copy()
        for start in range(0, len(weights), ROWS_AT_ONCE):
            batch = slice(start, start + ROWS_AT_ONCE)
            observed, expected = gradient_counts[:, batch].astype(np.float32)
            curvature[batch] += (observed + expected) / 2
            weights[batch] += (
                STEP_SIZE * (observed - expected) / (curvature[batch] + PRIOR_PRECISION)
            )
        curvature *= STEP_SIZE
        return replace(self, weights=weights)

    def _softmaxes(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """For each softmax factor and batch of tokens, yield the token indices, their features'
        weight rows, the targets, and the unnormalized probabilities of all outcomes."""
        classes, levels = self._paths(symbols)
        rows_per_feature = len(self.weights) // (2 * FEATURE_COUNT)
        feature_offsets = rows_per_feature * np.arange(2 * FEATURE_COUNT).reshape(
            2, -1, 1
        )
        features = _feature_hashes(symbols, classes, offsets)
        root_level = np.arange(len(symbols)), np.zeros_like(classes), classes
        for factor, (token_idx, nodes, targets) in [
            (0, root_level),
            *((1, level) for level in levels),
        ]:
            for start in range(0, len(token_idx), TOKENS_AT_ONCE):
                batch = slice(start, start + TOKENS_AT_ONCE)
                hashes = features.take(token_idx[batch], axis=1) + nodes[batch].view(
                    np.uint64
                )
                hashes *= arrays.GOLDEN_GAMMA
                rows = ((hashes >> 32) * rows_per_feature >> 32).view(
                    np.int64
                ) + feature_offsets[factor]
                terms = self._priors[factor].take(nodes[batch], axis=0)
                for feature_rows in rows:
                    terms *= self._multipliers.take(feature_rows, axis=0)
                yield token_idx[batch], rows, targets[batch], terms

    def _paths(self, symbols: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Return each token's class, and the (token indices, nodes, children) per level, leaf first."""
        width = self.counts.shape[1]
        classes = np.zeros(len(symbols), np.int64)
        levels = []
        token_idx = np.arange(len(symbols))
        slots = symbols
        while len(token_idx):
            nodes, children = np.divmod(slots, width)
            levels.append((token_idx, nodes, children))
            classes[token_idx] = nodes
            non_class_idx = np.flatnonzero(nodes >= width)
            token_idx = token_idx[non_class_idx]
            slots = self.parents[nodes[non_class_idx] - width]
        return classes, levels

    @cached_property
    def _priors(self) -> list[np.ndarray]:
        """Prior probabilities of the classes and of each node's children."""
        class_counts = self.counts[: self.counts.shape[1]].sum(axis=1)[None]
        return [
            np.divide(counts, counts.sum(axis=1, keepdims=True), dtype=np.float32)
            for counts in (class_counts, self.counts)
        ]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Exponentiated weights, cached to avoid an `exp` for every softmax term."""
        return np.exp(self.weights)


def _feature_hashes(
    symbols: np.ndarray, classes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return one row of hashes per feature. Context before the start of a text hashes to zero."""
    positions = arrays.expand_ranges(0, np.diff(offsets))
    symbol_hashes = arrays.splitmix64(symbols)
    hashes = np.zeros((FEATURE_COUNT, len(symbols)), np.uint64)
    for feature, lags in zip(hashes, FEATURES):
        for lag in lags:
            feature *= arrays.GOLDEN_GAMMA
            feature += np.roll(symbol_hashes, lag) * (positions >= lag)
    hashes[-1] = np.roll(arrays.splitmix64(classes), 1) * (positions >= 1)
    return hashes


def _draw(terms: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Sample one column index per row, with probability proportional to `terms`."""
    # Adding whole columns is several times faster than `cumsum` along short rows.
    cumulative = terms.T.copy()
    for previous, current in pairwise(cumulative):
        current += previous
    return (cumulative < uniform * cumulative[-1]).sum(axis=0, dtype=np.int16)
