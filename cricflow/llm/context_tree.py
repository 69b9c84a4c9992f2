"""Numerical routines for byte-level context-tree weighting (CTW).

Each byte is decomposed into eight binary decisions. Each bit prefix has its own context tree, in
which a node at depth d represents the preceding d bytes. A node's weighted probability is the
average of the Krichevsky-Trofimov (KT) probability of its observed bits and the product of its
children's weighted probabilities. A prediction mixes the KT estimates along the context path using
the posterior weights. The results depend only on counts, not on the order of observations.

An *n-gram* packs a byte and its context into an integer, with the current byte most significant,
followed by progressively older ones. A *node* packs a bit prefix and a context in the same way, so
dropping its lowest byte gives its parent. Subtrees rooted at depth 2 are independent of each other;
the two levels above them (``Crown``) have a fixed size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cricflow.llm.arrays import factorize
from cricflow.llm.texts import TextBatch, sliding_view

SUBTREE_ROOT_DEPTH = 2


class Level(NamedTuple):
    """The nodes at one depth, with their zero and one counts and log weighted probabilities."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray

    def by_parent(self) -> tuple["Level", np.ndarray]:
        """Aggregate nodes by parent, returning the totals and each child's parent index."""
        parents, parent_indices = factorize(self.node >> 8)
        return (
            Level(
                parents, *[np.bincount(parent_indices, values) for values in self[1:]]
            ),
            parent_indices,
        )

    def estimate(self) -> np.ndarray:
        """Return each node's KT estimate of the probability that the next bit is 1."""
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)

    def weigh(self) -> tuple["Level", np.ndarray]:
        """Apply CTW to child totals; return the level and each KT estimate's posterior weight."""
        log_kt_probs = log_kt(self.zeros, self.ones)
        log_sum = np.logaddexp(log_kt_probs, self.log_weighted)
        return self._replace(log_weighted=log_sum - math.log(2)), np.exp(
            log_kt_probs - log_sum
        )


@dataclass(frozen=True)
class Crown:
    """The top two tree levels, by depth-1 node: ``P(1) = base + rest * (subtree's P(1))``."""

    base: np.ndarray
    rest: np.ndarray

    @classmethod
    def over(cls, totals: Level) -> "Crown":
        """Build the top two levels from subtree totals keyed by depth-1 node."""
        nodes = np.arange(2**16)
        dense_totals = [
            np.bincount(totals.node, values, len(nodes)) for values in totals[1:]
        ]
        level1, level1_weight = Level(nodes, *dense_totals).weigh()
        root_totals, root_indices = level1.by_parent()
        root, root_weight = root_totals.weigh()
        remaining_weight = 1 - root_weight[root_indices]
        base = (root_weight * root.estimate())[
            root_indices
        ] + remaining_weight * level1_weight * level1.estimate()
        return cls(base, remaining_weight * (1 - level1_weight))


def extract_byte_ngrams(texts: TextBatch, depth: int) -> np.ndarray:
    """Return the n-gram for each byte and end marker, left-padding each text with end markers."""
    ngrams = (
        sliding_view(bytes(depth) + texts.raw, "<i8")[: len(texts.raw)]
        & (1 << 8 * depth + 8) - 1
    )
    for pos in range(depth):
        ngrams[texts.offsets[:-1][texts.sizes >= pos] + pos] |= (
            1 << 8 * (depth - pos)
        ) - 1
    return ngrams


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log KT probability of a sequence with the given counts of zeros and ones."""
    log_gamma_ratio = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    return log_gamma_ratio - math.log(math.pi)


def compute_subtree_totals(ngrams: np.ndarray, counts: np.ndarray, depth: int) -> Level:
    """Aggregate the n-gram counts of complete subtrees into the totals ``Crown.over`` needs."""
    totals = [
        subtree_roots.by_parent()[0]
        for subtree_roots, *_ in _weight_bottom_up(ngrams, counts, depth)
    ]
    return Level(*map(np.concatenate, zip(*totals)))


def compute_code_lengths(
    ngrams: np.ndarray, counts: np.ndarray, depth: int, crown: Crown
) -> np.ndarray:
    """Return each byte's code length in bits given its context; requires complete subtrees."""
    code_lengths = np.zeros(len(ngrams))
    for subtree_roots, node_indices, is_one, probs in _weight_bottom_up(
        ngrams, counts, depth
    ):
        parents = subtree_roots.node[node_indices] >> 8
        probs = crown.base[parents] + crown.rest[parents] * probs
        code_lengths -= np.log2(np.where(is_one, probs, 1 - probs))
    return code_lengths


def _weight_bottom_up(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[tuple]:
    """For each bit, yield the depth-2 level and each n-gram's node index, bit value and P(1)."""
    symbols = ngrams >> 8 * depth
    contexts = ngrams & (1 << 8 * depth) - 1
    for bit in range(8):
        is_one = (symbols >> 7 - bit) & 1 == 1
        leaves, node_indices = factorize(
            (symbols | 256) >> 8 - bit << 8 * depth | contexts
        )
        zeros = np.bincount(node_indices, counts * ~is_one)
        ones = np.bincount(node_indices, counts * is_one)
        level = Level(leaves, zeros, ones, log_kt(zeros, ones))
        probs = level.estimate()[node_indices]
        for _ in range(depth - SUBTREE_ROOT_DEPTH):
            totals, parent_indices = level.by_parent()
            level, weights = totals.weigh()
            node_indices = parent_indices[node_indices]
            probs += weights[node_indices] * (level.estimate()[node_indices] - probs)
        yield level, node_indices, is_one, probs


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, indices = factorize(values)
    return np.fromiter(map(math.lgamma, distinct.tolist()), float)[indices]
