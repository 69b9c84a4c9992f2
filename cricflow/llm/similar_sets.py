"""Cluster sets by exact Jaccard similarity, in memory within a single task."""

from fractions import Fraction

import numpy as np

from cricflow.llm import arrays

# An element is rare if it occurs in at most 1 / _RARITY_FACTOR of the sets.
_RARITY_FACTOR = 8


def meets_similarity_threshold(overlap, size_sum, threshold: Fraction):
    """Return whether the Jaccard similarity of two sets is at least ``threshold``.

    ``overlap`` (intersection size) and ``size_sum`` (|A| + |B|) are integer arrays or Spark columns.
    """
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def cluster_similar_sets(
    sets: list[np.ndarray], is_linked: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set with the index of the first set in its connected component.

    The leading sets flagged by ``is_linked`` start out as one component. The traversal compares
    each visited set only with unvisited sets, so a cluster of near-duplicates takes one pass
    instead of one per pair. All sets must be non-empty.
    """
    index = _InvertedIndex(sets)
    labels = np.where(is_linked, 0, -1)
    stack = np.flatnonzero(is_linked).tolist()
    root = 0
    while (labels < 0).any():
        if not stack:
            root = int(np.argmax(labels < 0))
            labels[root], stack = root, [root]
        neighbours = index.similar(stack.pop(), labels < 0, threshold)
        labels[neighbours] = root
        stack += neighbours.tolist()
    return labels


class _InvertedIndex:
    """Dictionary-encoded sets, with a posting list of the sets that contain each element."""

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(elements) for elements in sets])
        self._offsets = arrays.lengths_to_offsets(self._sizes)
        _, self._codes = arrays.factorize(np.concatenate(sets))
        self._counts = np.bincount(self._codes)
        self._holders = arrays.lengths_to_run_ids(self._sizes)[np.argsort(self._codes)]
        self._holder_offsets = arrays.lengths_to_offsets(self._counts)
        self._is_rare = self._counts * _RARITY_FACTOR <= len(sets)
        self._frequent = arrays.segment_sums(~self._is_rare[self._codes], self._offsets)

    def similar(
        self, query_id: int, is_eligible: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the indices of eligible sets whose similarity to ``query_id`` meets the threshold.

        Candidates are pruned with an upper bound on the overlap: rare elements are counted exactly
        from their short posting lists, and frequent elements are assumed to all match. The exact
        overlap is computed only for the remaining candidates.
        """
        query_codes = self._codes[self._offsets[query_id] : self._offsets[query_id + 1]]
        rare_codes = query_codes[self._is_rare[query_codes]]
        size_sums = self._sizes + len(query_codes)
        postings = self._holders[
            arrays.concat_ranges(
                self._holder_offsets[rare_codes], self._counts[rare_codes]
            )
        ]
        max_overlap = np.minimum(self._frequent, self._frequent[query_id])
        max_overlap += np.bincount(postings, minlength=len(size_sums))
        candidates = np.flatnonzero(
            is_eligible & meets_similarity_threshold(max_overlap, size_sums, threshold)
        )

        in_query = np.zeros(len(self._counts), bool)
        in_query[query_codes] = True
        candidate_codes = self._codes[
            arrays.concat_ranges(self._offsets[candidates], self._sizes[candidates])
        ]
        overlap = arrays.segment_sums(
            in_query[candidate_codes],
            arrays.lengths_to_offsets(self._sizes[candidates]),
        )
        return candidates[
            meets_similarity_threshold(overlap, size_sums[candidates], threshold)
        ]
