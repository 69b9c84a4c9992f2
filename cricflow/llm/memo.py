"""Cache token ids per word, since a small set of frequent words makes up most of a corpus."""

from collections.abc import Callable

import numpy as np

from cricflow.llm import arrays
from cricflow.llm.texts import Spans

# Takes distinct words and returns their flattened token ids and the number of ids per word.
WordEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class WordCache:
    """A token id cache keyed by 64-bit word hash, cleared once it exceeds ``most_ids`` ids."""

    def __init__(self, encode: WordEncoder, most_ids: int = 10_000_000):
        self._encode = encode
        self._most_ids = most_ids
        self._forget()

    def ids_of(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and the per-text offsets, including the end."""
        if len(self._ids) > self._most_ids:
            self._forget()
        hashes, codes = arrays.factorize(words.hashes())
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        is_miss = positions == np.searchsorted(self._hashes, hashes[order], "right")
        if is_miss.any():
            word_indices = np.empty(len(hashes), np.int64)
            word_indices[codes] = np.arange(len(codes))
            misses = order[is_miss]
            self._learn(words, word_indices[misses], hashes[misses], positions[is_miss])

        cache_indices = np.empty(len(hashes), np.int64)
        cache_indices[order] = positions + np.cumsum(is_miss) - is_miss
        starts = self._starts[cache_indices][codes]
        counts = self._counts[cache_indices][codes]
        return (
            self._ids[arrays.concat_ranges(starts, counts)],
            arrays.lengths_to_offsets(counts)[words.offsets],
        )

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._starts = self._counts = self._ids = np.zeros(0, np.int32)

    def _learn(
        self,
        words: Spans,
        word_indices: np.ndarray,
        hashes: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        raw = words.batch.raw
        spans = zip(
            words.starts[word_indices].tolist(), words.ends[word_indices].tolist()
        )
        ids, counts = self._encode([raw[start:end].decode() for start, end in spans])
        starts = len(self._ids) + arrays.lengths_to_offsets(counts)[:-1]
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._starts = np.insert(self._starts, positions, starts)
        self._counts = np.insert(self._counts, positions, counts)
        self._ids = np.concatenate([self._ids, ids], dtype=np.int32)
