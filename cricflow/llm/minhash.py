"""Sets of word shingles and their MinHash signatures."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cricflow.llm import arrays
from cricflow.llm.texts import TextBatch

# A signature stores each minimum hash as a label: its value modulo the largest 16-bit prime.
LABEL = np.dtype("<u2")
_LABEL_MODULUS = 65_521

_SHINGLE_BATCH_SIZE = 512
_CHUNK_BYTES = 1 << 18


def iter_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased. A text with fewer than ``width`` words has one shingle, and a text
    with no words has none.
    """
    for chunk in TextBatch.of(texts).lower().parts(_CHUNK_BYTES):
        words = chunk.words()
        hashes = words.hashes()
        shingles = arrays.mix64(arrays.window_hashes(hashes, width))
        for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
            if count < width:
                yield arrays.mix64(
                    arrays.window_hashes(hashes[start : start + count], count)
                )
            else:
                sorted_shingles = np.sort(shingles[start : start + count - width + 1])
                yield sorted_shingles[arrays.is_run_start(sorted_shingles)]


class MinHasher:
    """Compute MinHash signatures of ``size`` labels, one per permutation."""

    def __init__(self, size: int):
        seeds = arrays.mix64(np.arange(1, size + 1, dtype=np.uint64))
        self._factors = seeds.astype(np.uint32) | 1
        self._addends = (seeds >> 32).astype(np.uint32)

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature of a shingle set.

        The probability that two sets match on a label is at least their Jaccard similarity.
        """
        min_hashes = np.full(len(self._factors), 2**32 - 1, np.uint32)
        for offset in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            values = shingles[offset : offset + _SHINGLE_BATCH_SIZE, None].astype(
                np.uint32
            )
            permuted = values * self._factors
            permuted += self._addends
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes % _LABEL_MODULUS).astype(LABEL).tobytes()


def decode_signatures(signatures: pa.Array, size: int) -> np.ndarray:
    """Decode full or partial signatures into a matrix with ``size`` labels per row."""
    return np.frombuffer(b"".join(signatures.to_pylist()), LABEL).reshape(-1, size)
