"""A wavelet matrix that stores an id sequence as bit planes and supports access, rank and select.

The first plane holds the most significant bit of every id. Each subsequent plane holds the next
bit, after a stable partition of the ids by the previous bit, zeros first. Equal ids therefore end
up contiguous, and a position can be mapped between planes by counting bits. A rank directory with
the cumulative popcount before each 512-bit block limits each count to one block, at a space
overhead of 1/16.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

BLOCK_BITS = 512

_WORDS_PER_BLOCK = BLOCK_BITS // 64
_IDS_PER_CHUNK = 1 << 16
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


@dataclass(frozen=True)
class WaveletMatrix:
    """``planes`` holds words by level and block; ``directory`` counts ones before each block."""

    size: int
    planes: np.ndarray
    directory: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from non-negative ids, with one plane per bit of the largest id."""
        levels = max(int(ids.max(initial=0)).bit_length(), 1)
        ids = ids.astype(np.min_scalar_type(2**levels - 1))
        planes = np.zeros(
            (levels, (len(ids) // BLOCK_BITS + 1) * BLOCK_BITS // 8), np.uint8
        )
        for level, plane in enumerate(planes):
            is_one = ids & (1 << levels - 1 - level) != 0
            plane[: -(-len(ids) // 8)] = np.packbits(is_one, bitorder="little")
            if level + 1 < levels:
                mask_chunks = product((~is_one, is_one), _chunk_slices(len(ids)))
                ids = np.concatenate(
                    [ids[chunk].compress(mask[chunk]) for mask, chunk in mask_chunks]
                )
        planes = planes.view("<u8").reshape(levels, -1, _WORDS_PER_BLOCK)
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(ids), planes, (popcounts.cumsum(axis=1) - popcounts).astype("<u4")
        )

    @classmethod
    def from_bytes(cls, size: int, planes: bytes, directory: bytes) -> "WaveletMatrix":
        """Load a matrix of ``size`` ids as zero-copy views of its two serialized arrays."""
        num_blocks = size // BLOCK_BITS + 1
        words = np.frombuffer(planes, "<u8").reshape(-1, num_blocks, _WORDS_PER_BLOCK)
        return cls(size, words, np.frombuffer(directory, "<u4").reshape(-1, num_blocks))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.ravel()[positions >> 6].view(np.int64) >> (positions & 63) & 1
            ids = ids << 1 | bits
            positions = self._down(level, positions, bits)
        return ids

    def rank(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of each id before the corresponding position in ``ends``."""
        starts, stops = (
            self._final_places(ids, pos) for pos in (np.zeros_like(ends), ends)
        )
        return (stops - starts) * (ids >> len(self.planes) == 0)

    def select(self, token_id: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of an id, which must exist."""
        positions = (
            self._final_places(np.array([token_id]), np.array([0])) + occurrences
        )
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = token_id >> shift & 1
            positions = self._nth(level, bit, positions - bit * self._zeros(level))
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the partitions, starting from the last plane."""
        ids = np.zeros(self.size, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.size, bitorder="little"
            )
            ids = _invert_bit_partition(ids, bits.view(bool)) if shift else ids
            ids |= bits.astype(ids.dtype) << shift
        return ids

    def _ones_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(positions, BLOCK_BITS)
        masks = _LOW_BIT_MASKS.take(
            offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), mode="clip"
        )
        popcounts = np.bitwise_count(self.planes[level, blocks] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self.directory[level, blocks] + popcounts

    def _zeros(self, level: int) -> int:
        return self.size - int(self._ones_before(level, np.array([self.size]))[0])

    def _down(self, level: int, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        ones = self._ones_before(level, positions)
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _final_places(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level in range(len(self.planes)):
            positions = self._down(
                level, positions, ids >> len(self.planes) - 1 - level & 1
            )
        return positions

    def _nth(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Locate the nth ``bit`` in a plane by searching for its block, word and bit offset."""
        block_ranks = self.directory[level].astype(np.int64)
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * BLOCK_BITS - block_ranks
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.planes[level, blocks] if bit else ~self.planes[level, blocks]
        remaining = ranks - block_ranks[blocks]
        rows = np.arange(len(ranks))

        popcounts = np.bitwise_count(words).astype(np.int64)
        word_idx = (popcounts.cumsum(axis=1) <= remaining[:, None]).sum(axis=1)
        remaining -= (popcounts.cumsum(axis=1) - popcounts)[rows, word_idx]
        words = words[rows, word_idx]
        bit_idx = np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_idx += step * (
                np.bitwise_count(words & _LOW_BIT_MASKS[bit_idx + step]) <= remaining
            )
        return blocks * BLOCK_BITS + word_idx * 64 + bit_idx


def _chunk_slices(size: int) -> list[slice]:
    return [
        slice(start, start + _IDS_PER_CHUNK) for start in range(0, size, _IDS_PER_CHUNK)
    ]


def _invert_bit_partition(ids: np.ndarray, is_one: np.ndarray) -> np.ndarray:
    """Restore the original order of ids that were stably partitioned by ``is_one``."""
    restored, offset = np.empty_like(ids), 0
    for mask, chunk in product((~is_one, is_one), _chunk_slices(len(ids))):
        indices = np.flatnonzero(mask[chunk])
        restored[chunk][indices] = ids[offset : offset + len(indices)]
        offset += len(indices)
    return restored
