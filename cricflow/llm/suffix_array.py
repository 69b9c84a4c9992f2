"""Build the suffix array and longest common prefix (LCP) array for one shard."""

import numpy as np

from cricflow.llm.arrays import is_run_start
from cricflow.llm.texts import sliding_view

# Byte budget for one vectorized suffix comparison step.
_COMPARE_BATCH_BYTES = 1 << 22


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last byte must be nonzero.

    Uses Larsson-Sadakane prefix doubling: suffixes are grouped by their leading bytes and ranked
    by group position. Each pass sorts only the groups that still contain ties, using the rank of
    the suffix that follows the sorted prefix, which doubles the sorted prefix length.
    """
    size = len(data)
    index_bits = size.bit_length()
    prefix_len = min((63 - index_bits) // 8, 7)
    slots = np.arange(size)
    suffixes = slots
    keys = (sliding_view(data, ">u8") >> 64 - 8 * prefix_len).view(np.int64)
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.uint32)
    while len(slots):
        keys, suffixes = _sort_by_key(keys, suffixes, index_bits)
        suffix_array[slots] = suffixes
        is_group_start = is_run_start(keys)
        group_starts = np.maximum.accumulate(slots * is_group_start)
        ranks[suffixes] = group_starts.astype(np.uint32) + 1

        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_starts[unsorted]
        keys <<= index_bits
        keys |= ranks.take(suffixes + prefix_len, mode="clip")
        prefix_len *= 2
    return suffix_array


def compute_lcp(data: bytes, suffix_array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in the suffix array and their LCP length, in text order.

    As in Kasai's algorithm, the end position of the common prefix never decreases in text order.
    It is unchanged when a suffix and its predecessor are preceded by the same byte. Only the other
    (irreducible) suffixes are compared, and a running maximum forward-fills their end positions.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array[:1]] = size
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    prev_bytes = np.frombuffer(b"\0" + data, np.uint8)
    is_irreducible = prev_bytes[:-1] != prev_bytes[predecessors]
    is_irreducible[:1] = True
    is_irreducible[predecessors == 0] = True
    irreducible = np.flatnonzero(is_irreducible)

    positions = np.arange(size)
    match_ends = positions.copy()
    match_ends[irreducible] += _compute_match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return predecessors, np.maximum.accumulate(match_ends) - positions


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs that fit in an int64 are packed, which sorts much faster."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits
    packed |= values
    packed.sort()
    return packed >> value_bits, packed & (1 << value_bits) - 1


def _compute_match_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing larger blocks as fewer pairs remain."""
    words64 = sliding_view(data + b"\0", "<u8").copy()
    max_lengths = len(data) - np.maximum(left, right)
    lengths = _count_trailing_zero_bytes(words64[left] ^ words64[right]).astype(
        np.int64
    )
    active, num_words = np.flatnonzero(lengths == 8), 1
    while len(active):
        offsets = lengths[active] + 8 * np.arange(num_words)[:, None]
        left_words, right_words = (
            words64.take(starts[active] + offsets, mode="clip")
            for starts in (left, right)
        )
        matched_bytes = _count_trailing_zero_bytes(left_words ^ right_words)
        is_full_match = (
            np.logical_and.accumulate(matched_bytes == 8)
            if num_words > 1
            else matched_bytes == 8
        )
        lengths[active] += matched_bytes[0] + (
            matched_bytes[1:] * is_full_match[:-1]
        ).sum(axis=0, dtype=np.int64)
        active = active[is_full_match[-1]]
        active = active[lengths[active] < max_lengths[active]]
        num_words = max(
            min(2 * num_words, _COMPARE_BATCH_BYTES // 8 // max(len(active), 1)), 1
        )
    return np.minimum(lengths, max_lengths)


def _count_trailing_zero_bytes(values: np.ndarray) -> np.ndarray:
    """Count the trailing (least significant) zero bytes of each 64-bit value."""
    return np.bitwise_count(~values & (values - np.uint64(1))) >> 3
