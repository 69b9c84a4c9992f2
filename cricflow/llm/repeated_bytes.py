"""Exact substring deduplication: remove long repeated byte sequences using suffix arrays.

Each shard builds a suffix array, in which local repeats are adjacent suffixes with a long common
prefix. To find repeats across shards, each shard receives candidate passages from other shards
and looks up their suffixes in its own array by binary search.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cricflow.llm import arrays
from cricflow.llm.overlaps import (
    Records,
    Routing,
    Symbols,
    find_links,
    get_outgoing_passages,
)
from cricflow.llm.runtime import Columns
from cricflow.llm.shards import Shard, Shards, pack_messages
from cricflow.llm.suffix_array import compute_lcp, build_suffix_array
from cricflow.llm.texts import TextBatch, sliding_view

_PASSAGES_SCHEMA = "shard int, passage array<binary>"
_RESULT_SCHEMA = (
    "kept_bytes binary, n_bytes long, n_removed long, "
    "removed_spans array<struct<start long, end long>>"
)

# Bytes of remote substrings to materialize per binary search batch.
_SEARCH_CHUNK_BYTES = 1 << 20


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that occurs more than once.

    All occurrences are removed, including the first, even if they are in the same document, overlap
    or are in duplicate rows. Matches never cross document boundaries, and ids are ignored. Adds
    ``kept_bytes`` (binary, since a span may end mid-character), ``n_bytes``, ``n_removed`` and the
    maximal ``removed_spans`` (zero-based byte offsets, end exclusive). A null text has no bytes.

    Each task needs roughly 100 times ``shard_bytes`` of memory.
    """
    shards = Shards(docs, shard_bytes)

    def send_passages(shard: Shard, links: pa.Table) -> Columns:
        starts, ends, targets = get_outgoing_passages(links, min_bytes)
        texts = [
            shard.texts.raw[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return pack_messages(
            "shard", targets, {"passage": pa.array(texts, pa.binary())}
        )

    def remove_repeats(shard: Shard, messages: pa.Table) -> Columns:
        texts = shard.texts
        remote = TextBatch.of(pc.list_flatten(messages["passage"]))
        starts, ends = _find_repeated_spans(texts, remote, min_bytes)
        doc_indices = texts.text_at(starts)
        base = texts.offsets[doc_indices]
        return {
            "kept_bytes": texts.keeping(
                arrays.outside_spans_mask(len(texts.raw), starts, ends)
            ),
            "n_bytes": texts.sizes,
            "n_removed": np.bincount(doc_indices, ends - starts, len(texts)),
            "removed_spans": arrays.group_spans_by_row(
                doc_indices, len(texts), starts - base, ends - base
            ),
        }

    links = find_links(shards, _RingRouting(min_bytes))
    passages = shards.answer(links, send_passages, _PASSAGES_SCHEMA)
    return shards.with_columns(passages, remove_repeats, _RESULT_SCHEMA)


class _RingRouting(Routing):
    """Arrange the shards that share a key in a ring, where each sends its windows to the next."""

    def symbols(self, shard: Shard) -> Symbols:
        return Symbols(shard.texts.data, shard.texts.offsets[:-1], shard.texts.sizes)

    def pair(self, records: Records) -> tuple[np.ndarray, np.ndarray]:
        starts, sizes = arrays.find_runs(records["key"])
        sources = np.arange(sizes.sum())
        targets = sources + 1
        targets[starts + sizes - 1] = starts
        return sources[sources != targets], targets[sources != targets]

    def settles(self, group_sizes: np.ndarray) -> np.ndarray:
        # In a two-shard ring, each shard receives all of the other's windows.
        return group_sizes == 2


def _find_repeated_spans(
    texts: TextBatch, remote: TextBatch, width: int
) -> tuple[np.ndarray, ...]:
    """Return the maximal spans covered by substrings repeated locally or in the remote passages."""
    suffix_array = build_suffix_array(texts.raw)
    neighbours, lcp = compute_lcp(texts.raw, suffix_array)
    is_repeat = lcp >= width
    is_repeat[neighbours[is_repeat]] = True
    is_repeat |= _mark_foreign_matches(remote, texts, suffix_array, width)

    text_ends = texts.offsets[1:]
    tail_starts = np.maximum(text_ends - width, texts.offsets[:-1])
    is_repeat &= arrays.outside_spans_mask(len(texts.raw), tail_starts, text_ends)
    boundaries = np.flatnonzero(np.diff(is_repeat, prepend=False))
    return arrays.merge_spans(boundaries[::2], boundaries[1::2] + width - 1)


def _mark_foreign_matches(
    remote: TextBatch, texts: TextBatch, suffix_array: np.ndarray, width: int
) -> np.ndarray:
    """Mark the start of one local occurrence of each remote substring found in ``texts``."""
    local_view = sliding_view(texts.raw, f"S{width}")
    remote_view = sliding_view(remote.raw, f"S{width}")
    batch_size = max(_SEARCH_CHUNK_BYTES // width, 1)

    def find_positions(starts: np.ndarray) -> np.ndarray:
        positions = np.empty(len(starts), np.int64)
        for i in range(0, len(starts), batch_size):
            queries = remote_view[starts[i : i + batch_size]]
            nearest = suffix_array.take(
                np.searchsorted(local_view, queries, sorter=suffix_array), mode="clip"
            )
            positions[i : i + batch_size] = np.where(
                local_view[nearest] == queries, nearest, -1
            )
        return positions

    # A block's first and last windows overlap. If both match with the same alignment, so do all
    # the windows between them.
    stride = width // 2
    n_windows = remote.sizes - width + 1
    n_blocks = -(-n_windows // stride)
    block_offsets = arrays.concat_ranges(0, n_blocks) * stride
    block_starts = remote.offsets[:-1].repeat(n_blocks) + block_offsets
    counts = np.minimum(n_windows.repeat(n_blocks) - block_offsets, stride)
    positions = find_positions(block_starts)
    is_full_match = (positions >= 0) & (
        find_positions(block_starts + counts - 1) == positions + counts - 1
    )

    is_match = np.zeros(len(texts.raw), bool)
    is_match[arrays.concat_ranges(positions[is_full_match], counts[is_full_match])] = (
        True
    )
    positions = find_positions(
        arrays.concat_ranges(block_starts[~is_full_match], counts[~is_full_match])
    )
    is_match[positions[positions >= 0]] = True
    return is_match
