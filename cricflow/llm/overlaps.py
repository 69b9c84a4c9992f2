"""Determine which windows each shard must send to which other shard for comparison.

Comparing all pairs of shards is quadratic, and a fingerprint for every window would be several
times the size of the corpus. Windows are therefore routed in two stages:

1. A window's *anchor* (its minimizer) is the minimum hash of the half-windows inside it, so equal
   windows have equal anchors. Adjacent windows usually share an anchor and form a *segment*, which
   emits one record. If all segments of an anchor are equal, all their windows are resolved.
2. Only the distinct segments of the remaining, *conflicting* anchors emit one record per window.

A shard emits at most two records per key, and each record is paired with at most one other. With
more than ``SHARDS_PER_GROUP`` shards, records are pre-aggregated within shard groups, which forward
one record per key. This bounds the records per task even for a passage that occurs in every shard.

Fingerprints are only used for routing; the receiving shard compares the actual text. A hash
collision can therefore cause a false negative, but never a false positive.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cricflow.llm import arrays
from cricflow.llm.runtime import Columns, ddl_to_arrow_schema, to_arrow_table
from cricflow.llm.shards import Shard, Shards, pack_messages, unpack_messages
from cricflow.llm.texts import sliding_view

Records = dict[str, np.ndarray]

SHARDS_PER_GROUP = 1 << 16

_LINKS_SCHEMA = "shard int, start array<int>, count array<int>, target array<int>"

# Sentinels for the content and link target of a segment whose anchor is known to conflict.
_MIXED_CONTENT = 0
_KEY_CONFLICT = -1

# Corpus bytes per bucket of fingerprints, for segments and for windows.
_SEGMENT_BUCKET_BYTES = 16 << 20
_WINDOW_BUCKET_BYTES = 4 << 20

# Symbols hashed per chunk, sized so that the working set fits in the CPU cache.
_STRIDE = 1 << 15


class Symbols(NamedTuple):
    """A shard encoded as bytes or 64-bit hashes, with the start offset and length of each text."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Routing(ABC):
    """An operator's strategy for encoding shards as symbols and routing shared windows."""

    width: int

    # Whether routing depends on document id order. If so, records include their document id, and
    # a shard reports the first two documents containing a window rather than just the first.
    by_document = False

    def __post_init__(self):
        if self.width < 2:
            raise ValueError("A window holds at least two symbols")

    @abstractmethod
    def symbols(self, shard: Shard) -> Symbols:
        """Encode the shard as the symbols that windows are built from."""

    @abstractmethod
    def pair(self, records: Records) -> tuple[np.ndarray, np.ndarray]:
        """Return source and target indices into records sorted by key, then document or shard."""

    def settles(self, group_sizes: np.ndarray) -> np.ndarray:
        """Flag the groups of unequal segments that can be paired without per-window checks."""
        return np.zeros(len(group_sizes), bool)


def find_links(shards: Shards, routing: Routing) -> DataFrame:
    """Return messages listing what each shard must send, decoded by ``get_outgoing_passages``."""
    by_anchor = _Exchange(routing, shards.count, shards.parts_of(_SEGMENT_BUCKET_BYTES))
    by_window = _Exchange(routing, shards.count, shards.parts_of(_WINDOW_BUCKET_BYTES))

    def emit_segments(shard: Shard) -> Columns:
        symbols = routing.symbols(shard)
        return by_anchor.report(shard, symbols, _segments(symbols, routing.width))

    def emit_windows(shard: Shard, messages: pa.Table) -> Columns:
        symbols = routing.symbols(shard)
        links = unpack_messages(messages)
        conflicts = _select_records(links, links["target"] == _KEY_CONFLICT)
        return by_window.report(
            shard, symbols, _build_window_records(symbols, conflicts, routing.width)
        )

    segment_links = by_anchor.links(
        shards.map(emit_segments, by_anchor.ddl)
    ).repartition("shard")
    return segment_links.unionByName(
        by_window.links(shards.answer(segment_links, emit_windows, by_window.ddl))
    )


def get_outgoing_passages(
    messages: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, end offset and target shard of each passage a shard must send."""
    links = unpack_messages(messages)
    links = _select_records(links, links["target"] != _KEY_CONFLICT)
    window_ends = links["start"] + links["count"]
    starts, window_ends, targets = arrays.merge_spans(
        links["start"], window_ends, links["target"]
    )
    return starts, window_ends + width - 1, targets


@dataclass(frozen=True)
class _Exchange:
    """Shuffle records by key, pre-aggregating within each group of shards."""

    routing: Routing
    shards: int
    buckets: int
    group_shards: int = field(default_factory=lambda: SHARDS_PER_GROUP)

    @property
    def ddl(self) -> str:
        fields = (
            "key array<long>, content array<int>, shard array<int>, start array<int>, "
        )
        fields += "count array<int>" + ", doc_id array<long>" * self.routing.by_document
        return f"bucket int, {fields}"

    def report(self, shard: Shard, symbols: Symbols, records: Records) -> Columns:
        """Deduplicate and salt a shard's records, then pack them into messages."""
        if self.routing.by_document:
            text_indices = (
                np.searchsorted(symbols.starts, records["start"], "right") - 1
            )
            records["doc_id"] = shard.doc_ids[text_indices]
        return self._addressed(_salt_keys(_deduplicate_records(records), shard.number))

    def links(self, messages: DataFrame) -> DataFrame:
        """Resolve the messages from all shards into links."""
        is_final_level = self.group_shards >= self.shards
        next_level = replace(self, group_shards=self.group_shards * SHARDS_PER_GROUP)
        link_schema = ddl_to_arrow_schema(_LINKS_SCHEMA)
        record_schema = ddl_to_arrow_schema(self.ddl)

        def resolve_bucket(received: pa.Table) -> pa.Table:
            return to_arrow_table(
                _resolve_links(unpack_messages(received), self.routing, is_final_level),
                link_schema,
            )

        def reduce_bucket(received: pa.Table) -> pa.Table:
            records = _reduce_by_key(unpack_messages(received.drop_columns("bucket")))
            return to_arrow_table(next_level._addressed(records), record_schema)

        by_bucket = messages.repartition("bucket").groupBy("bucket")
        links = by_bucket.applyInArrow(resolve_bucket, _LINKS_SCHEMA)
        if is_final_level:
            return links
        return links.unionByName(
            next_level.links(by_bucket.applyInArrow(reduce_bucket, self.ddl))
        )

    def _addressed(self, records: Records) -> Columns:
        """Pack records into messages, bucketed by shard group and then by key range."""
        group_size = min(self.group_shards, self.shards)
        buckets_per_group = -(-self.buckets * group_size // self.shards)
        local_bucket = (records["key"] & 2**31 - 1) * buckets_per_group >> 31
        return pack_messages(
            "bucket",
            records["shard"] // group_size * buckets_per_group + local_bucket,
            records,
        )


def _select_records(records: Records, indexer: np.ndarray) -> Records:
    return {name: values[indexer] for name, values in records.items()}


def _hash_half_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash the half-window (``width / 2``, rounded up) that starts at each symbol."""
    half_width = width - width // 2
    if symbols.dtype == np.uint8 and half_width >= 8:
        packed_bytes = sliding_view(symbols.tobytes(), "<u8")[:-7].copy()
        return arrays.window_hashes(arrays.mix64(packed_bytes), half_width, covered=8)
    return arrays.window_hashes(arrays.mix64(symbols + np.uint64(1)), half_width)


def _hash_full_windows(
    half_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    return arrays.combine_hashes(half_hashes[starts], half_hashes[starts + width // 2])


def _segments(symbols: Symbols, width: int) -> Records:
    """Return the anchor, content hash, start offset and window count of each segment."""
    values, starts, lengths = symbols
    segments = []
    for chunk in arrays.slice_by_size(lengths, _STRIDE):
        offset = starts[chunk.start]
        end = starts[chunk.stop - 1] + lengths[chunk.stop - 1]
        half_hashes = _hash_half_windows(values[offset:end], width)
        anchors = arrays.sliding_min(half_hashes, width // 2 + 1)
        run_starts, counts = _split_anchor_runs(
            anchors, starts[chunk] - offset, lengths[chunk] - width + 1, width
        )
        # A segment has at most ``width`` windows, so its first and last windows cover all of it.
        boundary_hashes = [
            _hash_full_windows(half_hashes, pos, width)
            for pos in (run_starts, run_starts + counts - 1)
        ]
        content = arrays.mix64(
            arrays.combine_hashes(*boundary_hashes) + counts.astype(np.uint64)
        ).astype(np.int32)
        segments.append((anchors[run_starts], content | 1, run_starts + offset, counts))
    return dict(
        zip(("key", "content", "start", "count"), map(np.concatenate, zip(*segments)))
    )


def _split_anchor_runs(
    anchors: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text's windows into runs with the same anchor, at most ``max_length`` long."""
    starts, ends = (
        starts[window_counts > 0],
        (starts + window_counts)[window_counts > 0],
    )
    is_boundary = np.append(arrays.is_run_start(anchors), True)
    is_boundary[starts] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    in_text = ~arrays.outside_spans_mask(len(anchors), starts, ends)[boundaries[:-1]]
    run_starts = boundaries[:-1][in_text]
    run_lengths = np.diff(boundaries)[in_text]
    num_splits = -(-run_lengths // max_length)
    offsets = arrays.concat_ranges(0, num_splits) * max_length
    return run_starts.repeat(num_splits) + offsets, np.minimum(
        run_lengths.repeat(num_splits) - offsets, max_length
    )


def _build_window_records(symbols: Symbols, segments: Records, width: int) -> Records:
    """Build one record per window of the given segments, keyed by the full window hash."""
    starts, ends = arrays.merge_spans(
        segments["start"], segments["start"] + segments["count"]
    )
    counts = ends - starts
    lengths = counts + width - 1
    half_hashes = _hash_half_windows(
        symbols.values[arrays.concat_ranges(starts, lengths)], width
    )
    keys = _hash_full_windows(
        half_hashes,
        arrays.concat_ranges(arrays.lengths_to_offsets(lengths)[:-1], counts),
        width,
    )
    ones = np.ones(len(keys), np.int32)
    return {
        "key": keys,
        "content": ones,
        "start": arrays.concat_ranges(starts, counts),
        "count": ones,
    }


def _deduplicate_records(records: Records) -> Records:
    """Sort a shard's records by key and content, dropping duplicates its local search will find."""
    records = _select_records(records, np.lexsort((records["content"], records["key"])))
    is_first = arrays.is_run_start(records["key"], records["content"])
    if "doc_id" not in records:
        return _select_records(records, is_first)
    is_first_in_doc = is_first | arrays.is_run_start(records["doc_id"])
    is_first = is_first[is_first_in_doc]
    return _select_records(
        records, np.flatnonzero(is_first_in_doc)[is_first | np.roll(is_first, 1)]
    )


def _salt_keys(records: Records, shard: int) -> Records:
    """Salt the keys of a shard's sorted records where an anchor has several content hashes."""
    starts, sizes = arrays.find_runs(records["key"])
    content = records["content"]
    is_mixed = np.repeat(content[starts] != content[starts + sizes - 1], sizes)
    content[is_mixed] = _MIXED_CONTENT
    # One unsalted record is enough to signal the conflict to other shards with this anchor.
    is_mixed[starts] = False
    records["key"][is_mixed] += (records["start"][is_mixed] + 1 + (shard << 32)).view(
        np.uint64
    )
    keys = arrays.mix64(records["key"]).view(np.int64)
    return records | {"key": keys, "shard": np.full(len(keys), shard, np.int32)}


def _sort_records(records: Records) -> Records:
    rank = records.get("doc_id", records["shard"])
    order = np.lexsort((records["shard"], rank, records["content"], records["key"]))
    return _select_records(records, order)


def _reduce_by_key(records: Records) -> Records:
    """Keep the first record per key, marking it as mixed if the key's content hashes differ."""
    records = _sort_records(records)
    starts, sizes = arrays.find_runs(records["key"])
    reduced = _select_records(records, starts)
    reduced["content"][
        reduced["content"] != records["content"][starts + sizes - 1]
    ] = _MIXED_CONTENT
    return reduced


def _resolve_links(records: Records, routing: Routing, is_final_level: bool) -> Columns:
    """Build link messages for a bucket's shared or conflicting keys."""
    _, group_ids = arrays.factorize(records["key"])
    is_relevant = (np.bincount(group_ids)[group_ids] > 1) | (
        records["content"] == _MIXED_CONTENT
    )
    records = _sort_records(_select_records(records, is_relevant))

    content = records["content"]
    starts, sizes = arrays.find_runs(records["key"])
    has_mismatch = content[starts] != content[starts + sizes - 1]
    is_unresolved = has_mismatch & ~(routing.settles(sizes) & is_final_level)
    has_conflict = np.repeat(
        is_unresolved | np.logical_or.reduceat(content == _MIXED_CONTENT, starts), sizes
    )
    # Equal segments under a conflicting anchor are still paired with each other, so only one
    # representative needs per-window routing.
    is_representative = has_conflict & (
        arrays.is_run_start(records["key"], content) | (content == _MIXED_CONTENT)
    )
    group_ids = np.cumsum(arrays.is_run_start(records["key"]) | is_representative)

    sources, targets = routing.pair(records | {"key": group_ids})
    senders = _select_records(
        records, np.append(sources, np.flatnonzero(is_representative))
    )
    receivers = np.append(
        records["shard"][targets], np.full(is_representative.sum(), _KEY_CONFLICT)
    )
    links = {"start": senders["start"], "count": senders["count"], "target": receivers}
    return pack_messages("shard", senders["shard"], links)
