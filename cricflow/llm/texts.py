"""Text batches stored as one contiguous buffer for vectorized splitting and hashing in NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cricflow.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    slice_by_size,
)

# Terminates each text in a batch. This byte never occurs in UTF-8, so matches cannot span texts.
END_MARKER = b"\xff"

WHITESPACE = b" \t\n\x0b\x0c\r"

_MAX_VECTORIZED_HASH_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LENGTH_SEEDS = mix64(np.arange(1, _MAX_VECTORIZED_HASH_BYTES + 2, dtype=np.uint64))


def sliding_view(data: bytes, dtype: str) -> np.ndarray:
    """Return an overlapping view with one ``dtype`` item per byte offset, zero-padded at the end."""
    padded = data + bytes(np.dtype(dtype).itemsize)
    return np.ndarray(len(data), dtype, padded, strides=1)


@dataclass(frozen=True)
class TextBatch:
    """UTF-8 texts terminated by ``END_MARKER``; ``offsets`` holds each start, then the total size."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "TextBatch":
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        items = pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()
        sizes = np.fromiter(map(len, items), np.int64, len(items))
        return cls(END_MARKER.join([*items, b""]), lengths_to_offsets(sizes + 1))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        """The buffer as a uint8 array."""
        return np.frombuffer(self.raw, np.uint8)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes, excluding the end marker."""
        return np.diff(self.offsets) - 1

    def lower(self) -> "TextBatch":
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(self.raw.lower(), self.offsets)

    def parts(self, max_bytes: int) -> Iterator["TextBatch"]:
        """Yield consecutive sub-batches of whole texts, up to ``max_bytes`` or one larger text."""
        for rows in slice_by_size(np.diff(self.offsets), max_bytes):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield TextBatch(self.raw[offsets[0] : offsets[-1]], offsets - offsets[0])

    def is_one_of(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that appear in ``byte_values``."""
        return np.frombuffer(
            self.raw.translate(bytes(b in byte_values for b in range(256))), bool
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self, separators: bytes = WHITESPACE) -> "Spans":
        """Split the texts on ``separators`` and return the non-empty spans."""
        boundaries = np.flatnonzero(
            np.diff(self.is_one_of(separators + END_MARKER), prepend=True)
        )
        return Spans(self, boundaries[::2].copy(), boundaries[1::2].copy())

    def keeping(self, mask: np.ndarray) -> pa.Array:
        """Filter the bytes of each text by ``mask``, which must retain every ``END_MARKER``."""
        return pa.array(self.data[mask].tobytes().split(END_MARKER)[:-1], pa.binary())


@dataclass(frozen=True)
class Spans:
    """Sorted, non-overlapping byte ranges in a batch, such as words or lines."""

    batch: TextBatch
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, selection: np.ndarray) -> "Spans":
        return Spans(self.batch, self.starts[selection], self.ends[selection])

    @cached_property
    def offsets(self) -> np.ndarray:
        """The number of spans before each text, followed by the total span count."""
        return np.searchsorted(self.starts, self.batch.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return lengths_to_run_ids(self.counts)

    def strings(self) -> pa.Array:
        """Return the bytes of each span as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.batch.raw)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.batch.raw)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span, vectorized in 8-byte blocks for short spans."""
        raw = self.batch.raw
        lengths = self.ends - self.starts
        words64 = sliding_view(raw, "<u8")
        seeds = _LENGTH_SEEDS.take(lengths, mode="clip")
        hashes = mix64(
            seeds ^ (words64[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        )
        active = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
            remaining_bytes = lengths[active] - offset
            blocks = words64[self.starts[active] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[active] = mix64(hashes[active] ^ blocks)
            active = active[remaining_bytes > 8]
        long_spans = zip(self.starts[active].tolist(), self.ends[active].tolist())
        hashes[active] = [
            xxhash.xxh3_64_intdigest(raw[start:end]) for start, end in long_spans
        ]
        return hashes
