"""Positional inverted index segments, with phrase and proximity search.

Word positions are zero-based and run across all documents in a segment. For each term, the segment
stores a postings list: the term's positions in ascending order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cricflow.llm import arrays
from cricflow.llm.runtime import Columns
from cricflow.llm.texts import Spans, TextBatch

SEGMENT_SCHEMA = (
    "doc_words array<long>, terms binary, frequencies binary, postings binary"
)
WINDOWS_SCHEMA = (
    "vocabulary binary, codes binary, starts binary, lengths binary, queries binary"
)

# Terms are runs of ASCII letters, digits and non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_CANDIDATE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Windows:
    """Query n-grams to search for, defined by their ``starts`` and ``lengths`` in ``terms``."""

    terms: pa.DictionaryArray
    starts: np.ndarray
    lengths: np.ndarray
    queries: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> "Windows":
        """Build sliding windows of ``width`` terms over each text.

        A shorter text yields a single window, or none if it has no terms.
        """
        words = _terms(texts)
        counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        queries = arrays.lengths_to_run_ids(counts)
        lengths = np.minimum(words.counts, width)[queries]
        return cls(words.strings().dictionary_encode(), starts, lengths, queries)

    @classmethod
    def from_row(cls, row: pa.RecordBatch) -> "Windows":
        """Deserialize windows from a row produced by ``to_row``."""
        vocabulary = TextBatch.of(row["vocabulary"]).words(b" ").strings()
        codes, *window_fields = (
            np.frombuffer(row[name][0].as_buffer(), "<u4").astype(np.int64)
            for name in ("codes", "starts", "lengths", "queries")
        )
        return cls(pa.DictionaryArray.from_arrays(codes, vocabulary), *window_fields)

    def to_row(self) -> Columns:
        """Serialize the windows as a single ``WINDOWS_SCHEMA`` row."""
        return {
            "vocabulary": [b" ".join(self.terms.dictionary.to_pylist())],
            "codes": [self.terms.indices.to_numpy().astype("<u4").tobytes()],
            "starts": [self.starts.astype("<u4").tobytes()],
            "lengths": [self.lengths.astype("<u4").tobytes()],
            "queries": [self.queries.astype("<u4").tobytes()],
        }


def build_segment(texts: pa.Array) -> Columns:
    """Index a batch of texts into a single ``SEGMENT_SCHEMA`` row."""
    words = _terms(texts)
    encoded = words.strings().dictionary_encode()
    codes = encoded.indices.to_numpy()
    sorted_postings = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    terms = arrays.to_list_array([0, len(encoded.dictionary)], encoded.dictionary)
    return {
        "doc_words": arrays.to_list_array([0, len(texts)], words.counts),
        "terms": pc.binary_join(terms, pa.scalar(b" ", pa.large_binary())),
        "frequencies": [np.bincount(codes).astype("<u4").tobytes()],
        "postings": [sorted_postings.astype("<u4").tobytes()],
    }


class Segment:
    """A searchable index segment loaded from a stored row."""

    def __init__(self, row: pa.RecordBatch):
        self._doc_offsets = arrays.lengths_to_offsets(
            row["doc_words"].flatten().to_numpy()
        )
        self._terms = TextBatch.of(row["terms"]).words(b" ").strings()
        frequencies, postings = (
            np.frombuffer(row[name][0].as_buffer(), "<u4")
            for name in ("frequencies", "postings")
        )
        self._frequencies = frequencies.astype(np.int64)
        self._term_offsets = arrays.lengths_to_offsets(frequencies)
        # Pack all postings lists into one sorted array so one binary search can probe many lists.
        self._postings = arrays.lengths_to_run_ids(frequencies) << 32 | postings

    def search(self, windows: Windows, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (start, end, document, query) for word spans that match the windows.

        A match contains a window's terms in order, with at most ``slop`` other words between them,
        and contains no shorter match. Within a batch, overlapping matches of a query are merged.
        """
        query_codes = (
            pc.index_in(self._terms, windows.terms.dictionary).fill_null(-1).to_numpy()
        )
        query_to_segment = np.full(len(windows.terms.dictionary) + 1, -1)
        query_to_segment[query_codes] = np.arange(len(query_codes))
        codes = query_to_segment[windows.terms.indices.to_numpy()]
        missing_cumsum = arrays.lengths_to_offsets(codes < 0)
        has_all_terms = (
            missing_cumsum[windows.starts]
            == missing_cumsum[windows.starts + windows.lengths]
        )

        for length in np.unique(windows.lengths[has_all_terms]).tolist():
            window_ids = np.flatnonzero(has_all_terms & (windows.lengths == length))
            terms = codes[windows.starts[window_ids, None] + np.arange(length)]
            candidate_counts = self._frequencies[terms].min(axis=1)
            for batch in arrays.slice_by_size(candidate_counts, _CANDIDATE_BATCH_SIZE):
                rows, starts, ends = self._matches(terms[batch], slop)
                documents = np.searchsorted(self._doc_offsets, starts, "right") - 1
                is_within_doc = ends <= self._doc_offsets[documents + 1]
                doc_starts = self._doc_offsets[documents]
                queries = windows.queries[window_ids[batch]][rows]
                matches = (starts - doc_starts, ends - doc_starts, documents, queries)
                yield arrays.merge_spans(*[values[is_within_doc] for values in matches])

    def _matches(
        self, terms: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, start, end) for every match of each row of ``terms``.

        Candidate starts are the rarest term's postings minus its offset in the window. They are
        then filtered against the postings of the remaining terms, in ascending frequency order.
        """
        n_windows, length = terms.shape
        frequency_order = np.argsort(self._frequencies[terms], axis=1, stable=True)
        rarest = terms[np.arange(n_windows), frequency_order[:, 0]]
        rows = arrays.lengths_to_run_ids(self._frequencies[rarest])
        anchors = arrays.concat_ranges(
            self._term_offsets[rarest], self._frequencies[rarest]
        )
        starts = (self._postings[anchors] & 2**32 - 1) - frequency_order[rows, 0]
        for rank in range(1, length):
            offsets = frequency_order[rows, rank]
            expected = starts + offsets
            is_within_slop = (
                self._next(terms[rows, offsets], expected - slop) <= expected + slop
            )
            rows, starts = rows[is_within_slop], starts[is_within_slop]
        if not slop:
            return rows, starts, starts + length

        # Try each possible position of the first term, then greedily match each following term.
        rows, starts = (
            rows.repeat(slop + 1),
            (starts[:, None] - np.arange(slop + 1)).ravel(),
        )
        ends, next_ends = (
            self._earliest_ends(terms[rows], pos) for pos in (starts, starts + 1)
        )
        is_match = (ends - starts <= length + slop) & (ends < next_ends)
        return rows[is_match], starts[is_match], ends[is_match]

    def _earliest_ends(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        for column in terms.T:
            starts = self._next(column, starts) + 1
        return starts

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after its position, or an out-of-range sentinel."""
        sentinel = 2**32 - 1
        keys = terms << 32 | np.clip(positions, 0, sentinel)
        postings = self._postings.take(
            np.searchsorted(self._postings, keys), mode="clip"
        )
        return np.where(
            (postings >= keys) & (postings >> 32 == terms),
            postings & sentinel,
            sentinel,
        )


def _terms(texts: pa.Array | pa.ChunkedArray) -> Spans:
    return TextBatch.of(texts).lower().words(SEPARATORS)
