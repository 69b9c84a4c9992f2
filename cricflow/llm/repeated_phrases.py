"""Remove phrases that already occur in an earlier document, using Aho-Corasick automata.

Fingerprints identify repeated passages, and each passage is sent from an earlier document to the
shards that repeat it. Each shard compiles the received passages into one automaton and scans all
its documents with it. Only exact word-for-word matches found by the automaton are removed.
"""

import ahocorasick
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
from cricflow.llm.texts import Spans, TextBatch

_PASSAGES_SCHEMA = "shard int, passage array<binary>, holder array<long>"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start long, end long>>"

# The automaton scans a state's transitions linearly, so keep the alphabet small.
_LETTER_BITS = 5


def remove_repeated_phrases(
    docs: DataFrame, window_words: int = 13, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation; a window is
    ``window_words`` consecutive words of the input. Adds ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans`` (zero-based word offsets, end exclusive). The remaining text
    keeps its original whitespace.

    A null text stays null and has no words. Repeats within a document or between rows with the same
    id are kept. Rows with a null id sort last, so they never cause removals from other rows.
    """
    shards = Shards(docs, shard_bytes)

    def send_passages(shard: Shard, links: pa.Table) -> Columns:
        words = shard.texts.words()
        starts, ends, targets = get_outgoing_passages(links, window_words)
        starts, ends = words.starts[starts], words.ends[ends - 1]
        texts = [
            shard.texts.raw[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        source_ids = shard.doc_ids[shard.texts.text_at(starts)]
        return pack_messages(
            "shard",
            targets,
            {"passage": pa.array(texts, pa.binary()), "holder": source_ids},
        )

    def remove_phrases(shard: Shard, messages: pa.Table) -> Columns:
        words = shard.texts.words()
        passages = TextBatch.of(pc.list_flatten(messages["passage"])).words()
        source_ids = pc.list_flatten(messages["holder"]).to_numpy()
        phrase_starts = _select_covering_phrases(
            words, shard.doc_ids, passages, source_ids, window_words
        )
        starts, passage_indices = _find_occurrences(
            words, passages, phrase_starts, window_words
        )
        starts = starts[
            source_ids[passage_indices] < shard.doc_ids[words.owners[starts]]
        ]
        spans = arrays.merge_spans(starts, starts + window_words, words.owners[starts])
        return _remove_word_spans(shard, words, *spans)

    links = find_links(shards, _PredecessorRouting(window_words))
    passages = shards.answer(links, send_passages, _PASSAGES_SCHEMA)
    return shards.with_columns(passages, remove_phrases, _RESULT_SCHEMA)


class _PredecessorRouting(Routing):
    """Among documents that share a window, route it to each from its predecessor in id order."""

    by_document = True

    def symbols(self, shard: Shard) -> Symbols:
        words = shard.texts.words()
        return Symbols(words.hashes(), words.offsets[:-1], words.counts)

    def pair(self, records: Records) -> tuple[np.ndarray, np.ndarray]:
        doc_run_starts = np.repeat(*arrays.find_runs(records["key"], records["doc_id"]))
        targets = np.flatnonzero(~arrays.is_run_start(records["key"])[doc_run_starts])
        return doc_run_starts[targets] - 1, targets


def _select_covering_phrases(
    words: Spans,
    doc_ids: np.ndarray,
    passages: Spans,
    source_ids: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the start offsets of just enough passage windows to cover every repeat.

    A repeat is a run of a document's windows whose fingerprints were received from a smaller id.
    """
    remote_starts, remote_hashes = _fingerprint_windows(passages, width)
    source_order = np.argsort(source_ids[passages.owners[remote_starts]], stable=True)
    local_starts, local_hashes = _fingerprint_windows(words, width)
    matches = (
        pc.index_in(local_hashes, pa.array(remote_hashes[source_order]))
        .fill_null(-1)
        .to_numpy()
    )
    local_starts = local_starts[matches >= 0]
    remote_starts = remote_starts[source_order[matches[matches >= 0]]]
    is_repeat = (
        source_ids[passages.owners[remote_starts]] < doc_ids[words.owners[local_starts]]
    )
    local_starts = local_starts[is_repeat]
    remote_starts = remote_starts[is_repeat]

    _, run_lengths = arrays.find_runs(local_starts - np.arange(len(local_starts)))
    run_positions = arrays.concat_ranges(0, run_lengths)
    return np.unique(
        remote_starts[(run_positions % width == 0) | (np.roll(run_positions, -1) == 0)]
    )


def _fingerprint_windows(words: Spans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the fingerprint of every window."""
    hashes = arrays.window_hashes(words.hashes(), width)
    starts = np.flatnonzero(words.owners[: len(hashes)] == words.owners[width - 1 :])
    return starts, hashes[starts]


def _find_occurrences(
    words: Spans, passages: Spans, phrase_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and source passage index of every phrase match in ``words``.

    All phrases have the same length, so the automaton is shallow and at most one ends at any word.
    """
    if not len(phrase_starts):
        return phrase_starts, phrase_starts
    vocabulary = passages.strings().unique()
    code_length = -(-len(vocabulary).bit_length() // _LETTER_BITS)
    encoded = _encode_words_as_letters(passages, vocabulary, code_length)
    automaton = ahocorasick.Automaton()
    for start, passage_index in zip(
        phrase_starts.tolist(), passages.owners[phrase_starts].tolist()
    ):
        automaton.add_word(
            encoded[start * code_length : (start + width) * code_length], passage_index
        )
    automaton.make_automaton()

    matches = np.fromiter(
        automaton.iter(_encode_words_as_letters(words, vocabulary, code_length)),
        (np.int64, 2),
    )
    starts = matches[:, 0] // code_length - width + 1
    is_within_doc = words.owners[starts] == words.owners[starts + width - 1]
    return starts[is_within_doc], matches[is_within_doc, 1]


def _encode_words_as_letters(
    words: Spans, vocabulary: pa.Array, code_length: int
) -> str:
    """Encode each word's vocabulary index as ``code_length`` letters, one alphabet per position."""
    codes = (
        pc.index_in(words.strings(), vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    encoded = np.empty((len(codes), code_length), np.uint8)
    for position in range(code_length):
        digits = (codes >> _LETTER_BITS * position) & (2**_LETTER_BITS - 1)
        encoded[:, position] = digits + (position + 1 << _LETTER_BITS)
    return encoded.tobytes().decode("latin-1")


def _remove_word_spans(
    shard: Shard,
    words: Spans,
    starts: np.ndarray,
    ends: np.ndarray,
    doc_indices: np.ndarray,
) -> Columns:
    """Remove the given word spans from their documents and return the result columns."""
    texts = shard.texts
    first_words = words.offsets[doc_indices]
    # Also remove a span's trailing whitespace, or its leading whitespace if it ends the text.
    is_last = ends == words.offsets[doc_indices + 1]
    prev_ends = np.where(
        starts == first_words, texts.offsets[doc_indices], words.ends[starts - 1]
    )
    byte_starts = np.where(is_last, prev_ends, words.starts[starts])
    byte_ends = np.where(
        is_last,
        texts.offsets[doc_indices + 1] - 1,
        words.starts.take(ends, mode="clip"),
    )
    cleaned_texts = texts.keeping(
        arrays.outside_spans_mask(len(texts.raw), byte_starts, byte_ends)
    )
    spans = arrays.group_spans_by_row(
        doc_indices, len(texts), starts - first_words, ends - first_words
    )
    return {
        "text": pc.if_else(shard.rows["text"].is_valid(), cleaned_texts, None),
        "n_words": words.counts,
        "n_removed": np.bincount(doc_indices, ends - starts, len(texts)),
        "removed_spans": spans,
    }
