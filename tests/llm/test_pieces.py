"""Streaming Viterbi finds the optimal segmentation and matches SentencePiece for a BPE model."""

import random
from functools import cache
from operator import length_hint
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cricflow.llm import pieces, queries
from cricflow.llm.memo import WordCache
from cricflow.llm.tables import PIECE_MODEL, get_tokenizer_path
from cricflow.llm.texts import TextBatch
from cricflow.llm.viterbi import (
    NO_PIECE,
    BatchedViterbiSearch,
    Lattice,
    find_best_pieces,
    stream_pieces,
)
from cricflow.sources.batch import create_small_df
from tests.llm import corpora
from tests.llm.corpora import documents

# Synthetic unigram vocabulary mapping piece text to (id, log probability).
UNIGRAM = {
    "a": (1, -2.1),
    "b": (2, -2.3),
    "ab": (3, -2.9),
    "aa": (4, -3.7),
    "bab": (5, -3.1),
}


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec() -> pieces.PieceCodec:
    return pieces.PieceCodec(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())


@cache
def best_score(text: str) -> float:
    prefixes = [
        (piece, score)
        for piece, (_, score) in UNIGRAM.items()
        if text.startswith(piece)
    ]
    return (
        max(score + best_score(text[len(piece) :]) for piece, score in prefixes)
        if text
        else 0
    )


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=60), max_size=5), st.sampled_from([1, 20]))
def test_segmentation_is_optimal_with_and_without_batching(texts, copies):
    by_id = {n: (text, score) for text, (n, score) in UNIGRAM.items()}
    sequences = texts * copies
    end_ids = iter(find_best_pieces(Lattice(UNIGRAM, 0, is_merged=False), sequences))
    for sequence in sequences:
        segments = [
            by_id[piece_id]
            for _, piece_id in zip(sequence, end_ids)
            if piece_id != NO_PIECE
        ]
        assert "".join(text for text, _ in segments) == sequence
        assert sum(score for _, score in segments) == pytest.approx(
            best_score(sequence)
        )


@pytest.mark.parametrize("alphabet", ["acgt", "x", "▁=-"])
def test_long_sequence_is_emitted_incrementally_with_bounded_window(
    codec, library, alphabet
):
    text = "▁" + "".join(random.Random(1).choices(alphabet, k=3000))
    expected = library.encode(text[1:])
    max_window = 3 * codec.lattice.longest + 1

    code_points = np.array([ord(character) for character in text])
    search = BatchedViterbiSearch(
        codec.lattice, code_points, np.array([0]), np.array([len(text)])
    )
    assert [piece for piece in search.run() if piece != NO_PIECE] == expected
    assert search.widest_window <= max_window

    unread, committed = iter(text), 0
    for piece, expected_piece in zip(
        stream_pieces(codec.lattice, unread), expected, strict=True
    ):
        assert (
            piece == expected_piece
            and len(text) - length_hint(unread) - committed <= max_window
        )
        committed += codec.lattice.lengths[piece]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text(" \n=-.aeinrst▁é日🏏", max_size=80), min_size=1, max_size=4
    )
)
def test_token_ids_match_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_word_cache_overflow_does_not_change_ids():
    def encode_as_lengths(words: list[str]):
        return np.array([len(word) for word in words]), np.ones(len(words), np.int64)

    word_cache = WordCache(encode_as_lengths, most_ids=20)
    for seed in (1, 2, 1, 3):
        text = corpora.make_random_text(seed, 15)
        ids, _ = word_cache.ids_of(TextBatch.of(pa.array([text])).words())
        assert ids.tolist() == [len(word) for word in text.split()]


def test_edge_case_documents_round_trip(spark, library):
    path = get_tokenizer_path(PIECE_MODEL)
    encoded_df = pieces.encode(
        documents(spark, corpora.make_edge_case_corpus()), path, verify=True
    )
    for row in pieces.decode(
        encoded_df.withColumnRenamed("text", "given"), path
    ).collect():
        assert (row.ids, row.n_tokens) == (
            library.encode(row.given or ""),
            len(row.ids),
        )
        assert row.round_trip and row.text == (row.given or "")


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *word_ids, None, 2],
        [lead_byte_id],
        [*word_ids, -1, 10**6],
    ]
    df = create_small_df(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    rows = sorted(pieces.decode(df, get_tokenizer_path(PIECE_MODEL)).collect())
    decoded = [row.text for row in rows]
    assert decoded == ["", "", "word", "�", "word" + pieces.UNKNOWN_TEXT * 2]


def test_corpus_piece_ids_match_sentencepiece(spark, data_dir, library):
    rows = queries.piece_ids(spark, data_dir).collect()
    actual = {row.doc_id: (row.ids, row.round_trip) for row in rows}
    assert actual == {
        n: (library.encode(text), True) for n, text in corpora.read_documents(data_dir)
    }
