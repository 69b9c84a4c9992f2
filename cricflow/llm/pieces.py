"""Encode texts as SentencePiece token ids with streaming Viterbi, and decode ids back to text.

The sentencepiece package is used only to load the model file and normalise the texts.
"""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cricflow.llm import arrays
from cricflow.llm.memo import WordCache
from cricflow.llm.runtime import Columns, prepare_session, with_text_columns
from cricflow.llm.texts import END_MARKER, Spans, TextBatch, sliding_view
from cricflow.llm.viterbi import NO_PIECE, Lattice, find_best_pieces

# SentencePiece's placeholders for a space inside a piece and an unknown piece in decoded text.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

_CHUNK_BYTES = 1 << 20
_LANE_BATCH_SIZE = 20_000


def encode(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Tokenize ``text``, adding ``ids``, ``n_tokens`` and, if ``verify`` is set, ``round_trip``.

    ``round_trip`` indicates whether decoding reproduces the text. It is false if the model's
    normaliser changes the text, or the text contains U+2581, which SentencePiece reads as a space.
    A null or empty text has no ids. Out-of-vocabulary characters use byte fallback if the model
    supports it, and otherwise become one unknown piece each. No BOS or EOS id is added.
    """
    model = _broadcast_model(docs, model_path)

    def encode_batch(texts: pa.Array) -> Columns:
        codec = _get_cached_codec(model.value)
        sizes = pc.binary_length(texts).to_numpy()
        id_chunks = [
            codec.encode(texts[chunk])
            for chunk in arrays.slice_by_size(sizes, _CHUNK_BYTES)
        ]
        ids = pa.chunked_array(id_chunks)
        round_trip = (
            pc.equal(pa.chunked_array(map(codec.decode, id_chunks)), texts)
            if verify
            else None
        )
        return {
            "ids": ids,
            "n_tokens": pc.list_value_length(ids),
            "round_trip": round_trip,
        }

    ddl = "ids array<int>, n_tokens long" + ", round_trip boolean" * verify
    return with_text_columns(docs, encode_batch, ddl)


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into the ``text`` column; null ids decode to an empty string.

    Control ids and null elements are skipped, out-of-vocabulary ids are treated as the unknown
    piece, and byte pieces that are not valid UTF-8 become U+FFFD.
    """
    model = _broadcast_model(encoded_df, model_path)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _get_cached_codec(model.value).decode(ids)

    return encoded_df.withColumn("text", decode_udf("ids"))


class PieceCodec:
    """Batch encoder and decoder for a unigram or BPE SentencePiece model."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self._byte_ids = np.full(256, NO_PIECE, np.int32)
        pieces, piece_bytes = {}, []
        for piece_id in range(processor.get_piece_size()):
            text = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self._byte_ids[int(text.strip("<>"), 16)] = piece_id
                piece_bytes.append(bytes([int(text.strip("<>"), 16)]))
            elif processor.is_unknown(piece_id):
                piece_bytes.append(UNKNOWN_TEXT.encode())
            elif processor.is_control(piece_id) or processor.is_unused(piece_id):
                piece_bytes.append(b"")
            else:
                pieces[text] = (piece_id, processor.get_score(piece_id))
                piece_bytes.append(text.replace(SPACE_MARK, " ").encode())
        self._spellings = pa.array(piece_bytes, pa.large_binary())

        # BPE scores are negated merge ranks, so they are integers, unlike unigram log probabilities.
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        self.lattice = Lattice(pieces, processor.unk_id(), is_bpe)
        self._never_joined = np.ones(2**16, bool)
        self._never_joined[
            sliding_view(END_MARKER.join(text.encode() for text in pieces), "<u2")[:-1]
        ] = False
        self._memo = WordCache(self._encode_runs, most_ids=5_000_000)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalized = [self._model.normalize(text or "") for text in texts.to_pylist()]
        ids, offsets = self._memo.ids_of(
            self._runs(TextBatch.of(pa.array(normalized, pa.string())))
        )
        return arrays.to_list_array(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = pc.list_flatten(ids)
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        piece_bytes = self._spellings.take(
            pc.if_else(is_known, flat_ids, self.lattice.unknown)
        )
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        empty = pa.scalar(b"", pa.large_binary())
        joined = pc.binary_join(
            arrays.to_list_array(offsets, piece_bytes.fill_null(empty)), empty
        )
        dummy_prefix = b" " * self._adds_space
        texts = [
            raw.removeprefix(dummy_prefix).decode(errors="replace")
            for raw in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _runs(self, texts: TextBatch) -> Spans:
        """Split texts into runs between adjacent bytes that never occur together in a piece.

        Every lattice path passes through these boundaries, so runs can be encoded independently.
        """
        data = texts.data
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._never_joined.take(sliding_view(texts.raw, "<u2")[:-1])
        is_boundary &= _is_utf8_start_byte(data)
        is_boundary[texts.offsets[:-1]] = is_boundary[texts.offsets[1:] - 1] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = Spans(texts, boundaries[:-1], boundaries[1:])
        return runs[data[runs.starts] != END_MARKER[0]]

    def _encode_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batches = [
            runs[i : i + _LANE_BATCH_SIZE]
            for i in range(0, len(runs), _LANE_BATCH_SIZE)
        ]
        return tuple(map(np.concatenate, zip(*map(self._encode_lanes, batches))))

    def _encode_lanes(self, lanes: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = "".join(lanes)
        lengths = np.fromiter(map(len, lanes), np.int64)
        pieces = find_best_pieces(self.lattice, lanes)
        data = np.frombuffer(text.encode(), np.uint8)
        char_offsets = np.append(np.flatnonzero(_is_utf8_start_byte(data)), len(data))
        ids = np.full(len(data), NO_PIECE, np.int32)
        ids[char_offsets[:-1]] = pieces
        is_unknown = np.repeat(pieces == self.lattice.unknown, np.diff(char_offsets))
        fallback_positions = np.flatnonzero(
            is_unknown & (self._byte_ids[data] != NO_PIECE)
        )
        ids[fallback_positions] = self._byte_ids[data[fallback_positions]]
        has_id = ids != NO_PIECE
        return ids[has_id], arrays.segment_sums(
            has_id, char_offsets[arrays.lengths_to_offsets(lengths)]
        )


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    prepare_session(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


@lru_cache(maxsize=1)
def _get_cached_codec(model: bytes) -> PieceCodec:
    """Return this worker's codec, cached so that it and its word cache are reused across tasks."""
    return PieceCodec(model)
