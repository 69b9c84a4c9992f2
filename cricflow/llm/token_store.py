"""On-disk storage for a tokenized corpus, with one wavelet matrix per shard.

``<path>/shards`` contains one compressed, single-row Parquet file per shard, holding the document
ids, per-document token counts, and the bit planes and rank directory of the tokens. Files and
shards are numbered in document order. ``<path>/manifest`` records each shard's global token
offset. It is written last, so a store without a manifest is incomplete.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cricflow.llm import arrays
from cricflow.llm.runtime import (
    LARGE_ROW_OPTIONS,
    Columns,
    ddl_to_arrow_schema,
    map_large_rows,
    prepare_session,
    to_arrow_table,
    valid_text,
)
from cricflow.llm.tokenizing import worker_tokenizer
from cricflow.llm.wavelet import WaveletMatrix
from cricflow.operators.ordered import running_totals
from cricflow.operators.skew import broadcast_if_small

_SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "planes binary, directory binary"
)
_MANIFEST_SCHEMA = "shard long, start long, end long"


class TokenShard:
    """One shard file and the global position of its first token."""

    def __init__(self, row: pa.RecordBatch):
        self.start = row["start"][0].as_py()
        self.doc_ids = row["doc_ids"].flatten()
        self.offsets = arrays.lengths_to_offsets(row["doc_tokens"].flatten().to_numpy())
        matrix_fields = (
            row[name][0].as_py() for name in ("n_tokens", "planes", "directory")
        )
        self.matrix = WaveletMatrix.from_bytes(*matrix_fields)

    def locate(self, positions: np.ndarray) -> Columns:
        """Map shard-local positions to global positions, document ids and in-document offsets."""
        doc_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.offsets[doc_indices],
        }


class TokenStore:
    """The token ids of a corpus. Only ``documents`` decodes them all; other queries run in place."""

    def __init__(self, spark: SparkSession, path: str):
        prepare_session(spark)
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        eos_id: int,
        shard_tokens: int = 1 << 20,
    ) -> "TokenStore":
        """Tokenize each text, append ``eos_id``, and write a new store ordered by ``doc_id``.

        A null or empty text is stored as just the EOS token. Null ids sort last, and rows with
        duplicate ids are all stored, ordered by text hash. Other columns are dropped. Each shard
        holds whole documents, up to ``shard_tokens`` tokens or a single longer document.
        """
        spark = docs.sparkSession
        prepare_session(spark)
        tokenizer_broadcast = spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text("utf-8")
        )
        schema = ddl_to_arrow_schema(_SHARD_SCHEMA)

        def tokenize_batch(batch: pa.RecordBatch) -> pa.Table:
            ids, offsets = worker_tokenizer(tokenizer_broadcast.value).encode(
                batch["text"]
            )
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            return pa.table(
                {"doc_id": batch["doc_id"], "ids": arrays.to_list_array(offsets, ids)}
            )

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            base_id = TaskContext.get().partitionId() << 32
            for shard_id, rows in enumerate(
                _split_into_shards(map(tokenize_batch, batches), shard_tokens), base_id
            ):
                yield from to_arrow_table(
                    _build_shard_row(shard_id, rows), schema
                ).to_batches()

        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        df = docs.select(F.col("doc_id").cast("long"), valid_text())
        sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        writer = sorted_df.mapInArrow(build_shards, _SHARD_SCHEMA).write.options(
            **LARGE_ROW_OPTIONS
        )
        writer.option("maxRecordsPerFile", 1).parquet(f"{path}/shards")

        shard_sizes = (
            spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{path}/shards")
            .select("shard", "n_tokens")
        )
        shard_ends = running_totals(shard_sizes, ["shard"], {"end": F.col("n_tokens")})
        manifest = shard_ends.select(
            "shard", (F.col("end") - F.col("n_tokens")).alias("start"), "end"
        )
        manifest.write.parquet(f"{path}/manifest")
        return cls(spark, path)

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids_crc32) per document, plus ``ids`` if ``with_ids``.

        The checksum covers the token ids, including EOS, as little-endian 32-bit integers.
        """

        def decode_documents(shard: TokenShard) -> Columns:
            ids = shard.matrix.decode().astype("<u4")
            offsets = shard.offsets
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(doc_token_ids)
                    for doc_token_ids in np.split(ids, offsets[1:-1])
                ],
                "ids": arrays.to_list_array(offsets, ids),
            }

        ddl = "doc_id long, start long, n_tokens long, ids_crc32 long"
        return self._map(decode_documents, ddl + ", ids array<int>" * with_ids)

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return (token, count) for each given token id, or no rows if the store is empty."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def rank_tokens(shard: TokenShard) -> Columns:
            ends = np.full(len(unique_tokens), shard.matrix.size)
            return {
                "token": unique_tokens,
                "count": shard.matrix.rank(unique_tokens, ends),
            }

        shard_counts = self._map(rank_tokens, "token long, count long")
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return (position, doc_id, offset) for every occurrence of a token id."""

        def select_token(shard: TokenShard) -> Columns:
            count = shard.matrix.rank(np.array([token]), np.array([shard.matrix.size]))[
                0
            ]
            return shard.locate(shard.matrix.select(token, np.arange(count)))

        return self._map(select_token, "position long, doc_id long, offset long")

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return (position, doc_id, offset, token) for ``[start, end)``, pruning other shards."""

        def access_tokens(shard: TokenShard) -> Columns:
            bounds = np.clip(
                [start - shard.start, end - shard.start], 0, shard.matrix.size
            )
            positions = np.arange(*bounds)
            return {**shard.locate(positions), "token": shard.matrix.access(positions)}

        overlapping_shards = self.manifest.filter(
            (F.col("start") < end) & (F.col("end") > start)
        )
        shard_filter = F.col("shard").between(
            *overlapping_shards.agg(F.min("shard"), F.max("shard")).first()
        )
        ddl = "position long, doc_id long, offset long, token long"
        return self._map(access_tokens, ddl, shard_filter)

    def _map(
        self,
        func: Callable[[TokenShard], Columns],
        ddl: str,
        shard_filter: Column | str = "true",
    ) -> DataFrame:
        shards = self._shards.filter(shard_filter).join(
            broadcast_if_small(self.manifest), "shard"
        )
        return map_large_rows(shards, lambda row: [func(TokenShard(row))], ddl)


def _split_into_shards(
    batches: Iterator[pa.Table], shard_tokens: int
) -> Iterator[pa.Table]:
    """Regroup batches of tokenized documents into shards, preserving document order."""
    pending = []
    for batch in batches:
        rows = pa.concat_tables([*pending, batch]).combine_chunks()
        token_counts = rows["ids"].chunk(0).value_lengths().to_numpy()
        *full_shards, remainder = [
            rows[row_slice]
            for row_slice in arrays.slice_by_size(token_counts, shard_tokens)
        ]
        yield from full_shards
        pending = [remainder]
    yield from pending


def _build_shard_row(shard_id: int, rows: pa.Table) -> Columns:
    ids = rows["ids"].combine_chunks()
    list_offsets = [0, len(rows)]
    matrix = WaveletMatrix.build(ids.flatten().to_numpy())
    return {
        "shard": [shard_id],
        "n_tokens": [matrix.size],
        "doc_ids": arrays.to_list_array(list_offsets, rows["doc_id"].combine_chunks()),
        "doc_tokens": arrays.to_list_array(list_offsets, ids.value_lengths()),
        "planes": [matrix.planes.tobytes()],
        "directory": [matrix.directory.tobytes()],
    }
