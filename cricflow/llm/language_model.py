"""Score texts with byte-level context-tree weighting and a word-unigram baseline.

Both models are count tables over all training texts. They grow with the corpus, so they are never
broadcast. Instead, each shard of documents sends lookup requests for its distinct n-grams and
words, and receives their code lengths and counts. Words are identified by a 63-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from cricflow.llm import arrays, context_tree
from cricflow.llm.context_tree import SUBTREE_ROOT_DEPTH, Crown, Level
from cricflow.llm.runtime import (
    Columns,
    ddl_to_arrow_schema,
    prepare_session,
    materialize,
    to_arrow_table,
    valid_text,
)
from cricflow.llm.shards import Shard, Shards, pack_messages, unpack_messages
from cricflow.llm.texts import TextBatch

# A subtree has at most 256 ** (depth - 1) n-grams, which fits in one task up to this depth.
MAX_DEPTH = 4

# N-grams and words share one table: n-gram keys are non-negative and word keys are negative.
_END_TOKEN = -1

_SCORES_SCHEMA = (
    "score double, bits_per_byte double, n_tokens long, n_known long, train_tokens long, "
    "base_score double"
)
_RESPONSE_SCHEMA = "shard int, bucket int, value array<double>"

# Every shard requests the hot keys, so buckets are replicated to cap the shards each one serves.
_SHARDS_PER_COPY = 1 << 19

_GRAMS_PER_TASK = 200_000
_COUNTS_PER_BUCKET = 1_000_000
_COUNTS_PER_FLUSH = 2_000_000
_CHUNK_BYTES = 1 << 19
_LARGE_PRIME = 2**31 - 1


@dataclass(frozen=True)
class LanguageModel:
    """The materialized ``counts`` (key, count) of a corpus and their summary statistics."""

    counts: DataFrame
    depth: int
    crown: Crown
    distinct_grams: int
    distinct_tokens: int
    tokens: int

    @classmethod
    def train(cls, docs: DataFrame, depth: int = MAX_DEPTH) -> "LanguageModel":
        """Train on all texts with contexts of ``depth`` bytes. Rows are not deduplicated."""
        if not SUBTREE_ROOT_DEPTH <= depth <= MAX_DEPTH:
            raise ValueError(
                f"The depth must be from {SUBTREE_ROOT_DEPTH} to {MAX_DEPTH}"
            )
        prepare_session(docs.sparkSession)

        def count_partition_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in batches:
                buffer = [
                    _merge_counts(
                        [*buffer, _count_keys(TextBatch.of(batch["text"]), depth)]
                    )
                ]
                if len(buffer[0]) >= _COUNTS_PER_FLUSH:
                    yield from buffer.pop().to_batches(2**16)
            for table in buffer:
                yield from table.to_batches(2**16)

        partial_counts = docs.select(valid_text()).mapInArrow(
            count_partition_keys, "key long, count long"
        )
        counts = partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
        return cls.from_counts(materialize(counts, "counts"), depth)

    @classmethod
    def from_counts(cls, counts: DataFrame, depth: int) -> "LanguageModel":
        """Build a model from saved ``counts``. Counts of several corpora can be summed by key."""
        is_word = F.col("key") < 0
        total_tokens = F.zeroifnull(F.sum(F.when(is_word, F.col("count"))))
        stats = counts.agg(
            F.count_if(~is_word), F.count_if(is_word), total_tokens
        ).first()

        def aggregate_subtrees(rows: pa.Table) -> pa.Table:
            ngrams = rows["key"].to_numpy()
            ngram_counts = rows["count"].to_numpy()
            return pa.table(
                context_tree.compute_subtree_totals(
                    ngrams, ngram_counts, depth
                )._asdict()
            )

        ddl = "node long, zeros double, ones double, log_weighted double"
        subtrees = _group_by_subtree(counts.filter(~is_word), depth, stats[0])
        totals = subtrees.applyInArrow(aggregate_subtrees, ddl)
        # Safe to collect: there are fewer than 2 ** 16 nodes at depth 1.
        first_level = totals.groupBy("node").sum(*Level._fields[1:]).toArrow()
        crown = Crown.over(
            Level(*[column.to_numpy() for column in first_level.columns])
        )
        return cls(counts, depth, crown, *stats)

    def score(self, docs: DataFrame, shard_bytes: int = 12 << 20) -> DataFrame:
        """Add columns with each text's probability under both models.

        ``score`` is the context-tree log10 probability of the text's bytes plus an end marker, and
        ``bits_per_byte`` is their mean code length. For the baseline, ``n_tokens`` counts the
        ASCII-lowercased words plus one end token, ``n_known`` counts those seen in training, and
        ``base_score`` is the log10 probability of all tokens with add-one smoothing.
        ``train_tokens`` is the number of tokens in the training corpus.

        A null or empty text is scored as just the end marker. A model trained on an empty corpus
        assigns eight bits per byte.
        """
        shards = Shards(docs, shard_bytes)
        depth = self.depth
        train_tokens = self.tokens
        log_total = math.log10(train_tokens + self.distinct_tokens + 1)
        model_buckets = (
            self.distinct_grams + self.distinct_tokens
        ) // _COUNTS_PER_BUCKET
        num_buckets = shards.parts_of(shard_bytes) + model_buckets
        num_replicas = math.ceil(shards.count / _SHARDS_PER_COPY)
        response_schema = ddl_to_arrow_schema(_RESPONSE_SCHEMA)

        def assign_buckets(keys: np.ndarray) -> np.ndarray:
            return keys % _LARGE_PRIME % num_buckets

        def build_requests(shard: Shard) -> Columns:
            keys = _distinct_keys(shard.texts, depth)
            replica_offset = shard.number % num_replicas * num_buckets
            return pack_messages(
                "bucket",
                replica_offset + assign_buckets(keys),
                {"key": keys},
                shard=shard.number,
            )

        def build_responses(asked: pa.Table, lookup_table: pa.Table) -> pa.Table:
            return to_arrow_table(
                _lookup_requested_keys(asked, lookup_table), response_schema
            )

        def compute_scores(shard: Shard, responses: pa.Table) -> Columns:
            keys = _distinct_keys(shard.texts, depth)
            values = np.empty(len(keys))
            request_order = np.argsort(assign_buckets(keys), stable=True)
            values[request_order] = unpack_messages(responses.sort_by("bucket"))[
                "value"
            ]
            totals = [
                _compute_text_totals(chunk, depth, keys, values)
                for chunk in shard.texts.parts(_CHUNK_BYTES)
            ]
            bits, n_tokens, n_known, log_counts = map(np.concatenate, zip(*totals))
            return {
                "score": -bits * math.log10(2),
                "bits_per_byte": bits / (shard.texts.sizes + 1),
                "n_tokens": n_tokens,
                "n_known": n_known,
                "train_tokens": np.full(len(bits), train_tokens),
                "base_score": log_counts - n_tokens * log_total,
            }

        requests = shards.map(
            build_requests, "bucket int, shard int, key array<long>"
        ).repartition("bucket")
        base_bucket = F.pmod(F.pmod("key", _LARGE_PRIME), num_buckets).cast("int")
        replica_buckets = F.sequence(
            base_bucket, F.lit(num_replicas * num_buckets - 1), F.lit(num_buckets)
        )
        values = self._values(requests, num_buckets).withColumn(
            "bucket", F.explode(replica_buckets)
        )
        cogrouped = requests.groupBy("bucket").cogroup(values.groupBy("bucket"))
        return shards.with_columns(
            cogrouped.applyInArrow(build_responses, _RESPONSE_SCHEMA),
            compute_scores,
            _SCORES_SCHEMA,
        )

    def _values(self, asked: DataFrame, num_buckets: int) -> DataFrame:
        """Return (key, value) rows: counts of known words and code lengths of requested n-grams."""
        depth, crown = self.depth, self.crown

        def score_ngrams(rows: pa.Table) -> pa.Table:
            ngrams = rows["key"].to_numpy()
            counts = rows["count"].to_numpy()
            bits = context_tree.compute_code_lengths(ngrams, counts, depth, crown)
            return pa.table({"key": ngrams[counts == 0], "value": bits[counts == 0]})

        requested_ngrams = asked.groupBy("bucket").applyInArrow(
            _get_requested_ngrams, "key long, count long"
        )
        ngrams = self.counts.filter(F.col("key") >= 0).unionByName(requested_ngrams)
        subtrees = _group_by_subtree(
            ngrams, depth, self.distinct_grams + num_buckets * _GRAMS_PER_TASK
        )
        word_counts = self.counts.filter(F.col("key") < 0).select(
            "key", F.col("count").cast("double")
        )
        return subtrees.applyInArrow(score_ngrams, "key long, value double").union(
            word_counts
        )


def _group_by_subtree(
    ngrams: DataFrame, depth: int, estimated_rows: int
) -> GroupedData:
    """Hash n-grams into groups of whole subtrees; ``estimated_rows`` sets the number of groups."""
    subtree = F.shiftright("key", 8 * (depth - SUBTREE_ROOT_DEPTH)).bitwiseAND(
        256**SUBTREE_ROOT_DEPTH - 1
    )
    group_id = F.pmod(F.xxhash64(subtree), estimated_rows // _GRAMS_PER_TASK + 1)
    return ngrams.withColumn("subtrees", group_id).groupBy("subtrees")


def _extract_token_keys(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened keys of each text's words and end token, and the per-text offsets."""
    words = texts.lower().words()
    keys = np.insert(
        words.hashes().view(np.int64) | -(2**63), words.offsets[1:], _END_TOKEN
    )
    return keys, words.offsets + np.arange(len(texts) + 1)


def _iter_key_counts(
    texts: TextBatch, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in texts.parts(_CHUNK_BYTES):
        yield arrays.value_counts(_extract_token_keys(chunk)[0])
        yield arrays.value_counts(context_tree.extract_byte_ngrams(chunk, depth))


def _count_keys(texts: TextBatch, depth: int) -> pa.Table:
    return pa.concat_tables(
        pa.table(counts, ["key", "count"]) for counts in _iter_key_counts(texts, depth)
    )


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    by_key = pa.concat_tables(partial_counts).group_by("key", use_threads=False)
    return by_key.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def _distinct_keys(texts: TextBatch, depth: int) -> np.ndarray:
    return arrays.value_counts(
        np.concatenate([keys for keys, _ in _iter_key_counts(texts, depth)])
    )[0]


def _get_requested_ngrams(asked: pa.Table) -> pa.Table:
    """Return the distinct n-grams requested from a bucket, marked with a sentinel count of 0."""
    keys = unpack_messages(asked.select(["key"]))["key"]
    ngrams, _ = arrays.value_counts(keys[keys >= 0])
    return pa.table({"key": ngrams, "count": np.zeros_like(ngrams)})


def _lookup_requested_keys(asked: pa.Table, lookup_table: pa.Table) -> Columns:
    """Look up each requested key, defaulting to 0 and preserving each shard's request order."""
    requests = unpack_messages(asked)
    indices = pc.index_in(requests["key"], lookup_table["key"])
    values = lookup_table["value"].take(indices).fill_null(0).to_numpy()
    bucket = requests["bucket"].max(initial=0)
    return pack_messages("shard", requests["shard"], {"value": values}, bucket=bucket)


def _compute_text_totals(
    texts: TextBatch, depth: int, keys: np.ndarray, values: np.ndarray
) -> tuple:
    """Return each text's bits, token count, known token count and sum of log10(count + 1)."""

    def lookup_values(query_keys: np.ndarray) -> np.ndarray:
        unique_keys, codes = arrays.factorize(query_keys)
        order = np.argsort(unique_keys)
        matched_values = np.empty(len(unique_keys))
        matched_values[order] = values[np.searchsorted(keys, unique_keys[order])]
        return matched_values[codes]

    token_keys, offsets = _extract_token_keys(texts)
    counts = lookup_values(token_keys)
    return (
        np.add.reduceat(
            lookup_values(context_tree.extract_byte_ngrams(texts, depth)),
            texts.offsets[:-1],
        ),
        np.diff(offsets),
        arrays.segment_sums(counts > 0, offsets),
        np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
    )
