"""Find benchmark passages in training documents using a positional inverted index.

The index is partitioned by document: each batch of texts becomes its own segment without a
shuffle, so frequent words cause no skew. Once built, the index can be queried with any number of
benchmarks without rereading the documents.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cricflow.llm import arrays
from cricflow.llm.postings import (
    SEGMENT_SCHEMA,
    WINDOWS_SCHEMA,
    Segment,
    Windows,
    build_segment,
)
from cricflow.llm.runtime import (
    LARGE_ROW_OPTIONS,
    Columns,
    ddl_to_arrow_schema,
    document_key,
    map_large_rows,
    prepare_session,
    materialize,
    to_arrow_table,
    valid_text,
)
from cricflow.operators.skew import broadcast_if_small
from cricflow.session import new_scratch_path

_SEGMENT_ROW_SCHEMA = f"doc_id array<long>, text_hash array<long>, {SEGMENT_SCHEMA}"
_BLOCK_SCHEMA = f"item_ids array<string>, {WINDOWS_SCHEMA}"
_MATCHES_SCHEMA = "doc_id long, text_hash long, item_id string, start long, end long"
_DOC_KEY = ["doc_id", "text_hash"]


class PositionalIndex:
    """A persisted index of documents, keyed by ``doc_id`` and a hash of their text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    def __init__(self, spark: SparkSession, path: str):
        prepare_session(spark)
        self._segments = spark.read.schema(_SEGMENT_ROW_SCHEMA).parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index all rows into a new directory (scratch by default); null texts have no words."""
        spark = docs.sparkSession
        prepare_session(spark)
        path = path or new_scratch_path(spark, "postings")
        schema = ddl_to_arrow_schema(_SEGMENT_ROW_SCHEMA)

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = {
                    name: arrays.to_list_array([0, len(batch)], batch[name])
                    for name in _DOC_KEY
                }
                yield from to_arrow_table(
                    keys | build_segment(batch["text"]), schema
                ).to_batches()

        keyed_docs = docs.select(document_key().alias("key"), valid_text()).select(
            "key.*", "text"
        )
        keyed_docs.mapInArrow(build_segments, _SEGMENT_ROW_SCHEMA).write.options(
            **LARGE_ROW_OPTIONS
        ).parquet(path)
        return cls(spark, path)

    def matches(
        self,
        items: DataFrame,
        window_words: int = 10,
        slop: int = 0,
        block_bytes: int = 2 << 20,
    ) -> DataFrame:
        """Return (doc_id, text_hash, item_id, start, end) for spans matching benchmark windows.

        A window is ``window_words`` consecutive words of an item's ``text``, or all words of a
        shorter item; items with null text or no words have no windows. A match may include up to
        ``slop`` intervening words. Spans are zero-based, end-exclusive word offsets and may
        overlap. ``item_id`` is cast to string. Items are searched in blocks of about
        ``block_bytes``.
        """

        def search_segment(row: pa.RecordBatch) -> Iterator[Columns]:
            item_ids = row["item_ids"].flatten()
            windows = Windows.from_row(row)
            for starts, ends, doc_indices, item_indices in Segment(row).search(
                windows, slop
            ):
                keys = {
                    name: row[name].flatten().take(doc_indices) for name in _DOC_KEY
                }
                yield {
                    **keys,
                    "item_id": item_ids.take(item_indices),
                    "start": starts,
                    "end": ends,
                }

        # Each task reads its segments and blocks from storage, avoiding a shuffle or broadcast.
        blocks = _build_window_blocks(items, window_words, block_bytes).hint(
            "shuffle_replicate_nl"
        )
        return map_large_rows(
            self._segments.crossJoin(blocks), search_segment, _MATCHES_SCHEMA
        )

    def contamination(self, items: DataFrame, **options) -> DataFrame:
        """Return (doc_id, n_words, n_hit, n_items, item_ids, contaminated) for each indexed row.

        ``n_hit`` counts the words covered by any of the ``matches``, and ``item_ids`` lists the
        distinct matched items, sorted as strings. Items with the same ID count as one. Items with
        a null ID contribute to ``n_hit`` but not to ``item_ids`` or ``n_items``. Duplicate rows
        get identical results.
        """
        key = F.struct(*_DOC_KEY).alias("key")
        doc_window = Window.partitionBy("key").orderBy("start", "end")
        prev_max_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_word_count = F.greatest(
            F.col("end") - F.greatest("start", prev_max_end), F.lit(0)
        )
        hits = (
            self.matches(items, **options)
            .select(key, "item_id", "start", "end")
            .distinct()
            .withColumn("fresh", new_word_count)
            .groupBy("key")
            .agg(
                F.sum("fresh").alias("n_hit"),
                F.collect_set("item_id").alias("item_ids"),
            )
        )
        documents = self._segments.select(
            F.inline(F.arrays_zip(*_DOC_KEY, "doc_words"))
        )
        item_ids = F.coalesce(F.array_sort("item_ids"), F.array())
        return (
            documents.withColumn("key", key)
            .join(hits, "key", "left")
            .select(
                "doc_id",
                F.col("doc_words").alias("n_words"),
                F.zeroifnull("n_hit").alias("n_hit"),
                F.size(item_ids).cast("long").alias("n_items"),
                item_ids.alias("item_ids"),
                F.isnotnull("n_hit").alias("contaminated"),
            )
        )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop documents in which ``PositionalIndex.matches`` finds a match; keep others unchanged."""
    matches = PositionalIndex.build(docs).matches(items, **options)
    contaminated_keys = materialize(
        matches.select(F.struct(*_DOC_KEY).alias("key")).distinct(), "contaminated"
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(broadcast_if_small(contaminated_keys), "key", "anti").select(
        "row.*"
    )


def _build_window_blocks(
    items: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Build a scratch table of item windows, with one row per roughly ``block_bytes`` of text."""
    spark = items.sparkSession
    path = new_scratch_path(spark, "windows")
    schema = ddl_to_arrow_schema(_BLOCK_SCHEMA)

    def build_block_row(block: pa.Table) -> pa.Table:
        item_ids = arrays.to_list_array(
            [0, len(block)], block["item_id"].combine_chunks()
        )
        windows = Windows.of(block["text"], window_words)
        return to_arrow_table({"item_ids": item_ids, **windows.to_row()}, schema)

    items = items.select(F.col("item_id").cast("string"), valid_text())
    items = materialize(items.dropna(subset="text").distinct(), "items")
    total_bytes = (
        items.agg(F.sum(F.octet_length("text").cast("long") + 16)).first()[0] or 0
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), total_bytes // block_bytes + 1)
    blocks = (
        items.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(build_block_row, _BLOCK_SCHEMA)
    )
    blocks.write.options(**LARGE_ROW_OPTIONS).parquet(path)
    return spark.read.schema(_BLOCK_SCHEMA).parquet(path)
