"""Nearest neighbour search by cosine similarity, exact or with an inverted file (IVF) index.

Queries have the columns (query_id, embedding) and stored vectors (vec_id, embedding). Results
are (query_id, position, vec_id, similarity), with ties broken by lowest ``vec_id``.
"""

import logging
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cricflow.functions.numeric import is_finite
from cricflow.operators.selection import build_pruning_filter, top_per_group
from cricflow.operators.skew import broadcast_if_small
from cricflow.retrieval.tiles import (
    find_top_k_pairs,
    count_pivots_above_thresholds,
    find_nearest_pivots,
    normalise_embeddings,
)
from cricflow.session import checkpoint
from cricflow.sources.files import Journal
from cricflow.sources.store import MissingTableError, TableStore

log = logging.getLogger(__name__)

NEIGHBOURS = 5
EMBEDDING_DIMENSIONS = 64

# Maximum number of query or pivot embedding entries to broadcast (about 32 MB).
BROADCAST_ENTRIES = 2**22

# A task compares about this many queries with about this many vectors at a time.
TILE_ROWS = 4096

# Maximum drop in mean similarity allowed for approximate search relative to exact search.
MAX_SIMILARITY_LOSS = 0.015

# Fraction of that loss budget allowed for cell assignment when it is also approximate.
_UPPER_LEVEL_LOSS = 0.25

_CALIBRATION_QUERIES = 256
_CALIBRATION_DEPTH = 10
_CALIBRATION_ENTRIES = 2**24


def filter_valid_embeddings(
    rows: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Keep rows whose embedding has the expected dimensions, is finite and is not all zeros."""
    # The NaN check returns null rather than false if an entry is null, so those rows are dropped too.
    has_no_nan = ~F.array_contains("embedding", F.lit(float("nan")).cast("float"))
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    is_normalisable = has_no_nan & is_finite(max_abs) & (max_abs > 0)
    return rows.filter((F.size("embedding") == dimensions) & is_normalisable)


def nearest(
    queries: DataFrame, vectors: DataFrame, count: int = NEIGHBOURS
) -> DataFrame:
    """Return the exact ``count`` nearest neighbours of each query.

    Queries are broadcast if they fit ``BROADCAST_ENTRIES``, which avoids shuffling the vectors.
    Larger sets are compared in tiles; for very large ones, ``find_approx_neighbours`` is far cheaper.
    """
    queries = checkpoint(queries.select("query_id", "embedding"))
    vectors = vectors.select("vec_id", "embedding")
    if 0 < _count_embedding_entries(queries) <= BROADCAST_ENTRIES:
        return _rank_pairs(_scan(queries, vectors, count), count)
    single_cell = {"cells": F.array(F.lit(0))}
    vectors = checkpoint(vectors)
    pairs = _search_cells(
        queries.withColumns(single_cell), vectors.withColumns(single_cell), count
    )
    return _rank_pairs(pairs, count)


@dataclass(frozen=True)
class VectorIndex:
    """A reusable IVF index that partitions vectors into cells.

    Each vector is assigned to the cell of its nearest pivot, and a query searches only its nearest
    ``probes`` cells. Pivots are sampled from the vectors, so dense regions get more cells, and the
    mean cell size never exceeds one tile. With 0 probes, every search is exact.
    """

    pivots: DataFrame
    members: DataFrame
    count: int
    loss: float
    probes: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        count: int = NEIGHBOURS,
        loss: float = MAX_SIMILARITY_LOSS,
        sample_queries: DataFrame | None = None,
    ) -> "VectorIndex":
        """Build an index for searches that return ``count`` neighbours.

        The probe count is calibrated on a subset of ``sample_queries`` to keep the drop in mean
        similarity within ``loss``. Without them, it is calibrated on sampled vectors, each of
        which must find ``count`` neighbours besides itself.
        """
        # Ties break by lowest ID, so duplicates beyond the first ``count`` can never be returned.
        eligible_vectors = top_per_group(vectors, ["embedding"], ["vec_id"], count)
        vectors = checkpoint(eligible_vectors.select("vec_id", "embedding"))
        num_vectors = vectors.count()
        if num_vectors <= count:
            return cls(
                vectors, vectors.withColumn("cell", F.col("vec_id")), count, loss, 0
            )

        hash_bucket = F.pmod(F.xxhash64("vec_id", F.lit(num_vectors)), num_vectors)
        num_cells = max(
            math.isqrt(num_vectors),
            num_vectors // TILE_ROWS,
            vectors.agg(F.min(hash_bucket)).first()[0] + 1,
        )
        pivots = checkpoint(vectors.filter(hash_bucket < num_cells))
        members = _assign_cells(vectors, "vec_id", pivots, 1, loss)
        members = checkpoint(
            members.select("vec_id", "embedding", F.col("cells")[0].alias("cell"))
        )
        non_empty_cells = members.select(F.col("cell").alias("vec_id")).distinct()
        pivots = checkpoint(pivots.join(non_empty_cells, "vec_id"))
        calibration_queries = sample_queries
        num_neighbours = count
        if calibration_queries is None or calibration_queries.isEmpty():
            calibration_queries = vectors.withColumnRenamed("vec_id", "query_id")
            num_neighbours = count + 1
        num_probes = _estimate_num_probes(
            calibration_queries, members, pivots, num_neighbours, loss
        )
        log.info("Looking into %d of about %d cells", num_probes, num_cells)
        return cls(pivots, members, count, loss, num_probes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        """Load the most recently saved index from ``folder``."""
        state = _published(spark, folder).latest({})
        if not state:
            raise MissingTableError(f"No finished vector index in {folder}")
        store = TableStore(spark, f"{folder}/vector_index/{state.pop('name')}")
        return cls(store.read("pivots"), store.read("members"), **state)

    def save(self, folder: str) -> None:
        """Save the index sorted by cell. Readers see the previous version until it is complete."""
        spark = self.members.sparkSession
        version = uuid.uuid4().hex
        sorted_members = self.members.repartitionByRange(
            "cell", "vec_id"
        ).sortWithinPartitions("cell")
        store = TableStore(spark, f"{folder}/vector_index/{version}")
        store.replace_all({"pivots": self.pivots, "members": sorted_members})
        state = {
            "name": version,
            "count": self.count,
            "loss": self.loss,
            "probes": self.probes,
        }
        _published(spark, folder).append(state)

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``count`` approximate nearest neighbours per query, with exact similarity scores.

        Only the probed cells are shuffled, and small searches prune all other files.
        """
        queries = queries.select("query_id", "embedding")
        if not self.probes:
            return nearest(queries, self.members, self.count)
        assigned_queries = checkpoint(
            _assign_cells(queries, "query_id", self.pivots, self.probes, self.loss)
        )
        is_probed = build_pruning_filter(
            assigned_queries.select(F.explode("cells").alias("cell"))
        )
        members = self.members.filter(is_probed).withColumn("cells", F.array("cell"))
        return _rank_pairs(
            _search_cells(assigned_queries, members, self.count), self.count
        )


def find_approx_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int = NEIGHBOURS,
    loss: float = MAX_SIMILARITY_LOSS,
) -> DataFrame:
    """Build and search a single-use ``VectorIndex`` calibrated on ``queries``."""
    queries = checkpoint(queries.select("query_id", "embedding"))
    return VectorIndex.build(vectors, count, loss, queries).search(queries)


def build_knn_graph(vectors: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """Return ``count`` approximate nearest neighbours per vector, excluding self-matches."""
    queries = vectors.withColumnRenamed("vec_id", "query_id")
    neighbours = find_approx_neighbours(queries, vectors, count + 1)
    return _rank_pairs(neighbours.filter(F.col("query_id") != F.col("vec_id")), count)


def _published(spark: SparkSession, folder: str) -> Journal:
    return Journal(spark, f"{folder}/vector_index/published")


def _rank_pairs(pairs: DataFrame, count: int) -> DataFrame:
    top_pairs = top_per_group(
        pairs, ["query_id"], [F.desc("similarity"), "vec_id"], count
    )
    return top_pairs.select("query_id", "position", "vec_id", "similarity")


def _sample_rows(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Return a deterministic, hash-based sample of ``count`` rows."""
    return rows.orderBy(F.xxhash64(F.lit(key), key), key).limit(count)


def _pair_schema(queries: DataFrame, vectors: DataFrame) -> str:
    query_id_type = dict(queries.dtypes)["query_id"]
    vec_id_type = dict(vectors.dtypes)["vec_id"]
    return f"query_id {query_id_type}, vec_id {vec_id_type}, similarity double"


def _scan(queries: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
    """Return the top pairs per batch of vectors. ``queries`` must be small enough to broadcast."""
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(queries.toArrow())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_top_k_pairs(
                broadcast_queries.value, pa.table(batch), count
            ).to_batches()

    return vectors.select("vec_id", "embedding").mapInArrow(
        score_batches, _pair_schema(queries, vectors)
    )


def _count_embedding_entries(rows: DataFrame) -> int:
    return rows.agg(F.sum(F.size("embedding"))).first()[0] or 0


def _assign_cells(
    rows: DataFrame, key: str, pivots: DataFrame, count: int, loss: float
) -> DataFrame:
    """Add a ``cells`` column with the IDs of each row's ``count`` nearest pivots.

    If there are too many pivots to broadcast, they are indexed and searched recursively.
    """
    if _count_embedding_entries(pivots) > BROADCAST_ENTRIES:
        queries = rows.select(F.col(key).alias("query_id"), "embedding")
        nearest_pivots = find_approx_neighbours(
            queries, pivots, count, loss * _UPPER_LEVEL_LOSS
        )
        pivots_by_key = nearest_pivots.groupBy(F.col("query_id").alias(key))
        return rows.join(
            pivots_by_key.agg(F.collect_list("vec_id").alias("cells")), key
        )

    pivot_table = pivots.toArrow().sort_by("vec_id")
    sc = rows.sparkSession.sparkContext
    broadcast_pivots = sc.broadcast(
        (normalise_embeddings(pivot_table), pivot_table["vec_id"].combine_chunks())
    )
    count = min(count, pivot_table.num_rows)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_matrix, pivot_ids = broadcast_pivots.value
        for batch in batches:
            cell_ids = pivot_ids.take(
                find_nearest_pivots(
                    normalise_embeddings(batch), pivot_matrix, count
                ).ravel()
            )
            offsets = np.arange(0, len(cell_ids) + 1, count, dtype=np.int32)
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cell_ids)
            )

    cells_ddl = f"cells array<{dict(pivots.dtypes)['vec_id']}>"
    return rows.mapInArrow(
        assign_batches, f"{rows.schema.toNullable().toDDL()}, {cells_ddl}"
    )


def _search_cells(queries: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
    """Return the top query-vector pairs within each cell listed in the ``cells`` columns.

    Skewed cells are salted on both sides into a grid of tiles, so each task holds at most one tile
    at a time and every pair is still compared.
    """
    schema = _pair_schema(queries, vectors)
    queries = queries.select("query_id", "embedding", F.explode("cells").alias("cell"))
    vectors = vectors.select("vec_id", "embedding", F.explode("cells").alias("cell"))

    def count_buckets(rows: DataFrame, num_buckets_column: str) -> DataFrame:
        return rows.groupBy("cell").agg(
            F.ceil(F.count("*") / TILE_ROWS).alias(num_buckets_column)
        )

    def assign_bucket(key: str, num_buckets_column: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(num_buckets_column))

    def explode_buckets(num_buckets_column: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(num_buckets_column) - 1)
        )

    grid = checkpoint(
        count_buckets(queries, "rows").join(count_buckets(vectors, "columns"), "cell")
    )
    grid = broadcast_if_small(grid)
    tiled_queries = queries.join(grid, "cell").select(
        "cell",
        assign_bucket("query_id", "rows").alias("row"),
        explode_buckets("columns").alias("column"),
        "query_id",
        "embedding",
    )
    # Queries and vectors may share a source; the alias avoids ambiguous self-join columns.
    tiled_vectors = vectors.join(grid, "cell").select(
        "cell",
        explode_buckets("rows").alias("row"),
        assign_bucket("vec_id", "columns").alias("column"),
        "vec_id",
        F.col("embedding").alias("embedding"),
    )

    def score_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        if query_table.num_rows and vector_table.num_rows:
            return find_top_k_pairs(query_table, vector_table, count)
        return pa.table({})

    tile_keys = ["cell", "row", "column"]
    return (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_vectors.groupBy(*tile_keys))
        .applyInArrow(score_tile, schema)
    )


def _estimate_num_probes(
    queries: DataFrame, members: DataFrame, pivots: DataFrame, count: int, loss: float
) -> int:
    """Return the fewest probes that keep the similarity drop on sampled queries within ``loss``.

    The result is at least ``count``, since that many non-empty cells always hold enough vectors.
    """
    depth = count * _CALIBRATION_DEPTH
    max_queries = _CALIBRATION_ENTRIES // (depth * len(pivots.first().embedding))
    sample_queries = checkpoint(
        _sample_rows(
            queries, "query_id", max(min(_CALIBRATION_QUERIES, max_queries), 1)
        )
    )
    # Safe to broadcast: at most ``depth`` rows per sampled query.
    nearest_members = F.broadcast(
        _rank_pairs(_scan(sample_queries, members, depth), depth)
    )
    cell_assignments = members.select("vec_id", "cell")
    neighbour = F.struct("position", "similarity", "pivot")
    ground_truth = (
        F.broadcast(nearest_members.join(cell_assignments, "vec_id"))
        .join(pivots.toDF("cell", "pivot"), "cell")
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(neighbour)).alias("nearest"))
        .join(sample_queries, "query_id")
        .select("query_id", "embedding", "nearest.similarity", "nearest.pivot")
        .toArrow()
        .sort_by("query_id")
    )
    similarity = np.array(ground_truth["similarity"].to_pylist())
    query_matrix = normalise_embeddings(ground_truth)
    neighbour_pivots = normalise_embeddings(
        pa.table({"embedding": ground_truth["pivot"].combine_chunks().flatten()})
    )
    thresholds = np.einsum(
        "qd,qnd->qn", query_matrix, neighbour_pivots.reshape(*similarity.shape, -1)
    )
    probes_needed = _count_closer_pivots(pivots, query_matrix, thresholds) + 1

    def mean_similarity(num_probes: int) -> float:
        is_probed = probes_needed <= num_probes
        in_top_k = is_probed & (is_probed.cumsum(axis=1) <= count)
        # Result slots not filled by a ground-truth neighbour score the minimum similarity, -1.
        return ((similarity + 1) * in_top_k).sum() / (count * len(similarity)) - 1

    exact_mean = mean_similarity(probes_needed.max())
    min_probes = next(
        int(n)
        for n in np.unique(probes_needed)
        if mean_similarity(n) >= exact_mean - loss
    )
    return max(min_probes, count)


def _count_closer_pivots(
    pivots: DataFrame, query_matrix: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each sampled query, count pivots whose similarity exceeds each of its ``thresholds``."""

    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(thresholds.shape, np.int64)
        for batch in batches:
            partial_counts += count_pivots_above_thresholds(
                query_matrix, normalise_embeddings(batch), thresholds
            )
        yield pa.record_batch(
            {"place": np.arange(thresholds.size), "nearer": partial_counts.ravel()}
        )

    counts = (
        pivots.mapInArrow(count_in_partition, "place long, nearer long")
        .groupBy("place")
        .sum("nearer")
    )
    return counts.toArrow().sort_by("place")[1].to_numpy().reshape(thresholds.shape)
