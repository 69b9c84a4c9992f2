"""Test vector search against brute-force cosine similarity."""

import math
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from cricflow.cli import main
from cricflow.retrieval import queries, vectors
from cricflow.sources.batch import read_source, create_small_df
from tests.support import collect_sorted, source


def create_embeddings_df(spark, matrix):
    rows = [
        {"vec_id": vec_id, "embedding": list(row)} for vec_id, row in enumerate(matrix)
    ]
    return source(spark, "embeddings", rows)


def cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = (
        m.astype(float) / np.linalg.norm(m.astype(float), axis=1)[:, None]
        for m in (a, b)
    )
    return a @ b.T


def random_vectors(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(count, 16)).astype(np.float32)


def assert_close_to_exact_neighbors(neighbours_df, matrix: np.ndarray) -> None:
    exact_scores = cosine_similarities(matrix, matrix)
    np.fill_diagonal(exact_scores, -np.inf)
    query_ids, ranks, neighbour_ids, similarities = map(
        np.array, zip(*collect_sorted(neighbours_df))
    )
    assert ranks.tolist() == [1, 2, 3, 4, 5] * len(matrix)
    assert len(set(zip(query_ids, neighbour_ids))) == len(query_ids)
    assert similarities == approx(exact_scores[query_ids, neighbour_ids])
    assert similarities.mean() >= np.sort(exact_scores, axis=1)[:, -5:].mean() - 0.03


def test_filters_out_invalid_and_zero_embeddings(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        [],
        [1, 2],
        [0, 0, 0],
        [1, None, 2],
        [1, nan, 2],
        [1, inf, 2],
        [-inf, 1, 2],
    ]
    df = source(spark, "embeddings", [{"embedding": e} for e in [[0, -1, 0], *invalid]])
    assert collect_sorted(vectors.filter_valid_embeddings(df, 3), "vec_id") == [(1,)]


@pytest.mark.parametrize("broadcast_entries", [vectors.BROADCAST_ENTRIES, 16])
def test_exact_search_breaks_ties_by_id(spark, monkeypatch, broadcast_entries):
    monkeypatch.setattr(vectors, "BROADCAST_ENTRIES", broadcast_entries)
    monkeypatch.setattr(vectors, "TILE_ROWS", 3)
    matrix = np.tile(random_vectors(40, 1), (3, 1))
    query_vectors = random_vectors(9, 2)
    neighbours_df = vectors.nearest(
        create_embeddings_df(spark, query_vectors).withColumnRenamed(
            "vec_id", "query_id"
        ),
        create_embeddings_df(spark, matrix),
    )
    exact_scores = cosine_similarities(query_vectors, matrix)
    expected = [
        (query_id, rank, vec_id, approx(exact_scores[query_id, vec_id]))
        for query_id in range(len(query_vectors))
        for rank, vec_id in enumerate(
            np.argsort(-exact_scores[query_id].round(9), stable=True)[:5], 1
        )
    ]
    assert collect_sorted(neighbours_df) == expected


def test_approximate_knn_is_close_to_exact_on_stored_embeddings(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    assert table["vec_id"].to_pylist() == list(range(table.num_rows))
    matrix = np.array(table["embedding"].to_pylist())
    assert_close_to_exact_neighbors(queries.vector_topk_approx(spark, data_dir), matrix)


def test_approximate_knn_handles_duplicate_and_parallel_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 100)
    base_vectors = random_vectors(600, 3)
    parallel_vectors = base_vectors[1] * np.arange(2, 202, dtype=np.float32)[:, None]
    matrix = np.vstack(
        [base_vectors, np.tile(base_vectors[0], (400, 1)), parallel_vectors]
    )
    assert_close_to_exact_neighbors(
        vectors.build_knn_graph(create_embeddings_df(spark, matrix)), matrix
    )


def test_pivots_exceeding_broadcast_limit_are_partitioned_into_cells(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(vectors, "TILE_ROWS", 10)
    monkeypatch.setattr(vectors, "BROADCAST_ENTRIES", 30 * 16)
    matrix = random_vectors(800, 5)
    with caplog.at_level("INFO", vectors.log.name):
        assert_close_to_exact_neighbors(
            vectors.build_knn_graph(create_embeddings_df(spark, matrix)), matrix
        )
    assert "of about 80 cells" in caplog.text


def test_saved_index_is_searchable_without_rebuilding(spark, tmp_path, monkeypatch):
    matrix = random_vectors(2000, 6)
    query_vectors = random_vectors(200, 7)
    vectors.VectorIndex.build(create_embeddings_df(spark, matrix)).save(str(tmp_path))
    monkeypatch.delattr(vectors.VectorIndex, "build")
    index = vectors.VectorIndex.load(spark, str(tmp_path))
    queries_df = create_embeddings_df(spark, query_vectors).withColumnRenamed(
        "vec_id", "query_id"
    )

    exact_scores = cosine_similarities(query_vectors, matrix)
    query_ids, _, neighbour_ids, similarities = map(
        np.array, zip(*collect_sorted(index.search(queries_df)))
    )
    assert len(neighbour_ids) == 5 * len(query_vectors) and similarities == approx(
        exact_scores[query_ids, neighbour_ids]
    )
    assert similarities.mean() >= np.sort(exact_scores, axis=1)[:, -5:].mean() - 0.03
    plan = (
        index.search(queries_df.limit(1))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "In(cell" in plan
    assert index.search(queries_df.limit(0)).isEmpty()


def test_cli_builds_and_searches_vector_index(spark, small_dir, tmp_path):
    folders = [small_dir, str(tmp_path)]
    output_path = str(tmp_path / "found")
    assert main(["neighbours", *folders]) == 1
    assert main(["index-vectors", *folders]) == 0
    assert main(["neighbours", *folders, "--output", output_path]) == 0
    top_scores = collect_sorted(
        spark.read.parquet(output_path).filter("position = 1"), "similarity"
    )
    assert (
        top_scores
        == [(approx(1),)] * read_source(spark, small_dir, "embeddings").count()
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_knn_graph_is_complete_with_fewer_than_k_vectors(spark, size):
    neighbours_df = vectors.build_knn_graph(
        create_embeddings_df(spark, random_vectors(size, 4))
    )
    expected_pairs = [(a, b) for a in range(size) for b in range(size) if a != b]
    assert collect_sorted(neighbours_df, "query_id", "vec_id") == expected_pairs
