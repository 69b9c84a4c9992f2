"""Cosine similarity between two bounded blocks of vectors, inside one task."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive these functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# No intermediate matrix has more entries than this.
_MAX_MATRIX_ENTRIES = 2**21


def normalise_embeddings(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The ``embedding`` column of a non-empty table as a matrix of rows of length 1."""
    entries = pa.chunked_array(table["embedding"]).combine_chunks().flatten()
    matrix = entries.to_numpy().astype(np.float64).reshape(table.num_rows, -1)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def blocks(count: int, width: int) -> list[slice]:
    """Slices of ``count`` rows, short enough for a matrix with ``width`` columns."""
    step = max(_MAX_MATRIX_ENTRIES // width, 1)
    return [slice(start, start + step) for start in range(0, count, step)]


def find_top_k_pairs(queries: pa.Table, vectors: pa.Table, count: int) -> pa.Table:
    """Each query's ``count`` most similar vectors, ties to the smaller ``vec_id``."""
    vectors = vectors.sort_by("vec_id")
    asked = normalise_embeddings(queries)
    stored = normalise_embeddings(vectors)
    count = min(count, len(stored))
    found = []
    for block in blocks(len(asked), len(stored)):
        rough = asked[block] @ stored.T
        bar = np.partition(rough, -count, axis=1)[:, -count, None]
        rows, columns = np.nonzero(rough >= bar - 1e-12)
        rows += block.start
        # A matrix product's last digits depend on where a vector stands in it. The shortlist is
        # therefore scored again pair by pair, which gives equal vectors equal similarities.
        exact = np.concatenate(
            [
                (asked[rows[part]] * stored[columns[part]]).sum(axis=1)
                for part in blocks(len(rows), stored.shape[1])
            ]
        )
        order = np.lexsort((columns, -exact, rows))
        kept = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
        found.append((rows[kept], columns[kept], exact[kept]))

    rows, columns, similarities = map(np.concatenate, zip(*found))
    return pa.table(
        {
            "query_id": queries["query_id"].take(rows),
            "vec_id": vectors["vec_id"].take(columns),
            "similarity": similarities,
        }
    )


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, count: int
) -> np.ndarray:
    """For each unit vector, the numbers of its ``count`` most similar pivots, in no order."""
    return np.concatenate(
        [
            np.argpartition(vectors[block] @ pivots.T, -count, axis=1)[
                :, -count:
            ].astype(np.int32)
            for block in blocks(len(vectors), len(pivots))
        ]
    )


def count_pivots_above_thresholds(
    queries: np.ndarray, pivots: np.ndarray, bars: np.ndarray
) -> np.ndarray:
    """For each unit query and each of its ``bars``, how many pivots are clearly more similar."""
    ascending = np.sort(queries @ pivots.T, axis=1)
    within = [np.searchsorted(row, own + 1e-9) for row, own in zip(ascending, bars)]
    return len(pivots) - np.array(within)
