"""Generate candidate pairs with an LSH forest, implemented by sorting signatures in several orders.

Each tree uses eight labels of a signature as a path, so sorting by path makes every subtree
contiguous. A row's *region* is its shallowest subtree, at ``least_depth`` or deeper, with at most
``region_rows`` rows: sparse parts of a tree are searched broadly and dense parts narrowly. A row's
candidates are its region and, regardless of density, its two neighbours in sort order. This bounds
the candidates per row and spreads a huge cluster of near-duplicates across tasks as a chain.

A *crowd* is an oversized bucket: a subtree at ``least_depth`` with too many rows for one region.
Its candidates connect all its rows but cover only some of its pairs, so the caller must search the
whole bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cricflow.llm import arrays
from cricflow.llm.minhash import LABEL, decode_signatures
from cricflow.llm.runtime import prepare_session, materialize

PATH_LABELS = 8
PATH_BYTES = PATH_LABELS * LABEL.itemsize


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest over MinHash signatures.

    A pair with similarity s shares no bucket with probability ``(1 - s ** least_depth) ** trees``.
    With the defaults, this false negative rate is 3e-6 at 0.8 and 7e-9 at 0.85. Every other pair
    is a candidate or shares an oversized bucket.
    """

    trees: int = 32
    least_depth: int = 5
    region_rows: int = 8

    @property
    def signature_labels(self) -> int:
        """The required signature length, in labels."""
        return self.trees * PATH_LABELS

    def candidates(self, signatures: DataFrame, with_crowds: bool = False) -> DataFrame:
        """Return distinct candidate pairs (a, b), a < b, from materialized (node, signature) rows.

        ``with_crowds`` adds ``in_crowd``, which flags the pairs that connect each oversized bucket.
        """
        prepare_session(signatures.sparkSession)
        node_type = signatures.schema["node"].dataType.simpleString()
        ddl = f"tree int, path binary, node {node_type}, other {node_type}, in_crowd boolean"
        trees = signatures.withColumn("tree", F.explode(F.lit(list(range(self.trees)))))
        path = F.substring("signature", F.col("tree") * PATH_BYTES + 1, PATH_BYTES)
        leaves = trees.select("tree", path.alias("path"), "node")
        # Break ties differently in each tree, so rows with the same path get different neighbours.
        sort_keys = ["tree", "path", F.xxhash64("node", "tree")]

        sorted_leaves = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        scanned = materialize(
            sorted_leaves.mapInArrow(self._scan, ddl).hint("rebalance"), "candidates"
        )
        boundary_leaves = scanned.filter(F.isnull("other")).select(*leaves.columns)
        boundaries_by_tree = boundary_leaves.distinct().repartition("tree")
        cross_partition = boundaries_by_tree.sortWithinPartitions(
            *sort_keys
        ).mapInArrow(self._scan, ddl)
        pairs = scanned.unionByName(cross_partition).filter(F.isnotnull("other"))
        pair_key = F.least("node", "other").alias("a"), F.greatest(
            "node", "other"
        ).alias("b")
        distinct_pairs = pairs.groupBy(*pair_key).agg(
            F.bool_or("in_crowd").alias("in_crowd")
        )
        return distinct_pairs if with_crowds else distinct_pairs.drop("in_crowd")

    def neighbours(
        self, trees: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of candidate pairs among leaves sorted by tree and path."""
        prefix_lengths, overflow_depth = self._depths(trees, paths)
        region_depth = np.maximum(overflow_depth + 1, self.least_depth)

        rows = np.flatnonzero(prefix_lengths >= self.least_depth)
        pairs = [(rows, rows + 1)]
        rows = rows[prefix_lengths[rows] >= region_depth[rows]]
        for distance in range(2, self.region_rows):
            rows = rows[rows + distance < len(trees)]
            rows = rows[prefix_lengths[rows + distance - 1] >= region_depth[rows]]
            pairs.append((rows, rows + distance))
        return tuple(map(np.concatenate, zip(*pairs)))

    def _depths(
        self, trees: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix lengths shared with the next row and with too many rows for a region."""
        prefix_matches = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1)
        prefix_lengths = prefix_matches.sum(axis=1) * (trees[1:] == trees[:-1])
        window_depths = arrays.sliding_min(
            np.pad(prefix_lengths, self.region_rows), self.region_rows
        )
        return prefix_lengths, -arrays.sliding_min(-window_depths, self.region_rows + 1)

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a sorted partition's (node, other) pairs, then its boundary leaves (null ``other``)."""
        head = tail = None
        for batch in batches:
            leaves = batch if tail is None else pa.concat_batches([tail, batch])
            trees = leaves["tree"].to_numpy()
            paths = decode_signatures(leaves["path"], PATH_LABELS)
            left, right = self.neighbours(trees, paths)
            _, overflow_depth = self._depths(trees, paths)
            in_oversized_bucket = (right == left + 1) & (
                overflow_depth[left] >= self.least_depth
            )
            pairs = leaves.take(left).append_column("other", leaves["node"].take(right))
            yield pairs.append_column("in_crowd", pa.array(in_oversized_bucket))
            if head is None or len(head) < self.region_rows:
                head = leaves[: self.region_rows]
            tail = leaves[-self.region_rows :]
        for leaves in filter(None, (head, tail)):
            unpaired = leaves.append_column(
                "other", pa.nulls(len(leaves), leaves["node"].type)
            )
            yield unpaired.append_column("in_crowd", pa.nulls(len(leaves), pa.bool_()))
