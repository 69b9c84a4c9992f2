"""Connected components for graphs of any size, with node IDs of any orderable type."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cricflow.llm.runtime import prepare_session, materialize
from cricflow.operators.skew import skew_join

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) for each node in the edge list (a, b); connected nodes share a root.

    While more than ``edges_per_task`` edges remain, the graph is contracted: each node merges into
    its leader, the node with the lowest random priority among itself and its neighbours. This
    shrinks the graph geometrically. Each iteration is materialized and uses skew joins to handle
    high-degree nodes. Self-loops are ignored.
    """
    prepare_session(edges.sparkSession)
    ddl = "node {0}, root {0}".format(edges.schema["a"].dataType.simpleString())
    contractions = []
    while True:
        normalized = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(
            normalized.filter(F.col("a") != F.col("b")).distinct(), "edges"
        )
        if edges.count() <= edges_per_task:
            break
        contractions.append(
            materialize(_select_leaders(edges, seed=len(contractions)), "leaders")
        )
        for endpoint in ("a", "b"):
            with_leader = skew_join(
                edges, contractions[-1].toDF(endpoint, "leader"), endpoint
            )
            edges = with_leader.drop(endpoint).withColumnRenamed("leader", endpoint)

    roots = edges.groupBy(F.lit("rest").alias("rest")).applyInArrow(
        _find_roots_in_memory, ddl
    )
    for leaders in reversed(contractions):
        joined = skew_join(leaders, roots.toDF("leader", "root"), "leader", "left")
        roots = materialize(
            joined.select("node", F.coalesce("root", "leader").alias("root")), "roots"
        )
    return roots


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(x, F.lit(seed)).alias("lot"), F.col(x).alias("id"))
        for x in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _find_roots_in_memory(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    roots = find_component_roots(
        len(endpoints.dictionary), *endpoints.indices.to_numpy().reshape(2, -1)
    )
    return pa.table(
        {"node": endpoints.dictionary, "root": endpoints.dictionary.take(roots)}
    )
