"""Cluster near-duplicate documents by the similarity of their word shingle sets.

1. Documents with identical sets are deduplicated into one *node*, keyed by the set's 128-bit digest.
2. An LSH forest generates candidate pairs, and those with similar signatures form connected
   components called *neighbourhoods*. An oversized bucket, which has too many pairs to enumerate,
   goes into one neighbourhood as a whole.
3. Every edge is verified on the full sets, within a neighbourhood. A small neighbourhood is one
   unit of work, or *tile*. A large one is split into blocks, and its most central node, the *hub*,
   is replicated to each block, which connects most members. The unmatched members are compared
   with every block, unless their unique shingles rule out any match, so this step misses nothing.

Each text is therefore shuffled about once rather than once per candidate. The cost is superlinear
only for a huge neighbourhood where many members are similar to others but not to the hub.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cricflow.llm import arrays
from cricflow.llm.components import connected_components
from cricflow.llm.lsh_forest import LSHForest
from cricflow.llm.minhash import MinHasher, decode_signatures, iter_shingle_sets
from cricflow.llm.runtime import (
    Columns,
    document_key,
    materialize,
    valid_text,
    with_text_columns,
)
from cricflow.llm.similar_sets import cluster_similar_sets, meets_similarity_threshold
from cricflow.operators.selection import keep_first
from cricflow.operators.skew import broadcast_if_small, skew_join

# Drop candidates whose signature agreement is over this many standard deviations below threshold.
_MAX_STD_DEVS = 5

_TILE_KEY = ["neighbourhood", "block", "other_block"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LSHForest = LSHForest(),
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return only (doc_id, text_hash, n_shingles, component_id, kept) for every input row.

    Documents are connected if the Jaccard similarity of their shingles (see ``iter_shingle_sets``)
    is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    ``kept`` flags the document with that id. A null or wordless text has no shingles and no edges.

    Null ids sort last. If several texts share the smallest id, one is kept deterministically.
    Rows with the same id and text get the same result.
    """
    signatures = materialize(
        _compute_signatures(docs, shingle_words, forest).hint("rebalance"), "sketches"
    )
    non_empty = signatures.filter(F.col("n_shingles") > 0)
    nodes = materialize(keep_first(non_empty, ["node"], ["rank"]), "nodes")
    candidates = materialize(
        _find_candidate_pairs(nodes, forest, threshold), "plausible"
    )
    members = materialize(_get_candidate_members(docs, nodes, candidates), "members")
    roots = connected_components(
        _find_similarity_edges(members, shingle_words, threshold, block_shingles)
    )

    clusters = nodes.select("node", "rank").join(roots, "node", "left")
    clusters = materialize(
        clusters.withColumn("root", F.coalesce("root", "node")), "groups"
    )
    canonical_by_root = keep_first(clusters, ["root"], ["rank"]).select(
        "root", F.col("rank").alias("first")
    )
    canonical_by_node = skew_join(clusters, canonical_by_root, "root").select(
        "node", "first"
    )
    canonical_rank = F.coalesce("first", "rank")
    return skew_join(signatures, canonical_by_node, "node", "left").select(
        "rank.key.*",
        "n_shingles",
        canonical_rank["key"]["doc_id"].alias("component_id"),
        (F.col("rank") == canonical_rank).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` cluster, preserving the input columns."""
    results = find_near_duplicates(docs, **options)
    key_counts = results.groupBy(
        F.struct("doc_id", "text_hash").alias("key"), "kept"
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)), "surplus"
    )
    duplicate_keys = broadcast_if_small(duplicate_keys)
    rows = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    canonical_copies = rows.join(duplicate_keys.filter("kept"), "key", "semi")
    deduplicated = keep_first(canonical_copies, ["key"], [F.col("row").cast("string")])
    return (
        rows.join(duplicate_keys, "key", "anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _compute_signatures(
    docs: DataFrame, shingle_words: int, forest: LSHForest
) -> DataFrame:
    """Return (rank, node, n_shingles, signature) per row; a cluster keeps its lowest ``rank``."""
    hasher = MinHasher(forest.signature_labels)

    def hash_texts(texts: pa.Array) -> Columns:
        shingle_sets = list(iter_shingle_sets(texts, shingle_words))
        return {
            "node": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "signature": [hasher.signature(shingles) for shingles in shingle_sets],
        }

    rank = F.struct(F.isnull("doc_id").alias("lacks_id"), document_key().alias("key"))
    rows = docs.select(rank.alias("rank"), "text")
    ddl = "node binary, n_shingles long, signature binary"
    return with_text_columns(rows, hash_texts, ddl).drop("text")


def _find_candidate_pairs(
    nodes: DataFrame, forest: LSHForest, threshold: float
) -> DataFrame:
    """Return the candidate pairs (a, b) whose signatures suggest they could meet ``threshold``.

    ``agreement`` is the fraction of matching signature labels. Pairs that connect an oversized
    bucket are kept regardless of agreement, since any two of its nodes may be similar.
    """
    signature_size = forest.signature_labels

    @F.arrow_udf("double")
    def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (
                decode_signatures(left, signature_size)
                == decode_signatures(right, signature_size)
            ).mean(axis=1)
        )

    signatures = nodes.select("node", "signature")
    pairs = (
        forest.candidates(signatures, with_crowds=True)
        .join(signatures.toDF("a", "ours"), "a")
        .join(signatures.toDF("b", "theirs"), "b")
        # The explode blocks predicate pushdown, which would make Spark evaluate the UDF twice.
        .withColumn("agreement", F.explode(F.array(agreement("ours", "theirs"))))
    )
    min_agreement = threshold - _MAX_STD_DEVS * math.sqrt(
        threshold * (1 - threshold) / signature_size
    )
    is_candidate = F.col("in_crowd") | (F.col("agreement") >= min_agreement)
    return pairs.filter(is_candidate).select("a", "b", "agreement")


def _get_candidate_members(
    docs: DataFrame, nodes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return (node, neighbourhood, centrality, n_shingles, text) for nodes in a candidate pair."""
    endpoints = candidates.select(
        F.explode(F.array("a", "b")).alias("node"), "agreement"
    )
    # Smooth the mean so that a node with one close match in an oversized bucket does not outrank
    # the centre of a large cluster.
    centrality = F.sum("agreement") / (F.count("*") + 1)
    members = (
        connected_components(candidates)
        .toDF("node", "neighbourhood")
        .join(endpoints.groupBy("node").agg(centrality.alias("centrality")), "node")
        .join(nodes.select("node", "rank.key", "n_shingles"), "node")
    )
    texts = docs.select(document_key().alias("key"), valid_text())
    with_texts = texts.join(
        broadcast_if_small(materialize(members, "members")), "key"
    ).drop("key")
    return keep_first(with_texts, ["node"], ["node"])


def _find_similarity_edges(
    members: DataFrame, shingle_words: int, threshold: float, block_shingles: int
) -> DataFrame:
    """Return edges (a, b) with the same connected components as the exact similarity graph."""
    min_similarity = Fraction(threshold).limit_denominator(10**6)

    def cluster_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("is_hub", "descending")])
        shingle_sets = list(iter_shingle_sets(rows["text"], shingle_words))
        seeds = cluster_similar_sets(
            shingle_sets, rows["is_hub"].to_numpy(), min_similarity
        )
        return pa.table({"node": rows["node"], "seed": rows["node"].take(seeds)})

    def find_tile_edges(rows: DataFrame) -> DataFrame:
        # Repartition, or Spark would reuse the join's partitioning and never split a neighbourhood.
        tiles = rows.select(*_TILE_KEY, "node", "text", "is_hub").repartition(
            *_TILE_KEY
        )
        return tiles.groupBy(*_TILE_KEY).applyInArrow(
            cluster_tile, "node binary, seed binary"
        )

    num_blocks = F.ceil(F.sum("n_shingles") / block_shingles)
    hub = F.max(F.struct("centrality", "node"))["node"]
    stats = members.groupBy("neighbourhood").agg(
        num_blocks.alias("blocks"), hub.alias("hub")
    )
    with_stats = skew_join(members, stats, "neighbourhood")
    is_hub = F.col("node") == F.col("hub")
    block_id = F.pmod(F.xxhash64("node"), F.col("blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    with_blocks = with_stats.withColumn(
        "block", F.explode(F.when(is_hub, all_blocks).otherwise(F.array(block_id)))
    )
    with_blocks = with_blocks.withColumns(
        {"other_block": F.col("block"), "is_hub": is_hub}
    )
    intra_block_edges = materialize(find_tile_edges(with_blocks), "links")

    multi_block = with_stats.filter(F.col("blocks") > 1).join(
        intra_block_edges.distinct(), "node"
    )
    # From here on, is_hub flags every node connected to the hub; all other nodes are unmatched.
    multi_block = multi_block.withColumn("is_hub", F.col("seed") == F.col("hub"))
    isolated = materialize(
        _find_isolated_nodes(
            multi_block, shingle_words, min_similarity, block_shingles
        ),
        "loners",
    )
    cross_block_edges = find_tile_edges(
        _remaining_tiles(multi_block.join(isolated, "node", "anti"), block_shingles)
    )
    return intra_block_edges.unionByName(cross_block_edges).toDF("a", "b")


def _count_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return each neighbourhood's unmatched and hub-connected block counts and minimum set size.

    Neighbourhoods with no unmatched nodes are omitted.
    """

    def count_blocks_where(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("n_shingles")).otherwise(0)) / block_shingles
        )

    counts = members.groupBy("neighbourhood").agg(
        count_blocks_where(~F.col("is_hub")).alias("stray_blocks"),
        count_blocks_where(F.col("is_hub")).alias("linked_blocks"),
        F.min("n_shingles").alias("smallest"),
    )
    return counts.filter(F.col("stray_blocks") > 0)


def _find_isolated_nodes(
    members: DataFrame,
    shingle_words: int,
    min_similarity: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Return the nodes with too many unique shingles to match any node in their neighbourhood.

    Pages generated from one template are a typical case. This only runs where unmatched nodes fill
    several blocks, since comparing a single block with the rest is cheaper than counting shingles.
    """

    def extract_shingles(texts: pa.Array) -> Columns:
        return {
            "shingles": [
                shingles.view(np.int64)
                for shingles in iter_shingle_sets(texts, shingle_words)
            ]
        }

    large_neighbourhoods = _count_blocks(members, block_shingles).filter(
        F.col("stray_blocks") > 1
    )
    members = skew_join(members, large_neighbourhoods, "neighbourhood").withColumn(
        "holder", F.xxhash64("node")
    )
    unshared_counts = (
        with_text_columns(members, extract_shingles, "shingles array<long>")
        .select("neighbourhood", "holder", F.explode_outer("shingles").alias("shingle"))
        .groupBy(F.xxhash64("neighbourhood", "shingle"))
        .agg(F.count("*").alias("holders"), F.min("holder").alias("holder"))
        .filter(F.col("holders") == 1)
        .groupBy("holder")
        .agg(F.count("*").alias("unshared"))
    )
    set_size = F.col("n_shingles")
    num_shared = set_size - F.col("unshared")
    # Upper bound on similarity: assume the smallest possible set that contains all shared shingles.
    can_match = meets_similarity_threshold(
        num_shared, set_size + F.greatest(num_shared, "smallest"), min_similarity
    )
    return members.join(unshared_counts, "holder").filter(~can_match).select("node")


def _remaining_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Pair blocks of unmatched nodes with each other and with the hub-connected blocks.

    Unmatched blocks are numbered first. A tile is two blocks, at least the first of them unmatched.
    """
    node_hash = F.xxhash64("node")
    linked_offset = F.col("stray_blocks")
    block_id = F.when(
        F.col("is_hub"), linked_offset + F.pmod(node_hash, F.col("linked_blocks"))
    )
    block_id = block_id.otherwise(F.pmod(node_hash, linked_offset))
    num_tiles = linked_offset + F.when(F.col("is_hub"), 0).otherwise(
        F.col("linked_blocks")
    )
    return (
        skew_join(members, _count_blocks(members, block_shingles), "neighbourhood")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {
                "block": F.least(block_id, "partner"),
                "other_block": F.greatest(block_id, "partner"),
            }
        )
    )
