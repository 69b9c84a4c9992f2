"""Near-duplicate clusters match a brute-force pairwise comparison of full shingle sets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cricflow.llm import near_duplicates, queries
from cricflow.llm.components import connected_components
from cricflow.llm.lsh_forest import PATH_BYTES, LSHForest
from cricflow.llm.minhash import LABEL, MinHasher
from cricflow.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from cricflow.llm.similar_sets import cluster_similar_sets
from cricflow.sources.batch import create_small_df
from tests.llm import corpora
from tests.llm.corpora import (
    ascii_lower,
    documents,
    replace_random_words,
    make_random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted, settings


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_duplicates(rows: list, shingle_size: int) -> list[tuple]:
    sets = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        sets[doc_id] = {tuple(words[start : start + shingle_size]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    components = find_connected_components(sets, edges)
    return sorted(
        (n, len(sets[n]), min(components[n]), n == min(components[n])) for n in sets
    )


def test_mixed_corpus_clusters_match_brute_force(spark):
    words = [f"w{n}" for n in range(30)]
    # The first two have a Jaccard similarity of exactly 0.8; the third is below that with both.
    at_threshold = [" ".join(words[:count]) for count in (24, 20, 16)]
    short_texts = ["Short TEXT", "short\ntext", "SHORT TÉXT"]
    rows = [
        *corpora.make_overlapping_corpus(),
        *enumerate(at_threshold + short_texts, start=5000),
    ]
    result_df = find_near_duplicates(documents(spark, rows)).drop("text_hash")
    assert collect_sorted(result_df) == brute_force_near_duplicates(rows, 5)


def test_dense_cluster_spanning_many_blocks_loses_no_edges(spark):
    rng = random.Random(0)
    original = make_random_text(1, 100)
    texts = [replace_random_words(original, n, rng.randint(0, 12)) for n in range(250)]
    texts += [
        replace_random_words(text, -n, 4) for n, text in enumerate(texts[:80], start=1)
    ]
    for n in range(25):
        texts.append(replace_random_words(texts[-1], 1000 + n, 4))
    rows = list(zip(rng.sample(range(9999), 455), texts + [original] * 100))
    result_df = find_near_duplicates(documents(spark, rows), 2, block_shingles=3000)
    expected = brute_force_near_duplicates(rows, 2)
    assert collect_sorted(result_df.drop("text_hash")) == expected
    assert 20 < sum(kept for *_, kept in expected) < 200


def test_pages_sharing_only_a_template_skip_pairwise_comparison(spark, monkeypatch):
    def make_words(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}-{n}" for n in range(count))

    template = make_words("menu", 100)
    pages = [f"{template} {make_words(f'page{n}', 16)}" for n in range(200)]
    duplicates = [
        f"{template} {make_words(f'twin{n // 2}', 8)} {make_words(f'end{n}', 8)}"
        for n in range(40)
    ]
    rows = list(enumerate(pages + duplicates))
    tiled_counts = []

    def spy_remaining_tiles(
        members, block_shingles, original=near_duplicates._remaining_tiles
    ):
        tiled_counts.append(members.count())
        return original(members, block_shingles)

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    result_df = find_near_duplicates(documents(spark, rows), block_shingles=2000)
    assert collect_sorted(result_df.drop("text_hash")) == brute_force_near_duplicates(
        rows, 5
    )
    assert tiled_counts == [len(duplicates)]


def test_mostly_boilerplate_pages_are_matched_among_many_longer_pages(spark):
    def make_page(doc_id: int, num_unique: int) -> tuple[int, str]:
        words = [f"menu{n}" for n in range(104)] + [
            f"p{doc_id}-{n}" for n in range(num_unique)
        ]
        return doc_id, " ".join(words)

    rows = [
        make_page(0, 5),
        make_page(1, 5),
        *[make_page(n, 50) for n in range(2, 20_000)],
    ]
    result_df = find_near_duplicates(documents(spark, rows))
    assert collect_sorted(result_df.filter("not kept"), "doc_id", "component_id") == [
        (1, 0)
    ]


@given(st.lists(st.sets(st.integers(0, 40), max_size=5), min_size=1, max_size=60))
def test_cluster_similar_sets_matches_brute_force(changes):
    sets = [set(range(12)) ^ changed for changed in changes]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    roots = cluster_similar_sets(
        [np.array(list(s)) for s in sets], np.zeros(len(sets), bool), Fraction(4, 5)
    )
    assert roots.tolist() == list(
        map(min, find_connected_components(range(len(sets)), edges).values())
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = corpora.make_edge_case_corpus()
    null_id_duplicate = (None, make_random_text(1, 80))
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        set(rows) - {null_id_duplicate}
    )


def test_dense_subtrees_are_split_into_deeper_regions():
    sparse = ["aaaaaxxx", "aaaaayyy", "aaaaazzz"]
    dense = ["bbbbbaaa", "bbbbbabb", "bbbbbacc", "bbbbbbaa", "bbbbbcaa"]
    paths = np.frombuffer("".join([*sparse, *dense, "bbbbcaaa"]).encode(), np.uint8)
    pairs = LSHForest(region_rows=3).neighbours(np.zeros(9), paths.reshape(9, 8))
    in_regions = {(0, 1), (0, 2), (1, 2), (3, 4), (3, 5), (4, 5)}
    adjacent = {(5, 6), (6, 7)}
    assert set(zip(*pairs)) == in_regions | adjacent


def test_candidate_recall_at_threshold_in_dense_cluster():
    rng = np.random.default_rng(0)
    forest = LSHForest()
    num_pairs = 15_000
    sets = rng.integers(0, 2**63, (2 * num_pairs, 90), np.uint64)
    sets[:, :68], sets[1::2, 68:80] = sets[0, :68], sets[::2, 68:80]
    signatures = b"".join(map(MinHasher(forest.signature_labels).signature, sets))
    trees = (
        np.frombuffer(signatures, LABEL)
        .reshape(len(sets), forest.trees, -1)
        .swapaxes(0, 1)
    )
    matched_pairs = set()
    for paths in trees:
        order = np.lexsort((rng.random(len(sets)), *paths.T[::-1]))
        a, b = (
            order[end] // 2
            for end in forest.neighbours(np.zeros(len(sets)), paths[order])
        )
        matched_pairs.update(a[a == b].tolist())
    assert len(matched_pairs) >= 0.999 * num_pairs


def test_equal_signatures_form_chains_across_tasks_and_batches(spark):
    forest = LSHForest(trees=1)
    equal_signatures = [(n, bytes(PATH_BYTES)) for n in range(600)]
    signatures_df = create_small_df(
        spark, equal_signatures, "node long, signature binary"
    )
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    with settings(spark, small_batch_conf):
        pairs = collect_sorted(forest.candidates(signatures_df))
    assert len(find_connected_components(range(600), pairs)[0]) == 600
    assert len(pairs) < 700


def test_subtree_yields_all_candidate_pairs_or_one_dense_cluster(spark):
    forest = LSHForest(trees=1)
    sizes = [8, 9, 1, 9, 2, 60, 9, 8, 10]
    subtrees = np.repeat(np.arange(len(sizes)), sizes)
    paths = [
        np.array([subtree] * 5 + [n] * 3, LABEL) for n, subtree in enumerate(subtrees)
    ]
    leaves = [(n, path.tobytes()) for n, path in enumerate(paths)]
    signatures_df = create_small_df(spark, leaves, "node long, signature binary")
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with settings(spark, small_batch_conf):
        pairs = collect_sorted(forest.candidates(signatures_df, with_crowds=True))
    clusters = find_connected_components(
        range(len(leaves)), [(a, b) for a, b, is_dense in pairs if is_dense]
    )
    for subtree, size in enumerate(sizes):
        nodes = np.flatnonzero(subtrees == subtree).tolist()
        if size > forest.region_rows:
            assert clusters[nodes[0]] == set(nodes)
        else:
            assert {(a, b, False) for a, b in combinations(nodes, 2)} <= set(pairs)


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components(spark, edges_per_task):
    path = [(n, n + 1) for n in range(150)]
    star = [(1000, 1000 + n) for n in range(100)]
    edges = [*path, *star, *path[:9], *[(n, n + 1) for n in range(2000, 2040, 2)]]
    edges_df = create_small_df(spark, edges, "a long, b long")
    roots = dict(collect_sorted(connected_components(edges_df, edges_per_task)))
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        node: {n for n in roots if roots[n] == roots[node]} for node in roots
    } == expected


def test_corpus_components_match_reference_sql(spark, data_dir):
    expected = corpora.run_reference_sql(data_dir, "near_duplicate_components")
    assert_same_rows(queries.near_duplicate_components(spark, data_dir), expected)
