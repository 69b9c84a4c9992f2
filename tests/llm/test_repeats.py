"""Phrase-level and byte-level deduplication match a brute-force comparison of all windows."""

import hashlib
import os
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cricflow.llm import overlaps, queries
from cricflow.llm.repeated_bytes import remove_repeated_bytes
from cricflow.llm.repeated_phrases import remove_repeated_phrases
from cricflow.llm.shards import Shards
from cricflow.llm.suffix_array import compute_lcp, build_suffix_array
from tests.llm import corpora
from tests.llm.corpora import documents, make_random_text, split_words
from tests.support import assert_same_rows

TWO_LETTER_TEXTS = [(n, " ".join(f"{n * 2654435761 % 2**n:b}")) for n in range(60)]
CORPORA = {
    "mixed": corpora.make_overlapping_corpus(),
    "odd": corpora.make_edge_case_corpus(),
    "two letters": TWO_LETTER_TEXTS,
}


@pytest.fixture(
    params=[overlaps.SHARDS_PER_GROUP, 4], ids=["one group", "groups of four"]
)
def shard_groups(request, monkeypatch):
    monkeypatch.setattr(overlaps, "SHARDS_PER_GROUP", request.param)


def positions_to_spans(positions: set[int]) -> tuple:
    runs = [
        list(run)
        for _, run in groupby(enumerate(sorted(positions)), lambda x: x[1] - x[0])
    ]
    return tuple((run[0][1], run[-1][1] + 1) for run in runs)


def reference_phrase_removal(rows: list, width: int) -> Counter:
    ranked = [(n, 2**63 if n is None else n, split_words(text)) for n, text in rows]
    first_rank = {}
    for _, rank, words in sorted(ranked, key=lambda row: row[1]):
        for i in range(len(words) - width + 1):
            first_rank.setdefault(tuple(words[i : i + width]), rank)
    results = Counter()
    for doc_id, rank, words in ranked:
        starts = range(len(words) - width + 1)
        duplicate_starts = [
            i for i in starts if first_rank[tuple(words[i : i + width])] < rank
        ]
        removed = {pos for i in duplicate_starts for pos in range(i, i + width)}
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[
            doc_id, kept_text, len(words), len(removed), positions_to_spans(removed)
        ] += 1
    return results


def reference_byte_removal(rows: list, width: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        raw[i : i + width] for _, raw in texts for i in range(len(raw) - width + 1)
    )
    results = Counter()
    for doc_id, raw in texts:
        removal_mask = bytearray(len(raw))
        for i in range(len(raw) - width + 1):
            if counts[raw[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\1" * width
        removed = {pos for pos, flag in enumerate(removal_mask) if flag}
        kept_bytes = bytes(byte for byte, flag in zip(raw, removal_mask) if not flag)
        results[
            doc_id, kept_bytes, len(raw), len(removed), positions_to_spans(removed)
        ] += 1
    return results


@pytest.mark.parametrize(
    ("corpus", "width", "shard_bytes"),
    [
        ("mixed", 13, 2000),
        ("mixed", 13, 10**6),
        ("odd", 13, 50_000),
        ("two letters", 8, 300),
    ],
)
def test_removes_phrases_seen_in_earlier_documents(
    spark, shard_groups, corpus, width, shard_bytes
):
    rows = remove_repeated_phrases(
        documents(spark, CORPORA[corpus]), width, shard_bytes
    ).collect()
    actual = Counter(
        (
            r.doc_id,
            " ".join(split_words(r.text)),
            r.n_words,
            r.n_removed,
            tuple(r.removed_spans),
        )
        for r in rows
    )
    assert actual == reference_phrase_removal(CORPORA[corpus], width)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        "a b c",
        " x\ty\na  b\nc z ",
        "a b c\n\nrest\n",
        "lead\na b c\n",
        "a b c",
        None,
        " q ",
    ]
    cleaned_df = remove_repeated_phrases(documents(spark, list(enumerate(texts))), 3)
    actual = [row.text for row in sorted(cleaned_df.collect())]
    assert actual == ["a b c", " x\ty\nz ", "rest\n", "lead", "", None, " q "]


@pytest.mark.parametrize(
    ("corpus", "width", "shard_bytes"),
    [
        ("mixed", 200, 2000),
        ("mixed", 51, 20_000),
        ("odd", 200, 50_000),
        ("two letters", 14, 300),
    ],
)
def test_removes_duplicate_substrings(spark, shard_groups, corpus, width, shard_bytes):
    rows = remove_repeated_bytes(
        documents(spark, CORPORA[corpus]), width, shard_bytes
    ).collect()
    actual = Counter(
        (r.doc_id, bytes(r.kept_bytes), r.n_bytes, r.n_removed, tuple(r.removed_spans))
        for r in rows
    )
    assert actual == reference_byte_removal(CORPORA[corpus], width)


def test_duplicate_must_reach_min_length_within_one_document(spark):
    text = make_random_text(7, 200).encode("ascii", "ignore").decode()
    rows = enumerate(
        [text[:200], text[:200], text[200:399], text[200:399], text[400:700]]
    )
    halves = [(5, text[400:550]), (6, text[550:700])]
    cleaned_df = remove_repeated_bytes(documents(spark, [*rows, *halves]))
    assert [row.n_removed for row in sorted(cleaned_df.collect())] == [
        200,
        200,
        0,
        0,
        0,
        0,
        0,
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff"]), max_size=60))
def test_suffix_array_and_lcp_match_brute_force(parts):
    raw = b"".join(parts) + b"\xff"
    suffix_array = build_suffix_array(raw)
    assert suffix_array.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    predecessors, lcp = compute_lcp(raw, suffix_array)
    assert predecessors[suffix_array[1:]].tolist() == suffix_array[:-1].tolist()
    expected = [
        len(os.path.commonprefix([raw[a:], raw[b:]]))
        for a, b in enumerate(predecessors)
    ]
    assert lcp.tolist() == expected


def test_suffix_array_handles_text_too_long_for_packed_keys():
    raw = (
        make_random_text(1, 200_000) + make_random_text(2, 200_000)
    ).encode() + b"\xff"
    assert len(raw) > 2**21
    sampled_starts = build_suffix_array(raw)[::997].tolist()
    assert sampled_starts == sorted(sampled_starts, key=lambda i: raw[i : i + 100])


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    rows = [(n, make_random_text(n, 30)) for n in range(600)] + [
        (7, make_random_text(7, 30))
    ] * 300

    def count_rows(shard):
        return {"rows": [len(shard.texts)]}

    sizes = (
        Shards(documents(spark, rows), shard_bytes=10_000)
        .map(count_rows, "rows long")
        .toPandas()
    )
    assert sizes.rows.sum() == len(rows) and sizes.rows.max() < 80


def test_corpus_is_shuffled_only_once(spark, small_dir):
    result_df = queries.phrase_removal_digests(spark, small_dir)
    assert_same_rows(
        result_df, corpora.run_reference_sql(small_dir, "phrase_removal_digests")
    )
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


def test_byte_removal_digests(spark, small_dir):
    expected = {
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, kept_bytes, n_bytes, n_removed, spans in reference_byte_removal(
            corpora.read_documents(small_dir), 200
        )
    }
    assert set(queries.byte_removal_digests(spark, small_dir).collect()) == expected
