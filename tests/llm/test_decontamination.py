"""Tests that the positional index returns the same matches as a brute-force scan."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cricflow.llm import queries
from cricflow.llm.decontamination import PositionalIndex, drop_contaminated
from cricflow.llm.postings import Segment, Windows, build_segment
from cricflow.sources.batch import create_small_df
from tests.llm import corpora
from tests.llm.corpora import ascii_lower, documents, make_random_text
from tests.support import assert_same_rows, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"
SHORT_TEXTS = st.lists(st.sampled_from("abc"), max_size=12).map(" ".join)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def contains_subsequence(words: list[str], window: list[str]) -> bool:
    remaining = iter(words)
    return all(term in remaining for term in window)


def find_match_positions(
    text: str | None, item: str | None, width: int, slop: int = 0
) -> set[int]:
    words = extract_terms(text)
    terms = extract_terms(item)
    positions = set()
    for window in [terms[i : i + width] for i in range(max(len(terms) - width + 1, 1))]:
        for start in [i for i, word in enumerate(words) if [word] == window[:1]]:
            for end in range(
                start + len(window), min(start + len(window) + slop, len(words)) + 1
            ):
                span = words[start:end]
                has_shorter_match = contains_subsequence(
                    span[1:], window
                ) or contains_subsequence(span[:-1], window)
                if contains_subsequence(span, window) and not has_shorter_match:
                    positions.update(range(start, end))
    return positions


@settings(deadline=None, max_examples=300)
@given(
    st.lists(SHORT_TEXTS, min_size=1),
    st.lists(SHORT_TEXTS, max_size=3),
    st.integers(0, 3),
)
def test_segment_phrase_and_proximity_search_matches_brute_force(texts, items, slop):
    segment = Segment(pa.record_batch(build_segment(pa.array(texts))))
    actual = {
        (doc_index, query_index, position)
        for batch in segment.search(Windows.of(pa.array(items, pa.string()), 4), slop)
        for start, end, doc_index, query_index in zip(*batch)
        for position in range(start, end)
    }
    assert actual == {
        (doc_index, query_index, position)
        for doc_index, text in enumerate(texts)
        for query_index, item in enumerate(items)
        for position in find_match_positions(text, item, 4, slop)
    }


@pytest.mark.parametrize("block_bytes", [300, 10**6])
def test_contamination_handles_edge_case_documents_and_items(spark, block_bytes):
    rows = [*corpora.make_edge_case_corpus(), *corpora.make_overlapping_corpus()]
    items = [
        (10, make_random_text(-2, 30).upper()),
        (9, make_random_text(-2, 40)[100:].replace(" ", ", ")),
        (9, make_random_text(1, 25)),
        (9, make_random_text(1, 25)),
        (100, "la la"),
        (None, "Two words!"),
        (3, None),
        (4, "?!"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        hits = [
            (item_id, find_match_positions(text, item, 10)) for item_id, item in items
        ]
        positions = set().union(*[positions for _, positions in hits])
        ids = sorted(
            {
                str(item_id)
                for item_id, positions in hits
                if positions and item_id is not None
            }
        )
        expected[
            doc_id,
            len(extract_terms(text)),
            len(positions),
            len(ids),
            tuple(ids),
            bool(positions),
        ] += 1

    index = PositionalIndex.build(documents(spark, rows))
    report = index.contamination(
        create_small_df(spark, items, ITEMS_SCHEMA), block_bytes=block_bytes
    )
    assert (
        Counter((*row[:4], tuple(row[4]), row[5]) for row in report.collect())
        == expected
    )


def test_index_search_does_not_collect_or_broadcast_items(spark, monkeypatch):
    def fail_if_called(*_):
        pytest.fail("The items left the executors")

    rows = [(n, f"first{n} second{n} third{n}") for n in range(40)]
    index = PositionalIndex.build(documents(spark, rows))
    items = create_small_df(spark, [*rows[::2], (99, "?!")], ITEMS_SCHEMA)
    monkeypatch.setattr(type(items), "toArrow", fail_if_called)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", fail_if_called)
    matches = index.matches(items, block_bytes=20).drop("text_hash")
    plan = matches._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "Union" not in plan
    assert collect_sorted(matches) == [(n, str(n), 0, 3) for n, _ in rows[::2]]
    assert index.matches(items.filter("item_id = 99")).count() == 0


def test_only_contaminated_documents_are_dropped(spark):
    rows = [
        (1, "the quick fox"),
        (1, "a dog"),
        (2, "the quick red fox"),
        (None, "The quick fox"),
    ]
    docs = documents(spark, rows)
    items = create_small_df(spark, [(1, "the quick fox")], ITEMS_SCHEMA)
    assert collect_sorted(drop_contaminated(docs, items)) == rows[1:3]
    assert collect_sorted(drop_contaminated(docs, items, slop=1)) == rows[1:2]
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)


def test_benchmark_contamination_matches_reference_sql(spark, data_dir):
    expected = corpora.run_reference_sql(data_dir, "benchmark_contamination")
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)
