"""TokenStore round-trips token IDs and serves queries from its wavelet matrix bit planes."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cricflow.llm import queries
from cricflow.llm.tables import WORD_TOKENIZER, get_tokenizer_path
from cricflow.llm.token_store import TokenStore
from cricflow.llm.tokenizing import BatchTokenizer
from cricflow.llm.wavelet import WaveletMatrix
from tests import support
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import collect_sorted

TRICKY_PIECES = [
    *"aJ.,! \n\xa0 ̌́İΣ7",
    "'s",
    "'LL",
    "word",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def tokenizers(request) -> tuple[BatchTokenizer, Tokenizer]:
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text("utf-8")
    return BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TRICKY_PIECES)).map("".join), min_size=1
    )
)
def test_batch_encoding_matches_reference_tokenizer(tokenizers, texts):
    batch_tokenizer, reference = tokenizers
    ids, offsets = batch_tokenizer.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("size", "limit"), [(1, 1), (511, 2), (512, 300), (5000, 7), (999, 2**17)]
)
def test_wavelet_matrix_access_rank_and_select(size, limit):
    ids = np.random.default_rng(size).integers(limit, size=size)
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.from_bytes(
        size, original.planes.tobytes(), original.directory.tobytes()
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in {*ids[:5].tolist(), 0, limit - 1, 2**20, -1}:
        ranks = matrix.rank(np.full(size + 1, token), np.arange(size + 1))
        assert ranks.tolist() == [0, *np.cumsum(ids == token)]
        positions = matrix.select(token, np.arange(ranks[-1]))
        assert positions.tolist() == np.flatnonzero(ids == token).tolist()


def test_write_and_query_multi_shard_store(spark, tmp_path):
    rows = corpora.make_overlapping_corpus()
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        path = get_tokenizer_path(WORD_TOKENIZER)
        TokenStore.write(
            documents(spark, rows), str(tmp_path), path, 2, shard_tokens=2000
        )
    store = TokenStore(spark, str(tmp_path))
    doc_ids, texts = zip(*sorted(rows))
    encoded = dict(zip(doc_ids, reference_token_ids(texts)))
    doc_tokens = [
        (n, offset, token) for n in doc_ids for offset, token in enumerate(encoded[n])
    ]
    tokens = [(position, *doc_token) for position, doc_token in enumerate(doc_tokens)]

    shards = [pq.read_table(path) for path in sorted(tmp_path.glob("shards/*.parquet"))]
    assert len(shards) > 10 and {len(shard) for shard in shards} == {1}
    assert tuple(n for shard in shards for n in shard["doc_ids"][0].as_py()) == doc_ids
    starts = [
        (n, position, encoded[n]) for position, n, offset, _ in tokens if offset == 0
    ]
    assert collect_sorted(store.documents(), "doc_id", "start", "ids") == starts
    assert collect_sorted(store.tokens_between(3000, 9000)) == tokens[3000:9000]
    assert collect_sorted(store.tokens_between(10**9, 10**10)) == []
    assert collect_sorted(store.occurrences(2)) == [
        row[:3] for row in tokens if row[3] == 2
    ]
    assert collect_sorted(store.count([2, 2, 10**6])) == [(2, len(rows)), (10**6, 0)]


def test_stores_rows_with_null_or_duplicate_ids(spark, tmp_path):
    rows = corpora.make_edge_case_corpus()
    path = get_tokenizer_path(WORD_TOKENIZER)
    store = TokenStore.write(documents(spark, rows), str(tmp_path), path, 2)
    actual = collect_sorted(store.documents(), "start", "doc_id", "ids")
    assert [n for _, n, _ in actual] == sorted(n for n, _ in rows if n is not None) + [
        None
    ] * 3
    assert sorted(ids for *_, ids in actual) == sorted(
        reference_token_ids([text for _, text in rows])
    )


def test_corpus_checksums_match_reference(spark, small_dir):
    doc_ids, texts = zip(*sorted(corpora.read_documents(small_dir)))
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts)):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert collect_sorted(queries.stored_token_checksums(spark, small_dir)) == expected
