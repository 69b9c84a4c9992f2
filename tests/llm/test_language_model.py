"""Language model scores match reference implementations of the textbook definitions."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from cricflow.llm import language_model, queries
from cricflow.llm.language_model import LanguageModel
from tests.llm import corpora
from tests.llm.corpora import ascii_lower, documents, make_random_text, split_words


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix, nearest-first context, bit) for each bit of the text and end marker."""
    padded = b"\xff" * depth + (text or "").encode() + b"\xff"
    for pos in range(depth, len(padded)):
        bits = f"{padded[pos]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], padded[pos - depth : pos][::-1], int(
                bits[bit_index]
            )


def log_weighted(seen: list[tuple[bytes, int]]) -> float:
    """Recursively compute the context tree weighting log probability of (context, bit) pairs."""
    counts = [0, 0]
    estimate = 0.0
    children = defaultdict(list)
    for context, bit in seen:
        estimate += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return estimate
    split = sum(map(log_weighted, children.values()))
    return max(estimate, split) + math.log((1 + math.exp(-abs(estimate - split))) / 2)


def tokenize(text: str | None) -> list:
    return [*split_words(ascii_lower(text)), None]


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_reference_context_tree_weighting(spark, monkeypatch, depth):
    monkeypatch.setattr(language_model, "_GRAMS_PER_TASK", 50)
    monkeypatch.setattr(language_model, "_SHARDS_PER_COPY", 2)
    train_texts = [
        make_random_text(1, 40),
        make_random_text(2, 30),
        "",
        None,
        "ab",
        "ab",
    ]
    eval_texts = [
        make_random_text(1, 5),
        make_random_text(3, 5),
        "",
        None,
        "a",
        "never seen: 日本\x00",
    ]
    trees = defaultdict(list)
    for text in train_texts:
        for prefix, context, bit in iter_bit_contexts(text, depth):
            trees[prefix].append((context, bit))

    model = LanguageModel.train(documents(spark, list(enumerate(train_texts))), depth)
    for row in model.score(
        documents(spark, list(enumerate(eval_texts))), shard_bytes=100
    ).collect():
        expected = sum(
            log_weighted([*trees[prefix], (context, bit)]) - log_weighted(trees[prefix])
            for prefix, context, bit in iter_bit_contexts(row.text, depth)
        )
        assert row.score == pytest.approx(expected / math.log(10))
        num_symbols = len((row.text or "").encode()) + 1
        assert row.bits_per_byte == pytest.approx(-expected / math.log(2) / num_symbols)


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    model = LanguageModel.train(documents(spark, []))
    row = model.score(documents(spark, [(1, "any text")])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)


def test_corpus_scores_match_reference(spark, small_dir):
    texts = dict(corpora.read_documents(small_dir))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        t for doc_id in texts.keys() - held_out for t in tokenize(texts[doc_id])
    )
    total = counts.total() + len(counts) + 1

    rows = queries.language_model_scores(spark, small_dir).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out
    assert len(rows) == len(texts)
    for row in rows:
        freqs = [counts[token] for token in tokenize(texts[row.doc_id])]
        assert (row.n_tokens, row.n_known) == (len(freqs), sum(map(bool, freqs)))
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / total) for n in freqs)
        )
    held_out_scores = sorted(row.bits_per_byte for row in rows if row.held_out)
    assert held_out_scores[len(held_out_scores) // 2] < 3
