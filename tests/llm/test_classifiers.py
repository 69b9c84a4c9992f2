"""Tests for the quality, language and toxicity models: inputs, invariants and held-out accuracy."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cricflow.llm import queries
from cricflow.llm.boosting import BoostedTrees
from cricflow.llm.language_id import LanguageIdentifier
from cricflow.llm.quality import score_quality, train_quality_model
from cricflow.llm.sampling import sample_by_label
from cricflow.llm.tables import read_table
from cricflow.llm.toxicity import ToxicityModel, TrainingConfig
from cricflow.sources.batch import create_small_df
from tests.llm import corpora
from tests.llm.corpora import documents, make_random_text, split_words
from tests.support import collect_sorted

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_quality_statistics_and_hard_rules_match_reference(spark, small_dir):
    repetition_cases = [
        (90, "a\n \na\n \na \n\n<#>"),
        (91, "a b c"),
        (92, "a b c"),
        (93, "a a a a"),
    ]
    boundary_cases = [(94, make_random_text(1, 49)), (95, make_random_text(1, 50))]
    docs = documents(
        spark,
        corpora.make_edge_case_corpus()
        + repetition_cases
        + boundary_cases
        + corpora.read_documents(small_dir),
    )
    untrained_model = train_quality_model(
        docs, create_small_df(spark, [], LABELS_SCHEMA)
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    for row in score_quality(docs, untrained_model).collect():
        assert tuple(row[name] for name in columns) == reference_statistics(row.text)
        assert (row.quality_score, row.kept) == (0.5, not row.base_failed)


def test_trees_enforce_monotonic_constraints_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    signal = (
        np.sin(9 * features[:, 0])
        + np.cos(9 * features[:, 1])
        + 3 * np.sin(9 * features[:, 2])
    )
    model = BoostedTrees.fit(features, signal > 0, directions=[1, -1, 0], trees=40)
    assert ((model.predict(features) > 0.5) == (signal > 0)).mean() > 0.85

    def get_deltas(feature_index: int) -> np.ndarray:
        perturbed = features + np.eye(3)[feature_index] * rng.random((len(features), 1))
        return model.predict(perturbed) - model.predict(features)

    assert get_deltas(0).min() >= 0 and get_deltas(1).max() <= 0
    assert get_deltas(2).min() < -0.5 and get_deltas(2).max() > 0.5


def test_quality_accuracy_on_held_out_documents(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id % 3 != 0"))
    scored = score_quality(docs, model).filter("NOT base_failed").join(labels, "doc_id")
    confusion_matrix = Counter(
        collect_sorted(scored.filter("doc_id % 3 = 0"), "quality", "kept")
    )
    assert confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]


def test_sample_is_capped_per_label_and_ignores_invalid_labels(spark):
    docs = documents(
        spark, [*((n, f"text {n}") for n in range(30)), (0, "again"), (None, "no id")]
    )
    edge_cases = [
        (0, 1, 0),
        (1, None, 0),
        (2, 7, 0),
        (None, 1, 0),
        (99, 1, 0),
        (0, 0, 0),
        (0, 0, 0),
    ]
    labels = create_small_df(
        spark, [*edge_cases, *((n, 0, 0) for n in range(3, 30))], LABELS_SCHEMA
    )
    sample = collect_sorted(sample_by_label(docs, labels, "quality", per_label=5))
    assert sample[0] == (0, "again", 1)
    assert [label for *_, label in sample[1:]] == [0] * 5


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    predictions = (
        queries.predicted_languages(spark, data_dir)
        .join(docs, "doc_id")
        .filter("held_out")
    )
    results = collect_sorted(
        predictions.select(F.col("lang_pred") == F.col("lang"), "score")
    )
    assert np.mean([is_correct for is_correct, _ in results]) > 0.97
    assert all(0 <= score <= 1 for _, score in results)


def test_language_id_handles_undetermined_languages_and_ties(spark):
    training_rows = [
        ("aaa bbb", "y"),
        ("aaa bbb", "x"),
        ("жжж", "z"),
        (None, "w"),
        ("ccc", None),
    ]
    training_df = create_small_df(spark, training_rows, "text string, lang string")
    texts = [None, "", "12 ½ !? 🏏", "AAA", "Жж " * 50_000]
    docs = documents(spark, list(enumerate(texts)))
    predictions = collect_sorted(
        LanguageIdentifier.train(training_df).identify(docs).drop("text")
    )
    assert [lang for _, lang, _ in predictions] == ["und", "und", "und", "x", "z"]
    assert [score for *_, score in predictions] == pytest.approx(
        [0, 0, 0, 0.5, 1], abs=0.01
    )

    untrained_model = LanguageIdentifier.train(training_df.limit(0))
    assert set(
        collect_sorted(untrained_model.identify(docs), "lang_pred", "score")
    ) == {("und", 0)}
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageIdentifier.train(training_df, max_languages=2)


def test_toxicity_accuracy_on_held_out_documents(spark, data_dir):
    labels = read_table(spark, data_dir, "labels")
    predictions = (
        queries.toxicity_scores(spark, data_dir)
        .join(labels, "doc_id")
        .filter("held_out")
    )
    confusion_matrix = Counter(collect_sorted(predictions, "toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 4 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_unseen_misspellings_score_as_toxic():
    # "grobnitzel" is an insult made up for the test.
    rng = random.Random(0)
    labels = np.arange(200) % 4 // 3
    texts = [
        make_random_text(n, rng.randint(20, 60)) + " grobnitzel" * is_toxic
        for n, is_toxic in enumerate(labels)
    ]
    model = ToxicityModel.fit(pa.array(texts), labels)
    variants = ["grobnitzzel", "GROBNITZELS!", "gr0bnitzel", "kalomi", ""]
    probabilities = model.chances(
        pa.array([f"{make_random_text(999, 15)} {word}" for word in variants])
    )
    assert (probabilities > 0.5).tolist() == [True, True, True, False, False]


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 1, 0)], 0), ([(3, 1, 1)], 1)]
)
def test_toxicity_score_is_constant_with_fewer_than_two_classes(
    spark, labels, predicted
):
    docs = documents(spark, corpora.make_edge_case_corpus())
    model = ToxicityModel.train(
        docs, create_small_df(spark, labels, LABELS_SCHEMA), TrainingConfig(steps=50)
    )
    assert len(set(collect_sorted(model.score(docs), "score"))) == 1
    assert model.score(docs).first().predicted == predicted
