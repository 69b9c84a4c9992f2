"""Score text toxicity with bag-of-subwords embeddings and a linear softmax classifier.

A word vector is the mean of the embeddings of the word and its hashed character n-grams, and a
text vector is the mean of its word vectors. A misspelled or obfuscated word not seen in training
still shares most of its n-grams, and therefore their embeddings, with the original word.

Subwords far outnumber labelled texts, so using all of them would overfit. Only subwords strongly
associated with one label get an embedding; all others map to the zero vector.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cricflow.llm.runtime import Columns, prepare_session, valid_text, with_text_columns
from cricflow.llm.sampling import sample_by_label, deterministic_random_order
from cricflow.llm.subwords import BUCKETS, SubwordBags

# Feature selection thresholds: likelihood-ratio (G-test) statistic and absolute log rate ratio.
_MIN_EVIDENCE = 12.0
_MIN_LIFT = 1.0

# A subword carries about 1/1000 of a text's weight, so embeddings are scaled up to compensate.
_EMBEDDING_SCALE = 1000.0
_BIAS_SCALE = 10.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and hyperparameters for full-batch Adam with a class-balanced loss.

    For each label, the training sample is capped at ``rows_per_label`` untruncated texts and
    ``bytes_per_label`` bytes.
    """

    rows_per_label: int = 2_500
    bytes_per_label: int = 8 << 20
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.01
    weight_decay: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A binary softmax classifier with ``embeddings`` for the hash buckets in ``vocabulary``."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Fit to ``labels.toxic`` on a bounded sample; see ``sample_by_label`` for label edge cases.

        If there are no labelled documents, every text gets the same score, below 0.5.
        """
        sample = sample_by_label(docs, labels, "toxic", config.rows_per_label)
        text_bytes = F.zeroifnull(F.octet_length("text"))
        max_bytes = config.bytes_per_label
        cumulative_bytes = F.sum(text_bytes).over(
            Window.partitionBy("label").orderBy(*deterministic_random_order())
        )
        eligible_df = sample.filter(text_bytes <= max_bytes).withColumn(
            "so_far", cumulative_bytes
        )
        train_df = eligible_df.filter(F.col("so_far") <= max_bytes).select(
            "doc_id", valid_text(), "label"
        )
        table = train_df.toArrow().sort_by("doc_id")
        return cls.fit(table["text"], table["label"].to_numpy(), config)

    @classmethod
    def fit(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Jointly train the embeddings and softmax layer on in-memory texts."""
        bags = SubwordBags(texts)
        vocabulary, log_ratios = _select_discriminative_subwords(bags, labels)
        text_ids, feature_ids, weights = bags.weights_of(vocabulary)
        # Scale features so that weight decay penalizes more discriminative subwords less.
        feature_scales = _EMBEDDING_SCALE * np.abs(log_ratios)
        features = (text_ids, feature_ids, weights * feature_scales[feature_ids])
        embeddings, output_weights, bias = _fit_with_adam(
            features, len(vocabulary), labels, config
        )
        return cls(
            vocabulary,
            embeddings * feature_scales[:, None],
            output_weights,
            bias * _BIAS_SCALE,
        )

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 (toxic) for each text."""
        # Mean pooling and the output layer are both linear, so project the embeddings first.
        bucket_margins = np.zeros(BUCKETS, np.float32)
        bucket_margins[self.vocabulary] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        margins = (
            SubwordBags(texts).mean_of(bucket_margins) + self.bias[1] - self.bias[0]
        )
        return _softmax(np.column_stack([np.zeros_like(margins), margins]))[:, 1]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, based only on the text, and ``predicted`` (1 if score >= threshold, else 0).

        Null, empty or wordless texts map to the zero vector, so only the bias affects their score.
        """
        prepare_session(docs.sparkSession)
        model_broadcast = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> Columns:
            scores = model_broadcast.value.chances(texts)
            return {"score": scores, "predicted": scores >= threshold}

        return with_text_columns(docs, score_batch, "score double, predicted int")


def _select_discriminative_subwords(
    bags: SubwordBags, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose rates differ significantly by label, and their log rate ratios.

    Words are counted by document frequency, so repetition within one text cannot skew the result.
    """
    text_ids, word_ids, _ = bags.occurrences()
    counts = np.zeros((2, BUCKETS), np.float32)
    label_priors = np.empty((2, 1))
    doc_freqs = [
        np.bincount(word_ids[labels[text_ids] == x], minlength=len(bags.distinct))
        for x in (0, 1)
    ]
    for chunk, buckets, sizes in bags.subwords():
        for label in (0, 1):
            np.add.at(
                counts[label],
                buckets,
                doc_freqs[label][chunk].astype(np.float32).repeat(sizes),
            )
    label_priors[:, 0] = [
        (freqs.sum() + 1) / (len(word_ids) + 2) for freqs in doc_freqs
    ]

    candidates = np.flatnonzero(counts.sum(axis=0) > 1)
    counts = counts[:, candidates]
    expected = label_priors * counts.sum(axis=0)
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    log_ratios = np.diff(np.log(counts / label_priors + 1), axis=0)[0]
    is_discriminative = (g_statistic >= _MIN_EVIDENCE) & (
        np.abs(log_ratios) >= _MIN_LIFT
    )
    return candidates[is_discriminative], log_ratios[is_discriminative]


def _fit_with_adam(
    features: tuple, vocab_size: int, labels: np.ndarray, config: TrainingConfig
) -> list:
    """Fit the embeddings, output weights and bias to sparse (text, subword, weight) features."""
    text_ids, feature_ids, weights = features
    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.001, (vocab_size, config.dimensions))
    output_weights = rng.normal(0, 0.1, (config.dimensions, 2))
    bias = np.array([0.1, -0.1])
    params = [embeddings, output_weights, bias]
    moments = [np.zeros((2, *param.shape)) for param in params]
    sample_weights = len(labels) / 2 / np.bincount(labels, minlength=2)[labels]

    for step in range(1, config.steps + 1):
        projected = embeddings @ output_weights
        logits = [
            np.bincount(text_ids, weights * column[feature_ids], len(labels))
            for column in projected.T
        ]
        errors = (
            _softmax(np.column_stack(logits) + _BIAS_SCALE * bias) - np.eye(2)[labels]
        )
        errors *= sample_weights[:, None]
        grad_projected = np.column_stack(
            [
                np.bincount(feature_ids, weights * e[text_ids], vocab_size)
                for e in errors.T
            ]
        )
        gradients = [
            grad_projected @ output_weights.T + config.weight_decay * embeddings,
            embeddings.T @ grad_projected + config.weight_decay * output_weights,
            _BIAS_SCALE * errors.sum(axis=0),
        ]
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            param -= config.learning_rate * first_moment / (1 - 0.9**step) / denominator
    return params


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
