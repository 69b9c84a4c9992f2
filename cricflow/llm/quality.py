"""Classify document quality from text statistics, using two hard rules and boosted trees."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cricflow.llm import arrays
from cricflow.llm.boosting import BoostedTrees
from cricflow.llm.runtime import Columns, with_text_columns
from cricflow.llm.sampling import sample_by_label
from cricflow.llm.texts import Spans, TextBatch

SYMBOLS = b"#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_short_words",
    "n_distinct_words",
    "n_top_word",
)

# Model features as (numerator, denominator, monotonic constraint). With a constraint of -1, a
# higher ratio can only lower a document's score, however few training examples support that.
RATIOS = (
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_punctuation", "word_chars", -1),
    ("n_top_word", "n_words", -1),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

_REPEAT_WINDOW = 3
_SHORT_WORD_BYTES = 3
_CHUNK_BYTES = 1 << 18


def train_quality_model(
    docs: DataFrame, labels: DataFrame, rows_per_label: int = 10_000
) -> BoostedTrees:
    """Fit boosted trees to ``labels.quality`` on at most ``rows_per_label`` documents per class.

    With no labelled documents every text scores 0.5, so only the hard rules reject documents.
    """
    sample_df = sample_by_label(docs, labels, "quality", rows_per_label)
    stats_df = with_text_columns(sample_df, text_statistics, _statistics_ddl()).drop(
        "text"
    )
    table = stats_df.toArrow().sort_by("doc_id")
    features = build_feature_matrix(
        {name: table[name].to_numpy() for name in STATISTICS}
    )
    monotonic_constraints = [1, *(constraint for *_, constraint in RATIOS)]
    return BoostedTrees.fit(features, table["label"].to_numpy(), monotonic_constraints)


def score_quality(
    docs: DataFrame,
    model: BoostedTrees,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``STATISTICS`` columns, the model's ``quality_score``, ``base_failed`` and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words (as null and empty texts
    do), or if more than ``max_repeat_percent`` of its words are in repeated trigrams. It is kept if
    it passes both rules and scores at least ``min_score``. Results depend on the text, not its id.
    """

    def score_batch(texts: pa.Array) -> Columns:
        stats = text_statistics(texts)
        n_words = stats["n_words"]
        scores = model.predict(build_feature_matrix(stats))
        failed = (n_words < min_words) | (
            100 * stats["n_repeat_words"] > max_repeat_percent * n_words
        )
        is_kept = ~failed & (scores >= min_score)
        return {
            **stats,
            "quality_score": scores,
            "base_failed": failed,
            "kept": is_kept,
        }

    ddl = (
        f"{_statistics_ddl()}, quality_score double, base_failed boolean, kept boolean"
    )
    return with_text_columns(docs, score_batch, ddl)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts words in a trigram that occurs more
    than once, and ``n_top_word`` is the count of the most frequent word.
    """
    chunk_stats = [
        _compute_text_statistics(chunk)
        for chunk in TextBatch.of(texts).parts(_CHUNK_BYTES)
    ]
    return {
        name: np.concatenate([stats[name] for stats in chunk_stats])
        for name in STATISTICS
    }


def build_feature_matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Build one feature row per text: its word count (monotonic constraint +1) and the ``RATIOS``."""
    ratios = [
        stats[numerator] / np.maximum(stats[denominator], 1)
        for numerator, denominator, _ in RATIOS
    ]
    return np.column_stack([stats["n_words"], *ratios])


def _statistics_ddl() -> str:
    return ", ".join(f"{name} long" for name in STATISTICS)


def _compute_text_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    def count_bytes(byte_set: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(texts.is_one_of(byte_set)), texts.offsets)
        )

    words, lines = texts.words(), texts.words(b"\n")
    line_word_bounds = [
        np.searchsorted(words.starts, offsets) for offsets in (lines.starts, lines.ends)
    ]
    lines = lines[line_word_bounds[0] < line_word_bounds[1]]
    sizes = words.ends - words.starts
    hashes = _hash_spans_by_text(words)
    distinct_word_counts, top_word_counts = _compute_span_frequency_stats(hashes, words)
    n_continuation_bytes = count_bytes(bytes(range(0x80, 0xC0)))
    return {
        "n_words": words.counts,
        "word_chars": arrays.segment_sums(sizes, words.offsets) - n_continuation_bytes,
        "n_symbols": count_bytes(SYMBOLS),
        "n_dup_lines": lines.counts
        - _compute_span_frequency_stats(_hash_spans_by_text(lines), lines)[0],
        "n_repeat_words": arrays.segment_sums(
            _in_repeated_window(hashes, words), words.offsets
        ),
        "n_lines": lines.counts,
        "n_capitals": count_bytes(string.ascii_uppercase.encode()),
        "n_digits": count_bytes(string.digits.encode()),
        "n_punctuation": count_bytes(string.punctuation.encode()),
        "n_short_words": arrays.segment_sums(sizes <= _SHORT_WORD_BYTES, words.offsets),
        "n_distinct_words": distinct_word_counts,
        "n_top_word": top_word_counts,
    }


def _hash_spans_by_text(spans: Spans) -> np.ndarray:
    """Hash each span with its text index, so that only equal spans of the same text match."""
    return arrays.combine_hashes(
        spans.hashes(), arrays.mix64(spans.owners.view(np.uint64))
    )


def _compute_span_frequency_stats(
    hashes: np.ndarray, spans: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct span count and the maximum span frequency for each text."""
    unique_hashes, codes = arrays.factorize(hashes)
    text_indices = np.empty(len(unique_hashes), np.int64)
    text_indices[codes] = spans.owners
    max_counts = np.zeros(len(spans.batch), np.int64)
    np.maximum.at(max_counts, text_indices, np.bincount(codes))
    return np.bincount(text_indices, minlength=len(max_counts)), max_counts


def _in_repeated_window(hashes: np.ndarray, words: Spans) -> np.ndarray:
    # A window that crosses a text boundary combines hashes from two texts, so it never repeats.
    _, codes = arrays.factorize(arrays.window_hashes(hashes, _REPEAT_WINDOW))
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    is_covered = np.zeros(len(words), bool)
    is_covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_covered
