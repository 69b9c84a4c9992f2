"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cricflow.llm import arrays
from cricflow.llm.runtime import Columns, prepare_session, valid_text, with_text_columns

# The ISO 639-2 code for an undetermined language.
UNDETERMINED = "und"

# The odd 32-bit multiplier of Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 16
_DOC_COUNT_KEY = -1


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``longest`` characters into ``2 ** bits`` features.

    Letters are lowercased, and each run of non-letters collapses to a single word boundary.
    """

    longest: int = 3
    bits: int = 18

    def features(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """For each chunk of texts, yield its row count and ``row << bits | feature`` per n-gram."""
        # The per-text overhead caps the rows per chunk so row indices fit above the feature bits.
        padded_sizes = (
            pc.binary_length(texts).to_numpy() + (_CHUNK_BYTES >> 32 - self.bits) + 1
        )
        for row_slice in arrays.slice_by_size(padded_sizes, _CHUNK_BYTES):
            chunk = texts[row_slice].to_pylist()
            joined = "".join(f" {text} " for text in chunk)
            letters = _build_lowercase_table().take(
                np.frombuffer(joined.encode("utf-32-le"), "<u4")
            )
            lengths = [len(text) + 2 for text in chunk]
            row_bits = np.repeat(
                np.arange(len(chunk), dtype=np.uint32) << self.bits, lengths
            )
            keep_mask = (letters != ord(" ")) | arrays.is_run_start(letters, row_bits)
            letters = letters[keep_mask]
            row_bits = row_bits[keep_mask]

            packed_features = []
            hashes = np.zeros(len(letters) + 1, np.uint32)
            for offset in range(self.longest):
                hashes = (
                    hashes[:-1] ^ hashes[:-1] >> 15 ^ letters[offset:]
                ) * _HASH_MULTIPLIER
                is_same_row = row_bits[offset:] == row_bits[: len(hashes)]
                packed_features.append(
                    (row_bits[offset:] | hashes >> 32 - self.bits)[is_same_row]
                )
            yield len(chunk), np.concatenate(packed_features)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A naive Bayes model with a log prior and feature log probabilities for each language."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        hasher: NgramHasher = NgramHasher(),
        smoothing: float = 0.5,
        max_languages: int = 512,
    ) -> "LanguageIdentifier":
        """Train on n-gram counts per language, ignoring rows with a null ``text`` or ``lang``.

        The model uses four bytes per language and feature and is broadcast, so more than
        ``max_languages`` distinct labels raise a ``ValueError``.
        """
        prepare_session(docs.sparkSession)
        num_features = 2**hasher.bits

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ngram_counts = defaultdict(lambda: np.zeros(num_features, np.int64))
            doc_counts = Counter()
            for batch in batches:
                for lang in batch["lang"].unique():
                    texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                    doc_counts[lang] += len(texts)
                    for _, features in hasher.features(texts):
                        np.add.at(ngram_counts[lang], features & num_features - 1, 1)
            for lang, counts in ngram_counts.items():
                seen = np.flatnonzero(counts)
                features = np.append(seen, _DOC_COUNT_KEY)
                counts = [*counts[seen], doc_counts[lang]]
                langs = pa.repeat(lang, len(features))
                yield pa.record_batch(
                    {"lang": langs, "feature": features, "count": counts}
                )

        labelled_docs = docs.select(F.col("lang").cast("string"), valid_text()).dropna()
        distinct_langs = docs.select(F.col("lang").cast("string")).dropna().distinct()
        if distinct_langs.count() > max_languages:
            raise ValueError(f"The documents name more than {max_languages} languages")
        partial_counts = labelled_docs.mapInArrow(
            count_ngrams, "lang string, feature long, count long"
        )
        table = (
            partial_counts.groupBy("lang", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )

        languages = sorted(table["lang"].unique().to_pylist())
        lang_indices = pc.index_in(
            table["lang"], pa.array(languages, table["lang"].type)
        ).to_numpy()
        counts = np.zeros((len(languages), num_features + 1), np.float32)
        counts[lang_indices, table["feature"].to_numpy()] = table["count"].to_numpy()
        doc_counts, counts = counts[:, _DOC_COUNT_KEY], counts[:, :_DOC_COUNT_KEY]
        # Ignore features unseen in training; they would favour the language with the least text.
        is_seen = counts.any(axis=0)
        totals = counts.sum(axis=1, keepdims=True) + smoothing * int(is_seen.sum())
        log_probabilities = np.log((counts + smoothing) / totals) * is_seen
        return cls(
            hasher, languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, based only on ``text``.

        The prediction is ``und`` with score 0 if the text is null or has no letters, or if the
        model has no languages. Ties are broken alphabetically.
        """
        prepare_session(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        ddl = "lang_pred string, score double"
        return with_text_columns(
            docs, lambda texts: broadcast_model.value.predict(texts), ddl
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Compute the output columns of ``identify`` for one batch of texts."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        log_joint = np.concatenate(
            [self._log_joint(*chunk) for chunk in self.hasher.features(texts)]
        )
        posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        label_indices = np.where(
            has_letter, log_joint.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(label_indices),
            "score": posteriors * has_letter,
        }

    def _log_joint(self, num_texts: int, features: np.ndarray) -> np.ndarray:
        """Multiply the sparse text-feature counts by the log probabilities and add log priors."""
        keys, counts = arrays.value_counts(features)
        row_starts = np.searchsorted(
            keys >> self.hasher.bits, np.arange(num_texts, dtype=np.uint32)
        )
        terms = (
            self.log_probabilities.take(keys & 2**self.hasher.bits - 1, axis=1) * counts
        )
        return np.add.reduceat(terms, row_starts, axis=1).T + self.log_priors


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lowercase and all others to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(c.lower()[0] if c.isalpha() else " ") for c in characters], np.uint32
    )
