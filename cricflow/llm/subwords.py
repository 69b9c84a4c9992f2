"""Hashed bag-of-subwords features: each word plus its boundary-padded character n-grams."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cricflow.llm import arrays
from cricflow.llm.texts import WHITESPACE, TextBatch

NGRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 21
BUCKETS = 2**BUCKET_BITS

# "@" and "$" are not separators because they are often substituted for letters.
_SEPARATORS = WHITESPACE + string.punctuation.replace("@", "").replace("$", "").encode()
_CHUNK_BYTES = 1 << 15


class SubwordBags:
    """The lowercased words of a text batch, dictionary-encoded to avoid rehashing repeated words."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        words = TextBatch.of(pc.utf8_lower(texts)).words(_SEPARATORS)
        encoded = words.strings().dictionary_encode()
        self.distinct = encoded.dictionary.cast(pa.large_string())
        self.words = encoded.indices.to_numpy()
        self.counts = words.counts

    def subwords(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (word slice, hash buckets, bucket count per word) for chunks of distinct words."""
        sizes = pc.binary_length(self.distinct).to_numpy()
        for chunk in arrays.slice_by_size(sizes, _CHUNK_BYTES):
            yield chunk, *_hash_subwords(self.distinct[chunk])

    def occurrences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, word index, relative term frequency) per distinct word in each text."""
        pair_keys, counts = arrays.value_counts(
            arrays.lengths_to_run_ids(self.counts) << 32 | self.words
        )
        return (
            pair_keys >> 32,
            pair_keys & 2**32 - 1,
            counts / self.counts[pair_keys >> 32],
        )

    def mean_of(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average ``bucket_values`` per word, then per text. Texts with no words get 0."""
        word_means = np.empty(len(self.distinct))
        for chunk, buckets, counts in self.subwords():
            word_means[chunk] = _segment_means(bucket_values[buckets], counts)
        return _segment_means(word_means[self.words], self.counts)

    def weights_of(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``mean_of`` weights as a sparse COO matrix: (text, vocabulary index, weight)."""
        bucket_to_feature = np.full(BUCKETS, -1, np.int32)
        bucket_to_feature[vocabulary] = np.arange(len(vocabulary))
        feature_ids = [np.zeros(0, np.int32)]
        vocab_counts, total_counts = np.zeros((2, len(self.distinct)), np.int64)
        for word_ids, buckets, counts in self.subwords():
            chunk_features = bucket_to_feature[buckets]
            feature_ids.append(chunk_features[chunk_features >= 0])
            vocab_counts[word_ids] = arrays.segment_sums(
                chunk_features >= 0, arrays.lengths_to_offsets(counts)
            )
            total_counts[word_ids] = counts

        text_ids, word_ids, term_freqs = self.occurrences()
        text_ids, word_ids, term_freqs = (
            values[vocab_counts[word_ids] > 0]
            for values in (text_ids, word_ids, term_freqs)
        )
        repeats = vocab_counts[word_ids]
        feature_ids = np.concatenate(feature_ids)[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(vocab_counts)[word_ids], repeats
            )
        ]
        return (
            text_ids.repeat(repeats),
            feature_ids,
            (term_freqs / total_counts[word_ids]).repeat(repeats),
        )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    padded_words = [f" {word} " for word in words.to_pylist()]
    code_points = np.frombuffer(
        "".join(padded_words).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    lengths = np.fromiter(map(len, padded_words), np.int64)
    offsets = arrays.lengths_to_offsets(lengths)
    remaining_chars = offsets[1:].repeat(lengths) - np.arange(len(code_points))

    # One row per character: the n-grams starting there, plus the whole word at each word start.
    buckets = np.zeros((len(code_points), len(NGRAM_SIZES) + 1), np.int32)
    is_valid = np.zeros(buckets.shape, bool)
    ngram_hashes = arrays.mix64(code_points)
    prev_size = 1
    for column, size in enumerate(NGRAM_SIZES):
        ngram_hashes = arrays.window_hashes(ngram_hashes, size, prev_size)
        prev_size = size
        buckets[: len(ngram_hashes), column] = ngram_hashes >> 64 - BUCKET_BITS
        is_valid[:, column] = remaining_chars >= size
    buckets[offsets[:-1], -1] = TextBatch.of(words).words().hashes() >> 64 - BUCKET_BITS
    is_valid[offsets[:-1], -1] = True
    return (
        buckets[is_valid],
        np.maximum(lengths[:, None] - NGRAM_SIZES + 1, 0).sum(axis=1) + 1,
    )


def _segment_means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = np.add.reduceat(
        np.pad(values, (0, 1)), arrays.lengths_to_offsets(counts)[:-1]
    )
    return np.where(counts > 0, sums / np.maximum(counts, 1), 0)
