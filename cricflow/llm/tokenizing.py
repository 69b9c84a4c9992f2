"""Encode text batches with the Hugging Face ``tokenizers`` library."""

import json
import string
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cricflow.llm import arrays
from cricflow.llm.memo import WordCache
from cricflow.llm.texts import END_MARKER, WHITESPACE, Spans, TextBatch

# A tokenizer pipeline that drops whitespace and splits letters from punctuation. With these steps
# a word's token ids do not depend on context, so each distinct word is encoded only once.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_WORDS_PER_CALL = 64

# The regex above always splits between a letter and this punctuation, and around every digit. The
# apostrophe is excluded because it starts contractions, and "<|>" because special tokens use them.
_SPLIT_PUNCTUATION = "".join(sorted(set(string.punctuation) - set("'<|>")))
_OTHER = 0
_LETTER = 1
_SIGN = 2
_DIGIT = 3
_GAP = 4


class BatchTokenizer:
    """Produces exactly the library's token ids, with no added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if _is_wordwise(json.loads(definition)):
            self._memo = WordCache(self._encode_words)
            suffix = self._tokenizer.model.end_of_word_suffix
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: each text's start, then the total."""
        if self._memo:
            return self._memo.ids_of(_pre_tokenize(TextBatch.of(texts)))
        ids, counts = self._encode_each(texts.fill_null("").to_pylist())
        return ids, arrays.lengths_to_offsets(counts)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids_per_text = [
            encode([text], add_special_tokens=False)[0].ids for text in texts
        ]
        return np.fromiter(chain(*ids_per_text), np.int32), np.fromiter(
            map(len, ids_per_text), np.int64
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, batching the alphabetic ones and splitting them on end-of-word tokens."""
        is_alpha = np.fromiter(map(str.isalpha, words), bool)
        alpha_words = list(compress(words, is_alpha.tolist()))
        batch_starts = range(0, len(alpha_words), _WORDS_PER_CALL)
        ids, _ = self._encode_each(
            [
                " ".join(alpha_words[start : start + _WORDS_PER_CALL])
                for start in batch_starts
            ]
        )
        counts = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        if len(counts) != len(alpha_words):
            ids, counts = self._encode_each(alpha_words)
        other_ids, other_counts = self._encode_each(
            list(compress(words, (~is_alpha).tolist()))
        )

        ids = np.concatenate([ids, other_ids])
        counts = np.concatenate([counts, other_counts])
        order = (
            np.where(
                is_alpha, is_alpha.cumsum(), len(alpha_words) + (~is_alpha).cumsum()
            )
            - 1
        )
        return (
            ids[
                arrays.concat_ranges(
                    arrays.lengths_to_offsets(counts)[order], counts[order]
                )
            ],
            counts[order],
        )


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> BatchTokenizer:
    """Return the worker's cached tokenizer, so that its word cache is reused across tasks."""
    return BatchTokenizer(definition)


def _is_wordwise(config: dict) -> bool:
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and bool(config["model"].get("end_of_word_suffix"))
        and not config["model"].get("dropout")
        and not set(added_token_chars)
        & set(_SPLIT_PUNCTUATION + string.digits + string.whitespace)
    )


def _pre_tokenize(texts: TextBatch) -> Spans:
    """Split words at guaranteed token boundaries, so that "end" and "end." share a cache entry."""
    class_lookup = np.full(256, _OTHER, np.uint8)
    class_lookup[list(string.ascii_letters.encode())] = _LETTER
    class_lookup[list(_SPLIT_PUNCTUATION.encode())] = _SIGN
    class_lookup[list(string.digits.encode())] = _DIGIT
    class_lookup[list(WHITESPACE + END_MARKER)] = _GAP
    char_classes = np.frombuffer(
        (END_MARKER + texts.raw).translate(class_lookup.tobytes()), np.uint8
    )
    boundaries = np.flatnonzero(char_classes[1:] | char_classes[:-1] >= _LETTER | _SIGN)
    spans = Spans(texts, boundaries[:-1], boundaries[1:])
    return spans[np.flatnonzero(char_classes[1:][spans.starts] != _GAP)]
