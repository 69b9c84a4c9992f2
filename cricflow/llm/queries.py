"""Run the corpus operators on a data folder's ``documents`` table, returning a row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cricflow.llm import pieces
from cricflow.llm.decontamination import PositionalIndex
from cricflow.llm.language_id import LanguageIdentifier
from cricflow.llm.language_model import LanguageModel
from cricflow.llm.near_duplicates import find_near_duplicates
from cricflow.llm.quality import score_quality, train_quality_model
from cricflow.llm.repeated_bytes import remove_repeated_bytes
from cricflow.llm.repeated_phrases import remove_repeated_phrases
from cricflow.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_table,
    get_tokenizer_path,
)
from cricflow.llm.token_store import TokenStore
from cricflow.llm.toxicity import ToxicityModel
from cricflow.session import new_scratch_path

END_OF_DOCUMENT_ID = 2


def phrase_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 13-word phrases; return word counts and a digest of the remaining words."""
    cleaned_df = remove_repeated_phrases(_texts(spark, data_dir), window_words=13)
    words = F.trim(
        F.regexp_replace(F.ifnull("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


def byte_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(_texts(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on six of seven folds."""
    docs = _texts(spark, data_dir)
    held_out = _is_in_holdout_fold(2, of=7)
    scored_df = LanguageModel.train(docs.filter(~held_out)).score(docs)
    baseline_cols = ("n_tokens", "n_known", "train_tokens", "base_score")
    return scored_df.select(
        "doc_id", held_out, *baseline_cols, "score", "bits_per_byte"
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return pieces.encode(_texts(spark, data_dir), model_path, verify=True).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the quality rules and model."""
    docs = _texts(spark, data_dir)
    scored_df = score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select(
        "doc_id", *stat_cols, "base_failed", "kept", "quality_score"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two of three folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_holdout_fold(1, of=3)
    predictions_df = LanguageIdentifier.train(docs.filter(~held_out)).identify(docs)
    return predictions_df.select("doc_id", held_out, "lang_pred", "score")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, at 80% word-bigram similarity or more."""
    components_df = find_near_duplicates(
        _texts(spark, data_dir), shingle_words=2, threshold=0.8
    )
    return components_df.drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on at most four of five label folds."""
    docs = _texts(spark, data_dir)
    held_out = _is_in_holdout_fold(0, of=5)
    model = ToxicityModel.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select("doc_id", held_out, "score", "predicted")


def stored_token_checksums(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store (to a scratch path by default) and read back each document's location."""
    store = TokenStore.write(
        _texts(spark, data_dir),
        path or new_scratch_path(spark, "tokens"),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return store.documents(with_ids=False)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of matched item ids."""
    index = PositionalIndex.build(_texts(spark, data_dir))
    report_df = index.contamination(
        read_table(spark, data_dir, "benchmark"), window_words=10
    )
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return report_df.select(
        "doc_id", "n_words", "n_hit", "n_items", digest, "contaminated"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_holdout_fold(fold: int, of: int) -> Column:
    """Flag documents whose id hashes to the holdout fold; a null id is never held out."""
    doc_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % of
    return doc_fold.eqNullSafe(fold).alias("held_out")
