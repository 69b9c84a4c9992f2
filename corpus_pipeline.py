"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory containing
``labels`` and ``benchmark``. All stages except the last preserve their input columns. Empty input
produces empty output, and null and duplicate handling follows each stage's underlying operator.

Usage: ``python corpus_pipeline.py DATA OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cricflow.llm import pieces
from cricflow.llm.decontamination import drop_contaminated
from cricflow.llm.near_duplicates import drop_near_duplicates
from cricflow.llm.quality import score_quality, train_quality_model
from cricflow.llm.repeated_phrases import remove_repeated_phrases
from cricflow.llm.runtime import materialize
from cricflow.llm.tables import PIECE_MODEL, read_table, get_tokenizer_path
from cricflow.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, or rejected by the quality rules or tree model."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter("kept").select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Documents with no words never match as near-duplicates. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_phrases(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove phrases that appear in earlier documents and update ``n_chars`` if present.

    Documents that lose all their words are dropped; those that had none pass through unchanged.
    """
    metadata = F.struct("*").withField("text", F.lit(""))
    cleaned = remove_repeated_phrases(
        docs.select("doc_id", "text", metadata.alias("row"))
    )
    is_modified = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(row["n_chars"])
        )
    retained = cleaned.filter(~is_modified | (F.col("n_removed") < F.col("n_words")))
    return retained.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids``, token count and ``round_trip`` check."""
    return pieces.encode(docs, get_tokenizer_path(PIECE_MODEL), verify=True).drop(
        "text"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_phrases", cut_repeated_phrases),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
