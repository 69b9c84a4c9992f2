"""Bounded, deterministic sampling of labelled documents for training small classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cricflow.llm.runtime import materialize
from cricflow.operators.combine import union_all
from cricflow.operators.selection import keep_first


def deterministic_random_order() -> list[Column]:
    """Return sort keys for a pseudorandom document order that is stable across runs."""
    return [F.xxhash64("doc_id"), F.col("doc_id")]


def sample_by_label(
    docs: DataFrame, labels: DataFrame, label_col: str, per_label: int
) -> DataFrame:
    """Return a stratified (doc_id, text, label) sample of at most ``per_label`` rows per label.

    Label rows with a null id, no matching document or a value other than 0 or 1 are ignored. A
    document with both labels gets label 1. Duplicate ids keep the row whose text sorts first.
    """
    labels_df = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_df = labels_df.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    deduped_df = valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    strata = [
        deduped_df.filter(F.col("label") == label).orderBy(
            *deterministic_random_order()
        )
        for label in (0, 1)
    ]
    sampled_labels_df = materialize(
        union_all(stratum.limit(per_label) for stratum in strata), "sample"
    )
    sample_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return keep_first(sample_df, ["doc_id"], ["text"])
