"""The pipeline filters the expected content, and all stages and operators handle edge cases."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from cricflow.llm import pieces, queries
from cricflow.llm.language_id import LanguageIdentifier
from cricflow.llm.language_model import LanguageModel
from cricflow.llm.repeated_bytes import remove_repeated_bytes
from cricflow.llm.tables import PIECE_MODEL, get_tokenizer_path
from cricflow.sources.batch import create_small_df
from tests.llm import corpora
from tests.llm.corpora import documents, replace_random_words, make_random_text
from tests.support import collect_sorted

QUERIES = [
    queries.phrase_removal_digests,
    queries.byte_removal_digests,
    queries.language_model_scores,
    queries.piece_ids,
    queries.quality_verdicts,
    queries.predicted_languages,
    queries.near_duplicate_components,
    queries.toxicity_scores,
    queries.stored_token_checksums,
    queries.benchmark_contamination,
]
CONFLICTING_COLUMN_NAMES = (
    "shard key row others label node count kept Score n_words n_removed ids a.b".split()
)
LEAKED_TEXT = make_random_text(50, 30)


def write_corpus(
    spark, folder, docs_df: DataFrame, labels: list, benchmark_items: list
) -> str:
    tables = {
        "documents": docs_df,
        "labels": create_small_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_small_df(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd_docs(spark) -> DataFrame:
    # These synthetic bytes are deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 30L AS doc_id, string(X'61FF20C362') AS text")
    extra_cols = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    null_cols = {
        "lang": F.when(F.col("doc_id") > 3, "xx"),
        "n_chars": F.lit(None).cast("long"),
    }
    return (
        documents(spark, corpora.make_edge_case_corpus())
        .union(invalid_df)
        .withColumns(extra_cols | null_cols)
    )


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(spark, odd_docs, tmp_path_factory, request) -> str:
    if request.param == "empty":
        return write_corpus(
            spark, tmp_path_factory.mktemp("empty"), odd_docs.limit(0), [], []
        )
    labels = [(21, 1, 0), (21, 1, 0), (0, 0, 1), (None, 1, 1), (20, None, None)]
    benchmark_items = [(1, LEAKED_TEXT), (None, None)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("odd"), odd_docs, labels, benchmark_items
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_result_per_input_row(spark, folder, query):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result = query(spark, folder).toArrow()
    assert (
        result["doc_id"].sort() == docs_df.select("doc_id").toArrow()["doc_id"].sort()
    )
    cols_with_nulls = {name for name in result.column_names if result[name].null_count}
    assert cols_with_nulls <= {"doc_id", "component_id"}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_columns(spark, folder, name, stage):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    extra_values = set(
        collect_sorted(result_df, *[f"`{name}`" for name in CONFLICTING_COLUMN_NAMES])
    )
    assert extra_values == (
        set() if docs_df.isEmpty() else {tuple(CONFLICTING_COLUMN_NAMES)}
    )


def test_output_columns_overwrite_conflicting_input_columns(odd_docs):
    results = {
        "n_removed": remove_repeated_bytes(odd_docs),
        "score": LanguageModel.train(odd_docs).score(odd_docs),
        "lang_pred": LanguageIdentifier.train(odd_docs).identify(odd_docs),
        "ids": pieces.encode(odd_docs, get_tokenizer_path(PIECE_MODEL)),
    }
    for output_col, result_df in results.items():
        assert len({name.lower() for name in result_df.columns}) == len(
            result_df.columns
        )
        rows = result_df.select(output_col, "shard", "`a.b`").collect()
        assert all(row[0] != output_col and row[1:] == ("shard", "a.b") for row in rows)


def test_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    clean = {n: make_random_text(n, 120) for n in range(100, 130)}
    low_quality = {
        n: make_random_text(n, 120).replace(" ", "### ") for n in range(200, 230)
    }
    unique_text = make_random_text(9, 90)
    defective = {
        300: clean[100],
        301: replace_random_words(clean[101], 1, edits=1),
        302: " ".join([unique_text, *clean[102].split()[:60]]),
        303: f"{make_random_text(10, 90)} {LEAKED_TEXT}",
        304: "too short",
    }
    docs_df = documents(
        spark, [*clean.items(), *low_quality.items(), *defective.items()]
    )
    labels = [(n, int(n in clean), 0) for n in [*clean][10:] + [*low_quality][10:]]
    folder = write_corpus(spark, tmp_path, docs_df, labels, [(1, LEAKED_TEXT)])

    decoded_df = pieces.decode(
        corpus_pipeline.run(spark, folder), get_tokenizer_path(PIECE_MODEL)
    )
    assert dict(collect_sorted(decoded_df, "doc_id", "text")) == clean | {
        302: unique_text
    }


def test_phrase_removal_updates_length_and_drops_emptied_documents(spark):
    passage = make_random_text(1, 20)
    rows = [
        (1, passage, -1),
        (2, f"né {passage}", 999),
        (3, passage, 999),
        (4, None, None),
    ]
    docs_df = create_small_df(spark, rows, "doc_id long, text string, n_chars long")
    actual = collect_sorted(corpus_pipeline.cut_repeated_phrases(spark, docs_df, ""))
    assert actual == [(1, passage, -1), (2, "né", 2), (4, None, None)]
