"""Retrieval and question-answering queries over a data directory."""

import pkgutil

from pyspark.sql import DataFrame, SparkSession

from cricflow.plans.load import load_warehouse
from cricflow.plans.tables import Tables
from cricflow.retrieval import service, vectors
from cricflow.session import run_in_parallel, new_scratch_path

# Spark config key for the language model factory, given as 'package.module:function'.
LANGUAGE_MODEL = "spark.cricflow.languageModel"


def answer_tactical_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phase splits, match plans and forecasts that each question asks for."""
    tables = Tables(spark, data_dir)
    return service.answer_tactical(tables.source("questions"), tables)


def vector_topk_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours for each stored embedding."""
    return vectors.build_knn_graph(
        vectors.filter_valid_embeddings(Tables(spark, data_dir).source("embeddings"))
    )


def _build_context_parts(tables: Tables) -> DataFrame:
    return service.context_parts(tables.source("questions"), tables)
