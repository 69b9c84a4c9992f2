"""Read corpus tables from a data directory and locate tokenizer vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cricflow.llm.runtime import prepare_session

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table, including any extra columns."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))
