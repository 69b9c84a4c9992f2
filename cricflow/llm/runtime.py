"""Spark utilities for the corpus operators: worker setup, scratch tables and Arrow UDF helpers."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cricflow.session import apply_defaults, new_scratch_path, get_shared_folder
from cricflow.sources import files

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list]

# Keep batches small, as Python workers use a few dozen times the batch size in memory.
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_ARROW_BATCH_BYTES = "4m"

# Parquet's defaults assume small rows; these options are tuned for rows of several megabytes.
LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(8 << 20),
}

_PACKAGE = Path(__file__).parent.parent


def prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this package to the workers."""
    apply_defaults(spark)
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, DEFAULT_ARROW_BATCH_BYTES)
    zip_name = f"{_PACKAGE.name}-workers.zip"
    # If the package was imported from an archive, the workers already have that archive.
    if _PACKAGE.is_dir() and not any(
        path.endswith(zip_name) for path in spark.sparkContext.listFiles
    ):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        files.write_bytes(
            spark, f"{get_shared_folder(spark)}/{zip_name}", buffer.getvalue()
        )
        spark.sparkContext.addPyFile(f"{get_shared_folder(spark)}/{zip_name}")


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def document_key() -> Column:
    """Return a (doc_id, text_hash) key that distinguishes documents with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(F.col("text").cast("string")).alias("text_hash"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a compressed scratch table that survives executor loss, and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table by selecting, ordering and casting ``columns`` to match ``schema``."""
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)


def with_text_columns(
    docs: DataFrame, batch_fn: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from each batch of texts, without a shuffle."""
    prepare_session(docs.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    @F.arrow_udf(StructType.fromDDL(ddl))
    def compute_columns(texts: pa.Array) -> pa.Array:
        return (
            to_arrow_table(batch_fn(texts.fill_null("")), schema)
            .to_struct_array()
            .combine_chunks()
        )

    temp_col = f"_{uuid.uuid4().hex}"
    new_cols = {name: F.col(temp_col)[name] for name in schema.names}
    return (
        docs.withColumn(temp_col, compute_columns(valid_text()))
        .withColumns(new_cols)
        .drop(temp_col)
    )


def map_large_rows(
    df: DataFrame, row_fn: Callable[[pa.RecordBatch], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Flat-map ``row_fn`` over ``df``, passing each row as a single-row Arrow batch."""
    schema = ddl_to_arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                for columns in row_fn(batch.slice(row_index, 1)):
                    yield from to_arrow_table(columns, schema).to_batches()

    return df.mapInArrow(map_partition, ddl)
