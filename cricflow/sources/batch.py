"""Read source tables from Parquet or CSV with their declared schemas."""

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cricflow.operators.ordered import with_row_number
from cricflow.session import apply_defaults, new_scratch_path
from cricflow.sources import files
from cricflow.sources.schemas import SOURCE_COLUMNS, ddl

# Alternative header names used by some exports, mapped to the declared column names.
HEADER_ALIASES = {"over": "over_number", "method": "result_method"}

# Columns with these prefixes may be missing from a source file.
_OPTIONAL_COLUMNS = ("row_id", "review_", "replacement_")

# RFC 4180: quotes are escaped by doubling; backslashes and whitespace are literal characters.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class SourceError(RuntimeError):
    """A source file is missing or lacks declared columns."""


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``, falling back to ``<table>.csv``; either may be a directory."""
    apply_defaults(spark)
    parquet_path = f"{folder}/{table}.parquet"
    csv_path = f"{folder}/{table}.csv"
    if files.exists(spark, parquet_path):
        return spark.read.schema(ddl(SOURCE_COLUMNS[table])).parquet(parquet_path)
    if files.exists(spark, csv_path):
        return read_csv(spark, csv_path, table)
    raise SourceError(f"Found neither {table}.parquet nor {table}.csv in {folder}")


def compute_source_fingerprint(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> str:
    """Return a fingerprint that changes whenever the files of these source tables change."""
    paths = [
        f"{folder}/{table}.{ext}" for table in tables for ext in ("parquet", "csv")
    ]
    return files.signature(spark, paths)


def read_checked_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table like ``read_source``, but validate Parquet columns as well as CSV headers."""
    parquet_path = f"{folder}/{table}.parquet"
    if not files.exists(spark, parquet_path):
        return read_source(spark, folder, table)
    return read_parquet(spark, [parquet_path], table)


def read_parquet(
    spark: SparkSession, paths: Sequence[str], table: str, row_id_offset: int = 0
) -> DataFrame:
    """Read Parquet files, validating that all required columns are present.

    A missing ``row_id`` is generated in file order, starting at ``row_id_offset + 1``.
    """
    apply_defaults(spark)
    schema = _schema_for_header(table, spark.read.parquet(*paths).columns)
    return _conform_to_schema(
        spark.read.schema(schema).parquet(*paths), table, row_id_offset
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    table: str,
    row_id_offset: int = 0,
    keep_empty: bool = False,
) -> DataFrame:
    """Read CSV files with a header, failing on any record that does not match the schema.

    The input is parsed eagerly and staged as Parquet on shared storage. With a lazy read, column
    pruning and filter pushdown would hide malformed records. Large files are split across tasks
    unless a value contains a line break. Empty values are read as null; with ``keep_empty``, a
    quoted empty value is read as an empty string.
    """
    options = {**_CSV_DIALECT, "multiLine": _has_quoted_line_breaks(spark, path)}
    if keep_empty:
        options["nullValue"] = uuid.uuid4().hex
    schema = _schema_for_header(table, spark.read.options(**options).csv(path).columns)
    raw_df = spark.read.options(**options).csv(
        path, schema, enforceSchema=False, mode="FAILFAST"
    )
    conformed_df = _conform_to_schema(raw_df, table, row_id_offset)
    staging_path = new_scratch_path(spark, table)
    conformed_df.write.parquet(staging_path)
    return spark.read.schema(conformed_df.schema).parquet(staging_path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write new CSV files with a header, in the dialect that ``read_csv`` reads."""
    df.write.options(**_CSV_DIALECT).csv(path)


def number_in_file_order(df: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number to a file scan, ordered by file path and position in the file."""
    sort_keys = {
        "_file": F.col("_metadata.file_path"),
        "_block": F.col("_metadata.file_block_start"),
        "_line": F.monotonically_increasing_id(),
    }
    return with_row_number(df.withColumns(sort_keys), list(sort_keys), name=name).drop(
        *sort_keys
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, without running a Spark task."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _has_quoted_line_breaks(spark: SparkSession, path: str | list[str]) -> bool:
    """Detect multiline values: only a line with an odd number of quotes can end inside one."""
    quote_count = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).where(quote_count % 2 == 1).isEmpty()


def _schema_for_header(table: str, header: Sequence[str]) -> str:
    """Validate the header and return its DDL schema, typing undeclared columns as strings."""
    column_types = SOURCE_COLUMNS[table]
    canonical = {name: name for name in header}
    canonical.update(
        {k: v for k, v in HEADER_ALIASES.items() if k in header and v not in header}
    )
    missing = [
        name
        for name in column_types
        if name not in canonical.values() and not name.startswith(_OPTIONAL_COLUMNS)
    ]
    if missing:
        raise SourceError(f"Source {table} lacks the columns {', '.join(missing)}")
    return ddl({name: column_types.get(canonical[name], "string") for name in header})


def _conform_to_schema(df: DataFrame, table: str, row_id_offset: int) -> DataFrame:
    column_types = SOURCE_COLUMNS[table]
    header = df.columns
    source_names = {v: k for k, v in HEADER_ALIASES.items() if k in header} | {
        c: c for c in header
    }
    columns = [
        (
            F.col(source_names[name])
            if name in source_names
            else F.lit(None).cast(dtype)
        ).alias(name)
        for name, dtype in column_types.items()
    ]
    df = df.select(*columns)
    if "row_id" in column_types and "row_id" not in source_names:
        numbered_df = number_in_file_order(df, "row_id").select(*column_types)
        return numbered_df.withColumn("row_id", F.col("row_id") + row_id_offset)
    return df
