"""Helpers for building small test inputs and comparing actual and expected results."""

import io
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cricflow import definitions
from cricflow.sources.batch import create_small_df
from cricflow.sources.schemas import SOURCE_COLUMNS, ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

_AUTO_ID_COLUMNS = (
    "row_id",
    "message_id",
    "request_id",
    "question_id",
    "lookup_id",
    "vec_id",
)


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def assign_row_ids(table: str, rows: list[dict]) -> list[dict]:
    """Fill in missing IDs with 1-based row numbers if the table has an auto-ID column."""
    first_col = next(iter(SOURCE_COLUMNS[table]))
    if first_col not in _AUTO_ID_COLUMNS:
        return rows
    return [{first_col: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def source(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a source DataFrame from partial rows; omitted columns other than auto-IDs are null."""
    columns = SOURCE_COLUMNS[table]
    values = [
        [row.get(name) for name in columns] for row in assign_row_ids(table, rows)
    ]
    return create_small_df(spark, values, ddl(columns))


def write_source(path: Path, table: str, rows: list[dict]) -> None:
    """Write partial rows to a single Parquet file using the source table's schema."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SOURCE_COLUMNS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(assign_row_ids(table, rows), schema), path)


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to a folder and return its path; unspecified tables are empty."""
    for table in SOURCE_COLUMNS:
        write_source(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run SQL in DuckDB against the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SOURCE_COLUMNS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL statement against the source tables in `data_dir`."""
    return run_sql(
        data_dir, definitions.inline_dependencies(definitions.statements()[name])
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, optionally selecting columns first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert row == other or all(map(_is_close, row, other)), f"{row} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {dtype.value_type}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _sort_key(row: tuple) -> list:
    def normalize_timezone(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return [
        (
            value is None,
            round(value, 6) if isinstance(value, float) else normalize_timezone(value),
        )
        for value in row
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffles in the DataFrame's physical plan whose input includes the column."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan.getvalue())
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in shuffle_inputs)
