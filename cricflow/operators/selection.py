"""Row selection: top-N queries, deduplication and file-pruning filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Ordering = Sequence[Column | str]

# Pruning filters use an IN list up to this many values, and a min/max range above it.
_MAX_IN_LIST_VALUES = 64


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per group, numbered from 1. Null keys are grouped together.

    Spark applies the limit in each map task before the shuffle, so a hot key shuffles at most
    ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Ordering = ("row_id",)
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (source order by default)."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top_rows(df: DataFrame, order_by: Ordering, limit: int) -> DataFrame:
    """Return the first ``limit`` rows, with a 1-based ``position`` as the first column.

    Each task keeps only its local top rows, and the window sees at most ``limit`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("position"), "*")


def build_pruning_filter(values_df: DataFrame) -> Column:
    """Build a literal predicate for file pruning that matches all values in the first column."""
    column = F.col(values_df.columns[0])
    # Collect through Arrow to preserve timestamp time zones.
    distinct_values = (
        values_df.distinct().limit(_MAX_IN_LIST_VALUES + 1).toArrow()[0].to_pylist()
    )
    if len(distinct_values) <= _MAX_IN_LIST_VALUES:
        return column.isin(distinct_values)
    bounds = values_df.agg(F.min(column), F.max(column)).toArrow().to_pylist()[0]
    return column.between(*bounds.values())
