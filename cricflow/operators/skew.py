"""Data skew handling: detect and join on hot keys, which have too many rows for one task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cricflow.operators.combine import union_all
from cricflow.session import checkpoint

Step = Callable[[DataFrame], DataFrame]

# Session config key and default for the row count above which a key is hot.
HOT_KEY_ROWS = "spark.cricflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Broadcast threshold for tables with fixed-width rows; larger tables use a shuffle join.
BROADCAST_ROWS = 500_000

# Approximate row limit per ``apply_by_key`` task. Rows sharing a key compress so well that sizing
# partitions by shuffle bytes, as Spark does, would give a task more than it can sort in memory.
ROWS_PER_TASK = 500_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a materialised table of fixed-width rows and add a broadcast hint if it is small."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return all hot values of a fixed-width ``key``, or None if there are none.

    The count reads only the key column and is mostly aggregated map-side.
    """
    return _profile_key_skew(df, key)[1]


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular-key rows and hot-key rows (None if there are none), dropping null keys."""
    return _split_by_hot_keys(df, key, find_hot_keys(df, key))


def apply_by_key(
    df: DataFrame, key: str, transform: Step, hot_transform: Step | None = None
) -> DataFrame:
    """Apply a ``transform`` that operates within each ``key`` group, dropping null keys.

    Regular keys are pre-partitioned by key, so the transform needs no further shuffle. Hot keys
    are not repartitioned and go separately through ``hot_transform`` (default: ``transform``).
    """
    spark, num_partitions_arg = df.sparkSession, []
    row_count, hot_keys = _profile_key_skew(df, key)
    regular_df, hot_df = _split_by_hot_keys(df, key, hot_keys)
    if row_count > ROWS_PER_TASK * spark.sparkContext.defaultParallelism:
        # With fewer than the configured shuffle partitions, a downstream join would reshuffle.
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions_arg = [
            max(shuffle_partitions, math.ceil(row_count / ROWS_PER_TASK))
        ]
    result_df = transform(regular_df.repartition(*num_partitions_arg, key))
    return (
        result_df
        if hot_keys is None
        else result_df.unionByName((hot_transform or transform)(hot_df))
    )


def skew_join(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, spreading hot keys in ``rows`` across multiple tasks.

    Spark broadcasts ``table`` if it is small, and otherwise splits skewed partitions, but only
    when both sides come directly from a shuffle. A table aggregated by the join keys does not, so
    its keys are recomputed here to force a new shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(
        table.withColumns({key: F.greatest(key, key) for key in keys}), keys, how
    )


def _profile_key_skew(df: DataFrame, key: str) -> tuple[int, DataFrame | None]:
    """Return the number of rows with a non-null key, and the hot keys (None if there are none)."""
    threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))
    key_counts = df.filter(F.isnotnull(key)).groupBy(key).count()
    row_count, max_key_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    if not row_count or max_key_count <= threshold:
        return row_count or 0, None
    return row_count, broadcast_if_small(
        checkpoint(key_counts.filter(F.col("count") > threshold).select(key))
    )


def _split_by_hot_keys(
    df: DataFrame, key: str, hot_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    non_null_df = df.filter(F.isnotnull(key))
    if hot_keys is None:
        return non_null_df, None
    return skew_join(non_null_df, hot_keys, key, "anti"), skew_join(
        non_null_df, hot_keys, key, "semi"
    )
