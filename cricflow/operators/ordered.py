"""Row numbers, running totals and rolling sums for groups too large for one task.

A plain window sends each group, or the whole table if unpartitioned, to a single task. These
operators range-partition the data evenly, compute within each partition, and exchange only a few
rows per partition across boundaries. ``order_by`` must have no ties within a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cricflow.operators.combine import left_join_null_safe, union_all
from cricflow.operators.selection import Ordering
from cricflow.operators.skew import skew_join
from cricflow.session import checkpoint

_RANGE = "_range"


def _with_range_partition_id(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering
) -> DataFrame:
    # Sampling range boundaries takes an extra pass, so checkpoint to avoid recomputing the input.
    partitioned_df = checkpoint(df).repartitionByRange(*group_cols, *order_by)
    return partitioned_df.withColumn(_RANGE, F.spark_partition_id())


def running_totals(
    df: DataFrame,
    order_by: Ordering,
    measures: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a running total column, including the current row, for each entry in ``measures``."""
    # Range boundaries are sampled, so checkpoint to give both branches the same partition IDs.
    partitioned_df = checkpoint(_with_range_partition_id(df, group_cols, order_by))
    keys = [*group_cols, _RANGE]
    offset_cols = {name: f"_carried_{name}" for name in measures}

    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy(_RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys)
        .agg(*[F.sum(value).alias(name) for name, value in measures.items()])
        .select(
            *keys,
            *[
                F.sum(name).over(offset_window).alias(offset_cols[name])
                for name in measures
            ],
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.zeroifnull(F.sum(value).over(running_window))
        + F.zeroifnull(offset_cols[name])
        for name, value in measures.items()
    }
    # Only one group can span each boundary, so there is at most one offset row per partition.
    joined_df = left_join_null_safe(partitioned_df, F.broadcast(offsets_df), keys)
    return joined_df.withColumns(sums).drop(_RANGE, *offset_cols.values())


def running_totals_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Ordering,
    measures: Mapping[str, Column],
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Add ``running_totals`` of non-null values, using a plain window except for ``hot_keys``."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {name: F.sum(value).over(running_window) for name, value in measures.items()}
    if hot_keys is None:
        return df.withColumns(sums)
    regular_df, hot_df = (
        skew_join(df, hot_keys, hot_keys.columns, how) for how in ("anti", "semi")
    )
    return regular_df.withColumns(sums).unionByName(
        running_totals(hot_df, order_by, measures, group_cols)
    )


def with_row_number(
    df: DataFrame,
    order_by: Ordering,
    group_cols: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or per group."""
    return running_totals(df, order_by, {name: F.lit(1)}, group_cols)


def trailing_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Ordering,
    window_size: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's sum over the preceding ``window_size`` rows, defaulting to 0."""
    partition_window = Window.partitionBy(*group_cols, _RANGE).orderBy(*order_by)
    partial_sums_df = _with_range_partition_id(df, group_cols, order_by).withColumns(
        {
            "_opens": F.row_number().over(partition_window) <= window_size,
            "_closes": F.lead(_RANGE, window_size).over(partition_window).isNull(),
            **{
                name: F.sum(value).over(partition_window.rowsBetween(-window_size, -1))
                for name, value in measures.items()
            },
        }
    )
    # A partition's first rows look back into earlier partitions, but only at their last rows.
    # Move these boundary rows into one group per key; all other rows keep their partition ID.
    regrouped_range_id = F.when(F.col("_opens") | F.col("_closes"), -1).otherwise(
        F.col(_RANGE)
    )
    corrected_sums = {
        name: F.zeroifnull(
            F.when(
                F.col("_opens"),
                F.sum(value).over(partition_window.rowsBetween(-window_size, -1)),
            ).otherwise(F.col(name))
        )
        for name, value in measures.items()
    }
    regrouped_df = partial_sums_df.withColumn(_RANGE, regrouped_range_id)
    return regrouped_df.withColumns(corrected_sums).drop(_RANGE, "_opens", "_closes")


def totals_before_day(
    lookups: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    date_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """For each key and date in either input, sum the key's events from earlier dates.

    Rows with a null key or date are dropped, and a sum over no events is null. Both inputs are
    first aggregated to one row per key and date, so the number of dates bounds the window size.
    """
    grain = [*keys, date_col]
    daily_df = (
        union_all([events.select(*grain, *measures), lookups.select(*grain)])
        .dropna(subset=grain)
        .groupBy(*grain)
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_df.withColumns(
        {measure: F.sum(measure).over(prior_days_window) for measure in measures}
    )
