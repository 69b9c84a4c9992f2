"""Table profiling: null rates, duplicate rates and numeric distributions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cricflow.functions.numeric import is_finite, percentage, total
from cricflow.operators.combine import union_all
from cricflow.operators.ordered import running_totals
from cricflow.session import checkpoint
from cricflow.sources.batch import create_small_df

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def profile_columns(
    table_name: str, df: DataFrame, id_column: str = "row_id"
) -> DataFrame:
    """Compute each column's null rate and the table's duplicate rate in a single scan.

    ``id_column`` is only a row number, so it is ignored when detecting duplicates.
    """
    data_columns = [column for column in df.columns if column != id_column]
    count_exprs = [F.count("*").alias("_rows")]
    null_exprs = {
        column: total("_rows", where=F.isnull(column)) for column in df.columns
    }
    if id_column in df.columns:
        count_exprs.append(F.count_if(F.isnull(id_column)).alias("_unnumbered"))
        null_exprs[id_column] = total("_unnumbered")

    null_counts = F.map_from_arrays(
        F.lit(list(null_exprs)), F.array(*null_exprs.values())
    )
    row_count = F.col("row_count")
    return (
        df.groupBy(*data_columns)
        .agg(*count_exprs)
        .agg(
            total("_rows").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            null_counts.alias("nulls"),
        )
        .select("*", F.explode("nulls").alias("column_name", "null_count"))
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
            percentage("null_count", row_count, 0.0).alias("null_pct"),
            percentage(row_count - F.col("distinct_rows"), row_count, 0.0).alias(
                "duplicate_pct"
            ),
        )
    )


def profile_numeric_distributions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, min, max, mean and quantiles of the finite values in every column.

    Numeric cricket columns have low cardinality, so counting each value is far cheaper than
    building a quantile sketch over every row, and it gives exact quantiles.
    """
    group_keys = ["table_name", "column_name"]
    values = union_all(
        df.select(*[F.col(column).cast("double") for column in df.columns])
        .unpivot([], df.columns, "column_name", "value")
        .withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    value_counts = checkpoint(
        values.filter(is_finite("value")).groupBy(*group_keys, "value").count()
    )
    sample_sizes = value_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("value_count")
    )

    def quantile(fraction: float) -> Column:
        return F.min(
            F.when(F.col("up_to") >= fraction * F.col("value_count"), F.col("value"))
        )

    summaries = (
        running_totals(value_counts, ["value"], {"up_to": F.col("count")}, group_keys)
        # Safe to broadcast: one row per profiled column.
        .join(F.broadcast(sample_sizes), group_keys)
        .groupBy(*sample_sizes.columns)
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias(
                "mean_value"
            ),
            *[quantile(fraction).alias(name) for name, fraction in QUANTILES.items()],
        )
    )
    table_columns = [
        (name, column) for name, df in tables.items() for column in df.columns
    ]
    all_columns_df = create_small_df(
        value_counts.sparkSession,
        table_columns,
        "table_name string, column_name string",
    )
    return all_columns_df.join(summaries, group_keys, "left").fillna({"value_count": 0})
