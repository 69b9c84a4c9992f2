"""Test that the partition count scales with input size so rows per task stay bounded."""

from pyspark.sql import functions as F

from cricflow.operators import skew
from cricflow.warehouse import silver
from tests.awkward import ball
from tests.support import collect_sorted, source


def test_clean_balls_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    row_count = 200 * spark.sparkContext.defaultParallelism
    balls_df = source(
        spark, "deliveries", [ball(n // 2, 1, 0, n) for n in range(row_count)]
    )
    cleaned_df = silver.clean_balls(balls_df, balls_df.select("match_id").distinct())
    partition_sizes = dict(
        collect_sorted(cleaned_df.groupBy(F.spark_partition_id()).count())
    ).values()
    assert sum(partition_sizes) == row_count
    assert max(partition_sizes) <= 100
