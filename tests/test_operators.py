"""Test operators against plain window functions and loops on skewed data with one hot key."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cricflow.operators import ordered, selection, skew
from cricflow.operators.scaling import Scaling
from cricflow.sources.batch import create_small_df
from tests.support import assert_same_rows, collect_sorted, settings


@pytest.fixture
def rows(spark):
    """Yield rows where about half share a key; AQE coalescing is off so it spans partitions."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", "c", "d", "z", None]
    records = [(rng.choice(keys), n, rng.randint(-3, 9)) for n in range(300)]
    rng.shuffle(records)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield create_small_df(
            spark, [*records, ("one", 300, 1)], "key string, row_id long, value int"
        )


def test_running_totals_span_range_partitions(rows):
    window = Window.partitionBy("key").orderBy(F.desc("row_id"))
    totals_df = ordered.running_totals(
        rows, [F.desc("row_id")], {"sum": F.col("value")}, ["key"]
    )
    assert_same_rows(totals_df, rows.withColumn("sum", F.sum("value").over(window)))


def test_global_row_numbers_are_consecutive(rows):
    numbered_df = ordered.with_row_number(rows, ["row_id"])
    assert collect_sorted(numbered_df, "row_id", "position") == [
        (n, n + 1) for n in range(301)
    ]


@pytest.mark.parametrize("length", [1, 5, 60])
def test_trailing_totals_span_range_partitions(rows, length):
    window = Window.partitionBy("key").orderBy("row_id").rowsBetween(-length, -1)
    totals_df = ordered.trailing_totals(
        rows, ["key"], ["row_id"], length, {"sum": F.col("value")}
    )
    assert_same_rows(
        totals_df, rows.withColumn("sum", F.zeroifnull(F.sum("value").over(window)))
    )


def test_totals_before_day_excludes_current_day(spark):
    day1, day2, day3 = (date(2020, 1, day) for day in (1, 2, 3))
    events = [("a", day1, 1), ("a", day1, 2), ("a", day3, 4), ("a", None, 8)]
    totals_df = ordered.totals_before_day(
        create_small_df(spark, [("a", day2), ("b", day2)], "key string, day date"),
        create_small_df(spark, events, "key string, day date, runs int"),
        ["key"],
        "day",
        ["runs"],
    )
    expected = [("a", day1, None), ("a", day2, 3), ("a", day3, 3), ("b", day2, None)]
    assert collect_sorted(totals_df) == expected


def test_keep_first_deduplicates_including_null_keys(rows):
    with_nulls_df = rows.withColumn("value", F.nullif("value", F.lit(0)))
    deduplicated_df = selection.keep_first(with_nulls_df, ["key", "value"])
    expected_df = with_nulls_df.groupBy("key", "value").agg(
        F.min("row_id").alias("row_id")
    )
    assert_same_rows(deduplicated_df, expected_df.select(*rows.columns))


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_split_hot_keys_isolates_all_hot_keys_without_losing_rows(
    spark, monkeypatch, broadcast_rows
):
    df = spark.range(9000).selectExpr(
        "nullif(if(id < 6000, id % 2000, id), 8999) AS key", "id"
    )
    assert skew.split_hot_keys(df, "key")[1] is None
    monkeypatch.setattr(skew, "DEFAULT_HOT_KEY_ROWS", 2)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    regular_df, hot_df = skew.split_hot_keys(df, "key")
    assert_same_rows(hot_df, df.filter("key < 2000"))
    assert_same_rows(regular_df, df.filter("key >= 2000"))


def test_skew_join_splits_skewed_partition_when_joining_to_aggregate(spark, capsys):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = (
        skew.skew_join(df, df.groupBy("key").count(), "key").groupBy("key").max()
    )
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with settings(spark, thresholds):
        assert joined_df.toArrow().num_rows == 40_001
        joined_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_small_df(
        spark, [(1.0, 0.1), (3.0, 0.1)] * 3, "varies double, constant double"
    )
    scaler = Scaling.fit(df, df.columns)
    assert set(collect_sorted(df.select(*map(scaler.z_score, df.columns)))) == {
        (-1, 0),
        (1, 0),
    }
