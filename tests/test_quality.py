import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cricflow.quality import drift, profiling, queries
from cricflow.sources.batch import create_small_df
from tests.support import collect_sorted, source


def test_numeric_distributions_match_exact_statistics(spark, data_dir):
    summaries = queries.dq_numeric_distribution(spark, data_dir).collect()
    assert len(summaries) == 8
    for summary in summaries:
        column = pq.read_table(f"{data_dir}/{summary.table_name}.parquet")[
            summary.column_name
        ]
        values = column.drop_null().to_numpy()
        values = values[np.isfinite(values)]
        expected = (len(values), values.min(), values.max(), values.mean())
        assert summary[2:6] == pytest.approx(expected)
        for name, probability in profiling.QUANTILES.items():
            assert summary[name] in values
            assert (values < summary[name]).mean() <= probability + 0.005
            assert (values <= summary[name]).mean() >= probability - 0.005


def test_column_without_finite_values_has_null_statistics(spark):
    df = create_small_df(spark, [[None], [float("nan")], [float("inf")]], "x double")
    assert collect_sorted(profiling.profile_numeric_distributions({"t": df})) == [
        ("t", "x", 0, *[None] * 7)
    ]


def test_psi_flags_only_drifted_feature_for_retraining(spark):
    is_recent = F.col("id") >= 1000
    value = F.col("id") % 100
    features = {"steady": value, "shifted": value + F.when(is_recent, 40).otherwise(0)}
    df = spark.range(1500).withColumns(features)
    shifted_row, steady_row = collect_sorted(
        drift.compute_psi(df, list(features), is_recent)
    )
    assert steady_row == ("steady", 1000, 500, 0, False)
    assert shifted_row[-1]
