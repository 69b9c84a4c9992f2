"""Test splits and metrics against brute-force references, and model accuracy on holdout data."""

import os
import random
import shutil
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from cricflow.features.form import aggregate_appearances
from cricflow.features.overs import score_features
from cricflow.models import backtest, forecast, queries, styles
from cricflow.models.registry import ModelFolder
from cricflow.models.training import Settings, clean_training_rows
from cricflow.plans.tables import Tables
from cricflow.sources.batch import create_small_df
from tests.support import assert_same_rows, run_reference_sql, collect_sorted, source

# A small ensemble must already meet the accuracy thresholds; the full one only adds runtime.
SMALL_MODEL_SETTINGS = Settings(trees=8)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, data_dir).pin(
        "match_features", "player_features", "agg_team_performance"
    )


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (differences > 0).mean() + (differences == 0).mean() / 2


def test_cleaning_drops_null_and_nan_rows_and_zeroes_infinities(spark):
    df = create_small_df(
        spark, [[1.5], [None], [float("nan")], [float("-inf")]], "x double"
    )
    assert collect_sorted(clean_training_rows(df)) == [(0,), (1.5,)]


def test_backtest_evaluates_on_holdout_matches(spark, data_dir, tmp_path):
    with patch.object(backtest, "SETTINGS", replace(backtest.SETTINGS, trees=5)):
        scored_pdf = queries.backtest_win_model(
            spark, data_dir, folder=str(tmp_path)
        ).toPandas()
    test_pdf = scored_pdf[scored_pdf.is_test]
    assert set(test_pdf.match_id).isdisjoint(scored_pdf[~scored_pdf.is_test].match_id)
    assert test_pdf.match_id.nunique() == approx(
        scored_pdf.match_id.nunique() / 5, rel=0.1
    )
    assert not set(backtest.FEATURES) & {
        "bat_team_win_rate",
        "venue_avg_score",
        "final_score",
    }

    folder = ModelFolder(spark, tmp_path)
    report = folder.read_report("metrics")
    auc = pairwise_auc(test_pdf.match_winner, test_pdf.win_probability)
    assert report["auc"] == round(auc, 4) > 0.7
    assert report["split"]["test"]["wins"] == test_pdf.match_winner.sum()
    assert folder.read("calibration").toPandas().row_count.sum() == len(test_pdf)


def reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == n].mean(axis=0) for n in np.unique(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_style_clusters_match_reference_kmeans_and_svd(spark, tables):
    folder = ModelFolder.scratch(spark, "styles")
    clusters_pdf = (
        styles.train(tables.player_features, folder)
        .toPandas()
        .sort_values("player_name")
    )
    players_pdf = tables.player_features.toPandas().sort_values("player_name")
    features = players_pdf[styles.STYLE_FEATURES].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = clusters_pdf.cluster_id.to_numpy()

    centroids = np.array([points[labels == n].mean(axis=0) for n in range(5)])
    inertia = ((points - centroids[labels]) ** 2).sum()
    assert inertia <= 1.1 * min(
        reference_kmeans_cost(points, seed) for seed in range(10)
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert folder.read_report("metrics")["inertia"] == approx(inertia)
    assert_same_rows(
        styles.predict(folder, tables.player_features), folder.read("player_clusters")
    )

    for column, component in zip(("pca_x", "pca_y"), np.linalg.svd(points).Vh):
        sign = np.sign(component[np.abs(component).argmax()])
        assert clusters_pdf[column].to_numpy() == approx(
            points @ component * sign, abs=1e-9
        )
    for summary in folder.read_report("cluster_summary"):
        members_pdf = clusters_pdf[clusters_pdf.cluster_id == summary["cluster_id"]]
        assert summary["player_count"] == len(members_pdf)
        assert summary["sample_players"] == sorted(members_pdf.player_name)[:5]
        assert summary["avg_strike_rate"] == approx(
            members_pdf.strike_rate.mean(), abs=0.005
        )


def test_clustering_groups_identical_players_and_is_empty_for_too_few_players(spark):
    feature_columns = {name: F.lit(1.0) for name in styles.STYLE_FEATURES}
    name_columns = {
        "player_name": F.col("id").cast("string"),
        "team_name": F.lit("Avon"),
    }
    identical_players_df = spark.range(6).withColumns(name_columns | feature_columns)
    clusters_df = styles.train(
        identical_players_df, ModelFolder.scratch(spark, "styles")
    )
    assert set(collect_sorted(clusters_df, "cluster_id", "pca_x", "pca_y")) == {
        (0, 0, 0)
    }
    assert [
        row[2] for row in collect_sorted(styles.summarise_clusters(clusters_df))
    ] == [6, 0, 0, 0, 0]
    empty_df = styles.train(
        identical_players_df.limit(4), ModelFolder.scratch(spark, "styles")
    )
    assert empty_df.isEmpty() and styles.summarise_clusters(empty_df).isEmpty()


def test_forecasts_beat_mean_baseline_on_each_players_last_match(tables, data_dir):
    appearances_df = aggregate_appearances(
        tables.silver_deliveries, tables.silver_matches
    )
    forecasts_pdf = (
        forecast.forecast_next_match(appearances_df)
        .toPandas()
        .sort_values("player_name")
    )
    form_pdf = run_reference_sql(data_dir, "player_form_asof").to_pandas()
    latest_pdf = (
        form_pdf.sort_values(["match_date", "match_id"]).groupby("player_name").tail(1)
    )
    holdout_pdf = latest_pdf[latest_pdf.prior_matches >= 4].sort_values("player_name")

    columns = ["player_name", "match_id", "match_runs", "match_wickets"]
    assert (
        forecasts_pdf[columns].values.tolist() == holdout_pdf[columns].values.tolist()
    )
    for target in forecast.TARGETS:
        actual = forecasts_pdf[f"match_{target}"]
        baseline = form_pdf.drop(holdout_pdf.index)[f"match_{target}"].mean()
        assert ((forecasts_pdf[f"backtest_{target}"] - actual) ** 2).mean() < (
            (baseline - actual) ** 2
        ).mean()
        assert (forecasts_pdf[f"next_{target}"] >= 0).all()
