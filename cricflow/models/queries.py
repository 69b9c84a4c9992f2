"""Train, inspect and apply the models for a data directory.

For a warehouse, queries load the serving model from its registry. Otherwise they reuse the model
this application trained on the same files, training one first if none exists. The ``train_``
queries always retrain and write to the application's shared folder.
"""

import logging
from contextlib import suppress
from dataclasses import asdict, replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cricflow.features.form import aggregate_appearances
from cricflow.features.overs import score_features
from cricflow.functions.cricket import OVER_KEY
from cricflow.models import backtest, forecast, styles
from cricflow.models.registry import (
    SCORE_MODEL,
    WIN_MODEL,
    MissingModelError,
    ModelFolder,
    ModelRegistry,
)
from cricflow.models.training import SEED, Settings, clean_training_rows
from cricflow.operators.scaling import Scaling
from cricflow.plans.tables import Tables
from cricflow.session import checkpoint, new_scratch_path, get_shared_folder
from cricflow.sources.batch import compute_source_fingerprint
from cricflow.sources.files import Journal
from cricflow.sources.schemas import MATCH_FILES

log = logging.getLogger(__name__)


def backtest_win_model(
    spark: SparkSession, data_dir: str, seed: int = SEED, folder: str | None = None
) -> DataFrame:
    """Backtest a point-in-time win model on held-out matches; save it and metrics to ``folder``."""
    tables = Tables(spark, data_dir).pin("silver_deliveries", "silver_matches")
    tables.pin("over_snapshots")
    return backtest.backtest(
        tables.match_features,
        tables.over_form_features,
        tables.extra_match_features,
        ModelFolder(spark, folder or new_scratch_path(spark, "backtest")),
        replace(backtest.SETTINGS, seed=seed),
    )


def player_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2D PCA projection of each established player's playing-style features."""
    players = styles.filter_eligible_players(Tables(spark, data_dir).player_features)
    return (
        styles.StyleMap.fit(players)
        .place(players)
        .select("player_name", "pca_x", "pca_y")
    )


def cluster_players(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Cluster established players by playing style and save the fitted model."""
    features = Tables(spark, data_dir).player_features
    return styles.train(features, ModelFolder.scratch(spark, "styles"), seed)


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each playing-style cluster."""
    return styles.summarise_clusters(cluster_players(spark, data_dir))


def next_match_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each established player's runs and wickets in their next match."""
    tables = Tables(spark, data_dir)
    appearances = aggregate_appearances(tables.silver_deliveries, tables.silver_matches)
    return forecast.forecast_next_match(appearances)


def load_or_warn(folder: ModelFolder) -> PipelineModel | None:
    """Load the model; if it is missing, warn and return None, which yields null predictions."""
    try:
        return folder.load_model()
    except MissingModelError as error:
        log.warning("%s; predictions will be null", error)
        return None


def _get_training_journal(model_name: str, tables: Tables, seed: int) -> Journal:
    """Return the journal of this application's saved model paths for the current data version."""
    spark, store = tables.spark, tables.store
    data_version = store.load_id or compute_source_fingerprint(
        spark, store.source_dir, MATCH_FILES
    )
    return Journal(
        spark, f"{get_shared_folder(spark)}/models/{model_name}-{seed}-{data_version}"
    )
