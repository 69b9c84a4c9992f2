"""Weekly retraining job: build features, train the three models and promote the win model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cricflow.features.overs import score_features
from cricflow.models import score, styles, win
from cricflow.models.registry import (
    SCORE_MODEL,
    STYLE_MODEL,
    WIN_MODEL,
    ModelFolder,
    ModelRegistry,
)
from cricflow.models.training import Settings
from cricflow.plans.feature_store import build_features
from cricflow.plans.runs import JobRun
from cricflow.session import run_in_parallel
from cricflow.sources.batch import create_small_df
from cricflow.sources.store import TableStore

# The metric reported for each model in the run summary.
PRIMARY_METRICS = {WIN_MODEL: "auc", SCORE_MODEL: "rmse", STYLE_MODEL: "inertia"}

MIN_PROMOTION_AUC = 0.60

_SUMMARY_SCHEMA = "model_name string, row_count bigint, metric_name string, metric_value double, promoted boolean"


def train_model(
    name: str, store: TableStore, folder: ModelFolder, settings: Settings
) -> DataFrame:
    """Train the named model on the stored features, save it to ``folder`` and return its output."""
    if name == WIN_MODEL:
        predictions = win.train(store.read("match_features"), folder, settings)
        if settings.cross_validate:
            win.cross_validate(store.read("match_features"), folder, settings)
        return predictions
    if name == SCORE_MODEL:
        return score.train(
            score_features(store.read("match_features")), folder, settings
        )
    return styles.train(store.read("player_features"), folder, settings.seed)


def weekly_retrain(
    spark: SparkSession, warehouse_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Retrain from the warehouse, resuming any interrupted run, and return one row per model.

    Each run saves its models as a new version keyed by run ID, so training never affects the
    production model and promotion is idempotent.
    """
    store = TableStore(spark, warehouse_dir)
    registry = ModelRegistry(spark, warehouse_dir)
    run = JobRun(spark, warehouse_dir, "weekly")

    def refresh_features() -> dict:
        summary = build_features(spark, warehouse_dir)
        return dict(summary.select("feature_set", "row_count").collect())

    def train(name: str) -> dict:
        folder = registry.version(name, run.id)
        train_model(name, store, folder, settings)
        return folder.read_report("metrics")

    def promote() -> dict:
        auc = metrics[WIN_MODEL].get("auc")
        meets_threshold = auc is not None and auc >= MIN_PROMOTION_AUC
        if meets_threshold:
            registry.promote(WIN_MODEL, run.id)
        return {WIN_MODEL: meets_threshold}

    run.stage("features", refresh_features)
    training_stages = [
        partial(run.stage, name, partial(train, name)) for name in PRIMARY_METRICS
    ]
    metrics = dict(zip(PRIMARY_METRICS, run_in_parallel(spark, *training_stages)))
    promoted = run.stage("promotion", promote)
    run.finish()

    rows = [
        (
            name,
            metrics[name]["rows"],
            metric,
            metrics[name].get(metric),
            promoted.get(name),
        )
        for name, metric in PRIMARY_METRICS.items()
    ]
    return create_small_df(spark, rows, _SUMMARY_SCHEMA)
