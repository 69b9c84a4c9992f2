"""Backtest win prediction on held-out matches using point-in-time features.

The production model is evaluated on other overs from its training matches, and two of its features
leak future results. The backtest model avoids both sources of leakage and is never promoted.
"""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cricflow.features.form import OVER_FORM_FEATURES
from cricflow.features.requests import WIN_FEATURES
from cricflow.functions.cricket import OVER_KEY
from cricflow.functions.numeric import flag
from cricflow.models import metrics, win
from cricflow.models.registry import ModelFolder
from cricflow.models.splits import with_match_split
from cricflow.models.training import Settings, clean_training_rows, fit_estimators
from cricflow.session import checkpoint

log = logging.getLogger(__name__)

LEAKY_FEATURES = ("bat_team_win_rate", "venue_avg_score")
HISTORY_FEATURES = ("head_to_head_wins", "team_avg_score_venue")
FEATURES = (
    *[name for name in WIN_FEATURES if name not in LEAKY_FEATURES],
    *OVER_FORM_FEATURES,
    *HISTORY_FEATURES,
)

# Form is constant within a match, so deep trees with small leaves would overfit to single matches.
SETTINGS = Settings(trees=40, depth=4, cross_validate=False)
MIN_LEAF_FRACTION = 0.01

# Fill value for missing features; trees can split it from all valid values.
MISSING_VALUE_SENTINEL = -1000


def backtest(
    features: DataFrame,
    form_features: DataFrame,
    history_features: DataFrame,
    folder: ModelFolder,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Train on 80% of the matches, evaluate on the rest, and save the model and its metrics.

    Returns the saved ``predictions`` table for all rows. Unless the training set contains both
    classes, no model is fitted and the table is empty. The ``calibration`` table bins test rows.
    """
    dataset = checkpoint(
        with_match_split(checkpoint(clean_training_rows(features)), settings.seed)
        .join(form_features, OVER_KEY)
        .join(history_features.select(*OVER_KEY, *HISTORY_FEATURES), OVER_KEY, "left")
        .select(*dict.fromkeys([*OVER_KEY, *FEATURES, win.LABEL, "is_test_match"]))
        .withColumnRenamed("is_test_match", "is_test")
        .fillna(MISSING_VALUE_SENTINEL, FEATURES)
    )
    split = F.when(F.col("is_test"), "test").otherwise("train")
    split_counts = metrics.as_report(
        dataset.groupBy(split).agg(
            F.count_distinct("match_id").alias("matches"),
            F.count("*").alias("rows"),
            F.count_if(F.col(win.LABEL) == 1).alias("wins"),
            F.count_if(F.col(win.LABEL) == 0).alias("losses"),
        )
    )
    log.info("Backtest split: %s", split_counts)

    model = None
    if (
        "train" in split_counts
        and split_counts["train"]["wins"]
        and split_counts["train"]["losses"]
    ):
        estimators = [
            e.setMinWeightFractionPerNode(MIN_LEAF_FRACTION)
            for e in win.members(settings)
        ]
        model = fit_estimators(
            dataset.filter(~F.col("is_test")), OVER_KEY, FEATURES, estimators
        )
        folder.save_model(model)
    scored = win.with_probabilities(
        model, dataset.filter(F.lit(model is not None)), FEATURES
    )
    predicted_label = flag(F.col("win_probability") >= 0.5).alias("predicted_winner")
    columns = [*OVER_KEY, win.LABEL, "is_test", "win_probability", predicted_label]
    predictions = folder.replace("predictions", scored.select(*columns))

    test_df = predictions.filter("is_test")
    folder.replace(
        "calibration", metrics.calibration_curve(test_df, win.LABEL, "win_probability")
    )
    test_metrics = metrics.classification_metrics(
        test_df, win.LABEL, ["win_probability"]
    )
    report = {
        "rows": predictions.count(),
        "parameters": asdict(settings),
        "split": split_counts,
    }
    folder.save_report(
        "metrics", report | metrics.as_report(test_metrics).get("win_probability", {})
    )
    return predictions
