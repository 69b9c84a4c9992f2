"""Forecasts of a player's runs and wickets in their next match."""

from datetime import date

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cricflow.features.form import MATCH_ORDER, with_rolling_stats
from cricflow.functions.cricket import is_established, run_rate, strike_rate
from cricflow.functions.numeric import safe_divide
from cricflow.models.training import Settings, fit_estimators
from cricflow.operators.combine import union_all
from cricflow.session import checkpoint
from cricflow.sources.batch import create_small_df

# Single-match performance is noisy, so use a few shallow trees and a long lookback window.
FORECAST_SETTINGS = Settings(trees=20, depth=4)
HISTORY_MATCHES = 20
MIN_LEAF_ROWS = 30

# Maps each forecast target to its label column in the ``aggregate_appearances`` output.
TARGETS = {"runs": "runs", "wickets": "wickets_taken"}

_SCHEMA = (
    "player_name string, match_id bigint, match_runs bigint, match_wickets bigint, "
    "backtest_runs double, backtest_wickets double, next_runs double, next_wickets double"
)


def forecast_next_match(
    appearances: DataFrame, settings: Settings = FORECAST_SETTINGS
) -> DataFrame:
    """Backtest and forecast each established player in the ``aggregate_appearances`` output.

    Each player's latest match is held out of training and predicted from their earlier matches,
    which indicates how reliable the next-match forecast is.
    """
    spark = appearances.sparkSession
    appearances = checkpoint(appearances)
    latest_matches = (
        appearances.groupBy("player_name")
        .agg(
            F.count("*").alias("matches_played"),
            F.max(F.struct(*MATCH_ORDER)).alias("last"),
        )
        .filter(is_established())
    )
    holdout = latest_matches.select(
        "player_name", "last.match_id", F.lit("backtest").alias("use")
    )
    # Represent the next match as a placeholder row with no stats that sorts last for the player.
    upcoming = latest_matches.select(
        "player_name",
        F.lit(date.max).alias("match_date"),
        F.lit(2**63 - 1).alias("match_id"),
        F.lit("next").alias("use"),
    )
    timeline = union_all(
        [appearances.join(holdout, ["player_name", "match_id"], "left"), upcoming]
    )
    features = _history_features()
    dataset = checkpoint(
        with_rolling_stats(timeline, HISTORY_MATCHES).withColumns(features)
    )
    inference_df = dataset.filter(F.isnotnull("use"))
    train_df = dataset.filter(F.isnull("use"))
    if inference_df.isEmpty():
        return create_small_df(spark, [], _SCHEMA)

    regressors = [
        GBTRegressor(
            labelCol=label,
            predictionCol=f"predicted_{target}",
            **settings.boosting(minInstancesPerNode=MIN_LEAF_ROWS),
        )
        for target, label in TARGETS.items()
    ]
    model = fit_estimators(
        train_df, ["player_name", "match_id"], list(features), regressors
    )

    def max_for_split(split: str, value: Column) -> Column:
        return F.max(F.when(F.col("use") == split, value))

    return (
        model.transform(inference_df)
        .groupBy("player_name")
        .agg(
            max_for_split("backtest", F.col("match_id")).alias("match_id"),
            *[
                max_for_split("backtest", F.col(label)).alias(f"match_{target}")
                for target, label in TARGETS.items()
            ],
            *[
                max_for_split(
                    split, F.greatest(f"predicted_{target}", F.lit(0.0))
                ).alias(f"{split}_{target}")
                for split in ("backtest", "next")
                for target in TARGETS
            ],
        )
    )


def _history_features() -> dict[str, Column]:
    stats = ("runs", "balls_faced", "wickets_taken", "balls_bowled")
    return {
        "prior_matches": F.col("prior_matches"),
        **{
            f"mean_{stat}": safe_divide(f"prior_{stat}", "prior_matches", 0.0)
            for stat in stats
        },
        "prior_strike_rate": strike_rate("prior_runs", "prior_balls_faced"),
        "prior_economy": run_rate("prior_runs_conceded", "prior_balls_bowled"),
    }
