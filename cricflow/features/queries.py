"""Feature tables computed from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cricflow.features import form, overs
from cricflow.plans.tables import Tables


def over_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of every innings at the end of each over."""
    return Tables(spark, data_dir).over_snapshots


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled per-over training rows for the win and score models."""
    return Tables(spark, data_dir).match_features


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-innings features after 6, 10 and 15 overs, labelled with the final score."""
    return overs.score_features(Tables(spark, data_dir).match_features)


def player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batting and bowling career stats and the role of every established player."""
    return Tables(spark, data_dir).player_features


def extra_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-over opponent, head-to-head, prior score and recent wicket features."""
    return Tables(spark, data_dir).extra_match_features


def over_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-match form features for the batting team, batter and bowler of each over."""
    return Tables(spark, data_dir).over_form_features


def team_form_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's form as of the start of each of its matches."""
    tables = Tables(spark, data_dir)
    return form.compute_team_form(tables.silver_sides, tables.silver_matches)


def player_form_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's form as of the start of each of their matches."""
    tables = Tables(spark, data_dir)
    return form.compute_player_form(tables.silver_deliveries, tables.silver_matches)
