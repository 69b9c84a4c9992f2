"""Find duplicate deliveries and referential integrity violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cricflow.functions.cricket import BALL_KEY, has_winner
from cricflow.sources.schemas import RUNS_COLUMNS


def find_duplicate_balls(deliveries: DataFrame) -> DataFrame:
    """Return each ball key duplicated in the raw data, with its row and distinct variant counts."""
    variants = deliveries.groupBy(*BALL_KEY, "batter", "bowler", *RUNS_COLUMNS).agg(
        F.min("row_id").alias("first"),
        F.max("row_id").alias("last"),
        F.count("*").alias("rows"),
    )
    return (
        variants.groupBy(*BALL_KEY)
        .agg(
            F.min("first").alias("first_row_id"),
            F.max("last").alias("last_row_id"),
            F.sum("rows").alias("copies"),
            F.count("*").alias("variants"),
        )
        .filter(F.col("copies") > 1)
        .select("first_row_id", "last_row_id", *BALL_KEY, "copies", "variants")
    )


def find_unknown_matches(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return match IDs that appear in the raw deliveries but not in the raw matches."""
    match_counts = (
        deliveries.filter(F.isnotnull("match_id")).groupBy("match_id").count()
    )
    missing = match_counts.join(
        matches.select("match_id").distinct(), "match_id", "left_anti"
    )
    return _format_violations(missing, "match", F.col("match_id").cast("string"))


def find_unknown_players(deliveries: DataFrame) -> DataFrame:
    """Return non-strikers and dismissed players who never appear as a batter or bowler."""
    player_names = F.array("batter", "bowler", "non_striker", "wicket_player_out")
    missing = (
        deliveries.select(F.posexplode(player_names).alias("role", "name"))
        .filter(F.isnotnull("name"))
        .groupBy("name")
        .agg(F.count("*").alias("count"), F.some(F.col("role") < 2).alias("played"))
        .filter(~F.col("played"))
    )
    return _format_violations(missing, "player", F.col("name"))


def find_unknown_winners(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return winners in the cleaned matches that are missing from the team dimension."""
    win_counts = (
        matches.filter(has_winner()).groupBy(F.col("winner").alias("team_name")).count()
    )
    return _format_violations(
        win_counts.join(teams, "team_name", "left_anti"), "team", F.col("team_name")
    )


def _format_violations(missing: DataFrame, rule: str, value: Column) -> DataFrame:
    return missing.select(
        F.lit(rule).alias("rule"),
        value.alias("missing_value"),
        F.col("count").alias("occurrences"),
    )
