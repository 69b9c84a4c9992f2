"""Team, player, venue and date dimensions, plus the team pair for each match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cricflow.functions.cricket import UNKNOWN, is_regular_innings


def teams(match_teams: DataFrame) -> DataFrame:
    """Build the team dimension, counting each team's occurrences in the match files."""
    by_team = match_teams.groupBy(F.col("team").alias("team_name"))
    return by_team.agg(F.sum("listings").alias("matches_played"))


def build_dim_players(balls: DataFrame) -> DataFrame:
    """Build the player dimension: each batter or bowler with their first batting team and role."""
    is_batter = F.col("role") == 0
    # Pre-aggregate by team to avoid string-valued aggregates over the full ball table.
    player_roles = (
        balls.select(
            "row_id",
            "batting_team",
            F.posexplode(F.array("batter", "bowler")).alias("role", "player_name"),
        )
        .filter(F.isnotnull("player_name"))
        .groupBy(
            "player_name",
            "role",
            F.when(is_batter, F.col("batting_team")).alias("team"),
        )
        .agg(F.min("row_id").alias("row_id"))
    )
    first_team = F.min_by("team", F.when(is_batter, F.col("row_id")))
    role = (
        F.when(F.every(is_batter), "batter")
        .when(F.some(is_batter), "allrounder")
        .otherwise("bowler")
    )
    return player_roles.groupBy("player_name").agg(
        F.coalesce(first_team, F.lit(UNKNOWN)).alias("primary_team"), role.alias("role")
    )


def pivot_innings_totals(innings: DataFrame) -> DataFrame:
    """Pivot each match's runs into ``first_innings`` and ``second_innings`` (null if missing)."""

    def get_innings_runs(innings_number: int) -> Column:
        return F.max(
            F.when(
                F.col("innings_number") == innings_number,
                F.col("total_runs").cast("long"),
            )
        )

    by_match = innings.filter(is_regular_innings()).groupBy("match_id")
    return by_match.agg(
        get_innings_runs(1).alias("first_innings"),
        get_innings_runs(2).alias("second_innings"),
    )


def build_dim_venues(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Build the venue dimension with match counts and average innings scores per venue and city."""
    return (
        matches.filter(F.isnotnull("venue"))
        .join(pivot_innings_totals(innings), "match_id", "left")
        .groupBy(F.col("venue").alias("venue_name"), "city")
        .agg(
            F.count("*").alias("matches_played"),
            F.avg("first_innings").alias("avg_first_innings_score"),
            F.avg("second_innings").alias("avg_second_innings_score"),
        )
    )


def build_dim_dates(matches: DataFrame) -> DataFrame:
    """Build the date dimension from match dates, taking the season from each date's first match."""
    full_date = F.col("full_date")
    return (
        matches.groupBy(F.col("match_date").alias("full_date"))
        .agg(F.min_by("season", "row_id").alias("season"))
        .filter(full_date.isNotNull())
        .withColumns(
            {
                "year": F.year(full_date),
                "month": F.month(full_date),
                "day": F.dayofmonth(full_date),
                "quarter": F.quarter(full_date),
                "day_of_week": F.date_format(full_date, "EEEE"),
                "is_weekend": F.weekday(full_date) >= 5,
            }
        )
    )


def build_team_pairs(match_teams: DataFrame) -> DataFrame:
    """Return each match's ``side_count`` and its alphabetically first and last teams."""
    return match_teams.groupBy("match_id").agg(
        F.count("*").alias("side_count"),
        F.min("team").alias("team1"),
        F.when(F.count("*") > 1, F.max("team")).alias("team2"),
    )


def opponent_of(team_column: str) -> Column:
    """Return the opponent of the team in ``team_column`` for rows joined to ``build_team_pairs``.

    The result is null unless the team is one of exactly two in the match.
    """
    team1, team2 = F.col("team1"), F.col("team2")
    opponent = F.when(F.col(team_column) == team1, team2).when(
        F.col(team_column) == team2, team1
    )
    return F.when(F.col("side_count") == 2, opponent)
