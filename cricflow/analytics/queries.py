"""Reports and recommendations computed from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cricflow.analytics import (
    batting,
    boards,
    matches,
    planning,
    players,
    squads,
    tactics,
)
from cricflow.plans.tables import Tables


def filtered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leaderboards and standings for every combination of tournament, team and year."""
    tables = Tables(spark, data_dir)
    return boards.build_leaderboard_cube(
        tables.silver_deliveries, tables.silver_matches, tables.silver_sides
    )


def squad_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select seven batters and five bowlers for each team with at least ten matches."""
    tables = Tables(spark, data_dir)
    tables.pin("agg_team_performance", "agg_player_batting", "agg_player_bowling")
    return squads.select_squads(
        tables.agg_team_performance,
        tables.agg_player_batting,
        tables.agg_player_bowling,
    )


def batting_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's highest score, fifties and hundreds."""
    return batting.compute_batting_milestones(Tables(spark, data_dir).balls)


def batting_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's consistency and recent form."""
    tables = Tables(spark, data_dir)
    return batting.compute_batting_form(tables.balls, tables.silver_matches)


def venue_batting_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's batting average by venue."""
    tables = Tables(spark, data_dir)
    return batting.compute_venue_averages(
        tables.career_subtotals, tables.silver_matches
    )


def best_batting_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's stats by batting position, with their best position flagged."""
    return batting.compute_position_stats(Tables(spark, data_dir).batting_cards)


def partnership_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partnership totals and scoring rate for each pair of batters."""
    return batting.partnerships(Tables(spark, data_dir).balls)


def partnership_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partnership totals and run rate for each pair of batting positions."""
    tables = Tables(spark, data_dir)
    return batting.aggregate_partnerships_by_position(
        tables.balls, tables.batting_cards
    )


def bowling_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bowler's best figures, four-wicket hauls, and wicket and boundary rates."""
    return players.compute_bowling_milestones(Tables(spark, data_dir).silver_deliveries)


def player_phase_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's batting and bowling stats by innings phase."""
    return players.phase_splits(Tables(spark, data_dir).silver_deliveries)


def allrounder_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a combined batting and bowling index for each all-rounder."""
    return players.compute_allrounder_index(*Tables(spark, data_dir).careers())


def style_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's stats by opponent playing style."""
    tables = Tables(spark, data_dir)
    return players.compute_style_matchups(
        tables.silver_deliveries, tables.source("player_profiles")
    )


def player_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's player-of-the-match awards."""
    tables = Tables(spark, data_dir)
    return players.aggregate_match_awards(
        tables.source("player_of_match"), tables.silver_matches
    )


def toss_advantage_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toss winner's win rate at each venue."""
    return matches.compute_toss_advantage(Tables(spark, data_dir).silver_matches)


def bat_first_vs_chase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-season win rates for batting first and chasing."""
    tables = Tables(spark, data_dir)
    return matches.compare_bat_first_vs_chase(
        tables.silver_innings, tables.silver_matches
    )


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean score, wickets and run rate by over for the first and second innings."""
    return matches.compute_over_progression(Tables(spark, data_dir).over_snapshots)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of innings totals."""
    return matches.compute_score_distribution(Tables(spark, data_dir).silver_innings)


def margin_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win margin category of each match."""
    return matches.categorize_margins(Tables(spark, data_dir).silver_matches)


def score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of innings totals, match total and venue average."""
    tables = Tables(spark, data_dir)
    return matches.compute_score_correlation(
        tables.silver_matches, tables.silver_innings, tables.dim_venues
    )


def bowling_rotation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a bowler to each over for both sides of every upcoming fixture."""
    tables = Tables(spark, data_dir)
    upcoming = tactics.explode_fixture_sides(tables.source("fixtures"))
    lineups = tables.source("lineups")
    balls = tables.silver_deliveries
    return tactics.plan_bowling_rotations(upcoming, balls, tables.silver_sides, lineups)


def batting_order_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run-maximizing batting order for both sides of every upcoming fixture."""
    tables = Tables(spark, data_dir)
    upcoming = tactics.explode_fixture_sides(tables.source("fixtures"))
    lineups = tables.source("lineups")
    return tactics.plan_batting_orders(upcoming, tables.batting_cards, lineups)


def player_fatigue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's fatigue index and next available date as of the latest match."""
    tables = Tables(spark, data_dir)
    return planning.compute_fatigue(tables.balls, tables.silver_matches)


def match_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-match predictability of each played match and upcoming fixture."""
    tables = Tables(spark, data_dir)
    return planning.predictability(
        tables.silver_matches,
        tables.silver_sides,
        tables.over_snapshots,
        tables.source("fixtures"),
    )
