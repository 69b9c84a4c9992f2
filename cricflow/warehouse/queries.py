"""Queries that build warehouse tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cricflow.functions.cricket import BALL_KEY
from cricflow.plans import load
from cricflow.plans.star import StarSchema
from cricflow.plans.tables import Tables
from cricflow.sources.schemas import MATCH_FILES
from cricflow.sources.store import TableStore
from cricflow.warehouse import facts, silver
from cricflow.warehouse.history import CombinedBalls


def extract_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a load keeps and drops from each match file."""
    tables = Tables(spark, data_dir)
    return silver.count_extracted_rows(
        {name: tables.source(name) for name in MATCH_FILES}
    )


def silver_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the matches table, reporting data quality metrics."""
    matches = Tables(spark, data_dir).source("matches")
    return load.store_matches(TableStore.scratch(spark, "silver"), matches)


def silver_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the deliveries table, reporting data quality metrics."""
    tables = Tables(spark, data_dir)
    return load.store_balls(
        TableStore.scratch(spark, "silver"),
        tables.source("deliveries"),
        tables.source("wickets"),
        tables.match_ids,
    )


def silver_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned innings table."""
    return Tables(spark, data_dir).silver_innings


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team dimension."""
    return Tables(spark, data_dir).dim_teams


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player dimension, with each player's team and role."""
    return Tables(spark, data_dir).dim_players


def dim_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venue dimension, with each venue's typical scores."""
    return Tables(spark, data_dir).dim_venues


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, covering every match date."""
    return Tables(spark, data_dir).dim_dates


def agg_player_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career batting statistics per player."""
    return Tables(spark, data_dir).agg_player_batting


def agg_player_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career bowling statistics per player."""
    return Tables(spark, data_dir).agg_player_bowling


def agg_team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance statistics per team."""
    return Tables(spark, data_dir).agg_team_performance


def ball_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running score after each ball in the match files."""
    tables = Tables(spark, data_dir)
    balls = facts.ball_progression(tables.silver_deliveries, tables.hot_matches())
    return balls.select(*BALL_KEY, "row_id", *facts.PROGRESSION_COLUMNS)


def fact_ball_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ball facts and their dimensions, and read them back with keys resolved to names."""
    return StarSchema(
        Tables(spark, data_dir), TableStore.scratch(spark, "star")
    ).store_ball_facts()


def fact_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the match facts and their dimensions, and read them back with keys resolved to names."""
    star_schema = StarSchema(Tables(spark, data_dir), TableStore.scratch(spark, "star"))
    return star_schema.store_match_facts()


def merge_live_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical balls, insert any missing live balls, and return the merged table."""
    tables = Tables(spark, data_dir)
    combined = CombinedBalls(TableStore.scratch(spark, "history"))
    combined.store_history(tables.silver_deliveries)
    combined.merge_live(tables.source("live_balls"))
    return combined.read()
