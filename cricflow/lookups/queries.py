"""Queries that resolve the statistics lookup requests in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cricflow.lookups import search
from cricflow.plans.tables import Tables
from cricflow.warehouse.players import summarise_careers


def stats_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each player or team request."""
    tables = Tables(spark, data_dir)
    if tables.store.has("agg_player_batting"):
        batting, bowling = tables.careers()
        career_stats = search.build_summary_stats(batting=batting, bowling=bowling)
    else:
        career_stats = summarise_careers(tables.silver_deliveries)
    stats = search.build_summary_stats(team=tables.agg_team_performance).unionByName(
        career_stats
    )
    return search.lookup_summary_stats(tables.source("stat_lookups"), stats)


def player_stat_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full career batting and bowling statistics for each player request."""
    tables = Tables(spark, data_dir)
    batting, bowling = tables.careers()
    return search.lookup_full_records(
        tables.source("stat_lookups"), "player", bat=batting, bowl=bowling
    )


def team_stat_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full performance record for each team request."""
    tables = Tables(spark, data_dir)
    lookups = tables.source("stat_lookups")
    return search.lookup_full_records(
        lookups, "team", record=tables.agg_team_performance
    )


def venue_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching venues for each venue request."""
    tables = Tables(spark, data_dir)
    return search.search_venues(tables.source("stat_lookups"), tables.dim_venues)


def head_to_head_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win counts for each requested pair of teams, based on match and toss winners."""
    tables = Tables(spark, data_dir)
    return search.count_head_to_head_wins(
        tables.source("stat_lookups"), tables.silver_matches
    )


def player_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six career metrics for each requested pair of players."""
    tables = Tables(spark, data_dir)
    return search.compare_players(tables.source("stat_lookups"), *tables.careers())
