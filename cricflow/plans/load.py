"""Batch load of the six match files into cleaned tables, dimensions and aggregates."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cricflow.functions.numeric import total
from cricflow.operators.combine import union_all
from cricflow.quality import checks
from cricflow.session import run_in_parallel
from cricflow.sources.batch import read_checked_source, create_small_df
from cricflow.sources.schemas import MATCH_FILES
from cricflow.sources.store import TableStore
from cricflow.warehouse import dimensions, players, silver, teams

log = logging.getLogger(__name__)

# Maps each table in the load summary to the column summed for its control total.
CONTROL_COLUMNS = {
    "silver_matches": "overs",
    "silver_deliveries": "runs_total",
    "silver_innings": "total_runs",
    "dim_teams": "matches_played",
    "dim_players": None,
    "dim_venues": "matches_played",
    "dim_dates": None,
    "agg_player_batting": "total_runs",
    "agg_player_bowling": "wickets_taken",
    "agg_team_performance": "matches_won",
}

MATCH_TABLES = (
    "silver_matches",
    "silver_innings",
    "silver_sides",
    "agg_team_performance",
    "dim_teams",
    "dim_venues",
    "dim_dates",
)


def load_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Overwrite the warehouse tables and reports; return a row count and control total per table.

    All sources are opened before any write, so a missing source leaves the warehouse unchanged.
    Every table is fully overwritten, so the load is safe to rerun or resume. Feature tables from
    earlier loads are invalidated.
    """
    read_tasks = [
        partial(read_checked_source, spark, source_dir, name) for name in MATCH_FILES
    ]
    sources = dict(zip(MATCH_FILES, run_in_parallel(spark, *read_tasks)))
    store = TableStore(spark, warehouse_dir)
    store.begin_load(source_dir)

    def store_ball_tables() -> dict[str, DataFrame]:
        match_ids = silver.get_mens_match_ids(sources["matches"])
        balls = store_balls(store, sources["deliveries"], sources["wickets"], match_ids)
        subtotals, dim_players = run_in_parallel(
            spark,
            lambda: store.replace("career_subtotals", players.career_subtotals(balls)),
            lambda: store.replace("dim_players", dimensions.build_dim_players(balls)),
        )
        return {
            "silver_deliveries": balls,
            "career_subtotals": subtotals,
            "dim_players": dim_players,
        }

    stored_tables, ball_tables, _ = run_in_parallel(
        spark,
        lambda: store_match_tables(store, sources),
        store_ball_tables,
        lambda: _report_extract(store, sources),
    )
    stored_tables |= ball_tables
    subtotals = stored_tables["career_subtotals"]
    career_tables = {
        "agg_player_batting": players.aggregate_batting_careers(
            subtotals, stored_tables["silver_matches"]
        ),
        "agg_player_bowling": players.aggregate_bowling_careers(subtotals),
    }
    summary, _ = run_in_parallel(
        spark,
        lambda: _compute_control_totals(
            spark, stored_tables | store.replace_all(career_tables)
        ),
        lambda: checks.save_checks(
            store, "dq_report", checks.warehouse_report(spark, stored_tables)
        ),
    )
    return summary


def store_match_tables(
    store: TableStore, sources: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write and return the ``MATCH_TABLES``, which do not depend on ball-by-ball data."""
    match_ids = silver.get_mens_match_ids(sources["matches"])
    matches, innings, sides = run_in_parallel(
        store.spark,
        lambda: store_matches(store, sources["matches"]),
        lambda: store.replace(
            "silver_innings", silver.clean_innings(sources["innings"], match_ids)
        ),
        lambda: store.replace(
            "silver_sides", silver.clean_sides(sources["match_teams"], match_ids)
        ),
    )
    silver_tables = {
        "silver_matches": matches,
        "silver_innings": innings,
        "silver_sides": sides,
    }
    return silver_tables | store.replace_all(
        {
            "agg_team_performance": teams.aggregate_team_performance(
                sides, matches, innings
            ),
            "dim_teams": dimensions.teams(sides),
            "dim_venues": dimensions.build_dim_venues(matches, innings),
            "dim_dates": dimensions.build_dim_dates(matches),
        }
    )


def store_matches(store: TableStore, matches: DataFrame) -> DataFrame:
    """Write the cleaned matches and report the repair counts."""
    repair_metrics = Observation()
    stored_df = store.replace(
        "silver_matches", silver.clean_matches(matches, repair_metrics)
    )
    _report_repairs(store, "silver_matches", stored_df, repair_metrics)
    return stored_df


def store_balls(
    store: TableStore, deliveries: DataFrame, wickets: DataFrame, match_ids: DataFrame
) -> DataFrame:
    """Write the cleaned deliveries and report the repair counts."""
    repair_metrics = Observation()
    balls = silver.clean_balls(deliveries, match_ids, wickets, repair_metrics)
    stored_df = store.replace("silver_deliveries", balls)
    _report_repairs(store, "silver_deliveries", stored_df, repair_metrics)
    return stored_df


def _report_repairs(
    store: TableStore, table: str, stored_df: DataFrame, repair_metrics: Observation
) -> None:
    # Spark optimises away an empty plan, along with its observed metrics.
    counts = {} if stored_df.isEmpty() else repair_metrics.get
    log.info("Repairs in %s: %s", table, counts)
    store.save_report(f"{table}_repairs", counts)


def _report_extract(store: TableStore, sources: Mapping[str, DataFrame]) -> None:
    counts = [row.asDict() for row in silver.count_extracted_rows(sources).collect()]
    log.info("Extracted: %s", counts)
    store.save_report("extract_stats", counts)


def _compute_control_totals(
    spark: SparkSession, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    totals = union_all(
        stored_tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (total(column) if column else F.lit(None))
            .cast("long")
            .alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )
    return create_small_df(spark, totals.collect(), totals.schema)
