"""Data quality reports for a data directory."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from cricflow.operators.combine import union_all
from cricflow.plans.tables import Tables
from cricflow.quality import drift, integrity, profiling
from cricflow.sources.batch import SourceError
from cricflow.sources.store import TableStore

PROFILED_SOURCES = ("matches", "deliveries", "innings", "wickets", "match_teams")

PROFILED_NUMERIC_COLUMNS = {
    "deliveries": ("over_number", "runs_batter", "runs_extras", "runs_total"),
    "innings": ("total_runs", "total_wickets", "total_balls"),
    "matches": ("result_margin",),
}


def dq_duplicate_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ball keys in the raw deliveries."""
    return integrity.find_duplicate_balls(Tables(spark, data_dir).source("deliveries"))


def dq_unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match IDs, players and winners that violate referential integrity."""
    tables = Tables(spark, data_dir)
    return union_all(
        [
            integrity.find_unknown_matches(
                tables.source("deliveries"), tables.source("matches")
            ),
            integrity.find_unknown_players(tables.silver_deliveries),
            integrity.find_unknown_winners(tables.silver_matches, tables.dim_teams),
        ]
    )


def dq_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column null rates and duplicate row rates for the raw match tables."""
    tables = Tables(spark, data_dir)
    return union_all(
        profiling.profile_columns(name, tables.source(name))
        for name in PROFILED_SOURCES
    )


def dq_numeric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distributions of runs, wickets, balls and margins in the raw tables."""
    tables = Tables(spark, data_dir)
    return profiling.profile_numeric_distributions(
        {
            name: tables.source(name).select(*columns)
            for name, columns in PROFILED_NUMERIC_COLUMNS.items()
        }
    )


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monitored feature's PSI for the latest year and whether retraining is needed."""
    tables = Tables(spark, data_dir)
    return drift.compute_feature_drift(tables.match_features, tables.silver_matches)
