"""The current profile per player and team, upserted from versions that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cricflow.functions.cricket import UNKNOWN
from cricflow.functions.text import ascii_lower, strip
from cricflow.operators.selection import keep_first
from cricflow.sources.schemas import ddl
from cricflow.sources.upsert import UpsertTable

ROLES = ("batter", "bowler", "allrounder", "wicketkeeper")

UNKNOWN_STYLE = "unknown"

_KEY = ["player_name", "team_name"]
_COLUMNS = {
    "player_name": "string",
    "team_name": "string",
    "row_id": "bigint",
    "role": "string",
    "batting_style": "string",
    "bowling_style": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
}


def normalise_role(role: Column | str) -> Column:
    """Map a role such as 'All-Rounder' or 'batsman' to one of ``ROLES``, or null if unknown."""
    letters = ascii_lower(F.regexp_replace(role, "[^A-Za-z]+", ""))
    return F.when(letters == "batsman", "batter").when(letters.isin(*ROLES), letters)


def get_latest_playing_styles(versions: DataFrame) -> DataFrame:
    """Return the latest ``batting_style`` and ``bowling_style`` for each exact player name."""
    latest = keep_first(
        versions, ["player_name"], [F.desc("updated_at"), F.desc("row_id")]
    )
    return latest.select("player_name", "batting_style", "bowling_style")


def get_profile_table(spark: SparkSession, warehouse_dir: str) -> UpsertTable:
    """Return the table of current profiles in a warehouse directory."""
    return UpsertTable(spark, f"{warehouse_dir}/current_profiles", ddl(_COLUMNS), _KEY)


def merge_profiles(versions: DataFrame, warehouse_dir: str) -> DataFrame:
    """Upsert a batch of profile versions and return the updated table.

    The merge is idempotent, and a late-arriving version never overwrites a newer one.
    """
    records = versions.withColumns(
        {
            "player_name": strip("player_name"),
            "team_name": F.coalesce(
                F.nullif(strip("team_name"), F.lit("")), F.lit(UNKNOWN)
            ),
            "role": normalise_role("player_role"),
            "created_at": F.col("updated_at"),
        }
    )
    table = get_profile_table(versions.sparkSession, warehouse_dir)
    table.merge(records.filter(F.col("player_name") != ""), _get_latest_records)
    return table.read()


def _get_latest_records(records: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("updated_at", "row_id", "role", "batting_style", "bowling_style")
    )
    current_profiles = records.groupBy(*_KEY).agg(
        latest.alias("newest"), F.min("created_at").alias("created_at")
    )
    return current_profiles.select(*_KEY, "newest.*", "created_at")
