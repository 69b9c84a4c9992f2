"""Build the models' training tables from the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cricflow.features import overs
from cricflow.features.players import player_features
from cricflow.functions.numeric import total
from cricflow.operators.combine import union_all
from cricflow.sources.batch import create_small_df
from cricflow.sources.store import TableStore

# Maps each feature set to its entity column and the column summed for its control total.
_SUMMARY_COLUMNS = {
    "match_features": ("match_id", "match_winner"),
    "player_features": ("team", "total_runs"),
    "score_features": ("match_id", "final_score"),
}


def build_features(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Overwrite the match and player features; return counts and a control total for each set."""
    store = TableStore(spark, warehouse_dir)
    feature_sets = store.replace_all(
        {
            "match_features": overs.match_features(
                overs.over_snapshots(store.read("silver_deliveries")),
                store.read("silver_matches"),
                store.read("agg_team_performance"),
                store.read("dim_venues"),
            ),
            "player_features": player_features(
                store.read("agg_player_batting"), store.read("agg_player_bowling")
            ),
        }
    )
    feature_sets["score_features"] = overs.score_features(
        feature_sets["match_features"]
    )
    summary = union_all(
        feature_sets[name].agg(
            F.lit(name).alias("feature_set"),
            F.count("*").alias("row_count"),
            F.count_distinct(entity_col).alias("entity_count"),
            total(control_col).alias("control_total"),
        )
        for name, (entity_col, control_col) in _SUMMARY_COLUMNS.items()
    )
    return create_small_df(spark, summary.collect(), summary.schema)
