"""One feature row per established player."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cricflow.functions.cricket import is_established

# A player counts as a batter above this many runs, and as a bowler above this many wickets.
BATTER_RUNS_THRESHOLD = 50
BOWLER_WICKETS_THRESHOLD = 5


def player_features(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Join batting and bowling career stats and derive each player's team and role.

    Career rows with too few matches are dropped; missing values become zeros or empty strings.
    """
    batters = batting.filter(is_established()).drop("innings_batted", "highest_score")
    bowlers = bowling.filter(is_established()).drop("innings_bowled")
    bowling_renames = {
        "most_faced_team": "bowl_team",
        "matches_played": "bowl_matches",
        "dot_ball_pct": "bowl_dot_pct",
    }
    careers = batters.join(
        bowlers.withColumnsRenamed(bowling_renames), "player_name", "full"
    )
    is_batter = F.col("total_runs") > BATTER_RUNS_THRESHOLD
    is_bowler = F.col("wickets_taken") > BOWLER_WICKETS_THRESHOLD
    derived_cols = {
        "team": F.coalesce(F.nullif("team_name", F.lit("")), "bowl_team"),
        "role": F.when(is_batter & is_bowler, "allrounder")
        .when(is_bowler, "bowler")
        .otherwise("batter"),
    }
    return careers.fillna(0).fillna("").withColumns(derived_cols)
