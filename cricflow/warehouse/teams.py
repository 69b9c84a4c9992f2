"""Team statistics for match results, toss wins and scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cricflow.functions.cricket import run_rate
from cricflow.functions.numeric import percentage, safe_divide, round_half_even
from cricflow.operators.skew import skew_join

# Default win percentage for a team with no match history.
DEFAULT_WIN_RATE = 50.0


def aggregate_team_performance(
    sides: DataFrame, matches: DataFrame, innings: DataFrame
) -> DataFrame:
    """Aggregate statistics per team. Any match not won is a loss, including ties and no results."""
    innings_run_rate = run_rate("total_runs", "total_balls", default=None)
    batting_stats = innings.groupBy("match_id", "team").agg(
        F.some(F.col("innings_number") == 1).alias("batted_first"),
        F.some(F.col("innings_number") == 2).alias("chased"),
        F.count("*").alias("innings"),
        F.sum("total_runs").alias("runs"),
        F.count(innings_run_rate).alias("rated_innings"),
        F.sum(innings_run_rate).alias("rates"),
    )
    is_win = F.col("winner") == F.col("team")
    match_count = F.count("*")
    win_count = F.count_if(is_win)

    def win_pct_when(condition: str) -> Column:
        return percentage(
            F.count_if(F.col(condition) & is_win), F.count_if(condition), 0.0
        )

    metrics = {
        "win_pct": percentage(win_count, match_count),
        "avg_score_batting": safe_divide(F.sum("runs"), F.sum("innings"), 0.0),
        "avg_run_rate": safe_divide(F.sum("rates"), F.sum("rated_innings"), 0.0),
        "toss_win_pct": percentage(
            F.count_if(F.col("toss_winner") == F.col("team")), match_count
        ),
        "bat_first_win_pct": win_pct_when("batted_first"),
        "chase_win_pct": win_pct_when("chased"),
    }
    return (
        sides.join(matches, "match_id")
        .join(batting_stats, ["match_id", "team"], "left")
        .groupBy(F.col("team").alias("team_name"))
        .agg(
            match_count.alias("matches_played"),
            win_count.alias("matches_won"),
            (match_count - win_count).alias("matches_lost"),
            *[round_half_even(expr, 2).alias(name) for name, expr in metrics.items()],
        )
    )


def with_win_rate(
    df: DataFrame, performance: DataFrame, team_col: str, output_col: str
) -> DataFrame:
    """Add the win percentage of the team in ``team_col`` as ``output_col``."""
    rates = performance.select(
        F.col("team_name").alias(team_col), F.col("win_pct").alias(output_col)
    )
    return skew_join(df, rates, team_col, "left").fillna({output_col: DEFAULT_WIN_RATE})
