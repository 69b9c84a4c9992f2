"""Batting reports: milestones, form, venues, batting positions and partnerships."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cricflow.functions.cricket import INNINGS_KEY, is_regular_innings, run_rate
from cricflow.functions.numeric import safe_divide, total
from cricflow.operators.ordered import running_totals_by_group
from cricflow.operators.skew import skew_join
from cricflow.session import checkpoint
from cricflow.warehouse import players


def compute_batting_milestones(balls: DataFrame) -> DataFrame:
    """Compute each batter's highest score, fifties and hundreds. Fifties exclude hundreds."""
    score = F.col("score")
    by_player = players.aggregate_match_scores(balls).groupBy("player_name")
    return by_player.agg(
        F.count("*").alias("matches_played"),
        F.max(score).alias("highest_score"),
        F.count_if(score.between(50, 99)).alias("fifties"),
        F.count_if(score >= 100).alias("hundreds"),
    )


def compute_batting_form(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each batter's mean match score, standard deviation, consistency and recent form."""
    scores = players.with_recent_scores(players.aggregate_match_scores(balls), matches)
    return scores.groupBy("player_name").agg(
        F.avg("score").alias("mean_score"),
        players.score_stddev().alias("score_std"),
        players.consistency_score().alias("consistency_score"),
        players.form_index().alias("form_index"),
    )


def compute_venue_averages(subtotals: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute batting averages from ``career_subtotals`` for venues where a batter faced a ball."""
    return (
        subtotals.filter("NOT is_bowling")
        .transform(skew_join, matches.filter(F.isnotnull("venue")), "match_id")
        .groupBy("player_name", F.col("venue").alias("venue_name"))
        .agg(
            F.sum("runs").alias("total_runs"),
            F.sum("balls").alias("balls_faced"),
            F.sum("wickets").alias("dismissals"),
        )
        .filter(F.col("balls_faced") > 0)
        .withColumn(
            "batting_average",
            safe_divide("total_runs", "dismissals", F.col("total_runs")),
        )
    )


def batting_cards(balls: DataFrame, hot_matches: DataFrame | None = None) -> DataFrame:
    """Return team, runs and batting position for each striker or non-striker per regular innings."""

    def nulls_last(column: str) -> Column:
        return F.coalesce(F.col(column).cast("long"), F.lit(2**31)).alias(column)

    sort_key = F.struct(
        nulls_last("over_number"), nulls_last("ball_in_over"), "row_id", "end"
    )
    scorecards = (
        balls.filter(is_regular_innings())
        .select(
            "*",
            F.posexplode(F.array("batter", "non_striker")).alias("end", "player_name"),
        )
        .filter(F.isnotnull("player_name"))
        .groupBy(*INNINGS_KEY, "player_name")
        .agg(
            F.min(sort_key).alias("came_in"),
            F.min_by("batting_team", "row_id").alias("team"),
            total("runs_batter", where=F.col("end") == 0).alias("runs"),
        )
    )
    increments = {"batting_position": F.lit(1)}
    with_positions = running_totals_by_group(
        scorecards, INNINGS_KEY, ["came_in"], increments, hot_matches
    )
    return with_positions.withColumn(
        "batting_position", F.col("batting_position").cast("int")
    )


def compute_position_stats(scorecards: DataFrame) -> DataFrame:
    """Aggregate runs by player and batting position, flagging each player's highest mean."""
    stats = scorecards.groupBy("player_name", "batting_position").agg(
        F.count("*").alias("innings_count"),
        F.sum("runs").alias("total_runs"),
        (F.sum("runs") / F.count("*")).alias("mean_runs"),
    )
    rank_window = Window.partitionBy("player_name").orderBy(
        F.desc("mean_runs"), "batting_position"
    )
    return stats.withColumn("is_best", F.row_number().over(rank_window) == 1)


def aggregate_partnerships(balls: DataFrame) -> DataFrame:
    """Aggregate balls and runs per innings and batting pair, regardless of who was on strike."""
    return (
        balls.filter(F.col("batter") != F.col("non_striker"))
        .groupBy(
            *INNINGS_KEY,
            F.least("batter", "non_striker").alias("player_a"),
            F.greatest("batter", "non_striker").alias("player_b"),
        )
        .agg(F.count("*").alias("balls"), F.sum("runs_total").alias("runs"))
    )


def partnerships(balls: DataFrame) -> DataFrame:
    """Compute innings count, balls, runs and runs per ball for each batting pair."""
    by_pair = aggregate_partnerships(balls).groupBy("player_a", "player_b")
    return by_pair.agg(
        F.count("*").alias("innings_count"),
        F.sum("balls").alias("balls"),
        F.sum("runs").alias("runs"),
    ).withColumn("runs_per_ball", safe_divide("runs", "balls"))


def aggregate_partnerships_by_position(
    balls: DataFrame, scorecards: DataFrame
) -> DataFrame:
    """Aggregate partnerships by pair of batting positions, e.g. the openers or numbers 3 and 4."""
    scorecards = checkpoint(scorecards).select(
        *INNINGS_KEY, "player_name", "batting_position"
    )
    pair_totals = aggregate_partnerships(balls)
    for suffix in ("a", "b"):
        positions = scorecards.toDF(*INNINGS_KEY, f"player_{suffix}", suffix)
        pair_totals = pair_totals.join(positions, [*INNINGS_KEY, f"player_{suffix}"])
    by_pair = pair_totals.groupBy(
        F.least("a", "b").alias("position_a"), F.greatest("a", "b").alias("position_b")
    )
    return by_pair.agg(
        F.count("*").alias("partnerships"),
        F.sum("balls").alias("balls"),
        F.sum("runs").alias("runs"),
    ).withColumn("run_rate", run_rate("runs", "balls"))
