"""Derive match state from live balls. Each function expects one row per ball key.

Each innings is aggregated in a single task, unless its match is a hot key.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cricflow.functions.cricket import (
    BALL_KEY,
    BALLS_PER_INNINGS,
    BALLS_PER_OVER,
    INNINGS_KEY,
    PLAYING_ORDER,
    WICKETS_PER_INNINGS,
    completed_overs,
    is_regular_innings,
    phase_name,
    run_rate,
)
from cricflow.functions.numeric import flag, round_half_even
from cricflow.models import win
from cricflow.operators.ordered import running_totals_by_group
from cricflow.operators.skew import find_hot_keys, skew_join
from cricflow.warehouse.players import aggregate_player_stats

# Extras after which the ball is bowled again.
ILLEGAL_DELIVERIES = ("wide", "noball")

# Sentinel required run rate for a chase with no balls remaining.
NO_BALLS_LEFT_SENTINEL = 999.0


def running_totals(balls: DataFrame) -> DataFrame:
    """Compute each innings' running score, wickets, legal balls and run rate in playing order."""
    return _with_running_totals(balls).select(*BALL_KEY, *_increments(), _run_rate())


def innings_states(balls: DataFrame) -> DataFrame:
    """Compute each innings' scoreboard; the chase target is the first-innings score plus one."""
    latest_teams = F.max_by(F.struct("batting_team", "bowling_team"), _place())
    innings = balls.groupBy(*INNINGS_KEY).agg(
        latest_teams.alias("teams"),
        *[F.sum(increment).alias(name) for name, increment in _increments().items()],
    )
    legal_balls = F.col("legal_balls")
    target = F.col("target")
    balls_remaining = BALLS_PER_INNINGS - legal_balls
    required_rate = run_rate(
        target - F.col("score"), balls_remaining, NO_BALLS_LEFT_SENTINEL
    )
    return innings.withColumn("target", _target(F.col("score"))).select(
        *INNINGS_KEY,
        "teams.*",
        *_increments(),
        F.concat_ws(
            ".", completed_overs(legal_balls), legal_balls % BALLS_PER_OVER
        ).alias("overs"),
        balls_remaining.alias("balls_remaining"),
        _run_rate(),
        phase_name(completed_overs(legal_balls)).alias("match_phase"),
        target,
        round_half_even(F.when(target.isNull(), 0.0).otherwise(required_rate), 2).alias(
            "required_run_rate"
        ),
    )


def match_results(balls: DataFrame) -> DataFrame:
    """Compute each match's totals, plus the winner and margin once the chase has ended.

    Balls after the end of an innings are ignored. A tie counts as a 0-run win for the bowling team.
    """
    increments = _increments()

    def is_innings_complete(wickets: Column, legal_balls: Column) -> Column:
        return (wickets >= WICKETS_PER_INNINGS) | (legal_balls >= BALLS_PER_INNINGS)

    already_complete = is_innings_complete(
        *[F.col(name) - increments[name] for name in ("wickets", "legal_balls")]
    )
    is_first_innings = F.col("innings_number") == 1
    is_second_innings = F.col("innings_number") == 2
    valid_balls = _with_running_totals(balls.filter(is_regular_innings())).filter(
        ~already_complete
    )
    final_score = F.max_by("score", _place())
    targets = (
        valid_balls.filter(is_first_innings)
        .groupBy("match_id")
        .agg((final_score + 1).alias("target"))
    )

    state = F.struct("score", "wickets", "batting_team", "bowling_team")
    chase_ended = is_innings_complete(F.col("wickets"), F.col("legal_balls")) | (
        F.col("score") >= F.col("target")
    )
    matches = (
        skew_join(valid_balls, targets, "match_id", "left")
        .groupBy("match_id", "target")
        .agg(
            F.max_by(state, F.when(is_first_innings, _place())).alias("first"),
            F.min_by(state, F.when(is_second_innings & chase_ended, _place())).alias(
                "ending"
            ),
            F.max_by(state, F.when(is_second_innings, _place())).alias("latest"),
        )
    )
    first_innings = F.col("first")
    second_innings = F.coalesce("ending", "latest")
    is_completed = F.isnotnull("ending") & F.isnotnull("target")
    target_reached = is_completed & (second_innings["score"] >= F.col("target"))
    winner = F.when(target_reached, second_innings["batting_team"]).when(
        is_completed, second_innings["bowling_team"]
    )
    wicket_margin = F.concat_ws(
        " ", WICKETS_PER_INNINGS - second_innings["wickets"], F.lit("wickets")
    )
    run_margin = F.concat_ws(
        " ", first_innings["score"] - second_innings["score"], F.lit("runs")
    )
    return matches.select(
        "match_id",
        F.when(is_completed, "completed").otherwise("live").alias("status"),
        first_innings["score"].alias("first_score"),
        first_innings["wickets"].alias("first_wickets"),
        "target",
        second_innings["score"].alias("second_score"),
        second_innings["wickets"].alias("second_wickets"),
        winner.alias("winner"),
        F.when(target_reached, wicket_margin)
        .when(is_completed, run_margin)
        .alias("win_margin"),
    )


def player_innings(balls: DataFrame) -> DataFrame:
    """Aggregate batting and bowling stats per player and innings."""
    return aggregate_player_stats(balls, *INNINGS_KEY)


def win_probabilities(
    balls: DataFrame, model: PipelineModel | None, performance: DataFrame
) -> DataFrame:
    """Predict the batting team's win probability after each ball."""
    first_innings = balls.filter(F.col("innings_number") == 1).groupBy("match_id")
    targets = first_innings.agg(
        F.lit(2).alias("innings_number"),
        (F.sum(_increments()["score"]) + 1).alias("target_runs"),
    )
    states = _with_running_totals(balls.filter(is_regular_innings()))
    requests = skew_join(states, targets, INNINGS_KEY, "left").select(
        F.struct(*BALL_KEY).alias("ball"),
        "innings_number",
        "batting_team",
        completed_overs("legal_balls").alias("over_number"),
        F.col("score").alias("current_score"),
        F.col("wickets").alias("current_wickets"),
        "target_runs",
    )
    return win.predict(model, requests, performance).select(
        "ball.*",
        "batting_team",
        F.col("current_score").alias("score"),
        F.col("current_wickets").alias("wickets"),
        F.col("target_runs").alias("target"),
        F.col("batting_team_win_probability").alias("win_probability"),
    )


def _increments() -> dict[str, Column]:
    """Return the per-ball increment expression for each innings total."""
    return {
        "score": F.zeroifnull("runs_total"),
        "wickets": flag(F.col("is_wicket")),
        "legal_balls": 1 - flag(F.col("extras_type").isin(*ILLEGAL_DELIVERIES)),
    }


def _with_running_totals(balls: DataFrame) -> DataFrame:
    hot_matches = find_hot_keys(balls, "match_id")
    return running_totals_by_group(
        balls, INNINGS_KEY, PLAYING_ORDER, _increments(), hot_matches
    )


def _place() -> Column:
    return F.struct(*PLAYING_ORDER)


def _target(runs: Column) -> Column:
    first_innings_runs = F.when(F.col("innings_number") == 1, runs)
    first_innings_total = F.sum(first_innings_runs).over(Window.partitionBy("match_id"))
    return F.when(F.col("innings_number") == 2, first_innings_total + 1)


def _run_rate() -> Column:
    return round_half_even(run_rate("score", "legal_balls"), 2).alias("run_rate")
