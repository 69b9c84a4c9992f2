"""Features of an innings at the end of each over."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cricflow.functions.cricket import (
    BALLS_PER_INNINGS,
    BALLS_PER_OVER,
    FIRST_MIDDLE_OVER,
    INNINGS_KEY,
    OVER_KEY,
    has_winner,
    is_regular_innings,
    phase_number,
    run_rate,
)
from cricflow.functions.numeric import flag, safe_divide, round_half_even
from cricflow.operators.ordered import totals_before_day
from cricflow.operators.skew import skew_join
from cricflow.session import checkpoint
from cricflow.warehouse.dimensions import build_team_pairs, opponent_of
from cricflow.warehouse.teams import with_win_rate

MOMENTUM_OVERS = 3

# Fallback first-innings score when the venue is null or its average is 0.
DEFAULT_VENUE_SCORE = 150.0

# The final score is projected after 6, 10 and 15 overs; over numbers are zero-based.
PROJECTION_OVERS = (5, 9, 14)


def over_snapshots(balls: DataFrame) -> DataFrame:
    """Compute score, rates, target, pressure and momentum after every over of innings 1 and 2.

    Rates assume six balls per over, regardless of the actual count. Balls are pre-aggregated, so the
    window functions process one row per over and team however many balls a match has.
    """
    # Grouping by the team, rather than aggregating it, avoids a sort-based aggregation.
    team_over_totals = (
        balls.filter(is_regular_innings() & F.isnotnull("over_number"))
        .groupBy(*OVER_KEY, "batting_team")
        .agg(
            F.sum("runs_total").alias("runs"),
            F.sum("is_wicket").alias("wickets"),
            F.min("row_id").alias("row_id"),
        )
    )
    is_first_innings = F.col("innings_number") == 1
    first_innings_total = F.sum(F.when(is_first_innings, F.col("runs"))).over(
        Window.partitionBy("match_id")
    )
    target = F.when(is_first_innings, 0).otherwise(
        F.zeroifnull(first_innings_total) + 1
    )
    innings_window = Window.partitionBy(*INNINGS_KEY).orderBy("over_number")
    cumulative_window = innings_window.rowsBetween(Window.unboundedPreceding, 0)
    unbounded_window = innings_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Apply the match-level window first so the innings-level windows reuse its shuffle.
    overs = (
        team_over_totals.withColumn("target", target)
        .groupBy(*OVER_KEY, "target")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("wickets").alias("wickets"),
            F.min("row_id").alias("row_id"),
            F.min_by("batting_team", "row_id").alias("batting_team"),
        )
    )
    snapshots = overs.select(
        *OVER_KEY,
        F.min_by("batting_team", "row_id").over(unbounded_window).alias("batting_team"),
        phase_number().alias("match_phase"),
        F.sum("runs").over(cumulative_window).alias("current_score"),
        F.sum("wickets").over(cumulative_window).alias("current_wickets"),
        "target",
        F.sum("runs")
        .over(innings_window.rowsBetween(1 - MOMENTUM_OVERS, 0))
        .alias("momentum_score"),
        F.sum("runs").over(unbounded_window).alias("final_score"),
    )
    pressure = safe_divide(run_rate_gap(), "balls_remaining", 0.0, per=BALLS_PER_OVER)
    return with_run_rates(snapshots, F.col("over_number").cast("long") + 1).select(
        *OVER_KEY,
        "batting_team",
        "match_phase",
        "current_score",
        "current_wickets",
        "balls_remaining",
        "target",
        "momentum_score",
        _at_end_of_powerplay("current_score").alias("powerplay_score"),
        "final_score",
        "current_run_rate",
        "required_run_rate",
        F.when(F.col("target") != 0, pressure).otherwise(0.0).alias("pressure_index"),
    )


def with_run_rates(snapshots: DataFrame, overs_bowled: Column) -> DataFrame:
    """Add balls remaining and the current and required run rates; a target of 0 means no target."""
    balls_bowled = overs_bowled * BALLS_PER_OVER
    balls_remaining = BALLS_PER_INNINGS - balls_bowled
    required_rate = run_rate(F.col("target") - F.col("current_score"), balls_remaining)
    return snapshots.withColumns(
        {
            "balls_remaining": balls_remaining,
            "current_run_rate": run_rate("current_score", balls_bowled),
            "required_run_rate": F.when(F.col("target") != 0, required_rate).otherwise(
                0.0
            ),
        }
    )


def run_rate_gap() -> Column:
    """Return the required run rate minus the current run rate."""
    return F.col("required_run_rate") - F.col("current_run_rate")


def with_rounded_rates(snapshots: DataFrame) -> DataFrame:
    """Round the run rates and pressure index to the precision that the models are trained on."""
    decimals = {"current_run_rate": 2, "required_run_rate": 2, "pressure_index": 4}
    return snapshots.withColumns(
        {name: round_half_even(name, n) for name, n in decimals.items()}
    )


def match_features(
    snapshots: DataFrame, matches: DataFrame, performance: DataFrame, venues: DataFrame
) -> DataFrame:
    """Enrich snapshots of decided matches with team and venue features and both models' labels.

    The team win rate and venue average cover the full history, including the current match;
    see ``features.form`` and ``build_history_features`` for the point-in-time variants.
    """
    venue_average = F.col("venue_avg_score")
    is_average_missing = F.isnull("venue") | (venue_average == 0)
    decided_matches = (
        matches.filter(has_winner())
        .transform(
            skew_join, _get_latest_venue_averages(matches, venues), "venue", "left"
        )
        .select(
            "match_id",
            "winner",
            "toss_winner",
            F.when(is_average_missing, DEFAULT_VENUE_SCORE)
            .otherwise(venue_average)
            .alias("venue_avg_score"),
        )
    )
    features = snapshots.join(decided_matches, "match_id")
    features = with_win_rate(features, performance, "batting_team", "bat_team_win_rate")
    return with_rounded_rates(features).select(
        *OVER_KEY,
        "match_phase",
        "current_score",
        "current_wickets",
        "current_run_rate",
        "required_run_rate",
        "balls_remaining",
        "bat_team_win_rate",
        "venue_avg_score",
        flag(F.col("toss_winner") == F.col("batting_team")).alias(
            "toss_winner_batting"
        ),
        (F.col("innings_number") - 1).alias("innings_number_enc"),
        "target",
        "pressure_index",
        "momentum_score",
        "powerplay_score",
        flag(F.col("winner") == F.col("batting_team")).alias("match_winner"),
        "final_score",
    )


def score_features(features: DataFrame) -> DataFrame:
    """Select the first-innings rows of ``match_features`` used to project the final score."""
    is_projection_over = (F.col("innings_number") == 1) & F.col("over_number").isin(
        *PROJECTION_OVERS
    )
    return features.filter(is_projection_over).select(
        *OVER_KEY,
        "current_score",
        "current_wickets",
        "current_run_rate",
        "match_phase",
        "bat_team_win_rate",
        "venue_avg_score",
        "final_score",
    )


def build_history_features(
    snapshots: DataFrame,
    matches: DataFrame,
    innings: DataFrame,
    sides: DataFrame,
    performance: DataFrame,
) -> DataFrame:
    """Build opponent win rate, head-to-head, prior venue score and wicket features per snapshot."""
    match_context = matches.select("match_id", "match_date", "venue", "winner")
    match_context = checkpoint(
        match_context.join(build_team_pairs(sides), "match_id", "left")
    )
    innings_window = Window.partitionBy(*INNINGS_KEY).orderBy("over_number")
    lagged_wickets = F.lag("current_wickets", MOMENTUM_OVERS, 0).over(innings_window)
    recent_wickets = F.col("current_wickets") - lagged_wickets
    features = checkpoint(
        snapshots.withColumn(
            "momentum_per_wicket", F.col("momentum_score") / (1 + recent_wickets)
        )
        .join(match_context, "match_id")
        .select(
            *OVER_KEY,
            "match_date",
            "venue",
            "batting_team",
            opponent_of("batting_team").alias("bowling_team"),
            _at_end_of_powerplay("current_wickets").alias("powerplay_wickets"),
            "momentum_per_wicket",
        )
    )

    head_to_head_key = ["batting_team", "bowling_team"]
    team_venue_key = ["batting_team", "venue"]
    wins = match_context.select(
        F.col("winner").alias("batting_team"),
        opponent_of("winner").alias("bowling_team"),
        "match_date",
        F.lit(1).alias("wins"),
    )
    innings_totals = (
        innings.filter(is_regular_innings())
        .join(match_context, "match_id")
        .withColumns({"batting_team": F.col("team"), "innings": F.lit(1)})
    )
    prior_wins = totals_before_day(
        features, wins, head_to_head_key, "match_date", ["wins"]
    )
    prior_runs = totals_before_day(
        features,
        innings_totals,
        team_venue_key,
        "match_date",
        ["total_runs", "innings"],
    )
    return (
        with_win_rate(features, performance, "bowling_team", "team_bowl_win_rate")
        .join(prior_wins, [*head_to_head_key, "match_date"], "left")
        .join(prior_runs, [*team_venue_key, "match_date"], "left")
        .select(
            *OVER_KEY,
            "bowling_team",
            "team_bowl_win_rate",
            F.zeroifnull("wins").alias("head_to_head_wins"),
            safe_divide("total_runs", "innings").alias("team_avg_score_venue"),
            "powerplay_wickets",
            "momentum_per_wicket",
        )
    )


def _at_end_of_powerplay(cumulative_col: str) -> Column:
    return F.when(
        F.col("over_number") == FIRST_MIDDLE_OVER - 1, F.col(cumulative_col)
    ).otherwise(0)


def _get_latest_venue_averages(matches: DataFrame, venues: DataFrame) -> DataFrame:
    """Return one average per venue name, from the (venue, city) pair with the latest first row."""
    first_seen = matches.groupBy("venue", "city").agg(F.min("row_id").alias("debut"))
    return (
        venues.withColumnRenamed("venue_name", "venue")
        .join(first_seen, ["venue", "city"])
        .groupBy("venue")
        .agg(F.max_by("avg_first_innings_score", "debut").alias("venue_avg_score"))
    )
