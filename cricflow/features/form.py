"""Point-in-time form features, computed from prior matches only to avoid target leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cricflow.functions.cricket import (
    OVER_KEY,
    is_regular_innings,
    run_rate,
    strike_rate,
)
from cricflow.functions.numeric import flag, percentage, safe_divide
from cricflow.operators.ordered import running_totals, trailing_totals
from cricflow.operators.selection import keep_first
from cricflow.operators.skew import skew_join
from cricflow.session import checkpoint, run_in_parallel
from cricflow.warehouse.players import career_subtotals, aggregate_player_stats
from cricflow.warehouse.profiles import UNKNOWN_STYLE, get_latest_playing_styles

FORM_WINDOW_MATCHES = 5

MATCH_ORDER = ["match_date", "match_id"]

OVER_FORM_FEATURES = (
    "team_win_rate_last5",
    "batter_average",
    "batter_sr_last5",
    "batter_vs_style_sr",
    "bowler_economy_last5",
    "bowler_wickets_last5",
)


def compute_team_form(sides: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute wins and win rate over the previous five matches, per team and dated match."""
    results = sides.join(matches.filter(F.isnotnull("match_date")), "match_id").select(
        "match_id",
        "team",
        "match_date",
        flag(F.col("winner") == F.col("team")).alias("won"),
    )
    totals = {"prior_matches": F.lit(1), "prior_wins": F.col("won")}
    form = trailing_totals(results, ["team"], MATCH_ORDER, FORM_WINDOW_MATCHES, totals)
    return form.drop("won").withColumn(
        "win_rate_last5", percentage("prior_wins", "prior_matches")
    )


def aggregate_appearances(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate batting and bowling stats per player and dated match."""
    return _join_match_dates(aggregate_player_stats(balls, "match_id"), matches)


def with_rolling_stats(
    appearances: DataFrame, window_size: int = FORM_WINDOW_MATCHES
) -> DataFrame:
    """Add rolling totals over the player's previous ``window_size`` matches to each appearance."""
    stat_cols = (
        "runs",
        "balls_faced",
        "wickets_taken",
        "runs_conceded",
        "balls_bowled",
    )
    totals = {
        "prior_matches": F.lit(1),
        **{f"prior_{name}": F.col(name) for name in stat_cols},
    }
    return trailing_totals(
        appearances, ["player_name"], MATCH_ORDER, window_size, totals
    )


def compute_player_form(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute runs, wickets and rates over the previous five matches, per player and dated match."""
    return with_rolling_stats(aggregate_appearances(balls, matches)).select(
        "player_name",
        "match_id",
        "match_date",
        F.col("runs").alias("match_runs"),
        F.col("wickets_taken").alias("match_wickets"),
        "prior_matches",
        F.col("prior_runs").alias("runs_last5"),
        F.col("prior_wickets_taken").alias("wickets_last5"),
        strike_rate("prior_runs", "prior_balls_faced", None).alias("strike_rate_last5"),
        run_rate("prior_runs_conceded", "prior_balls_bowled", None).alias(
            "economy_last5"
        ),
    )


def build_over_form_features(
    snapshots: DataFrame,
    balls: DataFrame,
    matches: DataFrame,
    sides: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Build per-over form features for the batting team and the last ball's batter and bowler.

    Undated matches are excluded. ``OVER_FORM_FEATURES`` use prior matches only and are null if there
    are none. ``balls`` and ``matches`` are read several times, so they should be materialised.
    """
    styles = get_latest_playing_styles(profiles).select(
        F.col("player_name").alias("bowler"), "bowling_style"
    )

    def with_bowling_style(df: DataFrame) -> DataFrame:
        return skew_join(df, styles, "bowler", "left").fillna(
            {"bowling_style": UNKNOWN_STYLE}
        )

    def compute_recent_form() -> DataFrame:
        # Checkpoint because both the batter and bowler lookups read this result.
        feature_cols = ["strike_rate_last5", "economy_last5", "wickets_last5"]
        return checkpoint(
            compute_player_form(balls, matches).select(
                "match_id", "player_name", *feature_cols
            )
        )

    def compute_career_averages() -> DataFrame:
        batting_totals = career_subtotals(balls).filter("NOT is_bowling")
        prior_totals = _sum_prior_matches(
            batting_totals, matches, ["player_name"], "runs", "balls", "wickets"
        )
        average = F.when(
            F.col("balls") > 0, safe_divide("runs", "wickets", default=F.col("runs"))
        )
        return prior_totals.select("match_id", "player_name", average)

    def compute_style_strike_rates() -> DataFrame:
        matchups = balls.groupBy("match_id", "batter", "bowler").agg(
            F.sum("runs_batter").alias("runs"), F.count("*").alias("balls")
        )
        keys = ["batter", "bowling_style"]
        prior_totals = _sum_prior_matches(
            with_bowling_style(matchups), matches, keys, "runs", "balls"
        )
        return prior_totals.select(
            "match_id", *keys, strike_rate("runs", "balls", None)
        )

    team_form, player_form, career_averages, style_strike_rates = run_in_parallel(
        balls.sparkSession,
        lambda: compute_team_form(sides, matches).select(
            "match_id", "team", "win_rate_last5"
        ),
        compute_recent_form,
        compute_career_averages,
        compute_style_strike_rates,
    )
    batting_form = player_form.select("match_id", "player_name", "strike_rate_last5")
    bowling_form = player_form.select(
        "match_id", "player_name", "economy_last5", "wickets_last5"
    )
    lookups = [
        (team_form, ["batting_team"], ["team_win_rate_last5"]),
        (career_averages, ["batter"], ["batter_average"]),
        (batting_form, ["batter"], ["batter_sr_last5"]),
        (style_strike_rates, ["batter", "bowling_style"], ["batter_vs_style_sr"]),
        (bowling_form, ["bowler"], ["bowler_economy_last5", "bowler_wickets_last5"]),
    ]

    latest_first = [F.desc("ball_in_over"), F.desc("row_id")]
    last_balls = keep_first(balls.filter(is_regular_innings()), OVER_KEY, latest_first)
    overs = _join_match_dates(snapshots.select(*OVER_KEY, "batting_team"), matches)
    features = with_bowling_style(
        overs.join(last_balls.select(*OVER_KEY, "batter", "bowler"), OVER_KEY)
    )
    for lookup, join_keys, feature_cols in lookups:
        features = features.join(
            lookup.toDF("match_id", *join_keys, *feature_cols),
            ["match_id", *join_keys],
            "left",
        )
    return features.select(*OVER_KEY, "batter", "bowler", *OVER_FORM_FEATURES)


def _join_match_dates(df: DataFrame, matches: DataFrame) -> DataFrame:
    dates = matches.filter(F.isnotnull("match_date")).select("match_id", "match_date")
    return skew_join(df, dates, "match_id")


def _sum_prior_matches(
    df: DataFrame, matches: DataFrame, keys: list[str], *measures: str
) -> DataFrame:
    """Return cumulative sums of ``measures`` per key and dated match, excluding the current match."""
    by_match = _join_match_dates(df.dropna(subset=keys), matches).groupBy(
        *keys, *MATCH_ORDER
    )
    match_totals = by_match.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in measures]
    )
    cumulative = running_totals(
        match_totals, MATCH_ORDER, {f"all_{n}": F.col(n) for n in measures}, keys
    )
    return cumulative.withColumns(
        {name: F.col(f"all_{name}") - F.col(name) for name in measures}
    )
