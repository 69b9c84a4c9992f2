"""Player batting and bowling statistics per match, at a custom grain, and per career."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cricflow.functions.cricket import (
    UNKNOWN,
    is_death_over,
    is_powerplay_over,
    run_rate,
    strike_rate,
)
from cricflow.functions.numeric import percentage, safe_divide, total
from cricflow.operators.skew import skew_join

# Weights of a batter's latest scores in the form index, newest first.
FORM_WEIGHTS = (5, 4, 3, 2, 1)

# Sentinel bowling average and strike rate for a bowler with no wickets.
NO_WICKETS_SENTINEL = 999.0

# Number of salt buckets per player, used to avoid skew when ranking their latest matches.
_FORM_SALT_BUCKETS = 256


def aggregate_player_stats(balls: DataFrame, *grain: Column | str) -> DataFrame:
    """Aggregate batting and bowling statistics per player and ``grain`` in a single pass."""
    is_batting = F.col("role") == 0
    is_bowling = F.col("role") == 1
    return (
        balls.select(
            "*", F.posexplode(F.array("batter", "bowler")).alias("role", "player_name")
        )
        .filter(F.isnotnull("player_name"))
        .groupBy(*grain, "player_name")
        .agg(
            F.count_if(is_batting).alias("balls_faced"),
            total("runs_batter", where=is_batting).alias("runs"),
            F.count_if(is_batting & (F.col("runs_batter") == 4)).alias("fours"),
            F.count_if(is_batting & (F.col("runs_batter") == 6)).alias("sixes"),
            F.count_if(is_bowling).alias("balls_bowled"),
            total("runs_total", where=is_bowling).alias("runs_conceded"),
            total(F.col("is_wicket").cast("int"), where=is_bowling).alias(
                "wickets_taken"
            ),
        )
    )


def career_subtotals(balls: DataFrame) -> DataFrame:
    """Compute the subtotals for batting and bowling careers in a single pass and shuffle.

    For each player and ``is_bowling``, per-match rows hold the metrics, and rows per batting
    ``team`` hold only ``team_balls``. A batter's ``wickets`` are their dismissals, on strike or
    not; ``runs`` is null in a match where they were out without facing a ball.
    """
    return _aggregate_subtotals(
        _explode_player_events(balls), F.count("*"), _career_aggregations()
    )


def aggregate_match_partials(balls: DataFrame) -> DataFrame:
    """Compute partial career aggregates per match, so that a single match can be replaced.

    The ``side`` struct holds whether the player was bowling and which team was batting.
    """
    side = F.struct("is_bowling", "team").alias("side")
    grouped = _explode_player_events(balls).groupBy("player_name", "match_id", side)
    agg_exprs = [expr.alias(name) for name, expr in _career_aggregations().items()]
    return grouped.agg(
        F.count("*").alias("team_balls"),
        F.min(F.when(F.isnotnull("scored"), F.col("row_id"))).alias("first_row_id"),
        *agg_exprs,
    )


def subtotals_from_partials(partials: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_match_partials`` into ``career_subtotals`` rows."""
    sums = {name: F.sum(name) for name in _career_aggregations()}
    return _aggregate_subtotals(
        partials.select("*", "side.*"), F.sum("team_balls"), sums
    )


def first_balls_from_partials(partials: DataFrame) -> DataFrame:
    """Return the first ball, with its batter or bowler, of each match partial that has one."""
    is_bowling = F.col("side.is_bowling")
    player = F.col("player_name")
    return partials.filter(F.col("balls") > 0).select(
        F.col("first_row_id").alias("row_id"),
        F.col("side.team").alias("batting_team"),
        F.when(~is_bowling, player).alias("batter"),
        F.when(is_bowling, player).alias("bowler"),
    )


def aggregate_match_scores(balls: DataFrame) -> DataFrame:
    """Compute each batter's ``score`` per match, including runs from super overs."""
    balls_with_batter = balls.filter(F.isnotnull("batter"))
    by_match = balls_with_batter.groupBy(
        F.col("batter").alias("player_name"), "match_id"
    )
    return by_match.agg(F.sum("runs_batter").alias("score"))


def with_recent_scores(scores: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``recent_score``, populated only on the candidate rows that ``form_index`` needs.

    The candidates are the latest five rows in each salt bucket. This bounds the list collected
    per player while always including their overall latest five.
    """
    salt = F.pmod(F.xxhash64("match_id"), F.lit(_FORM_SALT_BUCKETS))
    has_score = F.isnotnull("score")
    recency_window = Window.partitionBy("player_name", salt).orderBy(
        has_score.desc(), F.desc("match_date"), F.desc("match_id")
    )
    is_recent = has_score & (F.row_number().over(recency_window) <= len(FORM_WEIGHTS))
    dated_scores = skew_join(
        scores, matches.select("match_id", "match_date"), "match_id", "left"
    )
    return dated_scores.withColumn(
        "recent_score", F.when(is_recent, F.struct("match_date", "match_id", "score"))
    )


def form_index() -> Column:
    """Aggregate the output of ``with_recent_scores`` into a weighted mean of the latest scores."""
    latest = F.slice(
        F.sort_array(F.collect_list("recent_score"), asc=False), 1, len(FORM_WEIGHTS)
    )
    weights = F.slice(F.lit(list(FORM_WEIGHTS)), 1, F.count("recent_score").cast("int"))

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    weighted = F.zip_with(
        latest["score"], weights, lambda score, weight: score * weight
    )
    return F.try_divide(sum_array(weighted), sum_array(weights))


def score_stddev() -> Column:
    """Aggregate ``score`` into its sample standard deviation, or null for a single match.

    Sums of whole numbers are exact, so the result does not depend on partitioning.
    """
    score = F.col("score").cast("double")
    count = F.count("score").cast("double")
    numerator = count * F.sum(score * score) - F.sum(score) * F.sum(score)
    return F.sqrt(safe_divide(F.greatest(numerator, F.lit(0.0)), count * (count - 1)))


def consistency_score() -> Column:
    """Aggregate ``score`` into a rating: 1 for constant scores, approaching 0 as variance grows."""
    return 1 / (1 + F.zeroifnull(score_stddev()))


def aggregate_batting_careers(
    subtotals: DataFrame, matches: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``career_subtotals`` into batting statistics for every player who faced a ball.

    ``matches`` only supplies the dates for ``form_index``, which is omitted if it is None.
    """
    scores = subtotals.filter("NOT is_bowling").withColumnRenamed("runs", "score")
    runs = F.sum("score")
    balls_faced = F.sum("balls")
    form_exprs = []
    if matches is not None:
        scores = with_recent_scores(scores, matches)
        form_exprs = [form_index().alias("form_index")]
    by_player = scores.groupBy("player_name")
    return by_player.agg(
        _most_frequent_team().alias("team_name"),
        F.count("score").alias("matches_played"),
        F.count("score").alias("innings_batted"),
        runs.alias("total_runs"),
        balls_faced.alias("balls_faced"),
        safe_divide(runs, F.sum("wickets"), default=runs).alias("batting_average"),
        strike_rate(runs, balls_faced).alias("strike_rate"),
        F.max("score").alias("highest_score"),
        F.sum("fours").alias("fours"),
        F.sum("sixes").alias("sixes"),
        percentage(F.sum("dots"), balls_faced).alias("dot_ball_pct"),
        percentage(F.sum("fours") + F.sum("sixes"), balls_faced).alias("boundary_pct"),
        strike_rate(F.sum("powerplay_runs"), F.sum("powerplay_balls")).alias(
            "powerplay_sr"
        ),
        strike_rate(F.sum("death_runs"), F.sum("death_balls")).alias("death_sr"),
        consistency_score().alias("consistency_score"),
        *form_exprs,
    ).filter(F.col("balls_faced") > 0)


def aggregate_bowling_careers(subtotals: DataFrame) -> DataFrame:
    """Aggregate career bowling statistics. Byes count as runs conceded and run-outs as wickets."""
    conceded = F.sum("runs")
    balls_bowled = F.sum("balls")
    wickets = F.sum("wickets")
    by_player = subtotals.filter("is_bowling").groupBy("player_name")
    return by_player.agg(
        _most_frequent_team().alias("most_faced_team"),
        F.count("match_id").alias("matches_played"),
        F.count("match_id").alias("innings_bowled"),
        balls_bowled.alias("balls_bowled"),
        conceded.alias("runs_conceded"),
        wickets.alias("wickets_taken"),
        run_rate(conceded, balls_bowled).alias("economy_rate"),
        safe_divide(conceded, wickets, NO_WICKETS_SENTINEL).alias("bowling_average"),
        safe_divide(balls_bowled, wickets, NO_WICKETS_SENTINEL).alias(
            "bowling_strike_rate"
        ),
        percentage(F.sum("dots"), balls_bowled).alias("dot_ball_pct"),
        run_rate(F.sum("powerplay_runs"), F.sum("powerplay_balls")).alias(
            "powerplay_economy"
        ),
        run_rate(F.sum("death_runs"), F.sum("death_balls")).alias("death_economy"),
    )


def summarise_careers(balls: DataFrame) -> DataFrame:
    """Summarise careers as (section, name, matches_played, total, rate) in one lightweight pass.

    ``total`` and ``rate`` are runs and strike rate for 'batting', and wickets and economy rate
    for 'bowling'.
    """
    is_batting = F.col("role") == 0
    ball_runs = F.when(is_batting, F.col("runs_batter")).otherwise(F.col("runs_total"))
    per_match = (
        balls.select(
            "*", F.posexplode(F.array("batter", "bowler")).alias("role", "name")
        )
        .filter(F.isnotnull("name"))
        .groupBy("match_id", "role", "name")
        .agg(
            F.sum(ball_runs).alias("runs"),
            F.sum("is_wicket").alias("wickets"),
            F.count("*").alias("balls"),
        )
    )
    runs, ball_count = F.sum("runs"), F.sum("balls")
    rate = F.when(is_batting, strike_rate(runs, ball_count)).otherwise(
        run_rate(runs, ball_count)
    )
    careers = per_match.groupBy("role", "name").agg(
        F.when(is_batting, "batting").otherwise("bowling").alias("section"),
        F.count("*").alias("matches_played"),
        F.when(is_batting, runs).otherwise(F.sum("wickets")).alias("total"),
        rate.alias("rate"),
    )
    return careers.drop("role")


def _explode_player_events(balls: DataFrame) -> DataFrame:
    """Explode each ball into one row each for its batter, bowler and dismissed player, if any."""
    is_batter, is_bowler, is_out = (F.col("role") == index for index in range(3))
    exploded_players = F.posexplode(F.array("batter", "bowler", "wicket_player_out"))
    return (
        balls.select("*", exploded_players.alias("role", "player_name"))
        .filter(F.isnotnull("player_name"))
        .withColumns(
            {
                "is_bowling": is_bowler,
                "team": F.when(~is_out, F.col("batting_team")),
                "scored": F.when(is_batter, F.col("runs_batter")).when(
                    is_bowler, F.col("runs_total")
                ),
                "fell": F.when(is_out, 1)
                .when(is_bowler, F.col("is_wicket"))
                .otherwise(0),
            }
        )
    )


def _career_aggregations() -> dict[str, Column]:
    runs = F.col("scored")
    powerplay_runs = F.when(is_powerplay_over(), runs)
    death_runs = F.when(is_death_over(), runs)
    return {
        "runs": F.sum(runs),
        "balls": F.count(runs),
        "wickets": F.sum("fell"),
        "dots": F.count_if(runs == 0),
        "fours": F.count_if(runs == 4),
        "sixes": F.count_if(runs == 6),
        "powerplay_runs": F.sum(powerplay_runs),
        "powerplay_balls": F.count(powerplay_runs),
        "death_runs": F.sum(death_runs),
        "death_balls": F.count(death_runs),
    }


def _aggregate_subtotals(
    df: DataFrame, team_balls: Column, metrics: dict[str, Column]
) -> DataFrame:
    keys = ["player_name", "is_bowling"]
    is_match_level = F.grouping("match_id") == 0
    grouped = df.groupingSets(
        [[*keys, "match_id"], [*keys, "team"]], *keys, "match_id", "team"
    )
    return grouped.agg(
        team_balls.alias("team_balls"),
        *[F.when(is_match_level, expr).alias(name) for name, expr in metrics.items()],
    )


def _most_frequent_team() -> Column:
    candidate = F.struct((-F.col("team_balls")).alias("rank"), "team")
    return F.coalesce(
        F.min(F.when(F.isnotnull("team"), candidate))["team"], F.lit(UNKNOWN)
    )
