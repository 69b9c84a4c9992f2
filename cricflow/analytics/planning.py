"""Tournament planning metrics: player fatigue, projected totals and match predictability."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cricflow.functions.cricket import has_winner
from cricflow.functions.numeric import flag, safe_divide, round_half_even, total
from cricflow.operators.combine import union_all
from cricflow.operators.ordered import totals_before_day
from cricflow.operators.skew import skew_join
from cricflow.session import checkpoint
from cricflow.warehouse.dimensions import build_team_pairs
from cricflow.warehouse.players import aggregate_player_stats

# Workload per ball faced and per match in the field, in units of balls bowled.
LOAD_PER_BALL_FACED = 0.5
LOAD_PER_MATCH = 12.0

# Workload decays exponentially with this half-life.
RECOVERY_HALF_LIFE_DAYS = 5

# Minimum residual workload for the "manage" and "rest" availability statuses.
MANAGED_LOAD_THRESHOLD = 20.0
REST_LOAD_THRESHOLD = 40.0

# Smoothing prior: pseudo-count of matches added to each team's record, half of them wins.
PRIOR_MATCHES = 10


def compute_fatigue(
    balls: DataFrame, matches: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute each player's workload and availability on ``as_of`` (default: latest match date).

    ``fatigue_index`` ranges from 0 to 100 and is 50 at the rest threshold. ``workload_ratio`` is
    the 7-day load divided by the mean weekly load over 28 days. Matches with a null date or a
    date after ``as_of`` add no load.
    """
    as_of_date = (
        matches.agg(F.max("match_date")).scalar() if as_of is None else F.lit(as_of)
    )
    match_ages = matches.select(
        "match_id",
        as_of_date.alias("as_of"),
        F.datediff(as_of_date, "match_date").alias("days_ago"),
    )
    days_ago = F.when(F.col("days_ago") >= 0, F.col("days_ago"))
    load = (
        LOAD_PER_MATCH
        + F.col("balls_bowled")
        + LOAD_PER_BALL_FACED * F.col("balls_faced")
    )
    # Wickets do not affect workload, so the input does not need dismissal data.
    workloads = (
        aggregate_player_stats(balls.withColumn("is_wicket", F.lit(0)), "match_id")
        .transform(skew_join, match_ages, "match_id")
        .groupBy("player_name", "as_of")
        .agg(
            F.min(days_ago).alias("rest_days"),
            F.count_if(days_ago < 28).alias("matches_last_28_days"),
            total(load, where=days_ago < 7).alias("load_last_7_days"),
            total(load, where=days_ago < 28).alias("load_last_28_days"),
            total(load * F.pow(0.5, days_ago / RECOVERY_HALF_LIFE_DAYS)).alias(
                "unrecovered"
            ),
        )
    )
    residual_load = F.col("unrecovered")
    needs_recovery = residual_load >= MANAGED_LOAD_THRESHOLD
    days_to_recover = (
        F.floor(
            RECOVERY_HALF_LIFE_DAYS * F.log2(residual_load / MANAGED_LOAD_THRESHOLD)
        )
        + 1
    )
    return workloads.withColumns(
        {
            "workload_ratio": safe_divide(
                "load_last_7_days", "load_last_28_days", per=4
            ),
            "fatigue_index": 100
            * (1 - F.pow(0.5, residual_load / REST_LOAD_THRESHOLD)),
            "availability": F.when(residual_load >= REST_LOAD_THRESHOLD, "rest")
            .when(needs_recovery, "manage")
            .otherwise("available"),
            "available_from": F.date_add(
                "as_of",
                F.when(needs_recovery, days_to_recover).otherwise(0).cast("int"),
            ),
        }
    ).drop("unrecovered")


def projected_totals(teams: DataFrame, innings: DataFrame) -> DataFrame:
    """Compute each team's ``predicted_score``: its first-innings mean, shrunk toward the global mean."""
    first_innings = innings.filter(
        (F.col("innings_number") == 1) & (F.col("total_runs") > 0)
    )
    global_mean = first_innings.agg(F.zeroifnull(F.avg("total_runs"))).scalar()
    team_totals = first_innings.groupBy(F.col("team").alias("team_name")).agg(
        F.sum("total_runs").alias("runs"), F.count("*").alias("innings")
    )
    smoothed_mean = safe_divide(
        F.zeroifnull("runs") + PRIOR_MATCHES * global_mean,
        F.zeroifnull("innings") + PRIOR_MATCHES,
    )
    with_totals = teams.join(team_totals, "team_name", "left")
    return with_totals.select(
        "team_name", round_half_even(smoothed_mean, 1).alias("predicted_score")
    )


def predictability(
    matches: DataFrame, sides: DataFrame, snapshots: DataFrame, upcoming: DataFrame
) -> DataFrame:
    """Compute the pre-match favourite and predictability of each match and ``upcoming`` fixture.

    The favourite's win probability is its share of the two teams' combined odds, based on matches
    from earlier dates; a fixture with no start time uses the full history. ``predictability`` is 0
    for an even match, approaches 1 for a one-sided one, and is null unless there are exactly two
    sides. For a played match, ``lead_changes`` counts how often the chase crossed its required rate.
    """
    played = matches.select("match_id", "match_date", "event_name", "winner")
    scheduled = upcoming.select(
        "fixture_id",
        F.to_date("starts_at").alias("match_date"),
        F.coalesce(F.to_date("starts_at"), F.lit(date.max)).alias("day"),
        "event_name",
        "team1",
        "team2",
        F.when(F.col("team1") != F.col("team2"), 2).alias("side_count"),
    )
    played = played.withColumn("day", F.col("match_date")).join(
        build_team_pairs(sides), "match_id", "left"
    )
    fixtures = checkpoint(union_all([played, scheduled]))
    has_two_sides = F.col("side_count") == 2
    fixture_teams = fixtures.filter(has_two_sides).withColumn(
        "team", F.explode(F.array("team1", "team2"))
    )
    is_winner = F.col("winner") == F.col("team")
    results = fixture_teams.filter(has_winner()).withColumns(
        {"won": flag(is_winner), "lost": flag(~is_winner)}
    )
    win_loss_totals = totals_before_day(
        fixture_teams, results, ["team"], "day", ["won", "lost"]
    )

    def smoothed_count(count_col: str) -> Column:
        return F.zeroifnull(count_col) + PRIOR_MATCHES / 2

    odds = win_loss_totals.select(
        "team", "day", smoothed_count("won") / smoothed_count("lost")
    )
    with_odds = fixtures
    for side in ("team1", "team2"):
        side_odds = odds.toDF(side, "day", f"{side}_odds")
        with_odds = with_odds.join(side_odds, [side, "day"], "left").fillna(
            {f"{side}_odds": 1.0}
        )

    team1_odds = F.col("team1_odds")
    team2_odds = F.col("team2_odds")
    favourite = F.when(team1_odds > team2_odds, F.col("team1")).when(
        team1_odds < team2_odds, F.col("team2")
    )
    favourite = F.when(has_two_sides, favourite)
    win_prob = F.when(
        has_two_sides, F.greatest(team1_odds, team2_odds) / (team1_odds + team2_odds)
    )
    return with_odds.join(_count_lead_changes(snapshots), "match_id", "left").select(
        "match_id",
        "fixture_id",
        "match_date",
        "event_name",
        "team1",
        "team2",
        favourite.alias("favourite"),
        win_prob.alias("favourite_probability"),
        (2 * win_prob - 1).alias("predictability"),
        F.when(has_winner(), favourite == F.col("winner")).alias("favourite_won"),
        "lead_changes",
    )


def _count_lead_changes(snapshots: DataFrame) -> DataFrame:
    is_behind = F.col("pressure_index") > 0
    was_behind = F.lag(is_behind).over(
        Window.partitionBy("match_id").orderBy("over_number")
    )
    return (
        snapshots.filter(
            (F.col("innings_number") == 2) & (F.col("balls_remaining") > 0)
        )
        .withColumn("changed", is_behind != was_behind)
        .groupBy("match_id")
        .agg(F.count_if("changed").alias("lead_changes"))
    )
