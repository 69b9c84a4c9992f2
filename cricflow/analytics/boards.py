"""Dashboard leaderboards (batting, bowling and standings) for a filtered set of matches.

``total`` is a batter's runs, a bowler's wickets or a team's wins. ``played`` is a player's ball
count or a team's match count. Players are ranked by total and teams by win rate, with ties broken
by name. A team filter keeps only that team's matches and its own batters, bowlers and results.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cricflow.functions.numeric import flag
from cricflow.operators.ordered import with_row_number
from cricflow.operators.selection import top_per_group
from cricflow.operators.skew import broadcast_if_small, skew_join
from cricflow.session import checkpoint

LEADERBOARD_SIZE = 10

_FILTER_COLUMNS = ["event_name", "team_name", "year"]


def build_filtered_leaderboards(
    balls: DataFrame,
    matches: DataFrame,
    sides: DataFrame,
    event: str | None = None,
    team: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Build leaderboards, optionally filtered by tournament, team and inclusive date range.

    Deliveries are filtered to the selected matches before any aggregation or shuffle.
    """
    match_date = F.col("match_date")
    conditions = [
        F.col("event_name") == event,
        match_date >= since,
        match_date <= until,
    ]
    for filter_value, condition in zip((event, since, until), conditions):
        if filter_value is not None:
            matches = matches.filter(condition)
    if team is not None:
        sides = sides.filter(F.col("team") == team)
        matches = matches.join(sides, "match_id", "semi")
    match_ids = broadcast_if_small(checkpoint(matches.select("match_id")))
    entries = _build_leaderboard_entries(
        balls.join(match_ids, "match_id", "semi"), matches, sides
    )
    return _rank_entries(
        entries if team is None else entries.filter(_belongs_to_team(F.lit(team))), []
    )


def build_leaderboard_cube(
    balls: DataFrame, matches: DataFrame, sides: DataFrame
) -> DataFrame:
    """Build leaderboards for every (event_name, team_name, year) with a match; null means "all"."""
    match_dims = matches.select(
        "match_id", "event_name", F.year("match_date").alias("year")
    )
    all_teams = match_dims.withColumn("team_name", F.lit(None).cast("string"))
    per_team = match_dims.join(
        sides.select("match_id", F.col("team").alias("team_name")), "match_id"
    )
    subtotals = (
        skew_join(
            _build_leaderboard_entries(balls, matches, sides),
            all_teams.unionByName(per_team),
            "match_id",
        )
        .filter(F.isnull("team_name") | _belongs_to_team(F.col("team_name")))
        .groupBy(*_FILTER_COLUMNS, "board", "name")
        .agg(*_sum_exprs())
    )
    for dim in ("event_name", "year"):
        subtotals = subtotals.withColumn(
            dim, F.explode(F.array_distinct(F.array(dim, F.lit(None))))
        )
    return _rank_entries(subtotals, _FILTER_COLUMNS)


def _build_leaderboard_entries(
    balls: DataFrame, matches: DataFrame, sides: DataFrame
) -> DataFrame:
    """Build per-match leaderboard entries. On player rows, ``team`` is always the batting team."""

    def entry_struct(board: str, name_col: str, total_col: str) -> Column:
        return F.struct(
            F.lit(board).alias("board"),
            F.col(name_col).alias("name"),
            F.col(total_col).alias("total"),
        )

    ball_entries = F.array(
        entry_struct("batting", "batter", "runs_batter"),
        entry_struct("bowling", "bowler", "is_wicket"),
    )
    player_entries = (
        balls.select(
            "match_id", F.col("batting_team").alias("team"), F.inline(ball_entries)
        )
        .filter(F.isnotnull("name"))
        .groupBy("match_id", "team", "board", "name")
        .agg(F.sum("total").alias("total"), F.count("*").alias("played"))
    )
    win_flag = flag(F.col("winner") == F.col("team"))
    team_results = sides.join(matches, "match_id")
    return player_entries.union(
        team_results.select(
            "match_id", "team", F.lit("standings"), "team", win_flag, F.lit(1)
        )
    )


def _belongs_to_team(team: Column) -> Column:
    return (F.col("team") == team) != (F.col("board") == "bowling")


def _sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total", "played")]


def _rank_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    group_keys = [*keys, "board"]
    totals = checkpoint(entries.groupBy(*group_keys, "name").agg(*_sum_exprs()))
    is_team = F.col("board") == "standings"
    top_players = top_per_group(
        totals.filter(~is_team), group_keys, [F.desc("total"), "name"], LEADERBOARD_SIZE
    )
    win_rate_order = [(F.col("total") / F.col("played")).desc(), "name"]
    standings = with_row_number(totals.filter(is_team), win_rate_order, group_keys)
    position = F.col("position").cast("int")
    return top_players.unionByName(standings).select(
        *group_keys, position, "name", "total", "played"
    )
