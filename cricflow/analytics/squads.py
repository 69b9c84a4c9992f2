"""Squad selection: batters and bowlers for every team that meets the minimum match count."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cricflow.functions.cricket import is_established
from cricflow.operators.selection import top_per_group

MIN_TEAM_MATCHES = 10


class SquadRole(NamedTuple):
    """A squad role, its slot count and the number of top overall players eligible as backfill."""

    name: str
    size: int
    reserves: int


BATTERS = SquadRole("batter", size=7, reserves=20)
BOWLERS = SquadRole("bowler", size=5, reserves=15)


def select_squads(
    performance: DataFrame, batting: DataFrame, bowling: DataFrame
) -> DataFrame:
    """Select each team's top players, backfilling empty slots from the top players overall.

    A player is assigned to the team they batted for most. The ``batting`` and ``bowling`` career
    tables are scanned multiple times.
    """
    teams = performance.filter(F.col("matches_played") >= MIN_TEAM_MATCHES)
    batters = batting.filter(is_established()).withColumn("total", F.col("total_runs"))
    bowlers = (
        bowling.filter(is_established())
        .withColumn("total", F.col("wickets_taken"))
        .join(batting.select("player_name", "team_name"), "player_name", "left")
    )
    return _select_players_for_role(teams, batters, BATTERS).unionByName(
        _select_players_for_role(teams, bowlers, BOWLERS)
    )


def _select_players_for_role(
    teams: DataFrame, candidates: DataFrame, role: SquadRole
) -> DataFrame:
    sort_order = [F.desc("total"), "player_name"]
    candidate_struct = F.struct((-F.col("total")).alias("rank"), "player_name", "total")
    sorted_candidates = F.sort_array(F.collect_list(candidate_struct))
    reserves = (
        candidates.orderBy(*sort_order)
        .limit(role.reserves)
        .agg(sorted_candidates)
        .scalar()
    )
    top_by_team = (
        top_per_group(candidates, ["team_name"], sort_order, role.size)
        .groupBy("team_name")
        .agg(sorted_candidates.alias("own"))
    )
    selected_players = F.slice(
        F.array_distinct(F.concat("own", "reserves")), 1, role.size
    )
    return (
        teams.join(top_by_team, "team_name", "left")
        .select(
            "team_name",
            F.coalesce("own", F.array()).alias("own"),
            reserves.alias("reserves"),
        )
        .select("*", F.posexplode(selected_players).alias("place", "pick"))
        .select(
            "team_name",
            F.lit(role.name).alias("unit"),
            (F.col("place") + 1).alias("slot"),
            "pick.player_name",
            "pick.total",
            (F.col("place") >= F.size("own")).alias("is_backfill"),
        )
    )
