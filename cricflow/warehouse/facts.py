"""Star schema: dimension surrogate keys and the ball and match fact tables that reference them.

A surrogate key is a hash of the dimension's natural key. It is stable across loads, and fact
tables can compute it without a join when the dimension row is guaranteed to exist.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cricflow.functions.cricket import (
    BALL_KEY,
    BALLS_PER_OVER,
    INNINGS_KEY,
    PLAYING_ORDER,
    is_regular_innings,
    phase_name,
    run_rate,
)
from cricflow.functions.numeric import as_column, flag
from cricflow.operators.ordered import running_totals_by_group
from cricflow.operators.selection import keep_first
from cricflow.operators.skew import broadcast_if_small, apply_by_key, split_hot_keys
from cricflow.session import checkpoint
from cricflow.sources.schemas import RUNS_COLUMNS
from cricflow.warehouse.dimensions import build_team_pairs, opponent_of

# Each dimension's surrogate key column and natural key columns.
DIMENSION_KEYS = {
    "dim_teams": ("team_id", ["team_name"]),
    "dim_players": ("player_id", ["player_name"]),
    "dim_venues": ("venue_id", ["venue_name", "city"]),
    "dim_dates": ("date_id", ["full_date"]),
}

# Extras types and their columns, in order of precedence for balls with more than one type.
EXTRAS_TYPES = {
    "wide": "extras_wides",
    "noball": "extras_noballs",
    "bye": "extras_byes",
    "legbye": "extras_legbyes",
    "penalty": "extras_penalty",
}

PROGRESSION_COLUMNS = ["cumulative_score", "cumulative_wickets", "current_run_rate"]

_TEAM_ROLES = (
    "batting_team",
    "bowling_team",
    "team1",
    "team2",
    "winner",
    "toss_winner",
    "first_bat_team",
)

# Maps each fact table foreign key to its dimension and the columns it resolves to.
FOREIGN_KEYS = {
    **{f"{role}_id": ("dim_teams", [role]) for role in _TEAM_ROLES},
    **{
        f"{role}_id": ("dim_players", [role])
        for role in ("batter", "bowler", "non_striker")
    },
    "venue_id": ("dim_venues", ["venue_name", "city"]),
    "date_id": ("dim_dates", ["full_date"]),
}


def surrogate_key(*natural_key: Column | str) -> Column:
    """Hash a natural key into a 128-bit surrogate key; return null if its first part is null."""
    parts = F.array(*[as_column(part).cast("string") for part in natural_key])
    serialized_key = parts[0] if len(natural_key) == 1 else F.to_json(parts)
    return F.when(F.isnotnull(natural_key[0]), F.unhex(F.md5(serialized_key)))


def with_surrogate_key(name: str, dimension: DataFrame) -> DataFrame:
    """Add the named dimension's surrogate key as its first column."""
    id_column, natural_key = DIMENSION_KEYS[name]
    return dimension.select(surrogate_key(*natural_key).alias(id_column), "*")


def ball_progression(
    balls: DataFrame, hot_matches: DataFrame | None = None
) -> DataFrame:
    """Keep the first row per non-null ball key and add the running score, wickets and run rate.

    Each innings is aggregated in a single task, unless its match is in ``hot_matches``.
    """
    deduplicated = keep_first(balls.dropna(subset=BALL_KEY), BALL_KEY)
    increments = {
        "cumulative_score": F.col("runs_total"),
        "cumulative_wickets": F.col("is_wicket"),
        "legal_balls": flag(
            (F.col("extras_wides") <= 0) & (F.col("extras_noballs") <= 0)
        ),
    }
    with_totals = running_totals_by_group(
        deduplicated, INNINGS_KEY, PLAYING_ORDER, increments, hot_matches
    )
    return with_totals.withColumn(
        "current_run_rate", run_rate("cumulative_score", "legal_balls")
    )


def build_ball_facts(
    balls: DataFrame,
    matches: DataFrame,
    match_teams: DataFrame,
    dimensions: Mapping[str, DataFrame],
    hot_matches: DataFrame | None = None,
    name_source: DataFrame | None = None,
) -> DataFrame:
    """Build one fact row per ball key with foreign keys, outcome flags, phase and running score.

    ``name_source`` is an optional DataFrame that is cheaper to scan than ``balls`` and contains
    all of its team and player names.
    """
    match_context = matches.select("match_id", *_venue_and_date_ids()).join(
        build_team_pairs(match_teams), "match_id", "left"
    )
    facts = ball_progression(balls, hot_matches).join(match_context, "match_id")
    for role in ("batting_team", "non_striker"):
        facts = _nullify_unmatched_ids(
            facts, balls if name_source is None else name_source, dimensions, role
        )
    extras_cases = [
        F.when(F.col(column) > 0, extras_type)
        for extras_type, column in EXTRAS_TYPES.items()
    ]
    return facts.select(
        *BALL_KEY,
        "batting_team_id",
        surrogate_key(opponent_of("batting_team")).alias("bowling_team_id"),
        surrogate_key("batter").alias("batter_id"),
        surrogate_key("bowler").alias("bowler_id"),
        "non_striker_id",
        "venue_id",
        "date_id",
        *RUNS_COLUMNS,
        flag(F.col("runs_batter") == 4).alias("is_boundary_four"),
        flag(F.col("runs_batter") == 6).alias("is_boundary_six"),
        flag(F.col("runs_total") == 0).alias("is_dot_ball"),
        "is_wicket",
        "wicket_kind",
        F.coalesce(*extras_cases).alias("extras_type"),
        phase_name().alias("match_phase"),
        *PROGRESSION_COLUMNS,
    )


def build_match_facts(
    matches: DataFrame,
    innings: DataFrame,
    match_teams: DataFrame,
    dimensions: Mapping[str, DataFrame],
) -> DataFrame:
    """Build one fact row per match with both teams, their scores, the toss and the result."""
    innings_summary = F.struct("team", "total_runs", "total_wickets", "total_balls")
    scorecards = (
        innings.filter(is_regular_innings())
        .groupBy("match_id")
        .agg(
            F.max(F.when(F.col("innings_number") == 1, innings_summary)).alias("first"),
            F.max(F.when(F.col("innings_number") == 2, innings_summary)).alias(
                "second"
            ),
        )
    )

    def build_score_columns(team_column: str) -> list[Column]:
        team_innings = F.coalesce(
            *[
                F.when(F.col(f"{name}.team") == F.col(team_column), F.col(name))
                for name in ("first", "second")
            ]
        )
        return [
            team_innings["total_runs"].alias(f"{team_column}_score"),
            team_innings["total_wickets"].alias(f"{team_column}_wickets"),
            (team_innings["total_balls"] / BALLS_PER_OVER).alias(
                f"{team_column}_overs"
            ),
        ]

    facts = (
        matches.join(build_team_pairs(match_teams), "match_id", "left")
        .join(scorecards, "match_id", "left")
        .withColumn("first_bat_team", F.col("first.team"))
    )
    return _lookup_dimension_ids(
        facts, dimensions, "winner", "toss_winner", "first_bat_team"
    ).select(
        "match_id",
        surrogate_key("team1").alias("team1_id"),
        surrogate_key("team2").alias("team2_id"),
        "winner_id",
        "toss_winner_id",
        "first_bat_team_id",
        *_venue_and_date_ids(),
        "season",
        "event_name",
        "toss_decision",
        "result_type",
        "result_margin",
        "result_method",
        *build_score_columns("team1"),
        *build_score_columns("team2"),
        (F.col("winner_id") == F.col("first_bat_team_id"))
        .cast("int")
        .alias("first_bat_won"),
    )


def resolve_ids(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Replace each foreign key with its dimension's natural key, preserving column order."""
    columns = []
    for column in facts.columns:
        if column in FOREIGN_KEYS:
            facts = facts.join(_alias_dimension(dimensions, column), column, "left")
            columns += FOREIGN_KEYS[column][1]
        else:
            columns.append(column)
    return facts.select(*columns)


def resolve_ids_by_match(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Resolve foreign keys like ``resolve_ids``, but shuffle the fact rows only once.

    Intended for stored fact tables with many rows per match. The few dimension rows each match
    references are collected into lookup maps, which are then joined to the facts on ``match_id``.
    """
    foreign_keys = [column for column in facts.columns if column in FOREIGN_KEYS]
    non_skewed_facts, _ = split_hot_keys(facts, "match_id")

    def build_lookup(dimension: str) -> DataFrame:
        id_column, natural_key = DIMENSION_KEYS[dimension]
        ids = F.array(
            *[key for key in foreign_keys if FOREIGN_KEYS[key][0] == dimension]
        )
        referenced_ids = non_skewed_facts.select(
            "match_id", F.explode(ids).alias(id_column)
        ).distinct()
        entries = F.collect_list(F.struct(id_column, F.struct(*natural_key)))
        dimension_rows = referenced_ids.join(dimensions[dimension], id_column)
        return dimension_rows.groupBy("match_id").agg(
            F.map_from_entries(entries).alias(dimension)
        )

    def resolve_column(column: str) -> list[Column]:
        if column not in FOREIGN_KEYS:
            return [F.col(column)]
        dimension, aliases = FOREIGN_KEYS[column]
        dimension_row = F.try_element_at(dimension, column)
        return [
            dimension_row[field].alias(alias)
            for field, alias in zip(DIMENSION_KEYS[dimension][1], aliases)
        ]

    def resolve_with_lookups(df: DataFrame) -> DataFrame:
        for dimension in dict.fromkeys(FOREIGN_KEYS[key][0] for key in foreign_keys):
            df = df.join(build_lookup(dimension), "match_id", "left")
        return df.select(
            *[expr for column in facts.columns for expr in resolve_column(column)]
        )

    return apply_by_key(
        facts,
        "match_id",
        resolve_with_lookups,
        lambda skewed: resolve_ids(skewed, dimensions),
    )


def _alias_dimension(
    dimensions: Mapping[str, DataFrame], foreign_key: str
) -> DataFrame:
    """Select a dimension's surrogate and natural keys, aliased for the given foreign key."""
    dimension, aliases = FOREIGN_KEYS[foreign_key]
    id_column, natural_key = DIMENSION_KEYS[dimension]
    return (
        dimensions[dimension]
        .select(id_column, *natural_key)
        .toDF(foreign_key, *aliases)
    )


def _lookup_dimension_ids(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], *roles: str
) -> DataFrame:
    """Look up each role's surrogate key; names missing from the dimension get a null id."""
    for role in roles:
        facts = facts.join(_alias_dimension(dimensions, f"{role}_id"), role, "left")
    return facts


def _nullify_unmatched_ids(
    facts: DataFrame,
    name_source: DataFrame,
    dimensions: Mapping[str, DataFrame],
    role: str,
) -> DataFrame:
    """Add ids like ``_lookup_dimension_ids``, but join to the far smaller set of unmatched keys."""
    unmatched = (
        name_source.select(role)
        .distinct()
        .join(_alias_dimension(dimensions, f"{role}_id"), role, "anti")
    )
    unmatched_ids = broadcast_if_small(
        checkpoint(unmatched.select(surrogate_key(role).alias("_stranger")))
    )
    foreign_key = F.col(f"{role}_id")
    return (
        facts.withColumn(f"{role}_id", surrogate_key(role))
        .join(unmatched_ids, foreign_key == F.col("_stranger"), "left")
        .withColumn(f"{role}_id", F.when(F.isnull("_stranger"), foreign_key))
        .drop("_stranger")
    )


def _venue_and_date_ids() -> list[Column]:
    return [
        surrogate_key("venue", "city").alias("venue_id"),
        surrogate_key("match_date").alias("date_id"),
    ]
