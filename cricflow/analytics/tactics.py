"""Recommended bowling rotations and batting orders for both sides of upcoming fixtures.

Spark estimates each player's expected performance in each role. Samples are small, so every
estimate is smoothed towards a prior. Each side is then collected into one row with a small matrix,
and the constrained assignment problem is solved exactly.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cricflow.analytics.assignment import (
    best_places,
    solve_min_cost_rotation,
    solve_in_batches,
)
from cricflow.functions.cricket import (
    BALLS_PER_OVER,
    FIRST_DEATH_OVER,
    FIRST_MIDDLE_OVER,
    OVERS_PER_INNINGS,
    PHASES,
    is_regular_innings,
    phase_name,
    phase_number,
)
from cricflow.functions.numeric import safe_divide, total
from cricflow.operators.selection import top_per_group
from cricflow.operators.skew import skew_join
from cricflow.session import checkpoint
from cricflow.warehouse.dimensions import build_team_pairs, opponent_of

PLAYERS_PER_SIDE = 11
OVERS_PER_BOWLER = 4
PHASE_OVERS = (
    FIRST_MIDDLE_OVER,
    FIRST_DEATH_OVER - FIRST_MIDDLE_OVER,
    OVERS_PER_INNINGS - FIRST_DEATH_OVER,
)

# Value of a wicket, in runs, in the bowling cost function.
RUNS_PER_WICKET = 8.0

# Prior weights (pseudo-counts) used to smooth a player's observed rates.
PRIOR_BALLS = 60
PRIOR_INNINGS = 8
PRIOR_RUNS = 60.0

# A bowler's prior is worse than the league average by this factor, because players who
# rarely bowl tend to be weaker bowlers.
UNPROVEN_BOWLER_PENALTY = 1.15

SIDE_KEY = ["fixture_id", "team_name"]


def explode_fixture_sides(fixtures: DataFrame) -> DataFrame:
    """Return (fixture_id, starts_at, team_name, opponent) per side of fixtures with distinct teams."""
    side_structs = [
        F.struct(
            F.col(team_col).alias("team_name"), F.col(opponent_col).alias("opponent")
        )
        for team_col, opponent_col in (("team1", "team2"), ("team2", "team1"))
    ]
    valid_fixtures = fixtures.where(F.col("team1") != F.col("team2"))
    return valid_fixtures.select(
        "fixture_id", "starts_at", F.inline(F.array(*side_structs))
    )


def get_available_players(
    fixture_sides: DataFrame, lineups: DataFrame | None, past_players: DataFrame
) -> DataFrame:
    """Return one row per fixture side and available ``player_name``.

    Uses the side's announced lineup, falling back to the team's ``past_players`` if it has none.
    """
    past_players = past_players.select("team_name", "player_name").distinct()
    if lineups is None:
        return skew_join(fixture_sides, past_players, "team_name")
    announced = lineups.select(
        "fixture_id", F.col("team").alias("team_name"), "player_name"
    )
    announced = announced.dropna().distinct()
    fallback_players = skew_join(
        fixture_sides.join(announced, SIDE_KEY, "anti"), past_players, "team_name"
    )
    return fixture_sides.join(announced, SIDE_KEY).unionByName(fallback_players)


def plan_bowling_rotations(
    fixture_sides: DataFrame,
    balls: DataFrame,
    sides: DataFrame,
    lineups: DataFrame | None = None,
) -> DataFrame:
    """Assign a bowler to each over for every fixture side, with expected runs and wickets.

    Picks the legal rotation of available players that minimises expected runs minus the value of
    expected wickets. A side with fewer than five available players has no legal rotation; it gets
    one row with the ``status`` 'too_few_bowlers' instead of twenty with 'planned'.
    """
    # Map each per-phase runs and wickets column to the ball count used as its denominator.
    denominators = {
        f"{metric}_{phase}": f"balls_{phase}"
        for metric in ("runs", "wickets")
        for phase in PHASES
    }
    sum_exprs = [
        F.sum(name).alias(name)
        for name in dict.fromkeys([*denominators, *denominators.values()])
    ]
    match_stats = _aggregate_bowling_by_phase(balls, sides).withColumnRenamed(
        "bowler", "player_name"
    )
    bowler_stats = checkpoint(
        match_stats.groupBy("team_name", "player_name", "opponent").agg(*sum_exprs)
    )

    league_rates = bowler_stats.agg(
        *[
            safe_divide(F.sum(name), F.sum(balls_col), 0.0).alias(name)
            for name, balls_col in denominators.items()
        ]
    ).first()
    default_priors = {
        name: F.lit(
            league_rates[name]
            * UNPROVEN_BOWLER_PENALTY ** (1 if name.startswith("runs") else -1)
        )
        for name in denominators
    }
    career_rates = [
        _smoothed_rate(
            F.sum(name), F.sum(balls_col), default_priors[name], PRIOR_BALLS
        ).alias(f"usual_{name}")
        for name, balls_col in denominators.items()
    ]

    def estimate_per_over(metric: str) -> Column:
        names = [f"{metric}_{phase}" for phase in PHASES]
        priors = {
            name: F.coalesce(f"usual_{name}", default_priors[name]) for name in names
        }
        rates = [
            _smoothed_rate(name, denominators[name], priors[name], PRIOR_BALLS)
            for name in names
        ]
        return F.array(*[rate * BALLS_PER_OVER for rate in rates]).alias(metric)

    def net_cost(option: Column) -> Column:
        return F.zip_with(
            option["runs"], option["wickets"], lambda r, w: r - RUNS_PER_WICKET * w
        )

    matchup_key = ["player_name", "opponent"]
    candidates = (
        get_available_players(fixture_sides, lineups, bowler_stats)
        .transform(
            skew_join,
            bowler_stats.groupBy("player_name").agg(*career_rates),
            "player_name",
            "left",
        )
        .transform(
            skew_join,
            bowler_stats.groupBy(*matchup_key).agg(*sum_exprs),
            matchup_key,
            "left",
        )
        .withColumn(
            "option",
            F.struct(
                "player_name", estimate_per_over("runs"), estimate_per_over("wickets")
            ),
        )
        .select(
            *SIDE_KEY,
            "option",
            F.posexplode(net_cost(F.col("option"))).alias("phase", "cost"),
        )
    )
    # Pruning to the 20 cheapest bowlers per phase is safe: one is always free to replace any other.
    options = (
        top_per_group(
            candidates, [*SIDE_KEY, "phase"], ["cost", "option"], OVERS_PER_INNINGS
        )
        .groupBy(*SIDE_KEY)
        .agg(F.sort_array(F.collect_set("option")).alias("options"))
        .where(F.size("options") * OVERS_PER_BOWLER >= OVERS_PER_INNINGS)
    )

    @F.pandas_udf("array<int>")
    def solve_rotation(costs: pd.Series) -> pd.Series:
        return pd.Series(
            solve_in_batches(
                costs,
                lambda cost: solve_min_cost_rotation(
                    cost, PHASE_OVERS, OVERS_PER_BOWLER
                ),
            )
        )

    rotation = solve_rotation(F.transform("options", net_cost))
    assigned_bowler = F.col("options")[F.col("choice")]
    plans = options.select(
        "*", F.posexplode(rotation).alias("over_number", "choice")
    ).select(
        *SIDE_KEY,
        "over_number",
        phase_name().alias("match_phase"),
        assigned_bowler["player_name"].alias("bowler"),
        assigned_bowler["runs"][phase_number()].alias("expected_runs"),
        assigned_bowler["wickets"][phase_number()].alias("expected_wickets"),
    )
    return _join_plans_to_sides(fixture_sides, plans, "too_few_bowlers")


def plan_batting_orders(
    fixture_sides: DataFrame, scorecards: DataFrame, lineups: DataFrame | None = None
) -> DataFrame:
    """Return the batting order that maximises the predicted score for each fixture side.

    Selects the eleven available players with the most innings; a side without any gets one row
    with the ``status`` 'no_batters'. A player's expected runs at a position are their own average
    there, smoothed towards a prior: the league average for that position, scaled by the player's
    performance relative to par. Each position is weighted by how often an innings reaches it.
    """
    position_stats = checkpoint(
        scorecards.groupBy(
            F.col("team").alias("team_name"),
            "player_name",
            F.least("batting_position", F.lit(PLAYERS_PER_SIDE)).alias("place"),
        ).agg(F.count("*").alias("innings"), F.sum("runs").alias("runs"))
    )
    positions = range(1, PLAYERS_PER_SIDE + 1)

    def sum_at(position: int, measure: str) -> Column:
        return total(measure, where=F.col("place") == position)

    avg_runs, bat_probs = position_stats.agg(
        F.array(
            *[
                safe_divide(sum_at(n, "runs"), sum_at(n, "innings"), 0.0)
                for n in positions
            ]
        ),
        F.array(
            *[
                F.least(
                    safe_divide(sum_at(n, "innings"), sum_at(1, "innings")), F.lit(1.0)
                )
                for n in positions
            ]
        ),
    ).first()
    par_runs = F.sum(F.col("innings") * F.element_at(F.lit(avg_runs), F.col("place")))
    par_ratio = _smoothed_rate(
        F.sum("runs"), F.greatest(par_runs, F.lit(0.0)), F.lit(1.0), PRIOR_RUNS
    )
    expected_runs = [
        bat_probs[n - 1]
        * _smoothed_rate(
            sum_at(n, "runs"),
            sum_at(n, "innings"),
            par_ratio * avg_runs[n - 1],
            PRIOR_INNINGS,
        )
        for n in positions
    ]
    batters = position_stats.groupBy("player_name").agg(
        F.sum("innings").alias("innings"), F.array(*expected_runs).alias("expected")
    )
    default_expected_runs = F.lit(
        [prob * runs for prob, runs in zip(bat_probs, avg_runs)]
    )
    candidates = (
        get_available_players(fixture_sides, lineups, position_stats)
        .transform(skew_join, batters, "player_name", "left")
        .withColumn("expected", F.coalesce("expected", default_expected_runs))
    )
    squads = (
        top_per_group(
            candidates, SIDE_KEY, [F.desc("innings"), "player_name"], PLAYERS_PER_SIDE
        )
        .groupBy(*SIDE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("player_name", "expected"))).alias(
                "squad"
            )
        )
    )

    @F.pandas_udf("array<int>")
    def solve_batting_order(runs: pd.Series) -> pd.Series:
        return pd.Series(solve_in_batches(runs, best_places))

    def build_order_entry(batter_index: Column, position_index: Column) -> Column:
        batter = F.col("squad")[batter_index]
        return F.struct(
            (position_index + 1).alias("batting_position"),
            batter["player_name"].alias("player_name"),
            batter["expected"][position_index].alias("expected_runs"),
        )

    score = F.aggregate("order.expected_runs", F.lit(0.0), lambda acc, runs: acc + runs)
    plans = (
        squads.withColumn("choices", solve_batting_order("squad.expected"))
        .withColumn("order", F.transform("choices", build_order_entry))
        .select(*SIDE_KEY, F.inline("order"), score.alias("predicted_score"))
    )
    return _join_plans_to_sides(fixture_sides, plans, "no_batters")


def _join_plans_to_sides(
    fixture_sides: DataFrame, plans: DataFrame, fallback_status: str
) -> DataFrame:
    planned = plans.select(F.lit("planned").alias("status"), "*")
    sides = fixture_sides.select(*SIDE_KEY, "opponent")
    return sides.join(planned, SIDE_KEY, "left").fillna({"status": fallback_status})


def _aggregate_bowling_by_phase(balls: DataFrame, sides: DataFrame) -> DataFrame:
    """Sum balls, runs and wickets by phase for each match and bowler, with team and opponent."""
    measures = {
        "balls": F.lit(1),
        "runs": F.col("runs_total"),
        "wickets": F.col("is_wicket"),
    }
    phase_totals = [
        total(measure, where=phase_number() == phase_index).alias(f"{metric}_{phase}")
        for metric, measure in measures.items()
        for phase_index, phase in enumerate(PHASES)
    ]
    return (
        balls.where(is_regular_innings() & F.isnotnull("bowler"))
        .groupBy("match_id", "bowler", F.col("batting_team").alias("opponent"))
        .agg(*phase_totals)
        .transform(skew_join, build_team_pairs(sides), "match_id")
        .withColumn("team_name", opponent_of("opponent"))
        .where(F.isnotnull("team_name"))
    )


def _smoothed_rate(
    amount: Column | str, exposure: Column | str, prior: Column, weight: float
) -> Column:
    """Return ``amount / exposure`` smoothed towards ``prior`` with a pseudo-count of ``weight``."""
    return (F.zeroifnull(amount) + prior * weight) / (F.zeroifnull(exposure) + weight)
