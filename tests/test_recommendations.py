"""Test bowling rotations and batting orders against brute-force search.

Fatigue and predictability are checked against hand-computed values.
"""

from collections import Counter
from datetime import date
from functools import cache
from itertools import permutations

import numpy as np
import pytest
from pytest import approx

from cricflow.analytics import assignment, planning, queries, tactics
from cricflow.plans.tables import Tables
from tests.awkward import NOON, ball, match, make_sides
from tests.support import collect_sorted, write_folder

PHASE_OF_OVER = np.repeat(range(3), tactics.PHASE_OVERS)


def assert_valid_rotation(bowlers) -> None:
    assert len(bowlers) == 20
    assert max(Counter(bowlers).values()) <= 4
    assert all(a != b for a, b in zip(bowlers, bowlers[1:]))


def brute_force_min_cost(cost: np.ndarray) -> float:
    @cache
    def min_remaining_cost(overs_bowled: tuple, previous_bowler: int) -> float:
        if sum(overs_bowled) == 20:
            return 0.0
        phase = PHASE_OF_OVER[sum(overs_bowled)]
        candidate_costs = [
            cost[n, phase]
            + min_remaining_cost(
                (*overs_bowled[:n], overs + 1, *overs_bowled[n + 1 :]), n
            )
            for n, overs in enumerate(overs_bowled)
            if overs < 4 and n != previous_bowler
        ]
        return min(candidate_costs, default=np.inf)

    return min_remaining_cost((0,) * len(cost), -1)


@pytest.mark.parametrize("bowlers", [5, 6, 7])
def test_rotation_is_valid_and_minimises_cost(bowlers):
    costs = (
        np.random.default_rng(bowlers).integers(3, 12, (4, bowlers, 3)).astype(float)
    )
    for cost, rotation in zip(
        costs, assignment.solve_min_cost_rotation(costs, tactics.PHASE_OVERS, 4)
    ):
        assert_valid_rotation(rotation.tolist())
        assert cost[rotation, PHASE_OF_OVER].sum() == brute_force_min_cost(cost)


def test_batting_order_maximises_runs():
    matrices = [np.random.default_rng(size).random((size, 11)) for size in (6, 1, 4, 6)]
    for runs, order in zip(
        matrices, assignment.solve_in_batches(matrices, assignment.best_places)
    ):
        positions = range(len(runs))
        assert sorted(order) == list(positions)
        max_runs = max(
            runs[candidate, positions].sum() for candidate in permutations(positions)
        )
        assert runs[order, positions].sum() == approx(max_runs)


def build_rotation_plans(spark, folder, balls: list[dict], lineup: str = "") -> list:
    """Return rotation plans for a Brent v Avon fixture, with `balls` as Brent's bowling history."""
    write_folder(
        folder,
        matches=[match(1)],
        match_teams=make_sides(1),
        deliveries=[*balls, ball(1, 2, 0, 1)],
        fixtures=[{"fixture_id": 5, "team1": "Brent", "team2": "Avon"}],
        lineups=[
            {"fixture_id": 5, "team": "Brent", "player_name": name} for name in lineup
        ],
    )
    return sorted(queries.bowling_rotation_plan(spark, str(folder)).collect())


def test_death_specialist_is_assigned_death_overs(spark, tmp_path):
    def get_runs_conceded(bowler: str, over: int) -> int:
        return 6 if bowler == "F" else 0 if bowler == "A" and over == 19 else 2

    deliveries = [
        ball(1, 1, over, ball_number, get_runs_conceded(bowler, over), bowler=bowler)
        for over in (0, 10, 19)
        for ball_number, bowler in enumerate("ABCDEF" * 10)
    ]
    unplanned_row, *planned_overs = build_rotation_plans(spark, tmp_path, deliveries)
    assert unplanned_row[:5] == (5, "Avon", "Brent", "too_few_bowlers", None)
    bowlers = [over.bowler for over in planned_overs]
    assert {over[:4] for over in planned_overs} == {(5, "Brent", "Avon", "planned")}
    assert_valid_rotation(bowlers)
    assert bowlers[16:].count("A") == 2 and "F" not in bowlers


@pytest.mark.parametrize(("named", "overs"), [("", 4), ("ABCDZ", 0)])
def test_least_used_bowler_is_selected_if_best_and_available(
    spark, tmp_path, named, overs
):
    deliveries = [
        ball(1, 1, over, ball_number, 0 if bowler == "G" else 2, bowler=bowler)
        for over in (0, 10, 19)
        for ball_number, bowler in enumerate("ABCDEF" * 30 + "G" * 20)
    ]
    bowlers = [
        over.bowler
        for over in build_rotation_plans(spark, tmp_path, deliveries, named)[1:]
    ]
    assert_valid_rotation(bowlers)
    assert bowlers.count("G") == overs and set(named) <= set(bowlers)


def test_fatigue_load_has_five_day_half_life_and_ignores_future_matches(
    spark, tmp_path
):
    match_dates = ["2020-01-01", "2020-01-06", "2020-03-01"]
    folder = write_folder(
        tmp_path,
        matches=[match(n, match_date=day) for n, day in enumerate(match_dates)],
        deliveries=[
            ball(n, 1, 0, ball_number) for n in range(3) for ball_number in range(24)
        ],
    )
    tables = Tables(spark, folder)
    batter, bowler = sorted(
        planning.compute_fatigue(
            tables.balls, tables.silver_matches, date(2020, 1, 6)
        ).collect()
    )
    assert (bowler.rest_days, bowler.load_last_7_days, bowler.availability) == (
        0,
        72,
        "rest",
    )
    assert bowler.fatigue_index == approx(100 * (1 - 0.5 ** ((36 + 18) / 40)))
    assert (batter.availability, batter.available_from) == ("manage", date(2020, 1, 11))
    latest_df = queries.player_fatigue_index(spark, folder)
    assert set(collect_sorted(latest_df, "as_of", "matches_last_28_days")) == {
        (date(2020, 3, 1), 1)
    }


def test_predictability_uses_only_earlier_match_dates(spark, tmp_path):
    second_day = NOON.replace(2020, 1, 2)
    folder = write_folder(
        tmp_path,
        matches=[match(1), match(2, match_date="2020-01-02", winner="Brent"), match(3)],
        match_teams=[*make_sides(1), *make_sides(2), *make_sides(3, "Avon")],
        deliveries=[ball(2, 1, 0, 1, 99), ball(2, 2, 0, 1, 0), ball(2, 2, 1, 1, 30)],
        fixtures=[
            {
                "fixture_id": 1,
                "team1": "Brent",
                "team2": "Avon",
                "starts_at": second_day,
            },
            {"fixture_id": 2, "team1": "Brent", "team2": "Avon"},
        ],
    )
    rows = (
        queries.match_predictability(spark, folder)
        .orderBy("fixture_id", "match_id")
        .collect()
    )
    first_match, upset_match, single_team_match, same_day_fixture, undated_fixture = (
        rows
    )
    assert (same_day_fixture.favourite, undated_fixture.predictability) == ("Avon", 0)
    assert (first_match.favourite, first_match.predictability) == (None, 0)
    assert (
        upset_match.favourite,
        upset_match.favourite_won,
        upset_match.lead_changes,
    ) == ("Avon", False, 1)
    assert upset_match.favourite_probability == approx(36 / 61)
    assert single_team_match.predictability is None


def test_favourites_win_more_often_than_not(spark, data_dir):
    outcomes = (
        queries.match_predictability(spark, data_dir).toPandas().favourite_won.dropna()
    )
    assert outcomes.mean() > 0.5
