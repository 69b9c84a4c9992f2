from pytest import approx

from cricflow.features import form
from cricflow.plans.tables import Tables
from tests.awkward import ball, match, make_sides
from tests.support import collect_sorted, source, write_folder


def test_over_snapshots_match_hand_computed_values(spark, tmp_path):
    runs_by_over = {0: 6, 1: 8, 4: 10, 5: 2, 7: 134}
    first_innings = [ball(1, 1, over, 1, runs) for over, runs in runs_by_over.items()]
    second_innings = [ball(1, 2, 9, 1, 70), ball(1, 2, 19, 1, 10)]
    folder = write_folder(
        tmp_path, matches=[match(1)], deliveries=first_innings + second_innings
    )
    *first_innings_overs, halfway, last = sorted(
        Tables(spark, folder).over_snapshots.collect()
    )

    assert [over.momentum_score for over in first_innings_overs] == [6, 14, 24, 20, 146]
    assert [over.powerplay_score for over in first_innings_overs] == [0, 0, 0, 26, 0]
    assert {(over.target, over.pressure_index) for over in first_innings_overs} == {
        (0, 0)
    }
    assert (halfway.target, halfway.balls_remaining, halfway.current_run_rate) == (
        161,
        60,
        7,
    )
    assert (halfway.required_run_rate, halfway.pressure_index) == approx((9.1, 0.21))
    assert (last.balls_remaining, last.required_run_rate, last.pressure_index) == (
        0,
        0,
        0,
    )


def test_team_form_uses_previous_five_matches_and_excludes_current(spark, tmp_path):
    winners = ["Avon", "Avon", None, "Brent", "Brent", "Brent", "Avon", "Avon"]
    folder = write_folder(
        tmp_path,
        matches=[match(n, winner=winner) for n, winner in enumerate(winners)],
        match_teams=[
            side for n in range(len(winners)) for side in make_sides(n, "Avon")
        ],
    )
    tables = Tables(spark, folder)
    rows = collect_sorted(
        form.compute_team_form(tables.silver_sides, tables.silver_matches)
    )
    assert [row[-1] for row in rows] == [
        None,
        100,
        100,
        approx(200 / 3),
        50,
        40,
        20,
        20,
    ]
