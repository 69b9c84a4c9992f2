"""Tests for hand-computed metrics, star schema integrity, and incrementally merged tables."""

import random
from datetime import timedelta

from pyspark.sql import functions as F
from pytest import approx

from cricflow.plans import load
from cricflow.plans.tables import Tables
from cricflow.sources.store import TableStore
from cricflow.warehouse import history
from cricflow.warehouse.profiles import merge_profiles
from tests.awkward import NOON, ball, match, make_sides
from tests.support import collect_sorted, source, write_folder, write_source


def test_career_stats_match_hand_computed_values(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        matches=[match(1), match(2, match_date="2020-01-02")],
        deliveries=[
            *[ball(1, 1, 0, n, 4) for n in range(10)],
            *[ball(2, 1, 16, n, 5, bowler="D Fell") for n in range(10)],
            ball(2, 1, 17, 1, 0, batter="C Dale", bowler="D Fell"),
        ],
        wickets=[ball(2, 1, 17, 1, player_out="A Hill", kind="run out")],
    )
    tables = Tables(spark, folder)
    hill = tables.agg_player_batting.filter("player_name = 'A Hill'").first()
    assert (hill.total_runs, hill.highest_score, hill.batting_average) == (90, 50, 90)
    assert (hill.powerplay_sr, hill.death_sr, hill.boundary_pct) == (400, 500, 50)
    assert hill.form_index == approx((250 + 160) / 9)
    assert hill.consistency_score == approx(1 / (1 + 50**0.5))
    assert collect_sorted(
        tables.agg_player_bowling, "player_name", "bowling_average"
    ) == [
        ("B Moor", 999),
        ("D Fell", 50),
    ]


def test_form_index_uses_latest_five_matches_of_long_career(spark, tmp_path):
    days = list(range(3000))
    random.Random(3).shuffle(days)
    folder = write_folder(
        tmp_path,
        matches=[
            match(n, match_date=f"{NOON - timedelta(age):%F}")
            for n, age in enumerate(days)
        ],
        deliveries=[ball(n, 1, 0, 1, max(5 - age, 0)) for n, age in enumerate(days)],
    )
    assert Tables(spark, folder).agg_player_batting.first().form_index == approx(
        55 / 15
    )


def test_team_performance_matches_hand_computed_values(spark, tmp_path):
    totals = [(1, 120, 120), (2, 60, 30), (1, 5, 0)]
    folder = write_folder(
        tmp_path,
        matches=[match(0), match(1, winner="Brent"), match(2, winner=None)],
        match_teams=[*make_sides(0), *make_sides(1), *make_sides(2)],
        innings=[
            {
                "match_id": n,
                "innings_number": i,
                "team": "Avon",
                "total_runs": r,
                "total_balls": b,
            }
            for n, (i, r, b) in enumerate(totals)
        ],
    )
    avon = collect_sorted(Tables(spark, folder).agg_team_performance)[0]
    assert avon == ("Avon", 3, 1, 2, 33.33, 61.67, 9.0, 0.0, 50.0, 0.0)


def test_cleaning_reports_repair_counts(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    matches_df = source(
        spark, "matches", [match(1, overs=0), match(1, overs=None), match(2)]
    )
    balls = [
        ball(1, 1, 0, 1, 7),
        ball(1, 1, 0, 1, 8),
        ball(1, 1, 20, 1),
        ball(1, 1, -1, 1),
    ]
    ids_df = load.store_matches(store, matches_df).select("match_id")
    load.store_balls(
        store, source(spark, "deliveries", balls), source(spark, "wickets", []), ids_df
    )
    assert store.read_report("silver_matches_repairs") == {"overs_replaced": 1}
    repairs = store.read_report("silver_deliveries_repairs")
    assert repairs == {"runs_capped": 1, "overs_out_of_range": 2}


def test_merge_profiles_keeps_latest_version_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_profile(row_id, offset_days, role, name="A Hill", team="Avon"):
        updated_at = None if offset_days is None else NOON + timedelta(offset_days)
        key_fields = {"player_name": name, "team_name": team}
        return {
            "row_id": row_id,
            "player_role": role,
            "updated_at": updated_at,
            **key_fields,
        }

    newer = [
        make_profile(2, 5, "bowler"),
        make_profile(3, 5, "All-Rounder", name="\tA Hill "),
    ]
    late = [
        make_profile(9, 1, "batter"),
        make_profile(10, None, "keeper"),
        make_profile(11, 9, "x", name=" "),
    ]
    late += [make_profile(12, None, "Batsman", team=" ")]
    for batch in (newer, late, newer):
        profiles_df = merge_profiles(
            source(spark, "player_profiles", batch), str(tmp_path)
        )
    age = F.datediff("updated_at", "created_at").alias("age")
    assert collect_sorted(
        profiles_df, "player_name", "team_name", "row_id", "role", age
    ) == [
        ("A Hill", "Avon", 3, "allrounder", 4),
        ("A Hill", "Unknown", 12, "batter", None),
    ]


def test_ball_files_are_ingested_once_and_deduplicated_by_lowest_row_id(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    warehouse_dir = str(tmp_path / "warehouse")
    rows = [
        ball(1, 1, 0, 1, row_id=5),
        ball(1, 1, 0, 2, row_id=6),
        ball(1, 1, None, 1, row_id=7),
    ]
    write_source(input_dir / "first.parquet", "deliveries", rows)
    balls_df = history.load_new_ball_files(spark, input_dir, warehouse_dir)
    initial_ingested_at = dict(collect_sorted(balls_df, "row_id", "ingested_at"))

    write_source(input_dir / "again.parquet", "deliveries", rows)
    write_source(
        input_dir / "second.parquet", "deliveries", [ball(1, 1, 0, 1, 9, row_id=2)]
    )
    balls_df = history.load_new_ball_files(spark, input_dir, warehouse_dir)
    assert collect_sorted(balls_df, "row_id", "runs_batter") == [(2, 9), (6, 1)]
    assert set(collect_sorted(balls_df, "source", "status")) == {("batch", "pending")}
    assert (
        dict(collect_sorted(balls_df, "row_id", "ingested_at"))[6]
        == initial_ingested_at[6]
    )

    history.load_new_ball_files(spark, input_dir, warehouse_dir)
    loader = history.HistoryLoader(spark, warehouse_dir)
    assert loader.balls.version == 1
    assert collect_sorted(loader.rejected.read(), "row_id") == [(7,)]


def test_merge_live_inserts_missing_balls_and_is_idempotent(spark, tmp_path):
    folder = write_folder(
        tmp_path / "data", matches=[match(1)], deliveries=[ball(1, 1, 0, 1)]
    )
    combined = history.CombinedBalls(TableStore(spark, tmp_path))
    combined.store_history(Tables(spark, folder).silver_deliveries)
    live_df = source(
        spark, "live_balls", [ball(1, 1, 0, 1, 6), ball(1, 1, 0, 2, 8, is_wicket=True)]
    )
    for _ in range(2):
        combined.merge_live(live_df)
    stored_rows = collect_sorted(combined.read(), "source", "runs_batter", "is_wicket")
    assert stored_rows == [("batch", 1, 0), ("stream", 8, 1)]

    next_batch = [
        ball(2, 1, 0, 1, 3, row_id=7),
        ball(1, 1, 0, 2, 5, row_id=8),
        ball(1, 1, 0, 3, 4),
    ]
    combined.merge_live(source(spark, "live_balls", next_batch))
    stored_rows = collect_sorted(combined.read(), "source", "runs_batter")
    assert stored_rows == [("batch", 1), ("stream", 3), ("stream", 4), ("stream", 8)]

    folder = write_folder(
        tmp_path / "later", matches=[match(1)], deliveries=[ball(1, 1, 0, 2, 2)]
    )
    combined.store_history(Tables(spark, folder).silver_deliveries)
    stored_rows = collect_sorted(combined.read(), "source", "runs_batter")
    assert stored_rows == [("batch", 2), ("stream", 3), ("stream", 4)]
