"""Test that incremental loads produce the same warehouse state as a full load."""

import random

import pyarrow.csv
import pyarrow.parquet as pq

from cricflow import cli
from cricflow.plans.load import load_warehouse
from cricflow.plans.tables import Tables
from cricflow.sources.feed import BYTES_PER_BATCH, file_stream
from cricflow.sources.store import TableStore
from cricflow.streaming.careers import FeedCareers, process_new_feed_files
from tests.awkward import ball, match, make_message
from tests.support import (
    run_reference_sql,
    collect_sorted,
    settings,
    write_folder,
    write_source,
)
from tests.test_streaming import run_with_restart


def test_new_file_updates_only_affected_matches_and_players(spark, tmp_path):
    initial_balls = [
        ball(1, 1, 0, 1, 4),
        ball(2, 1, 0, 1, 6, batter="D Glen", bowler="E Fell"),
    ]
    source_dir = write_folder(
        tmp_path / "data", matches=[match(1), match(2)], deliveries=initial_balls
    )
    store = TableStore(spark, tmp_path / "warehouse")
    assert cli.main(["update", source_dir, store.folder]) == 0
    store.replace("player_features", spark.range(1))

    # A later export without row_id: one duplicate ball with different runs and one new ball.
    write_source(
        tmp_path / "later.parquet",
        "deliveries",
        [ball(1, 1, 0, 1, 2), ball(1, 1, 0, 2)],
    )
    later_export = pq.read_table(tmp_path / "later.parquet").drop_columns("row_id")
    pyarrow.csv.write_csv(later_export, f"{source_dir}/deliveries-later.csv")
    assert cli.main(["update", source_dir, store.folder]) == 0

    batting_df = Tables(spark, store.folder).agg_player_batting
    assert collect_sorted(batting_df, "player_name", "total_runs") == [
        ("A Hill", 5),
        ("D Glen", 6),
    ]
    batting_table = store.merged_table(
        "agg_player_batting", batting_df.schema, ["player_name"]
    )
    assert collect_sorted(batting_table.changes_after(0), "player_name") == [
        ("A Hill",)
    ]
    assert store.has("dim_teams") and not store.has("player_features")


def test_feed_adds_only_balls_missing_from_history(spark, tmp_path, monkeypatch):
    def write_feed_file(name: str, payloads: dict[int, dict | str]) -> None:
        rows = [
            make_message(payload, message_id=msg_id)
            for msg_id, payload in payloads.items()
        ]
        write_source(tmp_path / "inbox" / f"{name}.parquet", "feed_messages", rows)

    def load_history(name: str, balls: list[dict]) -> None:
        source_dir = write_folder(tmp_path / name, matches=[match(1)], deliveries=balls)
        load_warehouse(spark, source_dir, warehouse_dir)

    warehouse_dir = f"{tmp_path}/warehouse"
    inbox_dir = f"{tmp_path}/inbox"
    columns = (
        "player_name",
        "matches_played",
        "feed_balls",
        "total_runs",
        "wickets_taken",
    )
    load_history("history", [ball(1, 1, 0, 1, 4)])
    # The last payload is deliberately malformed.
    write_feed_file(
        "a", {5: ball(1, 1, 0, 1, 6), 9: ball(1, 1, 0, 2, batter="Wrong Name"), 3: "{"}
    )
    write_feed_file(
        "b",
        {7: ball(1, 1, 0, 2, 9), 8: ball(2, None, 0, 1, None, is_wicket=True), 3: "{"},
    )
    with settings(spark, {BYTES_PER_BATCH: 1}):
        stream = file_stream(spark, inbox_dir, "feed_messages")
    job = run_with_restart(
        lambda: FeedCareers(spark, warehouse_dir), stream, "totals", monkeypatch
    )
    totals = collect_sorted(job.totals.read(), *columns)
    assert totals == [("A Hill", 2, 2, 10, 0), ("B Moor", 2, 2, 0, 1)]
    assert collect_sorted(job.cleaned_balls(), "message_id") == [(7,), (8,), (None,)]
    assert collect_sorted(job.raw.read(), "status") == [("processed",)] * 4
    assert collect_sorted(job.failed.read(), "payload", "reason") == [
        ("{", "malformed")
    ]

    load_history("longer history", [ball(1, 1, 0, 1, 4), ball(1, 1, 0, 2, 3)])
    write_feed_file("c", {10: ball(2, None, 0, 2, 1)})
    totals = collect_sorted(
        process_new_feed_files(spark, inbox_dir, warehouse_dir), *columns
    )
    assert totals == [("A Hill", 2, 2, 8, 0), ("B Moor", 2, 2, 0, 1)]
