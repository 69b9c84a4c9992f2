"""Test that streaming matches batch results despite out-of-order data, duplicates and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cricflow.functions.cricket import INNINGS_KEY
from cricflow.sources.feed import event_log_stream, file_stream
from cricflow.sources.files import Journal
from cricflow.streaming import balls, messages
from tests.awkward import ball
from tests.support import run_reference_sql, collect_sorted, source, write_source


def write_shuffled_batches(data_dir: str, table: str, inbox_dir) -> None:
    """Write the table's rows in random order to two overlapping files."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(5).shuffle(rows)
    midpoint = len(rows) // 2
    write_source(inbox_dir / "a.parquet", table, rows[: midpoint + 20])
    write_source(inbox_dir / "b.parquet", table, rows[midpoint:])


def run_with_restart(make_job, stream, failing_table: str, monkeypatch):
    """Fail the job just before its second batch commits `failing_table`, then resume in a new job."""
    original_append = Journal.append

    def append_or_fail(journal, folders):
        if (
            journal.folder.endswith(f"/{failing_table}/published")
            and folders[-1]["version"] == 1
        ):
            raise InterruptedError
        original_append(journal, folders)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupt"
    ):
        patch.setattr(Journal, "append", append_or_fail)
        make_job().catch_up(stream)
    job = make_job()
    job.catch_up(stream)
    return job


def test_late_duplicate_with_lower_row_id_retracts_result_and_player(spark, tmp_path):
    job = balls.LiveBalls(spark, tmp_path, [balls.MATCH_RESULTS, balls.PLAYER_INNINGS])
    initial_balls = [
        ball(1, 1, 0, 1, 4, row_id=1),
        ball(1, 2, 0, 1, 6, row_id=9, batter="Wrong Name"),
    ]
    job.process(
        source(spark, "live_balls", [*initial_balls, ball(2, 1, 0, 1, row_id=3)]), 0
    )
    results_table = job.tables["match_results"]
    assert ("Brent", "10 wickets") in collect_sorted(
        results_table.read(), "winner", "win_margin"
    )

    job = balls.LiveBalls(spark, tmp_path)
    job.process(source(spark, "live_balls", [ball(1, 2, 0, 1, 2, row_id=2)]), 1)
    assert set(collect_sorted(results_table.read(), "status", "winner")) == {
        ("live", None)
    }
    assert ("Wrong Name",) not in collect_sorted(
        job.tables["player_innings"].read(), "player_name"
    )
    backfilled_df = job.tables["innings_states"].read()
    assert collect_sorted(backfilled_df, *INNINGS_KEY, "score") == [
        (1, 1, 4),
        (1, 2, 2),
        (2, 1, 1),
    ]


def test_wides_add_runs_but_do_not_count_as_legal_balls(spark, tmp_path):
    legal_balls = [ball(1, 1, n // 6, n % 6 + 1) for n in range(10)]
    wides = [
        ball(1, 1, 0, 7, 1, extras_type="wide"),
        ball(1, 1, 0, 8, 4, extras_type="wide"),
    ]
    write_source(
        tmp_path / "inbox" / "balls.parquet", "live_balls", legal_balls + wides
    )
    job = balls.LiveBalls(spark, tmp_path, [balls.INNINGS_STATES])
    query = job.start(file_stream(spark, tmp_path / "inbox", "live_balls"), "1 second")
    query.processAllAvailable()
    query.stop()
    assert collect_sorted(
        job.tables["innings_states"].read(), "score", "overs", "run_rate"
    ) == [(15, "1.4", 9.0)]


def test_stream_with_new_checkpoint_is_rejected_without_data_loss(spark, tmp_path):
    write_source(tmp_path / "inbox" / "a.parquet", "live_balls", [ball(1, 1, 0, 1)])
    stream = file_stream(spark, tmp_path / "inbox", "live_balls")
    job = balls.LiveBalls(spark, tmp_path, views=())
    job.catch_up(stream)
    write_source(tmp_path / "inbox" / "b.parquet", "live_balls", [ball(1, 1, 0, 2)])

    new_checkpoint_job = balls.LiveBalls(spark, tmp_path, views=())
    new_checkpoint_job.name = "another_checkpoint"
    with pytest.raises(StreamingQueryException, match="checkpoint may have been lost"):
        new_checkpoint_job.catch_up(stream)
    job.catch_up(stream)
    assert collect_sorted(job.balls.read(), "ball_in_over") == [(1,), (2,)]


def test_feed_rate_deduplicates_lines_across_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, mtime in (("a.jsonl", 1_800_000_000), ("b.jsonl", 1_800_000_100)):
        (tmp_path / "inbox" / name).write_text("{}")
        os.utime(tmp_path / "inbox" / name, (mtime, mtime))
    job = messages.FeedRate(spark, tmp_path)
    job.catch_up(event_log_stream(spark, tmp_path / "inbox"))
    assert collect_sorted(job.read(), "message_count") == [(1,)]
