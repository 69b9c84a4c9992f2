import json
import shutil

import pytest

from cricflow.cli import main
from cricflow.quality.drift import MONITORED_FEATURES
from cricflow.sources.store import TableStore
from cricflow.streaming.messages import BallIngest
from cricflow.warehouse.history import CombinedBalls
from tests.awkward import ball
from tests.support import run_reference_sql, collect_sorted


def test_skips_retraining_without_drift(spark, tmp_path):
    features_df = spark.range(2).selectExpr(
        "id AS match_id",
        "make_date(2020 + 5 * id, 1, 1) AS match_date",
        *[f"1 AS {name}" for name in MONITORED_FEATURES],
    )
    tables = {
        "match_features": features_df.drop("match_date"),
        "silver_matches": features_df,
    }
    TableStore(spark, tmp_path).replace_all(tables)
    assert main(["retrain", str(tmp_path), "--if-drifted"]) == 0
    assert not (tmp_path / "runs").exists()


def test_ingest_deduplicates_event_log_lines(spark, tmp_path):
    # The last line is deliberately truncated.
    line = json.dumps(ball(1, 1, 0, 1), default=str)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "events.jsonl").write_text(f"{line}\n{line}\n{line[:20]}")
    assert (
        main(["live-feed", "ingest", f"{tmp_path}/inbox", str(tmp_path), "--lines"])
        == 0
    )
    ingested = collect_sorted(BallIngest(spark, tmp_path).read(), "status", "batter")
    assert ingested == [("failed", None), ("pending", "A Hill")]
