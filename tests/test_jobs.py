"""Test retries, failure handling and recovery in the scheduled jobs."""

import shutil
from collections import Counter

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from cricflow.analytics.queries import player_awards
from cricflow.catalog import get_all_queries
from cricflow.models.registry import WIN_MODEL, MissingModelError, ModelRegistry
from cricflow.plans import daily, load, weekly
from cricflow.plans.feature_store import build_features
from cricflow.sources.batch import SourceError, create_small_df
from cricflow.sources.schemas import MATCH_FILES
from tests.support import run_reference_sql, collect_sorted


class StubSteps:
    """Stub job steps to count calls and inject failures."""

    def __init__(self, monkeypatch):
        self._monkeypatch = monkeypatch
        self.calls = Counter()
        self.failures_left = Counter()

    def replace(self, target, name, replacement):
        def stub(*args):
            self.calls[name] += 1
            if self.failures_left[name]:
                self.failures_left[name] -= 1
                raise OSError(f"{name} broke")
            return replacement(*args)

        self._monkeypatch.setattr(target, name, stub)


@pytest.fixture
def steps(spark, monkeypatch):
    row_counts = [("match_features", 3), ("player_features", 4)]
    summary_df = create_small_df(
        spark, row_counts, "feature_set string, row_count long"
    )
    stubs = StubSteps(monkeypatch)
    stubs.replace(daily, "load_warehouse", lambda *_: summary_df)
    stubs.replace(daily, "build_features", lambda *_: summary_df)
    stubs.replace(weekly, "build_features", lambda *_: summary_df)
    return stubs


def test_load_fails_before_writing_when_source_is_missing(spark, small_dir, tmp_path):
    for name in MATCH_FILES[:-1]:
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    with pytest.raises(SourceError, match="player_of_match"):
        load.load_warehouse(spark, str(tmp_path), f"{tmp_path}/warehouse")
    assert not (tmp_path / "warehouse").exists()


def test_daily_refresh_retries_once_and_resumes_from_failed_step(
    spark, steps, tmp_path
):
    steps.replace(daily, "check_warehouse", lambda _: {"passed": 8, "failed": 0})
    steps.failures_left.update(load_warehouse=1, build_features=2)
    with pytest.raises(OSError, match="build_features"):
        daily.daily_refresh(spark, "unused", str(tmp_path))
    assert steps.calls == {"load_warehouse": 2, "build_features": 2}

    stages = collect_sorted(daily.daily_refresh(spark, "unused", str(tmp_path)))
    assert stages == [
        (1, "load", "ok", 7),
        (2, "features", "ok", 7),
        (3, "quality_gate", "ok", 8),
    ]
    assert steps.calls == {
        "load_warehouse": 2,
        "build_features": 3,
        "check_warehouse": 1,
    }


def test_model_promotion_requires_min_auc_and_is_idempotent(spark, steps, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))

    def retrain(auc):
        def fake_train_model(name, store, folder, settings):
            folder.save_report("metrics", {"rows": 9, "auc": auc})

        steps.replace(weekly, "train_model", fake_train_model)
        weekly.weekly_retrain(spark, str(tmp_path))
        return registry.stages(WIN_MODEL)

    retrain(0.59)
    with pytest.raises(MissingModelError):
        registry.production(WIN_MODEL)
    assert retrain(0.60) == {"production": "000002", "archived": []}
    assert retrain(0.50) == {"production": "000002", "archived": []}

    original_promote = ModelRegistry.promote

    def promote_then_fail(*args):
        original_promote(*args)
        raise InterruptedError

    steps.replace(ModelRegistry, "promote", promote_then_fail)
    with pytest.raises(InterruptedError):
        retrain(0.9)
    train_call_count = steps.calls["train_model"]
    steps.replace(ModelRegistry, "promote", original_promote)
    assert retrain(0.9) == {"production": "000004", "archived": ["000002"]}
    assert steps.calls["train_model"] == train_call_count
