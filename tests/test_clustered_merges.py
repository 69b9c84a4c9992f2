"""Test upserts into a table clustered by match ID."""

import pytest

from cricflow.operators.skew import HOT_KEY_ROWS
from cricflow.sources import upsert
from cricflow.sources.batch import create_small_df
from tests.support import collect_sorted, settings, count_shuffles_with_column
from tests.test_upsert import SCHEMA, add_up


@pytest.mark.parametrize("hot_rows", [3, 100])
def test_read_after_small_upsert_does_not_shuffle_table(
    spark, tmp_path, monkeypatch, hot_rows
):
    keys = ["match_id", "name"]
    table = upsert.UpsertTable(
        spark, str(tmp_path), SCHEMA, keys, clustered_by="match_id"
    )
    first_batch = [(1, "a", 1), (1, "a", 2), (2, "a", 1), (3, "a", None)]
    second_batch = [
        (1, "a", 4),
        (1, "b", 1),
        (1, "b", 1),
        (1, "c", 5),
        (2, "a", 0),
        (2, "b", 6),
    ]
    with settings(spark, {HOT_KEY_ROWS: hot_rows}):
        for batch in (first_batch, second_batch):
            table.merge(create_small_df(spark, batch, SCHEMA), add_up)
    changed_rows = [(1, "a", 7), (1, "b", 2), (1, "c", 5), (2, "b", 6)]
    expected = sorted([*changed_rows, (2, "a", 1), (3, "a", None)])
    assert collect_sorted(table.changes_after(0)) == changed_rows
    assert collect_sorted(table.read()) == expected
    assert count_shuffles_with_column(table.read(), "runs") == 0
    monkeypatch.setattr(upsert, "BROADCAST_ROWS", 1)
    assert collect_sorted(table.read()) == expected
