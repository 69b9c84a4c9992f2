from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cricflow.session import get_shared_folder
from cricflow.sources import files, upsert
from cricflow.sources.batch import create_small_df
from tests.support import collect_sorted

SCHEMA = "match_id bigint, name string, runs bigint"


@pytest.fixture
def table(spark, tmp_path):
    return upsert.UpsertTable(spark, str(tmp_path), SCHEMA, ["match_id", "name"])


def add_up(rows):
    return rows.groupBy("match_id", "name").agg(F.sum("runs").alias("runs"))


def test_merge_is_idempotent_for_replayed_version(spark, table):
    batch_df = create_small_df(spark, [(1, "a", 2), (1, "a", 3)], SCHEMA)
    assert collect_sorted(table.read()) == []
    for version in (0, 0, 1, 1):
        table.merge(batch_df, add_up, version)
    with pytest.raises(ValueError, match="checkpoint"):
        table.merge(batch_df, add_up, 0)
    assert collect_sorted(table.read()) == [(1, "a", 10)]


def test_replace_groups_writes_only_changed_rows(spark, table):
    table.insert_new(
        create_small_df(spark, [(1, "a", 1), (1, "b", None), (2, "a", 1)], SCHEMA)
    )
    group_keys_df = create_small_df(spark, [[1]], "match_id bigint")
    table.replace_groups(
        group_keys_df, create_small_df(spark, [(1, "b", None), (1, "c", 5)], SCHEMA)
    )
    assert collect_sorted(table.read()) == [(1, "b", None), (1, "c", 5), (2, "a", 1)]
    assert collect_sorted(table.changes_after(0)) == [(1, "c", 5)]


def test_interrupted_merge_leaves_table_unchanged(spark, table, monkeypatch):
    batch_df = create_small_df(spark, [(1, "a", 1)], SCHEMA)
    table.merge(batch_df, add_up)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_json", raise_interrupted)
        table.merge(batch_df, add_up)
    assert collect_sorted(table.read()) == [(1, "a", 1)]
    table.merge(batch_df, add_up)
    assert collect_sorted(table.read()) == [(1, "a", 2)]


def test_rewrites_limit_folder_count_and_preserve_deletes(spark, table, monkeypatch):
    monkeypatch.setattr(upsert, "FOLDERS_PER_REWRITE", 2)
    group_keys_df = create_small_df(spark, [[1]], "match_id bigint")
    table.insert_new(create_small_df(spark, [(1, "first", 0), (2, "kept", 0)], SCHEMA))
    for name in ("second", "third", "fourth"):
        table.replace_groups(
            group_keys_df, create_small_df(spark, [(1, name, 0)], SCHEMA)
        )
    assert collect_sorted(table.read()) == [(1, "fourth", 0), (2, "kept", 0)]
    assert collect_sorted(table.changes_after(2)) == [(1, "fourth", 0)]
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 1


def test_compaction_preserves_rows_and_version_and_reports_unused_folders(spark, table):
    for runs in (1, 2):
        table.merge(
            create_small_df(spark, [(1, "a", runs), (runs, "b", 1)], SCHEMA), add_up
        )
    rows_before = collect_sorted(table.read())
    assert table.unused_folders() == []
    table.compact()
    assert (collect_sorted(table.read()), table.version) == (rows_before, 1)
    unused = table.unused_folders()
    assert len(unused) == 2
    assert not any(
        folder in path for folder in unused for path in table.read().inputFiles()
    )


@pytest.mark.parametrize("clustered_by", [None, "match_id"])
def test_writes_leave_no_full_row_checkpoints_or_temp_files(spark, table, clustered_by):
    table = upsert.UpsertTable(
        spark, table.path, SCHEMA, table.keys, clustered_by=clustered_by
    )
    group_keys_df = create_small_df(spark, [[1]], "match_id bigint")
    with patch.object(upsert, "checkpoint", wraps=upsert.checkpoint) as checkpoint_spy:
        table.insert_new(create_small_df(spark, [(1, "a", 1), (2, "a", 1)], SCHEMA))
        table.insert_new(create_small_df(spark, [(1, "b", 2), (2, "a", 2)], SCHEMA))
        table.replace_groups(
            group_keys_df, create_small_df(spark, [(1, "b", 3)], SCHEMA)
        )
    assert collect_sorted(table.read()) == [(1, "b", 3), (2, "a", 1)]
    assert not any(
        "runs" in call.args[0].columns for call in checkpoint_spy.call_args_list
    )
    assert not any(
        "temporary" in name
        for name in files.list_names(spark, get_shared_folder(spark))
    )
