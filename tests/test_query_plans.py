"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from cricflow.catalog import get_all_queries
from tests.support import settings


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query_name: str) -> str:
        get_all_queries()[query_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("toss_advantage_by_venue")
    assert "EqualTo(gender,male)" in plan
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == ["row_id", "match_id", "gender", "venue", "toss_winner", "winner"]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("name", ["over_snapshots", "ball_progression"])
def test_cleaning_and_windows_shuffle_balls_only_once(
    spark, plan_of, name, broadcast_limit
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan_of(name))
    assert (
        sum(
            bool(re.search(r"\b(runs_total|runs|sum)#", columns))
            for columns in exchange_inputs
        )
        == 1
    )


@pytest.mark.parametrize("name", ["match_features", "venue_search"])
def test_queries_use_equi_joins_when_auto_broadcast_is_disabled(spark, plan_of, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(name)
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
