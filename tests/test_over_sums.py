"""Test aggregation of balls into overs using synthetic data."""

import re

from cricflow.features.overs import over_snapshots
from cricflow.sources.batch import create_small_df
from tests.support import collect_sorted

SCHEMA = (
    "row_id long, match_id long, innings_number int, over_number int, batting_team string,"
    " runs_total int, is_wicket int"
)


def test_over_snapshots_use_hash_aggregation(spark, capsys):
    balls = [(2, 1, 1, 0, "A", 4, 0), (1, 1, 1, 0, "B", 1, 1), (3, 1, 2, 0, None, 6, 0)]
    snapshots_df = over_snapshots(create_small_df(spark, balls, SCHEMA))
    snapshots_df.explain()
    assert re.findall(
        r"(\w+)Aggregate.*partial_sum\(runs_total", capsys.readouterr().out
    ) == ["Hash"]
    columns = [
        "innings_number",
        "batting_team",
        "current_score",
        "current_wickets",
        "target",
    ]
    assert collect_sorted(snapshots_df, *columns) == [
        (1, "B", 5, 1, 0),
        (2, None, 6, 0, 6),
    ]
