"""Streaming job that maintains a deduplicated live ball table and its materialized views."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cricflow.functions.cricket import BALL_KEY, INNINGS_KEY
from cricflow.session import checkpoint, run_in_parallel
from cricflow.sources.batch import create_small_df
from cricflow.sources.schemas import SOURCE_COLUMNS, ddl
from cricflow.sources.upsert import UpsertTable
from cricflow.streaming import scoring
from cricflow.streaming.job import StreamJob
from cricflow.warehouse.history import first_copies

_BALL_SCHEMA = ddl({**dict.fromkeys(BALL_KEY), **SOURCE_COLUMNS["live_balls"]})


class MaterializedView(NamedTuple):
    """A persisted view whose rows for each match depend only on that match's balls."""

    name: str
    keys: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]


INNINGS_STATES = MaterializedView("innings_states", INNINGS_KEY, scoring.innings_states)
RUNNING_TOTALS = MaterializedView("running_totals", BALL_KEY, scoring.running_totals)
MATCH_RESULTS = MaterializedView("match_results", ["match_id"], scoring.match_results)
PLAYER_INNINGS = MaterializedView(
    "player_innings", [*INNINGS_KEY, "player_name"], scoring.player_innings
)
SCOREBOARD_VIEWS = (INNINGS_STATES, RUNNING_TOTALS, MATCH_RESULTS, PLAYER_INNINGS)


def win_probability_view(
    model: PipelineModel | None, performance: DataFrame
) -> MaterializedView:
    """Build the win probability view, using a snapshot of team win rates taken at job start."""
    win_rates = checkpoint(performance.select("team_name", "win_pct"))
    compute = partial(scoring.win_probabilities, model=model, performance=win_rates)
    return MaterializedView("win_probabilities", BALL_KEY, compute)


class LiveBalls(StreamJob):
    """Deduplicates live balls, keeping the earliest record, and refreshes the given views.

    Each batch recomputes the views only for matches whose balls changed, so a late or corrected
    ball updates every total, result and probability that depends on it.
    """

    name = "live_balls"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        views: Sequence[MaterializedView] = SCOREBOARD_VIEWS,
    ):
        super().__init__(spark, folder)
        self.balls = UpsertTable(spark, f"{folder}/live_balls", _BALL_SCHEMA, BALL_KEY)
        self._views = list(views)
        empty_balls = create_small_df(spark, [], _BALL_SCHEMA)
        self.tables = {
            name: UpsertTable(
                spark, f"{folder}/{name}", compute(empty_balls).schema, keys
            )
            for name, keys, compute in views
        }

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the batch's balls, then refresh the views for the matches that changed."""
        self.balls.merge(batch, first_copies, batch_id)
        # View versions can differ after an interrupted batch or when a view is added to the job.
        views_by_version: dict[int, list[MaterializedView]] = {}
        for view in self._views:
            views_by_version.setdefault(self.tables[view.name].version, []).append(view)
        for version, views in views_by_version.items():
            if version < batch_id:
                self._refresh(views, version, batch_id)

    def _refresh(
        self, views: Sequence[MaterializedView], version: int, batch_id: int
    ) -> None:
        changed_matches = (
            self.balls.changes_after(version).select("match_id").distinct()
        )
        if version < 0:
            balls = self.balls.read()
        else:
            changed_matches = checkpoint(changed_matches)
            balls = checkpoint(self.balls.read(changed_matches))
        refresh_tasks = [
            partial(
                self.tables[name].replace_groups,
                changed_matches,
                compute(balls),
                batch_id,
            )
            for name, _, compute in views
        ]
        run_in_parallel(self.spark, *refresh_tasks)
