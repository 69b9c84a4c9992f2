"""The tables of a data folder and how each derives from the others."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cricflow.analytics import batting
from cricflow.features import form, overs
from cricflow.features import players as player_inputs
from cricflow.operators.skew import find_hot_keys, skew_join
from cricflow.session import checkpoint, run_in_parallel
from cricflow.sources.batch import read_source
from cricflow.sources.scratch import columnar_checkpoint
from cricflow.sources.store import TableStore
from cricflow.warehouse import dimensions, players, silver, teams


def _table(derive: Callable[["Tables"], DataFrame]) -> property:
    """A table that is read if the folder stores it, and otherwise derived."""
    name = derive.__name__

    def get(tables: "Tables") -> DataFrame:
        if name not in tables.frames:
            stored = tables.store.has(name)
            tables.frames[name] = tables.store.read(name) if stored else derive(tables)
        return tables.frames[name]

    return property(get, doc=derive.__doc__)


class Tables:
    """Lazy access to every warehouse and feature table of a folder.

    On a folder of source files each table is a plan over those files. On a folder that the load
    and feature jobs have written, it is the stored table, so reports skip the cleaning. A table
    that a later load has outdated is derived afresh.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = TableStore(spark, folder)
        self.frames: dict[str, DataFrame] = {}
        self._pinned: set[str] = set()

    def source(self, name: str) -> DataFrame:
        """A raw source table."""
        if name not in self.frames:
            self.frames[name] = read_source(self.spark, self.store.source_dir, name)
        return self.frames[name]

    def pin(self, *names: str) -> "Tables":
        """Compute the named tables now, side by side, for a caller that reads them repeatedly."""
        due = [name for name in names if not self._is_at_hand(name)]
        if {"agg_player_batting", "agg_player_bowling"} <= set(due):
            self.pin("career_subtotals")
        # Balls repeat the same few names, and no reader wants all of their many columns.
        keepers = {"silver_deliveries": columnar_checkpoint}
        steps = [
            partial(keepers.get(name, checkpoint), getattr(self, name)) for name in due
        ]
        self.frames.update(zip(due, run_in_parallel(self.spark, *steps)))
        self._pinned.update(due)
        return self

    def careers(self) -> tuple[DataFrame, DataFrame]:
        """The batting and the bowling careers, which share one pass over the balls if derived."""
        if not self.store.has("agg_player_batting"):
            self.pin("career_subtotals")
        return self.agg_player_batting, self.agg_player_bowling

    def hot_matches(self) -> DataFrame | None:
        """The ids of the matches with too many balls for one task, if there are any."""
        stored = self.store.has("silver_deliveries")
        return find_hot_keys(
            self.silver_deliveries if stored else self.source("deliveries"), "match_id"
        )

    def _is_at_hand(self, name: str) -> bool:
        return name in self._pinned or self.store.has(name)

    @_table
    def match_ids(self) -> DataFrame:
        """The ids of the warehouse's matches; finding them needs no cleaning."""
        stored = self._is_at_hand("silver_matches")
        return silver.get_mens_match_ids(
            self.silver_matches if stored else self.source("matches")
        )

    @_table
    def balls(self) -> DataFrame:
        """Cleaned balls for readers that need no dismissals."""
        if self._is_at_hand("silver_deliveries"):
            return self.silver_deliveries
        return silver.clean_balls(self.source("deliveries"), self.match_ids)

    @_table
    def balls_with_copies(self) -> DataFrame:
        """Balls for readers that only ask who played; copies change nothing there and may stay."""
        if self._is_at_hand("silver_deliveries"):
            return self.silver_deliveries
        return skew_join(self.source("deliveries"), self.match_ids, "match_id")

    @_table
    def silver_matches(self) -> DataFrame:
        """Cleaned matches."""
        return silver.clean_matches(self.source("matches"))

    @_table
    def silver_deliveries(self) -> DataFrame:
        """Cleaned balls with their dismissals."""
        return silver.clean_balls(
            self.source("deliveries"), self.match_ids, self.source("wickets")
        )

    @_table
    def silver_innings(self) -> DataFrame:
        """Cleaned innings."""
        return silver.clean_innings(self.source("innings"), self.match_ids)

    @_table
    def silver_sides(self) -> DataFrame:
        """The teams of each match."""
        return silver.clean_sides(self.source("match_teams"), self.match_ids)

    @_table
    def dim_teams(self) -> DataFrame:
        """The team dimension."""
        return dimensions.teams(self.silver_sides)

    @_table
    def dim_players(self) -> DataFrame:
        """The player dimension."""
        return dimensions.build_dim_players(self.balls_with_copies)

    @_table
    def dim_venues(self) -> DataFrame:
        """The ground dimension."""
        return dimensions.build_dim_venues(self.silver_matches, self.silver_innings)

    @_table
    def dim_dates(self) -> DataFrame:
        """The date dimension."""
        return dimensions.build_dim_dates(self.silver_matches)

    @_table
    def career_subtotals(self) -> DataFrame:
        """The per-match figures behind both careers."""
        return players.career_subtotals(self.silver_deliveries)

    @_table
    def agg_player_batting(self) -> DataFrame:
        """Batting careers."""
        return players.aggregate_batting_careers(
            self.career_subtotals, self.silver_matches
        )

    @_table
    def batting_totals(self) -> DataFrame:
        """Batting careers for readers that need no form index."""
        if self.store.has("agg_player_batting"):
            return self.agg_player_batting
        return players.aggregate_batting_careers(self.career_subtotals)

    @_table
    def agg_player_bowling(self) -> DataFrame:
        """Bowling careers."""
        return players.aggregate_bowling_careers(self.career_subtotals)

    @_table
    def agg_team_performance(self) -> DataFrame:
        """Team records."""
        return teams.aggregate_team_performance(
            self.silver_sides, self.silver_matches, self.silver_innings
        )

    @_table
    def batting_cards(self) -> DataFrame:
        """Every batter's place and runs in each innings."""
        return batting.batting_cards(self.balls, self.hot_matches())

    @_table
    def over_snapshots(self) -> DataFrame:
        """The state of each innings after every over."""
        return overs.over_snapshots(self.silver_deliveries)

    @_table
    def match_features(self) -> DataFrame:
        """Training rows of the win and score models."""
        self.pin("silver_matches")
        return overs.match_features(
            self.over_snapshots,
            self.silver_matches,
            self.agg_team_performance,
            self.dim_venues,
        )

    @_table
    def player_features(self) -> DataFrame:
        """Training rows of the playing-style model."""
        return player_inputs.player_features(*self.careers())

    @_table
    def extra_match_features(self) -> DataFrame:
        """What is known about the opponent and the ground, per over."""
        return overs.build_history_features(
            self.over_snapshots,
            self.silver_matches,
            self.silver_innings,
            self.silver_sides,
            self.agg_team_performance,
        )

    @_table
    def over_form_features(self) -> DataFrame:
        """The form of team, batter and bowler, per over."""
        self.pin("silver_deliveries", "silver_matches")
        return form.build_over_form_features(
            self.over_snapshots,
            self.silver_deliveries,
            self.silver_matches,
            self.silver_sides,
            self.source("player_profiles"),
        )
