"""Write the star schema: a fact table and the dimensions it references."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cricflow.plans.tables import Tables
from cricflow.sources.store import TableStore
from cricflow.warehouse import facts


class StarSchema:
    """Builds a star schema from ``tables`` in ``store``, writing each dimension once, on demand."""

    def __init__(self, tables: Tables, store: TableStore):
        self._tables = tables
        self._store = store
        self._dimensions: dict[str, DataFrame] = {}

    def store_ball_facts(self) -> DataFrame:
        """Overwrite ``fact_ball_events`` and return it with its foreign keys resolved."""
        self._store_dimensions(facts.DIMENSION_KEYS)
        tables = self._tables
        fact_df = facts.build_ball_facts(
            tables.silver_deliveries,
            tables.silver_matches,
            tables.silver_sides,
            self._dimensions,
            tables.hot_matches(),
            tables.balls_with_copies,
        )
        stored_df = self._store.replace("fact_ball_events", fact_df)
        return facts.resolve_ids_by_match(stored_df, self._dimensions)

    def store_match_facts(self) -> DataFrame:
        """Overwrite ``fact_match_results`` and return it with its foreign keys resolved."""
        self._store_dimensions(["dim_teams", "dim_venues", "dim_dates"])
        tables = self._tables
        fact_df = facts.build_match_facts(
            tables.silver_matches,
            tables.silver_innings,
            tables.silver_sides,
            self._dimensions,
        )
        return facts.resolve_ids(
            self._store.replace("fact_match_results", fact_df), self._dimensions
        )

    def _store_dimensions(self, names: Iterable[str]) -> None:
        self._dimensions |= self._store.replace_all(
            {
                name: facts.with_surrogate_key(name, getattr(self._tables, name))
                for name in names
                if name not in self._dimensions
            }
        )
