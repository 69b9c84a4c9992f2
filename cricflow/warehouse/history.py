"""Incrementally load new ball files and combine live balls with historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cricflow.functions.cricket import BALL_KEY
from cricflow.functions.numeric import flag
from cricflow.operators.combine import union_all
from cricflow.operators.selection import keep_first
from cricflow.operators.skew import broadcast_if_small
from cricflow.session import checkpoint, run_in_parallel
from cricflow.sources.feed import file_stream
from cricflow.sources.schemas import RUNS_COLUMNS, SOURCE_COLUMNS, ddl
from cricflow.sources.store import TableStore
from cricflow.sources.upsert import UpsertTable
from cricflow.streaming.job import StreamJob
from cricflow.warehouse.silver import BALL_NAME_COLUMNS

BALL_COLUMNS = [*BALL_KEY, "row_id", *BALL_NAME_COLUMNS, *RUNS_COLUMNS]

_COMBINED_COLUMNS = {
    **{name: SOURCE_COLUMNS["deliveries"][name] for name in ["row_id", *BALL_COLUMNS]},
    "is_wicket": "int",
    "wicket_kind": "string",
    "wicket_player_out": "string",
}


def first_copies(balls: DataFrame) -> DataFrame:
    """Drop rows with a null key column and deduplicate by ball key, keeping the earliest row."""
    return keep_first(balls.dropna(subset=BALL_KEY), BALL_KEY)


class HistoryLoader(StreamJob):
    """Upserts ball files into the raw ball table, keeping the earliest row per ball key."""

    name = "history_load"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        columns = {name: SOURCE_COLUMNS["deliveries"][name] for name in BALL_COLUMNS}
        schema = f"{ddl(columns)}, source string, status string, ingested_at timestamp"
        self.balls = UpsertTable(
            spark, f"{folder}/raw_deliveries", schema, BALL_KEY, clustered_by="match_id"
        )
        self.rejected = UpsertTable(
            spark, f"{folder}/rejected_deliveries", schema, ["row_id"], insert_only=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert rows with a complete ball key and write the rest to the rejected table."""
        has_null_key = F.greatest(*[F.isnull(column) for column in BALL_KEY])
        staged = batch.select(
            *BALL_COLUMNS,
            F.lit("batch").alias("source"),
            F.when(has_null_key, "failed").otherwise("pending").alias("status"),
            F.current_timestamp().alias("ingested_at"),
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            return keep_first(df, BALL_KEY, ["row_id", "ingested_at"])

        run_in_parallel(
            self.spark,
            lambda: self.balls.merge(
                staged.filter(~has_null_key), deduplicate, batch_id
            ),
            lambda: self.rejected.insert_new(
                staged.filter(has_null_key).distinct(), batch_id
            ),
        )


def load_new_ball_files(
    spark: SparkSession, input_dir: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Load unprocessed ball files from ``input_dir`` and return the raw ball table."""
    loader = HistoryLoader(spark, folder)
    loader.catch_up(file_stream(spark, input_dir, "deliveries", files_per_batch))
    return loader.balls.read()


class CombinedBalls:
    """Historical and live balls with a shared schema, stored separately by ``source``.

    Merging live balls reads only the affected matches and never rewrites the history. Both merging
    and storing a new history are idempotent, so they can be retried after an interruption.
    """

    _HISTORY = "combined_balls/batch"

    def __init__(self, store: TableStore):
        self._store = store
        path = f"{store.folder}/combined_balls/stream"
        self._live = UpsertTable(store.spark, path, ddl(_COMBINED_COLUMNS), BALL_KEY)

    def store_history(self, balls: DataFrame) -> None:
        """Overwrite the history with cleaned balls and delete live balls with matching keys."""
        self._store.replace(self._HISTORY, balls.select(*_COMBINED_COLUMNS))
        if self._live.version >= 0:
            self._fill_gaps(self._live.read())

    def merge_live(self, live_balls: DataFrame) -> None:
        """Upsert live balls whose keys are not in the history, keeping the earliest row per key."""
        null_string = F.lit(None).cast("string")
        aligned = live_balls.withColumns(
            {
                "is_wicket": flag(F.col("is_wicket")),
                "non_striker": null_string,
                "wicket_player_out": null_string,
            }
        )
        self._fill_gaps(aligned.select(*_COMBINED_COLUMNS))

    def read(self) -> DataFrame:
        """Return all balls, each tagged with its source."""
        sources = {
            "batch": self._store.read(self._HISTORY),
            "stream": self._live.read(),
        }
        return union_all(
            df.select(F.lit(source).alias("source"), "*")
            for source, df in sources.items()
        )

    def _fill_gaps(self, balls: DataFrame) -> None:
        match_ids = broadcast_if_small(
            checkpoint(balls.select("match_id").dropna().distinct())
        )
        history_keys = (
            self._store.read(self._HISTORY)
            .join(match_ids, "match_id", "semi")
            .select(*BALL_KEY)
        )
        candidates = first_copies(balls.unionByName(self._live.read(match_ids)))
        self._live.replace_groups(
            match_ids, candidates.join(history_keys.distinct(), BALL_KEY, "anti")
        )
