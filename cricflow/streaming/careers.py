"""Load feed balls into the warehouse and incrementally update player career totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cricflow.functions.cricket import BALL_KEY, MAX_RUNS_OFF_BAT, run_rate, strike_rate
from cricflow.functions.numeric import flag
from cricflow.operators.combine import union_all
from cricflow.operators.selection import keep_first
from cricflow.operators.skew import broadcast_if_small
from cricflow.session import checkpoint, run_in_parallel
from cricflow.sources.batch import create_small_df
from cricflow.sources.feed import file_stream
from cricflow.sources.files import Journal
from cricflow.sources.schemas import BALL_EVENT_FIELDS, RUNS_COLUMNS, ddl
from cricflow.sources.store import TableStore
from cricflow.sources.upsert import UpsertTable
from cricflow.streaming.job import StreamJob
from cricflow.streaming.landing import FAILED, PENDING, PROCESSED, RawTable
from cricflow.streaming.messages import prepare_ball_messages
from cricflow.warehouse.players import aggregate_player_stats

_RAW_BALL_SCHEMA = f"message_id bigint, event_ts timestamp, {ddl(BALL_EVENT_FIELDS)}"
_DEAD_LETTER_SCHEMA = (
    "message_id bigint, reason string, payload string, ingested_at timestamp"
)


def process_new_feed_files(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the feed files that have arrived since the last call and return career totals."""
    job = FeedCareers(spark, warehouse_dir)
    job.catch_up(file_stream(spark, feed_dir, "feed_messages", files_per_batch))
    return job.totals.read()


class FeedCareers(StreamJob):
    """Extends a loaded warehouse with the first message for each ball key not in its history.

    Each batch recomputes only the matches with new messages, then the totals of players whose
    stats changed. A new warehouse load triggers a full refresh in the next batch.
    """

    name = "feed_careers"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        job_dir = f"{folder}/{self.name}"
        self._store = TableStore(spark, folder)
        self._histories = Journal(spark, f"{job_dir}/histories")
        self.raw = RawTable(
            spark, f"{job_dir}/raw_balls", _RAW_BALL_SCHEMA, "message_id"
        )
        self.failed = UpsertTable(
            spark,
            f"{job_dir}/failed",
            _DEAD_LETTER_SCHEMA,
            ["message_id"],
            insert_only=True,
        )

        empty_balls = _clean_feed_balls(create_small_df(spark, [], _RAW_BALL_SCHEMA))
        match_stats = _aggregate_match_stats(empty_balls)
        player_key = ["player_name"]
        self.balls = UpsertTable(
            spark, f"{job_dir}/balls", empty_balls.schema, ["match_id", "message_id"]
        )
        self.figures = UpsertTable(
            spark, f"{job_dir}/figures", match_stats.schema, [*player_key, "match_id"]
        )
        self.totals = UpsertTable(
            spark,
            f"{job_dir}/totals",
            _aggregate_career_totals(match_stats).schema,
            player_key,
        )

    def cleaned_balls(self) -> DataFrame:
        """Return the union of historical and feed balls; only feed balls have a ``message_id``."""
        return union_all([self._store.read("silver_deliveries"), self.balls.read()])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Land the messages, merge pending balls, update totals, and mark the balls processed."""
        parsed = checkpoint(prepare_ball_messages(batch))
        pending, _ = run_in_parallel(
            self.spark,
            lambda: self.raw.land(parsed.filter(F.col("status") == PENDING), batch_id),
            lambda: self.failed.insert_new(
                parsed.filter(F.col("status") == FAILED), batch_id
            ),
        )
        history, match_sources = self._store.read("silver_deliveries"), [pending]
        if self._history_is_new(batch_id):
            match_sources = [history, self.raw.read(), self.figures.read()]
        match_ids = union_all(df.select("match_id") for df in match_sources).distinct()
        match_ids = broadcast_if_small(checkpoint(match_ids))
        history = history.join(match_ids, "match_id", "semi")

        ball_key = F.struct(*BALL_KEY).alias("position")
        deduplicated = keep_first(
            self.raw.read(match_ids), BALL_KEY, ["message_id"]
        ).select("*", ball_key)
        unmatched = deduplicated.join(
            history.select(ball_key).distinct(), "position", "anti"
        )
        feed_balls = checkpoint(
            _clean_feed_balls(unmatched).select(*self.balls.columns)
        )
        self.balls.replace_groups(match_ids, feed_balls, batch_id)
        self.figures.replace_groups(
            match_ids,
            _aggregate_match_stats(union_all([history, feed_balls])),
            batch_id,
        )

        changes = self.figures.changes_after(self.totals.version, with_deleted=True)
        player_names = checkpoint(changes.select("player_name").distinct())
        self.totals.replace_groups(
            player_names,
            _aggregate_career_totals(self.figures.read(player_names)),
            batch_id,
        )
        self.raw.settle(pending, batch_id, F.lit(PROCESSED))

    def _history_is_new(self, batch_id: int) -> bool:
        """Return True until a full batch, not just a resumed one, has processed the current load."""
        last_load = self._histories.latest({})
        if not last_load or last_load["load_id"] != self._store.load_id:
            last_load = {
                "load_id": self._store.load_id,
                "new_until": self.balls.version + 1,
            }
            self._histories.append(last_load)
        return batch_id <= last_load["new_until"]


def _clean_feed_balls(balls: DataFrame) -> DataFrame:
    capped_runs = F.least("runs_batter", F.lit(MAX_RUNS_OFF_BAT))
    cleaned_columns = {
        "runs_batter": capped_runs,
        "is_wicket": flag(F.col("is_wicket")),
    }
    return balls.fillna(0, RUNS_COLUMNS).withColumns(cleaned_columns)


def _aggregate_match_stats(balls: DataFrame) -> DataFrame:
    # Avoid double-counting a ball that lists the same player as both batter and bowler.
    role_count = (
        F.when(F.col("batter") == F.col("bowler"), 2).otherwise(1).alias("roles")
    )
    player_stats = aggregate_player_stats(
        balls, "match_id", F.isnotnull("message_id").alias("is_feed"), role_count
    )
    ball_count = (F.col("balls_faced") + F.col("balls_bowled")) / F.col("roles")
    sum_columns = (
        "runs",
        "balls_faced",
        "balls_bowled",
        "runs_conceded",
        "wickets_taken",
    )
    return player_stats.groupBy("player_name", "match_id").agg(
        F.sum(F.when(F.col("is_feed"), ball_count.cast("long")).otherwise(0)).alias(
            "feed_balls"
        ),
        *[F.sum(name).alias(name) for name in sum_columns],
    )


def _aggregate_career_totals(match_stats: DataFrame) -> DataFrame:
    return match_stats.groupBy("player_name").agg(
        F.count("*").alias("matches_played"),
        F.sum("feed_balls").alias("feed_balls"),
        F.sum("runs").alias("total_runs"),
        F.sum("balls_faced").alias("balls_faced"),
        F.zeroifnull(F.max(F.when(F.col("balls_faced") > 0, F.col("runs")))).alias(
            "highest_score"
        ),
        strike_rate(F.sum("runs"), F.sum("balls_faced")).alias("strike_rate"),
        *[
            F.sum(name).alias(name)
            for name in ("balls_bowled", "runs_conceded", "wickets_taken")
        ],
        run_rate(F.sum("runs_conceded"), F.sum("balls_bowled")).alias("economy_rate"),
    )
