"""Streaming jobs on the raw feed: ball ingestion, live scoreboards and throughput metrics."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cricflow.functions.text import parse_utc_timestamp
from cricflow.operators.combine import union_all
from cricflow.operators.selection import keep_first, top_per_group
from cricflow.session import checkpoint, run_in_parallel
from cricflow.sources.feed import BALL_TOPIC, with_payload_fields
from cricflow.sources.schemas import BALL_EVENT_FIELDS, ddl
from cricflow.sources.upsert import UpsertTable
from cricflow.streaming.job import StreamJob
from cricflow.streaming.landing import FAILED, PENDING

# A ball message fails validation if any of these fields is missing.
REQUIRED_FIELDS = {"match_id": "bigint", "over_number": "int", "ball_in_over": "int"}

# Scoreboard state reported by the producer in every ball message.
REPORTED_FIELDS = {
    "batting_team": "string",
    "bowling_team": "string",
    "score": "int",
    "wickets": "int",
    "run_rate": "double",
    "target": "int",
    "match_complete": "boolean",
}

RECENT_EVENTS = 5


def parse_messages(
    messages: DataFrame,
    topic: str,
    fields: Mapping[str, str],
    required_fields: Iterable[str],
) -> DataFrame:
    """Deduplicate and parse a topic's messages, adding a ``status`` and a failure ``reason``."""
    by_message = messages.filter(F.col("topic") == topic).groupBy("message_id", "topic")
    deduplicated = by_message.agg(F.max("payload").alias("payload"))
    is_incomplete = reduce(or_, map(F.isnull, required_fields))
    reason = F.when(~F.col("is_well_formed"), "malformed").when(
        is_incomplete, "missing_field"
    )
    status = F.when(reason.isNull(), PENDING).otherwise(FAILED)
    return with_payload_fields(deduplicated, fields).withColumns(
        {"status": status, "reason": reason}
    )


def parse_ball_messages(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Apply ``parse_messages`` to the ball topic, extracting the required and given fields."""
    return parse_messages(
        messages, BALL_TOPIC, {**REQUIRED_FIELDS, **fields}, REQUIRED_FIELDS
    )


def with_timestamps(parsed: DataFrame) -> DataFrame:
    """Add event and ingestion timestamps, keeping the payload only for failed messages."""
    return parsed.withColumns(
        {
            "event_ts": parse_utc_timestamp("timestamp"),
            "ingested_at": F.current_timestamp(),
            "payload": F.when(F.col("status") == FAILED, F.col("payload")),
        }
    ).drop("timestamp", "is_well_formed")


def prepare_ball_messages(messages: DataFrame) -> DataFrame:
    """Parse all ball event fields and add timestamps for the landing tables."""
    return with_timestamps(
        parse_ball_messages(messages, {"timestamp": "string", **BALL_EVENT_FIELDS})
    )


class BallIngest(StreamJob):
    """Ingests each ball message once, dead-lettering invalid ones with their payload and reason."""

    name = "ball_ingest"

    _COLUMNS = {
        "message_id": "bigint",
        "status": "string",
        "reason": "string",
        "source": "string",
        "event_ts": "timestamp",
        **BALL_EVENT_FIELDS,
        "ingested_at": "timestamp",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        create_table = partial(
            UpsertTable, spark, keys=["message_id"], insert_only=True
        )
        schema = ddl(self._COLUMNS)
        self.pending = create_table(f"{folder}/raw_ball_events", schema)
        self.failed = create_table(
            f"{folder}/failed_messages", f"{schema}, payload string"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Parse the batch, add ingestion metadata, and append messages not already stored."""
        parsed = checkpoint(prepare_ball_messages(batch)).withColumn(
            "source", F.lit("stream")
        )
        run_in_parallel(
            self.spark,
            lambda: self.pending.insert_new(
                parsed.filter(F.col("status") == PENDING), batch_id
            ),
            lambda: self.failed.insert_new(
                parsed.filter(F.col("status") == FAILED), batch_id
            ),
        )

    def read(self) -> DataFrame:
        """Return all ingested messages, both pending and failed."""
        return union_all([self.pending.read(), self.failed.read()])


class LiveBoard(StreamJob):
    """Keeps each match's last five messages in playing order, regardless of arrival order."""

    name = "live_board"

    _ORDER = {
        "innings_number": "int",
        "over_number": "int",
        "ball_in_over": "int",
        "message_id": "bigint",
    }
    _EVENT = {**_ORDER, **REPORTED_FIELDS}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"match_id bigint, recent array<struct<{ddl(self._EVENT)}>>"
        self.boards = UpsertTable(spark, f"{folder}/live_board", schema, ["match_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch's valid messages into each match's scoreboard."""
        events = parse_ball_messages(
            batch, {"innings_number": "int", **REPORTED_FIELDS}
        )
        updates = events.filter(F.col("status") == PENDING).select(
            "match_id", F.array(F.struct(*self._EVENT)).alias("recent")
        )
        self.boards.merge(updates, self._latest_events, batch_id)

    def read(self) -> DataFrame:
        """Return each match's status, latest reported state and recent message ids."""
        latest_event = F.element_at("recent", -1)
        return self.boards.read().select(
            "match_id",
            F.when(latest_event["match_complete"], "completed")
            .otherwise("live")
            .alias("status"),
            *[
                latest_event[name].alias(name)
                for name in ("batting_team", "bowling_team", "score", "wickets")
            ],
            F.concat_ws(
                ".", latest_event["over_number"], latest_event["ball_in_over"]
            ).alias("overs"),
            latest_event["run_rate"].alias("run_rate"),
            latest_event["target"].alias("target"),
            F.col("recent.message_id").alias("recent_message_ids"),
        )

    def _latest_events(self, scoreboards: DataFrame) -> DataFrame:
        events = scoreboards.select("match_id", F.inline("recent")).distinct()
        latest_first = [F.desc(name) for name in self._ORDER]
        return (
            top_per_group(events, ["match_id"], latest_first, RECENT_EVENTS)
            .groupBy("match_id")
            .agg(F.sort_array(F.collect_list(F.struct(*self._EVENT))).alias("recent"))
        )


class FeedRate(StreamJob):
    """Counts messages per topic in one-minute arrival windows, deduplicating redeliveries."""

    name = "feed_rate"

    _MINUTE = ["window_start", "topic"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = UpsertTable(
            spark,
            f"{folder}/seen_messages",
            "message_id bigint, topic string, received_at timestamp",
            ["message_id"],
            insert_only=True,
        )
        self.minutes = UpsertTable(
            spark,
            f"{folder}/feed_minutes",
            "topic string, window_start timestamp, "
            "message_count bigint, last_received_at timestamp",
            self._MINUTE,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Record previously unseen messages and add only those to the window counts."""
        deduplicated = keep_first(
            batch.select(*self.seen.columns), ["message_id"], ["received_at"]
        )
        self.seen.insert_new(deduplicated, batch_id)
        new_counts = self.seen.changes_after(self.minutes.version).select(
            "topic",
            F.window("received_at", "1 minute")["start"].alias("window_start"),
            F.lit(1).alias("message_count"),
            F.col("received_at").alias("last_received_at"),
        )
        self.minutes.merge(new_counts, self._add_up, batch_id)

    def read(self) -> DataFrame:
        """Return the message count, throughput and latest arrival time per topic and minute."""
        return self.minutes.read().select(
            "topic",
            "window_start",
            "message_count",
            (F.col("message_count") / 60).alias("messages_per_second"),
            "last_received_at",
        )

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._MINUTE).agg(
            F.sum("message_count").alias("message_count"),
            F.max("last_received_at").alias("last_received_at"),
        )
