"""Ingest match state, player and venue condition messages from the feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cricflow.operators.combine import union_all
from cricflow.session import checkpoint, run_in_parallel
from cricflow.sources.schemas import ddl
from cricflow.sources.upsert import UpsertTable
from cricflow.streaming.job import StreamJob
from cricflow.streaming.landing import FAILED, PENDING
from cricflow.streaming.messages import parse_messages, with_timestamps

# Topic-specific fields, in addition to the common timestamp and match_id.
TOPIC_FIELDS = {
    "match_state": {"state": "string"},
    "player_updates": {"player": "string", "fit": "boolean"},
    "venue_conditions": {"venue": "string", "pitch": "string", "temperature": "double"},
}

# Each field is required only for topics whose schema includes it.
REQUIRED_FIELDS = ("match_id", "player")

_COMMON_COLUMNS = {
    "message_id": "bigint",
    "topic": "string",
    "status": "string",
    "reason": "string",
    "event_ts": "timestamp",
    "match_id": "bigint",
    "ingested_at": "timestamp",
}


class UpdateIngest(StreamJob):
    """Ingests each message once by topic, dead-lettering invalid ones with payload and reason."""

    name = "update_ingest"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)

        def create_table(name: str, fields: dict[str, str]) -> UpsertTable:
            schema = ddl(_COMMON_COLUMNS | fields)
            return UpsertTable(
                spark, f"{folder}/{name}", schema, ["message_id"], insert_only=True
            )

        all_fields = {
            name: data_type
            for fields in TOPIC_FIELDS.values()
            for name, data_type in fields.items()
        }
        self.pending = {
            topic: create_table(f"raw_{topic}", fields)
            for topic, fields in TOPIC_FIELDS.items()
        }
        self.failed = create_table("failed_updates", all_fields | {"payload": "string"})

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Parse each topic with its own schema and append messages not already stored."""
        parsed = checkpoint(
            with_timestamps(
                union_all(_parse_topic_messages(batch, topic) for topic in TOPIC_FIELDS)
            )
        )
        status = F.col("status")
        filters = {self.failed: status == FAILED}
        for topic, table in self.pending.items():
            filters[table] = (status == PENDING) & (F.col("topic") == topic)
        writes = [
            partial(sink.insert_new, parsed.filter(condition), batch_id)
            for sink, condition in filters.items()
        ]
        run_in_parallel(self.spark, *writes)

    def read(self) -> DataFrame:
        """Return all pending and failed messages; fields belonging to other topics are null."""
        return union_all(
            table.read() for table in (self.failed, *self.pending.values())
        )


def _parse_topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    fields = {"timestamp": "string", "match_id": "bigint", **TOPIC_FIELDS[topic]}
    required_fields = [name for name in REQUIRED_FIELDS if name in fields]
    return parse_messages(messages, topic, fields, required_fields)
