"""Read live sources (file streams, Kafka and JSON Lines logs) and parse their payloads."""

import re
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cricflow.functions.numeric import is_finite
from cricflow.sources import files
from cricflow.sources.batch import SourceError, number_in_file_order
from cricflow.sources.schemas import SOURCE_COLUMNS, ddl

BALL_TOPIC = "ball_events"
CONDITIONS_TOPIC = "venue_conditions"
TOPICS = (BALL_TOPIC, "match_state", "player_updates", CONDITIONS_TOPIC)

# Spark config key that limits the input bytes per micro-batch, and its default.
BYTES_PER_BATCH = "spark.cricflow.bytesPerBatch"
DEFAULT_BYTES_PER_BATCH = 16 << 30

_TYPICAL_MESSAGE_BYTES = 512
_MAX_KAFKA_PARTITIONS = 2**16
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Matches strings that Spark may have coerced from a JSON array, object, boolean or number.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[\[{"]|(?:true|false|[-+.\deE]+)\z)'


def file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table from a directory of Parquet files or from a single file."""
    reader = _build_rate_limited_reader(spark, path, files_per_batch).schema(
        ddl(SOURCE_COLUMNS[table])
    )
    # The file source treats a plain path as a directory; a glob can also match a single file.
    return reader.parquet(re.sub(r"([^/]+)/*\Z", r"{\1}", str(path)))


def path_stream(
    spark: SparkSession, folder: str, prefix: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new CSV or Parquet file at or under ``<folder>/<prefix>*``."""
    reader = _build_rate_limited_reader(spark, folder, files_per_batch).format(
        "binaryFile"
    )
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.{csv,parquet}")
    schema = "path string, modificationTime timestamp, length long, content binary"
    return reader.schema(schema).load(f"{folder}/{prefix}*").select("path")


def event_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ball events from a directory of JSON Lines files as feed messages.

    The message ID is a hash of the line, so a redelivered line gets the same ID.
    """
    return (
        _build_rate_limited_reader(spark, folder)
        .text(str(folder))
        .select(F.xxhash64("value").alias("message_id"), *_line_as_message())
    )


def kafka_stream(spark: SparkSession, bootstrap_servers: str) -> DataFrame:
    """Stream the feed's topics as feed messages; requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(TOPICS),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": max(
            _bytes_per_batch(spark) // _TYPICAL_MESSAGE_BYTES, 1
        ),
    }
    return kafka_messages(spark.readStream.format("kafka").options(**options).load())


def kafka_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to feed messages with unique IDs that increase with the offset."""
    topic_index = F.array_position(F.lit(list(TOPICS)), F.col("topic")) - 1
    base_id = F.col("offset") * len(TOPICS) + topic_index
    return kafka_df.select(
        (base_id * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias("message_id"),
        "topic",
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read ball events from JSON Lines files as feed messages, numbered in file order."""
    lines_df = spark.read.text(path).select(*_line_as_message())
    return number_in_file_order(lines_df, "message_id").select(
        *SOURCE_COLUMNS["feed_messages"]
    )


def with_payload_fields(messages_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add ``is_well_formed`` and a typed column for each top-level field of ``payload``.

    A payload is well formed if it is exactly one JSON object. A field is null if it is missing,
    has the wrong JSON type, or is a number its column type cannot represent; nothing is coerced.
    """
    string_fields = [name for name, dtype in fields.items() if dtype == "string"]
    double_fields = [name for name, dtype in fields.items() if dtype == "double"]

    def cast_fields(event: Column) -> Column:
        typed = [
            _cast_json_value(event[name], dtype).alias(name)
            for name, dtype in fields.items()
        ]
        return F.when(event.isNotNull(), F.struct(*typed))

    def reparse_if_needed(event: Column) -> Column:
        # Parsing directly to the target schema can fail on one mistyped field or coerce a number
        # to a string. Reparse only those payloads as variants, which preserve the JSON types.
        checks = [
            event[name].rlike(_MAYBE_NON_STRING_PATTERN) for name in string_fields
        ]
        checks += [~is_finite(event[name]) for name in double_fields]
        reparsed = _bind(
            _parse_json_object(dict.fromkeys(fields, "variant")), cast_fields
        )
        needs_reparse = reduce(or_, checks, event.isNull())
        return F.when(needs_reparse, reparsed).otherwise(event.dropFields("_seal"))

    # Explode a one-element array so the JSON is parsed once, not for every field and filter.
    parsed = F.explode(F.array(_bind(_parse_json_object(fields), reparse_if_needed)))
    event = F.col("_event")
    columns = {
        "is_well_formed": event.isNotNull(),
        **{name: event[name] for name in fields},
    }
    return messages_df.withColumn("_event", parsed).withColumns(columns).drop("_event")


def _bytes_per_batch(spark: SparkSession) -> int:
    return int(spark.conf.get(BYTES_PER_BATCH, str(DEFAULT_BYTES_PER_BATCH)))


def _build_rate_limited_reader(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataStreamReader:
    if not files.exists(spark, path):
        raise SourceError(f"Found nothing to stream at {path}")
    # By default, Spark ignores new files modified more than a week before the latest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _bytes_per_batch(spark))


def _line_as_message() -> list[Column]:
    return [
        F.lit(BALL_TOPIC).alias("topic"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
    ]


def _parse_json_object(fields: Mapping[str, str]) -> Column:
    """Parse ``payload`` into a struct, or null unless it is one JSON object that parses cleanly."""
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the payload
    # in an array followed by a sentinel and require exactly those two elements.
    token = F.hex(F.xxhash64("payload"))
    wrapped = F.concat(
        F.lit('{"parts":['), "payload", F.lit(',{"_seal":"'), token, F.lit('"}]}')
    )
    schema = f"parts array<struct<{ddl(fields)}, _seal string>>, unreadable string"

    def extract_payload(parsed: Column) -> Column:
        parts = parsed["parts"]
        is_single_object = (F.size(parts) == 2) & (F.get(parts, 1)["_seal"] == token)
        return F.when(parsed["unreadable"].isNull() & is_single_object, F.get(parts, 0))

    return _bind(F.from_json(wrapped, schema, _STRICT_JSON), extract_payload)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _cast_json_value(value: Column, dtype: str) -> Column:
    json_type = F.schema_of_variant(value)
    converted = value.try_cast(dtype)
    if dtype in ("string", "boolean"):
        return F.when(json_type == dtype.upper(), converted)
    double_value = value.try_cast("double")
    is_fractional = (json_type == "DOUBLE") | json_type.startswith("DECIMAL")
    is_lossless = is_finite(double_value) & (double_value == converted)
    return F.when((json_type == "BIGINT") | (is_fractional & is_lossless), converted)
