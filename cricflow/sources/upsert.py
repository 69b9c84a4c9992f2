"""A merge-on-read Parquet sink for ``foreachBatch`` and other incremental upserts.

A merge writes only changed rows to a new segment directory, then commits that segment to the
table's manifest. Readers take the latest committed version of each key. As a result, interrupted
merges are invisible, replayed batches are skipped, and a batch's cost scales with the rows it
affects rather than the table size. Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cricflow.operators.combine import union_all
from cricflow.operators.selection import build_pruning_filter, keep_first
from cricflow.operators.skew import (
    BROADCAST_ROWS,
    Step,
    broadcast_if_small,
    apply_by_key,
)
from cricflow.session import apply_defaults, checkpoint
from cricflow.sources.batch import create_small_df
from cricflow.sources.files import Journal, list_names
from cricflow.sources.scratch import scratch_table

# Tiered compaction: this many segments at the same level are compacted into one, so the number
# of segments to read grows logarithmically with the number of batches.
FOLDERS_PER_REWRITE = 16

VERSION = "_version"
_DELETED = "_deleted"
_KEY_CONFLICT = "_contested"

# Spark local property holding a micro-batch's query ID, which is persisted in the checkpoint.
_STREAM_ID = "sql.streaming.queryId"


class _Segment(NamedTuple):
    """A directory of changes up to ``version``; ``rewrites`` is its compaction level.

    If ``only_adds`` is set, the segment shares no keys with earlier segments.
    """

    name: str
    version: int
    rewrites: int
    stream: str | None = None
    only_adds: bool = False


class IncompatibleBatchError(ValueError):
    """A batch ID is incompatible with the table's version history."""


class UpsertTable:
    """A table with one row per key. Keys are non-null, and files are sorted by key for pruning.

    Every write takes an optional ``version``, normally the stream's batch ID, which defaults to
    the next version. Replaying the latest version is a no-op. Batch IDs reset with a new
    checkpoint, so a table rejects batches from any other stream. An ``insert_only`` table must
    be written only with ``insert_new`` and is read without a shuffle. Other tables are also read
    without a shuffle until a write overlaps existing keys.

    For fixed-width keys, ``clustered_by`` names a key column that groups similar rows, such as
    the balls of a match. Co-locating them in shuffles and files greatly improves compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        insert_only: bool = False,
        clustered_by: str | None = None,
    ):
        apply_defaults(spark)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema.toNullable()
        self.columns = list(schema.names)
        self._insert_only = insert_only
        self._clustered_by = clustered_by
        self._published = Journal(spark, f"{path}/published")
        self._stored_schema = (
            schema.toNullable().add(VERSION, "long").add(_DELETED, "boolean")
        )
        self._stored_schema.add(_KEY_CONFLICT, "boolean")

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if nothing has been committed."""
        return max((segment.version for segment in self._folders()), default=-1)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a semi join with ``keys_df``.

        ``keys_df`` must contain only key columns or columns that are immutable for a key.
        """
        segments = self._folders()
        rows = self._scan(segments, keys_df)
        update_segments = [segment for segment in segments[1:] if not segment.only_adds]
        if update_segments and not self._insert_only:
            rows = self._current(rows, update_segments)
        return rows.filter(~F.col(_DELETED)).select(*self.columns)

    def changes_after(self, version: int, with_deleted: bool = False) -> DataFrame:
        """Return the rows written after ``version``; a key may appear more than once."""
        rows = self._scan(
            [segment for segment in self._folders() if segment.version > version]
        )
        rows = rows.filter(F.col(VERSION) > version)
        return (rows if with_deleted else rows.filter(~F.col(_DELETED))).select(
            *self.columns
        )

    def only_added_after(self, version: int) -> bool:
        """Return whether all writes after ``version`` are known to be append-only."""
        return all(
            segment.only_adds
            for segment in self._folders()
            if segment.version > version
        )

    def put(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows``, which must be unique by key, without reading existing rows."""
        if (new_version := self._due(version)) is not None:
            self._publish(rows, new_version)

    def insert_new(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert ``rows``, which must be unique by key, skipping keys that already exist."""
        if (new_version := self._due(version)) is None:
            return
        with ExitStack() as stack:
            if self.version >= 0:
                rows = stack.enter_context(scratch_table(rows.select(*self.columns)))
                # Use a sort-merge join: compressed file size is a poor estimate of broadcast size.
                incoming_keys_df = rows.select(*self.keys).hint("merge")
                existing_keys_df = checkpoint(
                    self.read(incoming_keys_df).select(*self.keys)
                )
                if not existing_keys_df.isEmpty():
                    rows = rows.join(
                        existing_keys_df.hint("merge"), self.keys, "left_anti"
                    )
            self._publish(rows, new_version)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Merge rows into the table; ``combine`` must reduce its input to one row per key.

        A clustered table may skip ``combine`` for keys that have only one row.
        """
        if (new_version := self._due(version)) is None:
            return
        if self.version < 0:
            self._publish(self._clustered(rows, combine), new_version)
            return
        is_stored = F.col(VERSION) < new_version
        flag = partial(self._with_rivals, version=new_version)

        def combine_and_flag(df: DataFrame) -> DataFrame:
            combined_df = combine(df.filter(~is_stored).select(*self.columns))
            return flag(
                union_all(
                    [df.filter(is_stored), self._stamped(combined_df, new_version)]
                )
            )

        with ExitStack() as stack:
            if self._clustered_by:
                keys_df = broadcast_if_small(
                    checkpoint(rows.select(self._clustered_by).distinct())
                )
            else:
                rows = stack.enter_context(
                    scratch_table(combine(rows).select(*self.columns))
                )
                keys_df = rows.select(*self.keys).hint("merge")
            flagged_df = self._clustered(
                self._beside_stored(rows, keys_df, new_version), flag, combine_and_flag
            )
            staged_df = stack.enter_context(scratch_table(flagged_df))
            conflicts_df = staged_df.filter(_KEY_CONFLICT)
            inserts_df = staged_df.filter(~F.col(_KEY_CONFLICT))
            updates_df = self._unlike(
                combine(conflicts_df.select(*self.columns)),
                conflicts_df.filter(is_stored),
            )
            self._publish(
                union_all(
                    [updates_df, inserts_df.select(*self.columns, _KEY_CONFLICT)]
                ),
                new_version,
            )

    def replace_groups(
        self, groups_df: DataFrame, rows: DataFrame, version: int | None = None
    ) -> None:
        """Overwrite the groups in ``groups_df`` (a subset of the key columns) with ``rows``."""
        if (new_version := self._due(version)) is None:
            return
        if self.version < 0 or self._scan(self._folders(), groups_df).isEmpty():
            self._publish(rows, new_version, only_adds=True)
        else:
            union_df = self._beside_stored(rows, groups_df, new_version)
            self._publish(
                self._clustered(
                    union_df, partial(self._differences, version=new_version)
                ),
                new_version,
            )

    def compact(self) -> None:
        """Compact the table into a single segment, which can be read without a shuffle."""
        segments = self._folders()
        if len(segments) > 1:
            self._published.append([self._rewrite(segments)._asdict()])

    def unused_folders(self) -> list[str]:
        """List orphaned data directories, safe to delete once no merge or older read is running."""
        referenced = {segment.name for segment in self._folders()}
        names = list_names(self.spark, f"{self.path}/data")
        return [f"{self.path}/data/{name}" for name in names if name not in referenced]

    def _unlike(self, rows: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return the rows that have no identical row in ``stored_df``."""
        row_struct = F.struct(*self.columns).alias("row")
        stored_structs_df = stored_df.select(row_struct).hint("merge")
        return (
            rows.select(row_struct)
            .join(stored_structs_df, "row", "left_anti")
            .select("row.*")
        )

    def _clustered(
        self, rows: DataFrame, step: Step, hot_key_step: Step | None = None
    ) -> DataFrame:
        key = self._clustered_by
        return apply_by_key(rows, key, step, hot_key_step) if key else step(rows)

    def _current(self, rows: DataFrame, update_segments: list[_Segment]) -> DataFrame:
        """Drop rows superseded by a later version in ``update_segments``."""
        if self._clustered_by:
            # Only a merge flags rows as pure inserts, so treat a null flag as a possible update.
            updates_df = self._scan(update_segments).filter(
                ~F.col(_KEY_CONFLICT).eqNullSafe(False)
            )
            if updates_df.count() <= BROADCAST_ROWS:
                latest_df = updates_df.groupBy(*self.keys).agg(
                    F.max(VERSION).alias("_latest")
                )
                joined_df = rows.join(F.broadcast(latest_df), self.keys, "left")
                return joined_df.filter(
                    F.isnull("_latest") | (F.col(VERSION) >= F.col("_latest"))
                )
        return self._clustered(rows, self._newest)

    def _beside_stored(
        self, rows: DataFrame, keys_df: DataFrame, version: int
    ) -> DataFrame:
        """Union new rows with all stored versions of ``keys_df`` to compare them in one shuffle."""
        stored_df = self._scan(self._folders(), keys_df).drop(_KEY_CONFLICT)
        return union_all([stored_df, self._stamped(rows, version)])

    def _differences(self, rows: DataFrame, version: int) -> DataFrame:
        """Return new or changed rows in ``version``, plus tombstones for keys missing from it."""
        window = Window.partitionBy(*self.keys).orderBy(F.desc(VERSION))
        is_incoming = F.col(VERSION) == version
        row_struct = F.struct(*self.columns, _DELETED)
        is_changed = ~row_struct.eqNullSafe(F.lead(row_struct).over(window))
        needs_write = F.when(is_incoming, is_changed).otherwise(~F.col(_DELETED))
        is_latest = F.lag(VERSION).over(window).isNull()
        return rows.withColumns(
            {"_due": is_latest & needs_write, _DELETED: ~is_incoming}
        ).filter("_due")

    def _with_rivals(self, rows: DataFrame, version: int) -> DataFrame:
        """Return the rows in ``version`` and matching current rows, flagging key conflicts."""
        window = Window.partitionBy(*self.keys).orderBy(F.desc(VERSION))
        is_incoming = F.col(VERSION) == version
        conflicts_with_prev = (F.lag(VERSION, 1, -1).over(window) == version) & ~F.col(
            _DELETED
        )
        conflicts_with_next = is_incoming & ~F.lead(_DELETED, 1, True).over(window)
        flagged_df = rows.withColumn(
            _KEY_CONFLICT, conflicts_with_prev | conflicts_with_next
        )
        return flagged_df.filter(is_incoming | F.col(_KEY_CONFLICT))

    def _due(self, version: int | None) -> int | None:
        """Validate and return the version to write, or None if it replays the latest version."""
        segments = self._folders()
        current = segments[-1].version if segments else -1
        stream_id = segments[-1].stream if segments else None
        writer_id = self._writer()
        version = current + 1 if version is None else version
        if (
            version < current
            or stream_id != writer_id
            and (stream_id or version == current)
        ):
            raise IncompatibleBatchError(
                f"{self.path} is at version {current} of stream {stream_id}, so batch {version} of "
                f"stream {writer_id} is no replay; the stream's checkpoint may have been lost"
            )
        return None if version == current else version

    def _writer(self) -> str | None:
        return self.spark.sparkContext.getLocalProperty(_STREAM_ID)

    def _stamped(self, rows: DataFrame, version: int) -> DataFrame:
        deleted_col = (
            _DELETED if _DELETED in rows.columns else F.lit(False).alias(_DELETED)
        )
        flag_cols = (
            [deleted_col, _KEY_CONFLICT]
            if _KEY_CONFLICT in rows.columns
            else [deleted_col]
        )
        return rows.select(
            *self.columns, F.lit(version).cast("long").alias(VERSION), *flag_cols
        )

    def _publish(self, rows: DataFrame, version: int, only_adds: bool = False) -> None:
        name = self._save(self._stamped(rows, version), version)
        segments = [
            *self._folders(),
            _Segment(name, version, 0, self._writer(), only_adds),
        ]

        threshold = FOLDERS_PER_REWRITE
        while (
            len(segments) >= threshold
            and segments[-threshold].rewrites == segments[-1].rewrites
        ):
            segments[-threshold:] = [self._rewrite(segments[-threshold:])]
        self._published.append([segment._asdict() for segment in segments])

    def _rewrite(self, segments: list[_Segment]) -> _Segment:
        compacted_df = self._newest(self._scan(segments)).repartitionByRange(*self.keys)
        name = self._save(compacted_df, segments[-1].version)
        level = segments[0].rewrites + 1
        only_adds = all(segment.only_adds for segment in segments)
        return segments[-1]._replace(name=name, rewrites=level, only_adds=only_adds)

    def _save(self, rows: DataFrame, version: int) -> str:
        name = f"{version:012d}-{uuid.uuid4().hex}"
        sorted_df = rows.sortWithinPartitions(*self.keys)
        sorted_df.write.parquet(f"{self.path}/data/{name}", compression="zstd")
        return name

    def _folders(self) -> list[_Segment]:
        """Return the committed segments, oldest first."""
        return [_Segment(**entry) for entry in self._published.latest([])]

    def _scan(
        self, segments: list[_Segment], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not segments:
            return create_small_df(self.spark, [], self._stored_schema)
        paths = [f"{self.path}/data/{segment.name}" for segment in segments]
        rows = self.spark.read.schema(self._stored_schema).parquet(*paths)
        if keys_df is None:
            return rows
        return rows.filter(_build_key_filter(keys_df)).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return keep_first(rows, self.keys, [F.desc(VERSION)])


def _build_key_filter(keys_df: DataFrame) -> Column:
    return build_pruning_filter(keys_df.select(keys_df.columns[0]))
