"""Documents dealt into shards of bounded size that exchange columns of records.

The corpus is shuffled once. Every pass over the shards belongs to the same query plan and reads
that one shuffle again, and Spark recomputes whatever a lost executor held of it. Records travel
as parcels: one row per sender and receiver, with a list per field.
"""

import math
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cricflow.llm.arrays import to_list_array, find_runs
from cricflow.llm.runtime import (
    Columns,
    ddl_to_arrow_schema,
    prepare_session,
    materialize,
    to_arrow_table,
    valid_text,
)
from cricflow.llm.texts import TextBatch

# What a row weighs apart from its text, so that empty texts fill shards too.
_ROW_BYTES = 32

_MIN_PART_BYTES = 1 << 17


class Shard:
    """The documents of one shard, by id with nulls last, in the same order in every pass."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()

    @cached_property
    def texts(self) -> TextBatch:
        """The texts."""
        return TextBatch.of(self.rows["text"])

    @cached_property
    def doc_ids(self) -> np.ndarray:
        """The ids; a null counts as the largest possible one."""
        return self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


class Shards:
    """A corpus in shards of about ``shard_bytes``.

    Documents are dealt by a hash of id and text, so a hot source or a large group of copies is
    spread over all shards, as is a row that is repeated very often. Sizing takes one scan.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int):
        prepare_session(docs.sparkSession)
        own = ("doc_id", "text")
        self._names = {
            name.lower() if name.lower() in own else f"carried_{place}": name
            for place, name in enumerate(docs.columns)
        }
        typed = {"doc_id": F.col("doc_id").cast("long"), "text": valid_text()}
        rows = (
            docs.toDF(*self._names)
            .withColumns(typed)
            .withColumn("shard", F.xxhash64(*own))
        )
        weight = F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES
        equal_rows = rows.groupBy("shard").agg(
            F.sum(weight), F.sum(weight) - F.max(weight)
        )
        sizes = equal_rows.toDF("shard", "all", "repeats").agg(
            F.sum("all"), F.max("repeats")
        )
        self.total_bytes, most_repeated = sizes.fillna(0).first()
        if most_repeated > shard_bytes:
            # Only a serial number tells such rows apart; once stored, it is the same in any retry.
            serial = F.xxhash64(F.monotonically_increasing_id())
            rows = materialize(rows.withColumn("shard", serial), "numbered")

        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._least_parts = min(tasks, self.total_bytes // _MIN_PART_BYTES + 1)
        self.count = self.parts_of(shard_bytes)
        shard = F.pmod("shard", self.count).cast("int")
        self._rows = rows.withColumn("shard", shard).repartition("shard")

    def parts_of(self, size: int) -> int:
        """Into how many parts to cut work so that each stands for at most ``size`` bytes."""
        return max(math.ceil(self.total_bytes / size), self._least_parts)

    def map(self, work: Callable[[Shard], Columns], ddl: str) -> DataFrame:
        """The rows that ``work`` makes of each shard."""
        schema = ddl_to_arrow_schema(ddl)

        def on_shard(rows: pa.Table) -> pa.Table:
            return to_arrow_table(work(Shard(rows)), schema)

        on_shard.__name__ = work.__name__
        return self._rows.groupBy("shard").applyInArrow(on_shard, ddl)

    def answer(
        self, parcels: DataFrame, work: Callable[[Shard, pa.Table], Columns], ddl: str
    ) -> DataFrame:
        """The rows that ``work`` makes of each shard and the parcels with its ``shard`` number."""
        schema = ddl_to_arrow_schema(ddl)

        def on_shard(rows: pa.Table, received: pa.Table) -> pa.Table:
            return to_arrow_table(work(Shard(rows), received), schema)

        on_shard.__name__ = work.__name__
        together = self._rows.groupBy("shard").cogroup(parcels.groupBy("shard"))
        return together.applyInArrow(on_shard, ddl)

    def with_columns(
        self, parcels: DataFrame, work: Callable[[Shard, pa.Table], Columns], ddl: str
    ) -> DataFrame:
        """The documents, with the columns that ``work`` gives for those of each shard."""
        added = ddl_to_arrow_schema(ddl).names
        kept = [
            inner for inner, name in self._names.items() if name.lower() not in added
        ]

        def extended(shard: Shard, received: pa.Table) -> Columns:
            return {
                **{name: shard.rows[name] for name in kept},
                **work(shard, received),
            }

        extended.__name__ = work.__name__
        kept_ddl = self._rows.select(*kept).schema.toNullable().toDDL()
        result = self.answer(parcels, extended, f"{kept_ddl}, {ddl}")
        return result.toDF(*[self._names[inner] for inner in kept], *added)


def pack_messages(
    receiver: str, receivers: np.ndarray, fields: Columns, **constants: int
) -> Columns:
    """One parcel per receiver, whose records keep their order."""
    order = np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), stable=True
    )
    starts, _ = find_runs(receivers[order])
    offsets = np.append(starts, len(order))
    return {
        receiver: receivers[order[starts]],
        **{name: np.full(len(starts), value) for name, value in constants.items()},
        **{
            name: to_list_array(offsets, values.take(order))
            for name, values in fields.items()
        },
    }


def unpack_messages(parcels: pa.Table) -> dict[str, np.ndarray]:
    """The numeric records of parcels; each record gets the plain columns of its parcel too."""
    fields = [field.name for field in parcels.schema if pa.types.is_list(field.type)]
    sizes = pc.list_value_length(parcels[fields[0]]).to_numpy()
    return {
        name: (
            pc.list_flatten(column).to_numpy()
            if name in fields
            else np.repeat(column, sizes)
        )
        for name, column in zip(parcels.column_names, parcels.columns)
    }
