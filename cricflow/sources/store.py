"""Directory-backed storage for fully overwritten Parquet tables and their reports."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cricflow.session import apply_defaults, run_in_parallel, new_scratch_path
from cricflow.sources import files
from cricflow.sources.upsert import UpsertTable


class MissingTableError(LookupError):
    """A table does not exist, its last write is incomplete, or a newer load has made it stale."""


class TableStore:
    """Store tables in ``<folder>/<name>`` and reports in ``<folder>/reports/<name>.json``.

    In a warehouse, each table is tagged with the ID of the load that produced it. Tables from
    earlier loads are treated as missing, so stale data is never served.
    """

    def __init__(self, spark: SparkSession, folder: str):
        apply_defaults(spark)
        self.spark = spark
        self.folder = str(folder)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "TableStore":
        """Create an empty store on shared storage."""
        return cls(spark, new_scratch_path(spark, label))

    @property
    def is_warehouse(self) -> bool:
        """Whether a load has ever been started in this store."""
        return self.has_report("origin")

    @property
    def load_id(self) -> str | None:
        """The current load ID, which changes whenever the warehouse ingests new data."""
        return self._origin().get("load_id")

    @property
    def source_dir(self) -> str:
        """The source directory of the latest load, defaulting to the store's own directory."""
        return self._origin().get("source_dir") or self.folder

    def begin_load(
        self,
        source_dir: str,
        unaffected: Iterable[str] = (),
        upsert_tables: Mapping[str, UpsertTable] | None = None,
    ) -> None:
        """Record a new load and its source, invalidating all but the ``unaffected`` tables.

        The ``upsert_tables``, each created by ``merged_table``, are registered for reads by name.
        The store's own path is never persisted, so the store can be relocated.
        """
        source, root = (
            files.to_absolute_path(self.spark, path)
            for path in (source_dir, self.folder)
        )
        previous_metadata = self._origin()
        specs = {
            name: [t.schema.toDDL(), t.keys]
            for name, t in (upsert_tables or {}).items()
        }
        load_metadata = {
            "source_dir": None if source == root else source,
            "load_id": uuid.uuid4().hex,
            "kept_from": {
                name: _get_expected_load_id(previous_metadata, name)
                for name in unaffected
            },
            "merged": specs,
        }
        self.save_report("origin", load_metadata)

    def merged_table(
        self, name: str, schema: StructType | str, keys: Sequence[str], **options
    ) -> UpsertTable:
        """Return a table in this store that is upserted by key instead of overwritten."""
        return UpsertTable(
            self.spark, f"{self.folder}/merged/{name}", schema, keys, **options
        )

    def has(self, name: str) -> bool:
        """Return whether the table's last write completed and is valid for the current load."""
        load_metadata = self._origin()
        if spec := load_metadata.get("merged", {}).get(name):
            return self.merged_table(name, *spec).version >= 0
        load_id = _get_expected_load_id(load_metadata, name)
        markers = ["_SUCCESS", f"_load-{load_id}"] if load_id else ["_SUCCESS"]
        return all(
            files.exists(self.spark, f"{self.folder}/{name}/{marker}")
            for marker in markers
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, raising ``MissingTableError`` if it is missing, incomplete or stale."""
        if not self.has(name):
            raise MissingTableError(
                f"No finished table {name} of the last load in {self.folder}"
            )
        if spec := self._origin().get("merged", {}).get(name):
            return self.merged_table(name, *spec).read()
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table."""
        path = f"{self.folder}/{name}"
        load_id = _get_expected_load_id(self._origin(), name)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(path, mode="overwrite")
        if load_id:
            files.touch(self.spark, f"{path}/_load-{load_id}")
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables in parallel and return the stored tables by name."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_in_parallel(self.spark, *writes)))

    def save_report(self, name: str, report: dict | list) -> None:
        """Store a small report as JSON."""
        files.write_json(self.spark, self._report_path(name), report)

    def has_report(self, name: str) -> bool:
        """Return whether a report with this name exists."""
        return files.exists(self.spark, self._report_path(name))

    def read_report(self, name: str) -> dict | list:
        """Read the latest report saved under this name."""
        return files.read_json(self.spark, self._report_path(name))

    def _report_path(self, name: str) -> str:
        return f"{self.folder}/reports/{name}.json"

    def _origin(self) -> dict:
        return self.read_report("origin") if self.is_warehouse else {}


def _get_expected_load_id(load_metadata: dict, table: str) -> str | None:
    """Return the load ID a table must be tagged with to be considered current."""
    return load_metadata.get("kept_from", {}).get(table, load_metadata.get("load_id"))
