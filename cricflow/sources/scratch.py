"""Large intermediate results, kept compressed and by column."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cricflow.session import new_scratch_path
from cricflow.sources.files import temporary_folder


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Compute ``rows`` once into Parquet on shared storage, to be read within the block.

    A checkpoint holds rows uncompressed, and stays at least until the driver collects its garbage.
    """
    with temporary_folder(rows.sparkSession) as folder:
        yield _write_and_read_back(rows, folder)


def columnar_checkpoint(rows: DataFrame) -> DataFrame:
    """A ``scratch_table`` that stays, for lazy readers that each want a few of its columns."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "table"))


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
