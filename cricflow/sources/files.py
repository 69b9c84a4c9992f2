"""File listing and small JSON document utilities for any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cricflow.session import new_scratch_path


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory path on shared storage and delete it on exit."""
    folder = new_scratch_path(spark, "temporary")
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def signature(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash file metadata to detect added, removed or modified files without reading them."""
    metadata = []
    for path in paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if fs.exists(hadoop_path):
            status = fs.getFileStatus(hadoop_path)
            size = fs.getContentSummary(hadoop_path).getLength()
            metadata.append(
                (status.getPath().toString(), status.getModificationTime(), size)
            )
    return hashlib.sha256(json.dumps(metadata).encode()).hexdigest()[:32]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_json(spark: SparkSession, path: str, document: dict | list) -> None:
    """Write a small document as JSON."""
    text = json.dumps(document, indent=2, ensure_ascii=False, default=str)
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a hidden temp path and rename it, so readers see no partial write."""
    folder, _, name = path.rpartition("/")
    fs, temp_path = _get_fs_and_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()

    _, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(temp_path, target_path, rename_options)


def read_json(spark: SparkSession, path: str) -> dict | list:
    """Read a document written by ``write_json``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class Journal:
    """A single-writer, append-only log of state snapshots, stored as numbered JSON files.

    Few file systems support atomic overwrites. Entries are never overwritten, so a crash at any
    point leaves either the previous state or the new one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def latest(self, default: dict | list) -> dict | list:
        """Return the latest state, or ``default`` if the journal is empty."""
        length = self._length()
        return read_json(self._spark, self._path(length - 1)) if length else default

    def append(self, state: dict | list) -> None:
        """Append ``state`` as the latest entry."""
        write_json(self._spark, self._path(self._length()), state)

    def _path(self, index: int) -> str:
        return f"{self.folder}/{index:012d}.json"

    def _length(self) -> int:
        """Count entries by binary search, since listing gets slower as the journal grows."""

        def is_missing(index: int) -> bool:
            return not exists(self._spark, self._path(index))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
        )
