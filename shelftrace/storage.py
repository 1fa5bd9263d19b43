"""Utilities for small files and scratch tables on the cluster's shared file system."""

import os
import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from shelftrace.session import default_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "SHELFTRACE_LOCAL_SCRATCH"

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once it is saved as a table.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers run outside the JVM heap, in the executor's limited overhead memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 2**20),
}

# Scratch folders created so far in the innermost :func:`working_tables` block.
_working_folders: ContextVar[list[str]] = ContextVar("working_folders")


class _SavedTableInfo(NamedTuple):
    folder: str
    rows: int


_saved_tables: WeakKeyDictionary[DataFrame, _SavedTableInfo] = WeakKeyDictionary()

# Folders allocated by this process, and the earliest removal times of those no longer needed.
_owned_folders: set[str] = set()
_removal_times: dict[str, float] = {}


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and host that Spark would use for it."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        entry.getPath().toString()
        for entry in file_system.globStatus(hadoop_path) or []
    ]


def files_digest(rows: DataFrame) -> str:
    """Return a digest of the path, size and modification time of each input file of ``rows``.

    Uses the DataFrame's own file listing and reads no data columns.
    """
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    file_hashes = (
        rows.select(metadata_cols).distinct().select(xxhash64("*").alias("hash"))
    )
    count, digest = file_hashes.agg(F.count("*"), bit_xor("hash")).first()
    return f"{count} files with digest {digest}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def allocate_owned_folder(prefix: str) -> str:
    """Return a unique path starting with ``prefix`` and register it as owned by this process."""
    _owned_folders.add(folder := f"{prefix}{uuid.uuid4().hex}")
    return folder


def remove_owned_folders(
    spark: SparkSession, folders: Iterable[str], after_seconds: float = 0
) -> None:
    """Remove only those ``folders`` that this process got from :func:`allocate_owned_folder`.

    With a delay, they are removed by the first call made after it has elapsed.
    """
    now = time.monotonic()
    _removal_times.update(
        dict.fromkeys(_owned_folders.intersection(folders), now + after_seconds)
    )
    for folder, remove_at in list(_removal_times.items()):
        if remove_at <= now and _removal_times.pop(folder, None) is not None:
            _owned_folders.discard(folder)
            _remove(spark, folder)


def move(spark: SparkSession, source: str, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], hadoop_path):
        raise OSError(f"{source} could not be moved to {path}")


def create_once(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Atomically create ``folder`` with one small file, unless another writer created it first."""
    staging_folder = allocate_owned_folder(f"{folder}.draft-")
    write_text(spark, f"{staging_folder}/{name}", text)
    file_system, hadoop_path = _resolve_path(spark, folder)
    # If the target already exists, the rename either fails or moves the staging folder inside it.
    file_system.rename(_resolve_path(spark, staging_folder)[1], hadoop_path)
    remove_owned_folders(spark, [staging_folder])
    return read_text(spark, f"{folder}/{name}") == text


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's configured folder for data that must survive executor loss.

    It may be unset only in local mode, where it falls back to the environment variable named by
    :data:`LOCAL_FOLDER_VARIABLE` and then to the warehouse directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/shelftrace-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _working_folders.get([]).append(folder)
    return folder


def write_step(rows: DataFrame, path: str) -> int:
    """Write a job step's output to a new Parquet folder and return its row count."""
    observation = Observation()
    with default_settings(rows.sparkSession, _STEP_SETTINGS):
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return observation.get["rows"]


def _save(rows: DataFrame, folder: str) -> DataFrame:
    count = write_step(rows, f"{folder}/rows")
    table = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    _saved_tables[table] = _SavedTableInfo(folder, count)
    return table


def _remove(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write the result to a scratch table and return that table.

    This truncates the lineage, survives executor loss and allows column pruning in later reads.
    """
    return _save(rows, create_scratch_folder(rows.sparkSession))


def row_count(rows: DataFrame) -> int:
    """Return the row count, without running a job if ``rows`` came from :func:`materialize`."""
    return _saved_tables[rows].rows if rows in _saved_tables else rows.count()


def discard(*tables: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. They must not be read again."""
    for table in tables:
        _remove(table.sparkSession, _saved_tables.pop(table).folder)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, remove the scratch folders that this thread created within the block."""
    created_folders = []
    token = _working_folders.set(created_folders)
    try:
        yield
    finally:
        _working_folders.reset(token)
        for folder in created_folders:
            _remove(spark, folder)


def materialize_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``steps`` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark)
    with working_tables(spark):
        return _save(steps(), folder)
