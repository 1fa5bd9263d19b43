"""A keyed merge-on-read table that writes only changed rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.types import StructType

from shelftrace import storage
from shelftrace.operators.relational import (
    empty_dataframe,
    latest_per_key,
    only_keys,
    union_all,
)
from shelftrace.schemas import BOOLEAN, extended
from shelftrace.session import cached
from shelftrace.versions import Part, Version, VersionLog

MAX_DELTAS = 16

_GONE = "_gone"

# The only table in the version log. Its parts are the base followed by the deltas, oldest first.
_ROWS = "rows"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table of a base folder plus one delta folder per write, merged by :meth:`read`.

    Deltas are compacted into the base once they reach its row count, so a row is rewritten only a
    few times on average. Each write commits a :mod:`version <shelftrace.versions>`, so interrupted
    writes leave the table unchanged and DataFrames read a consistent snapshot. The process that
    wrote a folder deletes it once it has been unreferenced for ``keep_replaced``.

    Keys may be null. Files are sorted by ``keys``, so list the most selective first. Only one
    writer at a time is supported, and a write fails if another writer commits first.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    keep_replaced: timedelta = timedelta(hours=6)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the distinct partial keys in ``among``."""
        parts = self._parts()
        if not parts:
            return empty_dataframe(self.spark, self.schema)
        rows = (
            self._rows(parts) if among is None else only_keys(self._rows(parts), among)
        )
        return self._overlaid(rows, parts).filter(~col(_GONE)).select(self.schema.names)

    def last_batch(self) -> int | None:
        """Return the ``batch`` ID passed to the latest :meth:`upsert`."""
        return self._latest().notes.get("batch")

    def replace(self, rows: DataFrame) -> int:
        return self._add(rows.withColumn(_GONE, lit(False)), keep=0, batch=None)

    def upsert(
        self,
        rows: DataFrame,
        deleted_keys: DataFrame | None = None,
        batch: int | None = None,
    ) -> int:
        """Upsert ``rows`` (one per key), delete ``deleted_keys``; return the written row count."""
        changes = rows.withColumn(_GONE, lit(False))
        if deleted_keys is not None:
            changes = union_all([changes, deleted_keys.withColumn(_GONE, lit(True))])
        rows_written = self._add(changes, keep=None, batch=batch)
        self._compact()
        return rows_written

    def merge(
        self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> int:
        """Upsert rows changed by ``combine(stored, changes)``. Both inputs have one row per key."""
        if not self._parts():
            return self.upsert(changes)
        with cached(changes):
            candidates = self.read(among=changes.select(self.keys[0]).distinct())
            stored = self._matching(candidates, changes, "left_semi")
            return self.upsert(
                combine(stored, changes).select(stored.columns).subtract(stored)
            )

    def restate(self, rows: DataFrame, among: DataFrame) -> int:
        """Replace the rows matching ``among`` with ``rows``, writing only the differences."""
        if not self._parts():
            return self.upsert(rows)
        with cached(self.read(among=among)) as stored, cached(
            rows.select(stored.columns)
        ) as new:
            deleted_keys = stored.select(*self.keys).subtract(new.select(*self.keys))
            return self.upsert(new.subtract(stored), deleted_keys)

    def _latest(self) -> Version:
        return VersionLog(self.spark, self.path).latest()

    def _parts(self) -> list[Part]:
        return self._latest().tables.get(_ROWS, [])

    def _rows(self, parts: list[Part]) -> DataFrame:
        """Union all ``parts``, tagging each row with its part's zero-based index in ``_turn``."""
        reader = self.spark.read.schema(extended(self.schema, **{_GONE: BOOLEAN}))
        return union_all(
            reader.parquet(f"{self.path}/{part.folder}").withColumn("_turn", lit(index))
            for index, part in enumerate(parts)
        )

    def _matching(self, rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        join_key = struct(*self.keys)
        return rows.join(
            others.select(join_key.alias("_key")), join_key == col("_key"), how
        )

    def _overlaid(self, rows: DataFrame, parts: list[Part]) -> DataFrame:
        if len(parts) == 1:
            return rows
        deltas = latest_per_key(rows.filter(col("_turn") > 0), self.keys, ["_turn"])
        return self._matching(
            rows.filter(col("_turn") == 0), deltas, "left_anti"
        ).union(deltas)

    def _add(self, rows: DataFrame, keep: int | None, batch: int | None) -> int:
        """Write and commit a new part after the first ``keep`` existing parts (all if None)."""
        base, observation = self._latest(), Observation()
        path = storage.allocate_owned_folder(f"{self.path}/rows_")
        parts = base.tables.get(_ROWS, [])
        sorted_rows = rows.select(*self.schema.names, _GONE).sortWithinPartitions(
            *self.keys
        )
        sorted_rows.observe(observation, count("*").alias("rows")).write.parquet(path)
        new_part = Part(path.rpartition("/")[2], observation.get["rows"])

        def build_version(latest: Version) -> Version:
            latest.check_unchanged(_ROWS, since=base)
            nonempty_parts = [part for part in (*parts[:keep], new_part) if part.rows]
            return latest.changed({_ROWS: nonempty_parts}, {"batch": batch})

        version = VersionLog(self.spark, self.path).publish(build_version)
        unused = {new_part.folder, *base.folders()} - version.folders()
        delay = self.keep_replaced.total_seconds()
        storage.remove_owned_folders(
            self.spark, [f"{self.path}/{folder}" for folder in unused], delay
        )
        return new_part.rows

    def _compact(self) -> None:
        _, tables, metadata = self._latest()
        deltas = tables[_ROWS][1:]
        batch = metadata["batch"]
        if deltas and sum(part.rows for part in deltas) >= tables[_ROWS][0].rows:
            self._add(self.read().withColumn(_GONE, lit(False)), keep=0, batch=batch)
        elif len(deltas) > MAX_DELTAS:
            self._add(
                latest_per_key(self._rows(deltas), self.keys, ["_turn"]),
                keep=1,
                batch=batch,
            )


def get_keyed_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    *within_listing: str,
) -> KeyedTable:
    """Return table ``name`` in ``folder``, keyed by listing and the ``within_listing`` columns."""
    return KeyedTable(
        spark, f"{folder}/{name}", schema, ["asin", "marketplace", *within_listing]
    )
