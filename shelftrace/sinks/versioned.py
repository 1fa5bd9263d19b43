"""History and panel tables whose changes are published as :mod:`versions <shelftrace.versions>`.

Each change has two steps. Writing a part is slow and invisible to readers. Publishing is a fast,
atomic commit that can span several tables.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, collect_set, count, lit
from pyspark.sql.types import StructType

from shelftrace import storage
from shelftrace.schemas import LONG, TABLE_SCHEMAS, extended
from shelftrace.session import run_concurrently
from shelftrace.sinks.tables import WriteResult
from shelftrace.sources.tables import read_parquet, read_parts, read_tables
from shelftrace.versions import (
    Part,
    Version,
    VersionLog,
    get_parts_folder,
    plain_folder,
)

log = logging.getLogger(__name__)


def get_part_marketplaces(parts: Iterable[Part]) -> set[str]:
    return {marketplace for part in parts for marketplace in part.marketplaces}


def replace_parts(
    parts: list[Part], new: Part, scope: Collection[str] | None = ()
) -> list[Part]:
    """Return ``parts`` plus ``new``, superseding its marketplaces and ``scope`` (all if None)."""
    stale = (
        get_part_marketplaces(parts) if scope is None else {*new.marketplaces, *scope}
    )
    retained = (
        part._replace(marketplaces=sorted({*part.marketplaces} - stale))
        for part in parts
    )
    return [part for part in (*retained, new) if part.marketplaces]


@dataclass(frozen=True)
class VersionedTable:
    spark: SparkSession
    folder: str
    name: str
    schema: StructType

    @property
    def versions(self) -> VersionLog:
        return VersionLog(self.spark, self.folder)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest). Later writes do not affect it."""
        version = version or self.versions.latest()
        if unversioned_path := self._plain_path(version):
            return read_parquet(self.spark, unversioned_path, self.schema)
        return read_parts(
            self.spark, self.folder, version.tables.get(self.name, []), self.schema
        )

    def parts(
        self, version: Version, row_counts: Mapping[str, int] | None = None
    ) -> list[Part]:
        """Return the table's parts at ``version``.

        An unversioned table is referenced in place as a single part. Its rows are counted by
        marketplace unless ``row_counts`` is given.
        """
        if not self._plain_path(version):
            return version.tables.get(self.name, [])
        row_counts = row_counts or dict(
            self.read(version).groupBy("marketplace").count().collect()
        )
        return [
            Part(plain_folder(self.name), sum(row_counts.values()), sorted(row_counts))
        ]

    def write(self, rows: DataFrame) -> Part:
        """Write ``rows`` as a new, unpublished part."""
        observation = Observation()
        marketplace = coalesce("marketplace", lit(""))
        metrics = count("*").alias("rows"), collect_set(marketplace).alias(
            "marketplaces"
        )
        writer = rows.select(self.schema.names).observe(observation, *metrics).write
        folder = self._new_part(writer.partitionBy("marketplace").parquet)
        part = Part(
            folder, observation.get["rows"], sorted(observation.get["marketplaces"])
        )
        if not part.rows:
            self.abandon(part)
        log.info("wrote %d rows of %s", part.rows, self.name)
        return part

    def take_over(self, staging_path: str, row_counts: Mapping[str, int]) -> Part:
        """Move this run's staged output, partitioned and counted by marketplace, to a new part."""
        folder = self._new_part(
            lambda path: storage.move(self.spark, staging_path, path)
        )
        return Part(folder, sum(row_counts.values()), sorted(row_counts))

    def abandon(self, part: Part) -> None:
        """Delete a part that this run wrote and will not publish."""
        storage.remove_owned_folders(self.spark, [f"{self.folder}/{part.folder}"])

    def replace_if_nonempty(self, rows: DataFrame) -> WriteResult:
        """Overwrite only the marketplaces present in ``rows``."""
        return self.replace(rows, scope=())

    def replace(
        self, rows: DataFrame, scope: Collection[str] | None = None
    ) -> WriteResult:
        """Overwrite the marketplaces in ``rows``; truncate others in ``scope`` (all if None)."""
        return publish_atomically([Replacement(self, self.write(rows), scope)])[
            self.name
        ]

    def _new_part(self, write_fn: Callable[[str], object]) -> str:
        path = storage.allocate_owned_folder(
            f"{self.folder}/{get_parts_folder(self.name)}/part=id"
        )
        write_fn(path)
        return path.removeprefix(f"{self.folder}/")

    def _plain_path(self, version: Version) -> str | None:
        path = f"{self.folder}/{plain_folder(self.name)}"
        return (
            None
            if self.name in version.tables or not storage.exists(self.spark, path)
            else path
        )


class Replacement(NamedTuple):
    table: VersionedTable
    part: Part
    emptied: Collection[str] | None = ()
    """Marketplaces to truncate even if the part has no rows for them; None means all."""


def publish_atomically(
    replacements: list[Replacement], metadata: Mapping | None = None
) -> dict[str, WriteResult]:
    """Commit replacements for tables in the same folder as a single version.

    Other writers' changes to unaffected marketplaces are preserved.
    """
    results = {}

    def build_version(latest: Version) -> Version:
        tables = {}
        for table, part, scope in replacements:
            parts = table.parts(latest)
            tables[table.name] = replace_parts(parts, part, scope)
            skipped = get_part_marketplaces(parts) - get_part_marketplaces([part])
            results[table.name] = WriteResult(part.rows, sorted(skipped))
        return latest.changed(tables, metadata)

    if replacements:
        replacements[0].table.versions.publish(build_version)
    return results


def get_versioned_table(spark: SparkSession, folder: str, name: str) -> VersionedTable:
    """Return table ``name`` in ``folder``, using its declared schema."""
    return VersionedTable(spark, folder, name, TABLE_SCHEMAS[name])


def get_history_with_lineage(
    spark: SparkSession, folder: str, name: str
) -> VersionedTable:
    """Return a history table with the source ``response_id`` of each incrementally loaded row."""
    return VersionedTable(
        spark, folder, name, extended(TABLE_SCHEMAS[name], response_id=LONG)
    )


def initialize_from_source(
    spark: SparkSession, source: str, target: str, names: Collection[str]
) -> None:
    """Copy tables ``names`` from ``source`` as version 0 of ``target``, if it has no tables yet."""
    versions = VersionLog(spark, target)
    if not versions.latest().tables:
        tables = dict(zip(names, read_tables(spark, source, *names)))

        def copy_table(name: str) -> list[Part]:
            return replace_parts(
                [], get_versioned_table(spark, target, name).write(tables[name])
            )

        versions.begin(run_concurrently(spark, copy_table, names))
