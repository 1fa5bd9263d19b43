"""Versioned snapshots of the tables in a folder.

Rows are written to immutable Parquet folders called *parts*. A version is a small manifest file
that lists the parts of each table. Creating the manifest commits any number of tables atomically,
and only one writer can create it. Readers therefore get snapshot isolation, and writers can detect
concurrent commits.

A table that is not yet listed in a version is read from the folder as plain Parquet.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from shelftrace import storage

_VERSION_FILE = "version.json"


class WriteConflictError(RuntimeError):
    """Another writer has changed a table since it was read."""


class UnknownVersionError(LookupError):
    """The requested version has not been committed yet or has expired."""


class Part(NamedTuple):
    folder: str
    """Path relative to the version log's root folder."""
    rows: int
    marketplaces: list[str] | None = None
    """Marketplaces whose rows in this part are still active."""
    supersedes: int = 0
    """For a part that replaces all earlier rows of its listings, an upper bound on rows replaced."""


class Version(NamedTuple):
    number: int
    tables: dict[str, list[Part]]
    notes: dict[str, Any]
    """Job metadata committed with the tables. Each entry carries forward until overwritten."""

    def changed(
        self, tables: Mapping[str, list[Part]], notes: Mapping | None = None
    ) -> "Version":
        return Version(
            self.number + 1, {**self.tables, **tables}, {**self.notes, **(notes or {})}
        )

    def check_unchanged(self, name: str, since: "Version") -> None:
        if self.tables.get(name) != since.tables.get(name):
            raise WriteConflictError(
                f"{name} has changed between versions {since.number} and {self.number}"
            )

    def folders(self) -> set[str]:
        return {part.folder for parts in self.tables.values() for part in parts}


def plain_folder(name: str) -> str:
    return f"{name}.parquet"


def get_parts_folder(name: str) -> str:
    return f"{name}.parts"


class VersionLog:
    """Commit log for ``folder``. Requires a file system with atomic directory renames."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def latest(self) -> Version:
        """Return the latest version. Numbers are contiguous, so binary search avoids a listing."""

        def is_missing(number: int) -> bool:
            return not storage.exists(self.spark, self._entry(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self._read(
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def oldest(self) -> int:
        marker_paths = storage.glob_paths(
            self.spark, f"{self.folder}/_versions/oldest/[0-9]*"
        )
        return max((int(path.rpartition("/")[2]) for path in marker_paths), default=0)

    def get(self, number: int) -> Version:
        if not self.oldest() <= number <= self.latest().number:
            raise UnknownVersionError(f"{self.folder} has no version {number}")
        return self._read(number)

    def readable(self) -> list[Version]:
        return list(map(self._read, range(self.oldest(), self.latest().number + 1)))

    def begin(self, tables: Mapping[str, list[Part]]) -> None:
        """Initialize an unversioned folder with ``tables`` as version 0."""
        if self.latest().tables or not self._create(Version(0, dict(tables), {})):
            raise WriteConflictError(f"{self.folder} has versions already")

    def publish(self, update_fn: Callable[[Version], Version]) -> Version:
        """Commit ``update_fn(latest)``, skipping the commit if it returns ``latest`` itself.

        If another writer commits first, ``update_fn`` is retried with that writer's version.
        """
        while True:
            latest = self.latest()
            if (version := update_fn(latest)) is latest or self._create(version):
                return version

    def retire(self, keep: int) -> list[str]:
        """Expire all but the last ``keep`` versions and return the unreferenced folders.

        Folders created by this process are deleted instead of returned. The caller is responsible
        for deleting the rest.
        """
        if keep < 1:
            raise ValueError("the latest version cannot be retired")
        oldest = max(self.oldest(), self.latest().number + 1 - keep)
        storage.write_text(self.spark, f"{self.folder}/_versions/oldest/{oldest}", "")
        # Removed parts are never re-added, so checking the oldest retained version is enough.
        oldest_retained = self._read(oldest)
        folders = {
            folder
            for number in range(oldest)
            for folder in self._read(number).folders()
        }
        folders |= set(map(plain_folder, oldest_retained.tables))
        unreferenced = [
            f"{self.folder}/{folder}"
            for folder in sorted(folders - oldest_retained.folders())
        ]
        storage.remove_owned_folders(self.spark, unreferenced)
        return [folder for folder in unreferenced if storage.exists(self.spark, folder)]

    def _entry(self, number: int) -> str:
        return f"{self.folder}/_versions/{number:010}"

    def _create(self, version: Version) -> bool:
        text = json.dumps({"tables": version.tables, "notes": version.notes})
        return storage.create_once(
            self.spark, self._entry(version.number), _VERSION_FILE, text
        )

    def _read(self, number: int) -> Version:
        text = storage.read_text(self.spark, f"{self._entry(number)}/{_VERSION_FILE}")
        if text is None and number == 0:
            return Version(0, {}, {})
        manifest = json.loads(text)
        tables = {
            name: list(map(Part._make, parts))
            for name, parts in manifest["tables"].items()
        }
        return Version(number, tables, manifest["notes"])
