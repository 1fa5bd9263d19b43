"""Plain Parquet and CSV tables with Hive-style partitioning, compatible with any reader."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, count, year
from pyspark.sql.types import DataType, StructField, StructType

from shelftrace import storage
from shelftrace.functions.times import month_bucket, week_bucket
from shelftrace.operators.relational import empty_dataframe
from shelftrace.schemas import DATE, INT
from shelftrace.sources.tables import conform_to_schema, get_table_path

log = logging.getLogger(__name__)


class _Period(NamedTuple):
    of: Callable[[str], Column]
    kind: DataType


# Partition columns derived from the "date" column.
_PERIODS = {
    "week": _Period(week_bucket, DATE),
    "month": _Period(month_bucket, DATE),
    "year": _Period(year, INT),
}


def _parse_partition_value(name: str) -> str:
    """The value that Spark has escaped into a folder name like ``marketplace=CA``."""
    value = unquote(name.partition("=")[2])
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else value


class WriteResult(NamedTuple):
    """The row count and skipped partitions of a write."""

    rows: int
    skipped: list[str]
    """Existing partitions, such as ``"IT"``, that received no rows."""


@dataclass(frozen=True)
class Table:
    """A Parquet table partitioned by the columns in ``folders``.

    Each partition column is a table column or the week, month or year of ``date``. Spark writes to
    a staging directory and moves partitions into place only after every task has succeeded, so a
    failed task leaves the table unchanged. Only one writer at a time is supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    folders: Sequence[str] = ("marketplace",)

    file_format: ClassVar[str] = "parquet"
    options: ClassVar[dict[str, str]] = {}

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current rows, if any. Partition filters in ``where`` prune partitions."""
        period_fields = [
            StructField(name, _PERIODS[name].kind) for name in self._periods()
        ]
        schema = StructType([*self.schema, *period_fields])
        if storage.exists(self.spark, self.path):
            rows = self.spark.read.load(
                self.path, self.file_format, schema, **self.options
            )
        else:
            rows = empty_dataframe(self.spark, schema)
        return conform_to_schema(
            rows if where is None else rows.filter(where), self.schema
        )

    def stored_folders(self) -> dict[str, str]:
        """Map each existing partition's values, like ``"CA"`` or ``"CA/2024"``, to its path."""
        pattern = "/".join(f"{name}=*" for name in self.folders)
        return {
            "/".join(
                map(_parse_partition_value, path.split("/")[-len(self.folders) :])
            ): path
            for path in storage.glob_paths(self.spark, f"{self.path}/{pattern}")
        }

    def append(self, rows: DataFrame) -> WriteResult:
        return self._write(rows, "append")

    def replace_if_nonempty(self, rows: DataFrame) -> WriteResult:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        return self._write(rows, "overwrite")

    def replace(
        self, rows: DataFrame, scope: Collection[str] | None = None
    ) -> WriteResult:
        """Overwrite the partitions in ``rows``; truncate the others in ``scope`` (all if None)."""
        result = self.replace_if_nonempty(rows)
        stale_partitions = [
            name for name in result.skipped if scope is None or name in scope
        ]
        if stale_partitions:
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.folders)
            paths = self.stored_folders()
            for name in stale_partitions:
                self._writer(empty_df, "overwrite").save(paths[name])
        return result

    def _periods(self) -> list[str]:
        return [name for name in self.folders if name not in self.schema.names]

    def _folder(self) -> Column:
        return concat_ws("/", *[col(name).cast("string") for name in self.folders])

    def _with_periods(self, rows: DataFrame) -> DataFrame:
        period_cols = [
            _PERIODS[name].of("date").alias(name) for name in self._periods()
        ]
        return rows.select("*", *period_cols)

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows to avoid every task writing a small file to every table partition."""
        period_cols = self._periods()
        return (
            self._with_periods(rows).hint("rebalance", *period_cols).drop(*period_cols)
        )

    def _writer(self, rows: DataFrame, mode: str) -> DataFrameWriter:
        return rows.write.format(self.file_format).options(**self.options).mode(mode)

    def _write(self, rows: DataFrame, mode: str) -> WriteResult:
        existing = self.stored_folders()
        metrics = [count("*").alias("rows")]
        if existing:
            metrics.append(collect_set(self._folder()).alias("folders"))
        observation = Observation()
        observed = self._with_periods(rows.select(self.schema.names)).observe(
            observation, *metrics
        )
        writer = self._writer(observed, mode).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self.folders).save(self.path)
        stats = observation.get
        log.info("wrote %d rows to %s", stats["rows"], self.path)
        return WriteResult(
            stats["rows"], sorted(existing.keys() - stats.get("folders", []))
        )


class CsvTable(Table):
    """A table of spreadsheet-compatible UTF-8 CSV files with a header row.

    Fields are quoted where needed and embedded quotes are doubled. Strings round-trip unchanged,
    except that empty strings and nulls are both written as empty fields.
    """

    file_format = "csv"
    options = {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }

    def read(self, where: Column | None = None) -> DataFrame:
        # An ASIN is never null, so an empty field must have been an empty string.
        return super().read(where).fillna("", "asin")


def table_like(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_cols: Sequence[str] = ("marketplace",),
) -> Table:
    """Return the derived table ``name`` in ``folder``, using the schema of ``rows``."""
    return Table(
        rows.sparkSession, get_table_path(folder, name), rows.schema, partition_cols
    )


def store(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_cols: Sequence[str] = ("marketplace",),
) -> DataFrame:
    """Overwrite the entire derived table ``name`` with ``rows`` and read it back."""
    table = table_like(rows, folder, name, partition_cols)
    table.replace(rows)
    return table.read()
