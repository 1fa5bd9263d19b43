"""Retention job: archive the history rows that a full reload would drop."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from shelftrace import storage
from shelftrace.functions.times import timestamp_ntz_literal, year_start
from shelftrace.operators.relational import lookup_join
from shelftrace.operators.validation import HISTORIES
from shelftrace.schemas import LISTING_KEY, STRING, extended
from shelftrace.session import run_concurrently
from shelftrace.sinks.tables import Table
from shelftrace.sinks.versioned import (
    VersionedTable,
    replace_parts,
    get_history_with_lineage,
)
from shelftrace.versions import WriteConflictError, Part, Version

log = logging.getLogger(__name__)

KEPT = "kept"


class ExpiryResult(NamedTuple):
    """Counts of the rows retained in a history table and the rows archived by this call."""

    kept: int
    archived: int


def get_archive_table(
    spark: SparkSession, archive: str, history: str
) -> VersionedTable:
    """Return the table that holds a history's expired rows and their ``status``."""
    schema = extended(
        get_history_with_lineage(spark, archive, history).schema, status=STRING
    )
    return VersionedTable(spark, archive, f"expired_{history}", schema)


def _is_year_to_date(as_of: datetime) -> Column:
    return col("date").between(
        timestamp_ntz_literal(year_start(as_of)), timestamp_ntz_literal(as_of)
    )


def _compute_retention_stats(
    rows: DataFrame, watchlist: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute total and retained row counts and an ``unwatched`` flag for each stored listing."""
    counts = count("*").alias("rows"), count_if(_is_year_to_date(as_of)).alias(
        "current"
    )
    watchlist_flags = watchlist.withColumn("is_listed", lit(True))
    stats = (
        rows.groupBy(LISTING_KEY)
        .agg(*counts)
        .join(watchlist_flags, LISTING_KEY, "left")
    )
    is_unwatched = col("is_listed").isNull()
    retained_count = when(is_unwatched, 0).otherwise(col("current"))
    return storage.materialize(
        stats.withColumns({"unwatched": is_unwatched, "staying": retained_count})
    )


def _with_status(
    rows: DataFrame, unwatched: DataFrame, size: int, as_of: datetime
) -> DataFrame:
    flagged_df = lookup_join(
        rows, unwatched.select(*LISTING_KEY, "unwatched"), size, LISTING_KEY, "left"
    )
    status = when(col("unwatched"), "unwatched").when(
        ~_is_year_to_date(as_of), "outside_year"
    )
    return flagged_df.withColumn("status", status.otherwise(KEPT))


def _expiry_metadata_key(history: VersionedTable) -> str:
    return f"last expired from {history.name}"


def _archive_expired_rows(history: VersionedTable, version: Version) -> int:
    """Idempotently archive the most recently expired part and return the number of rows added."""
    if _expiry_metadata_key(history) not in version.notes:
        return 0
    folder, part_fields = version.notes[_expiry_metadata_key(history)]
    archive = get_archive_table(history.spark, folder, history.name)
    part = Part(*part_fields)

    def needs_archiving(latest: Version) -> bool:
        return latest.notes.get(
            _expiry_metadata_key(history)
        ) != part.folder and part not in archive.parts(latest)

    def append_part(latest: Version) -> Version:
        if not needs_archiving(latest):
            return latest
        parts = [*archive.parts(latest), part]
        return latest.changed(
            {archive.name: parts}, {_expiry_metadata_key(history): part.folder}
        )

    if not needs_archiving(archive.versions.latest()):
        return 0
    archive.versions.publish(append_part)
    return part.rows


def _expire_history(
    history: VersionedTable,
    base_version: Version,
    watchlist: DataFrame,
    folder: str,
    as_of: datetime,
) -> ExpiryResult:
    """Move the expired rows of one history table to the archive in ``folder``.

    A column-pruned scan finds the affected marketplaces, and a second scan rewrites them. A
    marketplace that would lose all its rows is skipped, since it is more likely to be missing from
    the watchlist by mistake than on purpose.
    """
    spark = history.spark
    history_df = history.read(base_version)
    listing_stats = _compute_retention_stats(history_df, watchlist, as_of)
    aggs = F.sum("rows"), F.sum("staying"), count_if("unwatched")
    totals = (
        listing_stats.groupBy("marketplace")
        .agg(*aggs)
        .toDF("name", "rows", "staying", "unwatched")
    )
    totals = totals.collect()
    total_rows = sum(row.rows for row in totals)
    if not (
        retained_counts := {
            row.name: row.staying for row in totals if 0 < row.staying < row.rows
        }
    ):
        return ExpiryResult(total_rows, 0)

    needs_rewrite = col("marketplace").isin(list(retained_counts))
    unwatched_count = sum(
        row.unwatched for row in totals if row.name in retained_counts
    )
    unwatched_df = listing_stats.filter(needs_rewrite & col("unwatched"))
    archive = get_archive_table(spark, folder, history.name)
    staging_path = storage.allocate_owned_folder(f"{history.folder}/_expiry-")
    staging_table = Table(
        spark, staging_path, archive.schema, ["status", "marketplace"]
    )
    try:
        staging_table.append(
            _with_status(
                history_df.filter(needs_rewrite), unwatched_df, unwatched_count, as_of
            )
        )
        expired_part = archive.write(staging_table.read(col("status") != KEPT))
        retained_part = history.take_over(
            f"{staging_path}/status={KEPT}", retained_counts
        )
    finally:
        storage.remove_owned_folders(spark, [staging_path])

    def build_version(latest: Version) -> Version:
        latest.check_unchanged(history.name, since=base_version)
        parts = replace_parts(
            history.parts(latest, {row.name: row.rows for row in totals}), retained_part
        )
        return latest.changed(
            {history.name: parts},
            {_expiry_metadata_key(history): (folder, expired_part)},
        )

    try:
        return ExpiryResult(
            total_rows - expired_part.rows,
            _archive_expired_rows(history, history.versions.publish(build_version)),
        )
    except WriteConflictError:
        history.abandon(retained_part)
        archive.abandon(expired_part)
        raise


def expire_histories(
    watchlist: DataFrame, folder: str, archive: str, as_of: datetime
) -> dict[str, ExpiryResult]:
    """Archive and delete rows in ``folder`` that are unwatched or outside the year to date.

    A single commit removes the rows from a history and records their new location, so the next run
    can finish archiving after an interruption. Commits use optimistic concurrency: if the history
    has changed since it was read, expiry is retried. No rows are lost or duplicated, even during
    concurrent ingestion.
    """
    spark = watchlist.sparkSession
    watchlist = storage.materialize(watchlist.select(LISTING_KEY).distinct())

    def expire_with_retry(name: str) -> ExpiryResult:
        history = get_history_with_lineage(spark, folder, name)
        recovered_count = 0
        while True:
            base_version = history.versions.latest()
            recovered_count += _archive_expired_rows(history, base_version)
            try:
                with storage.working_tables(spark):
                    retained_count, archived_count = _expire_history(
                        history, base_version, watchlist, archive, as_of
                    )
            except WriteConflictError as conflict:
                log.warning("expiring again, because %s", conflict)
            else:
                log.info(
                    "%s: kept %d rows and archived %d",
                    name,
                    retained_count,
                    recovered_count + archived_count,
                )
                return ExpiryResult(retained_count, recovered_count + archived_count)

    return run_concurrently(spark, expire_with_retry, HISTORIES)
