"""Ingest stage: decode raw responses into six year-to-date history tables and a rejects table."""

import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from shelftrace import storage
from shelftrace.functions.times import timestamp_ntz_literal, year_start
from shelftrace.operators.histories import (
    STACKED_COLUMNS,
    series_between,
    stack_histories,
    unpack_history,
)
from shelftrace.operators.time_range import year_to_date
from shelftrace.operators.validation import (
    HISTORIES,
    get_rejected_responses,
    validate_responses,
)
from shelftrace.schemas import TABLE_SCHEMAS
from shelftrace.session import (
    UNSORTED_WRITE_SETTINGS,
    run_concurrently,
    default_settings,
)
from shelftrace.sinks.tables import WriteResult
from shelftrace.sinks.versioned import (
    Replacement,
    get_versioned_table,
    publish_atomically,
)
from shelftrace.sources.tables import read_table, read_tables
from shelftrace.versions import Part, VersionLog

log = logging.getLogger(__name__)

REJECTS = "rejects"
INGESTED_TABLES = (*HISTORIES, REJECTS)


def _ingest_metadata_key(table: str) -> str:
    return f"last ingested into {table}"


def _checkpoint_path(target: str, table: str) -> str:
    return f"{target}/_finished/{table}.json"


def _load_checkpointed_part(
    spark: SparkSession, target: str, table: str, run_id: str
) -> Part | None:
    """Return the table's checkpointed part for ``run_id``, if any. Ignore corrupt checkpoints."""
    with suppress(json.JSONDecodeError):
        saved_run_id, part_fields = json.loads(
            storage.read_text(spark, _checkpoint_path(target, table)) or ""
        )
        return Part(*part_fields) if saved_run_id == run_id else None
    return None


def run_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: datetime,
    tables: Sequence[str] = INGESTED_TABLES,
    currency_symbol: str = "$",
    fetched_since: datetime | None = None,
    before_write: Callable[[str], object] = lambda name: log.info("writing %s", name),
) -> dict[str, WriteResult]:
    """Decode the responses in ``source`` into ``tables`` in ``target``.

    Histories are overwritten per marketplace; a marketplace with no decoded rows keeps its existing
    data. All tables are published atomically as one version. Each completed table is checkpointed,
    so a rerun with the same files and arguments writes only the remaining tables. Returns the
    results for the tables written by this call.

    Every fetch returns a product's full history, and responses are not deduplicated. If ``source``
    holds several fetch runs, use ``fetched_since`` to select the latest. ``before_write`` is called
    with each table's name before it is written and can raise to abort the run.
    """
    responses = read_table(spark, source, "responses")
    source_digest = storage.files_digest(responses)
    run_id = (
        f"{source_digest}; since {fetched_since}; as of {as_of}; in {currency_symbol}"
    )
    metadata = VersionLog(spark, target).latest().notes
    unpublished_tables = [
        name for name in tables if metadata.get(_ingest_metadata_key(name)) != run_id
    ]
    parts = {
        name: _load_checkpointed_part(spark, target, name, run_id)
        for name in unpublished_tables
    }
    pending_tables = [name for name in unpublished_tables if not parts[name]]
    log.info(
        "%d of %d tables are still to be written", len(pending_tables), len(tables)
    )

    if fetched_since:
        responses = responses.filter(
            col("fetched_at") >= timestamp_ntz_literal(fetched_since)
        )
    histories = [name for name in pending_tables if name != REJECTS]
    validated_df = validate_responses(responses).select(
        *TABLE_SCHEMAS[REJECTS].names, *histories
    )
    if len(pending_tables) > 1:
        # Parsing is expensive, so materialize it once; each table then reads only its own column.
        ytd_series = {
            name: series_between(name, year_start(as_of), as_of) for name in histories
        }
        validated_df = storage.materialize(validated_df.withColumns(ytd_series))

    def write_table(name: str) -> Part:
        before_write(name)
        if name == REJECTS:
            df = get_rejected_responses(validated_df)
        else:
            df = year_to_date(
                unpack_history(validated_df, name, currency_symbol), as_of
            )
        part = get_versioned_table(spark, target, name).write(df)
        storage.write_text(
            spark, _checkpoint_path(target, name), json.dumps([run_id, part])
        )
        return part

    # Unpacking expands each task's input many times over, making it too large to buffer for a sort.
    with default_settings(spark, UNSORTED_WRITE_SETTINGS):
        parts |= run_concurrently(spark, write_table, pending_tables)
    replacements = [
        Replacement(
            get_versioned_table(spark, target, name),
            part,
            None if name == REJECTS else (),
        )
        for name, part in parts.items()
    ]
    results = publish_atomically(
        replacements,
        dict.fromkeys(map(_ingest_metadata_key, unpublished_tables), run_id),
    )
    for name in histories:
        if results[name].skipped:
            log.warning("%s keeps its old rows for %s", name, results[name].skipped)
    return {name: results[name] for name in pending_tables}


def read_histories(spark: SparkSession, target: str) -> DataFrame:
    """Read and union the six history tables in ``target``, filling missing columns with null."""
    tables = dict(zip(HISTORIES, read_tables(spark, target, *HISTORIES)))
    return stack_histories(tables).select(STACKED_COLUMNS)


def audit_histories(histories_df: DataFrame) -> DataFrame:
    """Compute the row count, listing count and date range per history and marketplace."""
    return histories_df.groupBy("history", "marketplace").agg(
        count("*").alias("row_count"),
        count_distinct("asin").alias("listings"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
