"""Incremental loads of partial fetch runs into the history tables, one version per load.

The ingest stage overwrites whole marketplaces, so it needs a complete fetch. An incremental load
upserts only the listings it has data points for and leaves the rest untouched.
"""

import logging
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    exists,
    lit,
    size,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from shelftrace.functions.columns import positive_or_null
from shelftrace.functions.times import timestamp_ntz_literal, year_start
from shelftrace.jobs.ingest import REJECTS
from shelftrace.operators.documents import FETCH_ORDER, latest_per_listing
from shelftrace.operators.histories import (
    extract_packed_series,
    series_between,
    unpack_points,
)
from shelftrace.operators.relational import empty_dataframe, only_keys, union_all
from shelftrace.operators.validation import (
    HISTORIES,
    get_rejected_responses,
    validate_responses,
)
from shelftrace.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LISTING_KEY,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    extended,
    struct,
)
from shelftrace.session import run_concurrently
from shelftrace.sinks.versioned import (
    VersionedTable,
    get_versioned_table,
    get_history_with_lineage,
)
from shelftrace.sources.tables import conform_to_schema, read_parquet, read_parts
from shelftrace.storage import materialize, row_count, working_tables
from shelftrace.versions import (
    WriteConflictError,
    Part,
    Version,
    VersionLog,
    get_parts_folder,
)

log = logging.getLogger(__name__)

TAKEN = "loaded_responses"

# Compact a table into a single part when a load would exceed this many parts.
MAX_PARTS = 16

_LOADED_THROUGH = "loaded through"

_VALUES = struct(
    folder=STRING,
    marketplace=STRING,
    asin=STRING,
    response_id=LONG,
    date=TIMESTAMP,
    value=DOUBLE,
)
_USES = struct(
    version=INT,
    history=STRING,
    folder=STRING,
    marketplace=STRING,
    turn=INT,
    supersedes=BOOLEAN,
)


class _LoadAttempt:
    """A single load attempt, based on the latest version at the time it starts."""

    def __init__(
        self, spark: SparkSession, target: str, as_of: datetime, currency_symbol: str
    ):
        self.spark = spark
        self.as_of = as_of
        self.currency_symbol = currency_symbol
        self.versions = VersionLog(spark, target)
        self.base = self.versions.latest()
        self.tables = {
            name: get_history_with_lineage(spark, target, name) for name in HISTORIES
        }
        self.tables[REJECTS] = get_versioned_table(spark, target, REJECTS)
        loaded_ids_schema = struct(marketplace=STRING, response_id=LONG)
        self.tables[TAKEN] = VersionedTable(spark, target, TAKEN, loaded_ids_schema)

    def untaken(self, eligible_df: DataFrame) -> DataFrame:
        """Return responses with a non-null ID not yet loaded. The first load skips the lookup."""
        if not self.tables[TAKEN].parts(self.base):
            return eligible_df.dropna(subset="response_id")
        loaded_ids = self.tables[TAKEN].read(self.base).select("response_id")
        return only_keys(
            eligible_df,
            materialize(eligible_df.select("response_id").subtract(loaded_ids)),
        )

    def new_responses(self, responses: DataFrame) -> DataFrame:
        """Validate and deduplicate new responses, trimming their series to the year to date."""
        eligible_df = responses.where(
            col("fetched_at") <= timestamp_ntz_literal(self.as_of)
        )
        ytd_series = (
            series_between(n, year_start(self.as_of), self.as_of).alias(n)
            for n in HISTORIES
        )
        validated_df = validate_responses(self.untaken(eligible_df))
        validated_df = validated_df.select(
            *TABLE_SCHEMAS[REJECTS].names, "fetched_at", *ytd_series
        )
        return materialize(validated_df.dropDuplicates(["response_id"]))

    def write(self, name: str, validated_df: DataFrame) -> Part:
        if name not in HISTORIES:
            return self.tables[name].write(
                get_rejected_responses(validated_df)
                if name == REJECTS
                else validated_df
            )
        has_points = exists(name, lambda packed: size(packed["series"]) > 0)
        latest_df = latest_per_listing(
            validated_df.where(has_points)[*LISTING_KEY, *FETCH_ORDER, name]
        )
        packed_df = extract_packed_series(
            latest_df, name, [*LISTING_KEY, "response_id"]
        )
        part = self.tables[name].write(
            unpack_points(packed_df, name, self.currency_symbol)
        )
        return part._replace(supersedes=row_count(validated_df))

    def extended(self, name: str, version: Version, part: Part) -> list[Part]:
        table = self.tables[name]
        parts = table.parts(version) + [part] * bool(part.rows)
        if len(parts) <= MAX_PARTS:
            return parts
        return [table.write(read_parts(self.spark, table.folder, parts, table.schema))]

    def publish(self, responses: DataFrame) -> Version:
        validated_df = self.new_responses(responses)
        as_of_iso = self.as_of.isoformat()
        if not row_count(validated_df) and as_of_iso <= self.base.notes.get(
            _LOADED_THROUGH, ""
        ):
            return self.base
        parts = run_concurrently(
            self.spark, lambda name: self.write(name, validated_df), self.tables
        )

        def build_version(latest: Version) -> Version:
            latest.check_unchanged(TAKEN, since=self.base)
            if not row_count(validated_df) and as_of_iso <= latest.notes.get(
                _LOADED_THROUGH, ""
            ):
                return latest
            tables = run_concurrently(
                self.spark, lambda n: self.extended(n, latest, parts[n]), parts
            )
            high_watermark = max(as_of_iso, latest.notes.get(_LOADED_THROUGH, ""))
            return latest.changed(tables, {_LOADED_THROUGH: high_watermark})

        try:
            return self.versions.publish(build_version)
        except WriteConflictError:
            for name, part in parts.items():
                self.tables[name].abandon(part)
            raise


def publish_load(
    responses: DataFrame, target: str, as_of: datetime, currency_symbol: str = "$"
) -> Version:
    """Load new responses fetched up to ``as_of`` and return the resulting version.

    For each history and listing, the latest new response with year-to-date points replaces all
    existing rows. The six histories, the rejects and the loaded response IDs are published
    atomically, so an interrupted load is safe to retry and rerunning a completed load is a no-op.

    Commits from concurrent writers are preserved. If another load commits first, this one retries
    with the remaining responses.
    """
    spark = responses.sparkSession
    while True:
        try:
            with working_tables(spark):
                return _LoadAttempt(spark, target, as_of, currency_symbol).publish(
                    responses
                )
        except WriteConflictError as conflict:
            log.warning("loading again, because %s", conflict)


def _read_parts(
    spark: SparkSession, target: str, history: str, folders: set[str]
) -> Iterator[DataFrame]:
    """Read a history's ``folders``, adding a ``folder`` column. ``part=`` folders share a scan."""
    schema = get_history_with_lineage(spark, target, history).schema
    root = get_parts_folder(history)
    prefix = f"{root}/part="
    part_folders = {folder for folder in folders if folder.startswith(prefix)}
    for folder in sorted(folders - part_folders):
        yield read_parquet(spark, f"{target}/{folder}", schema).withColumn(
            "folder", lit(folder)
        )
    if part_folders:
        schema = extended(schema, part=STRING)
        reader = spark.read.schema(schema).option("basePath", f"{target}/{root}")
        df = reader.parquet(*(f"{target}/{folder}" for folder in sorted(part_folders)))
        yield conform_to_schema(df, schema).withColumn(
            "folder", concat(lit(prefix), "part")
        )


def _summarize_parts(
    spark: SparkSession, target: str, folders: set[tuple[str, str]]
) -> DataFrame:
    """Aggregate rows per part and listing. ``folders`` holds ``(history, folder)`` pairs."""

    def select_values(df: DataFrame) -> DataFrame:
        value_expr = next(
            (name for name in ("price", "rank") if name in df.columns), "NULL"
        )
        return df.selectExpr(*_VALUES.names[:-1], f"double({value_expr}) AS value")

    scans = []
    for history in HISTORIES:
        history_folders = {folder for name, folder in folders if name == history}
        scans += _read_parts(spark, target, history, history_folders)
    values_df = union_all([empty_dataframe(spark, _VALUES), *map(select_values, scans)])
    return values_df.groupBy("folder", *LISTING_KEY).agg(
        F.max("response_id").alias("response_id"),
        count("*").alias("rows"),
        F.max("date").alias("date"),
        F.sum(positive_or_null("value")).alias("total"),
        count(positive_or_null("value")).alias("values"),
    )


def summarize_versions(spark: SparkSession, target: str) -> DataFrame:
    """Summarize each listing per readable version and history.

    Reports the source response ID, row count, last date and mean value. Versions share most of
    their parts, so each part is read and aggregated only once.
    """
    part_refs = [
        (
            version.number,
            history,
            part.folder,
            marketplace,
            part_index,
            bool(part.supersedes),
        )
        for version in VersionLog(spark, target).readable()
        for history in HISTORIES
        for part_index, part in enumerate(
            get_versioned_table(spark, target, history).parts(version)
        )
        for marketplace in part.marketplaces
    ]
    columns = [[ref[i] for ref in part_refs] for i in range(len(_USES))]
    refs_table = pa.table(columns, schema=to_arrow_schema(_USES))
    summaries = _summarize_parts(spark, target, {ref[1:3] for ref in part_refs})
    joined_df = summaries.join(
        spark.createDataFrame(refs_table, _USES), ["folder", "marketplace"]
    )

    group_keys = ["version", "history", *LISTING_KEY]
    last_upsert_index = F.max(when(col("supersedes"), col("turn"))).over(
        Window.partitionBy(group_keys)
    )
    current_df = joined_df.withColumn("newest", last_upsert_index).where(
        col("turn") >= zeroifnull("newest")
    )
    return current_df.groupBy(group_keys).agg(
        F.max("response_id").alias("response_id"),
        F.sum("rows").alias("row_count"),
        F.max("date").alias("last_date"),
        try_divide(F.sum("total"), F.sum("values")).alias("mean_value"),
    )
