"""Fetch stage: request the watchlist's listings and write the responses to the landing folder."""

import logging
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc_nulls_first,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelftrace.functions.times import seconds_between, timestamp_ntz_literal
from shelftrace.operators.documents import (
    FETCH_ORDER,
    parse_valid_products,
    split_by_status,
    is_successful,
)
from shelftrace.operators.histories import stack_histories
from shelftrace.operators.numbering import numbered
from shelftrace.operators.relational import broadcast_if_small, empty_dataframe
from shelftrace.schemas import LISTING_KEY
from shelftrace.sinks.tables import Table, store
from shelftrace.sources.service import (
    LANDED_SCHEMA,
    Client,
    FetchLimits,
    fetch_into_journal,
)
from shelftrace.sources.tables import get_table_path
from shelftrace.storage import exists, materialize, allocate_owned_folder
from shelftrace.versions import Part, Version, VersionLog

log = logging.getLogger(__name__)

# The journal's version log tracks the open run's folder as the only part of this table.
_RUN = "run"


def build_watchlist_requests(
    watchlist: DataFrame, marketplaces: DataFrame
) -> DataFrame:
    """Build one request per watchlist entry (used as is) and marketplace that uses its list."""
    entries = watchlist.join(broadcast_if_small(marketplaces), "list_name")
    return entries.select("marketplace", "domain_id", "asin")


def open_requests(
    requests: DataFrame, responses: DataFrame, started_at: datetime
) -> DataFrame:
    """Return the distinct requests with no successful response since ``started_at``.

    Each row includes the attempt count for that period and the status and time of the last attempt.
    """
    attempt_stats = (
        responses.filter(col("fetched_at") >= timestamp_ntz_literal(started_at))
        .groupBy(LISTING_KEY)
        .agg(
            count_distinct("response_id").alias("attempts"),
            max_by("status_code", struct(*FETCH_ORDER)).alias("last_status"),
            F.max("fetched_at").alias("last_attempt_at"),
            bool_or(is_successful()).alias("done"),
        )
    )
    return (
        requests.distinct()
        .join(attempt_stats, LISTING_KEY, "left")
        .filter(~col("done").eqNullSafe(True))
        .select(
            *requests.columns,
            zeroifnull("attempts").alias("attempts"),
            "last_status",
            "last_attempt_at",
        )
    )


def save_pending_requests(
    requests: DataFrame, responses: DataFrame, started_at: datetime, target: str
) -> DataFrame:
    """Save and return a snapshot of :func:`open_requests` as input for the resumed run."""
    return store(
        open_requests(requests, responses, started_at), target, "open_requests"
    )


def prioritized_requests(
    requests: DataFrame,
    responses: DataFrame,
    histories: Mapping[str, DataFrame],
    as_of: datetime,
    lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """Deduplicate requests and assign a ``priority`` by the expected number of new data points.

    The estimate extrapolates each listing's change rate in the ``lookback`` window before its last
    valid response. Listings without a valid response rank first.
    """
    valid_products = parse_valid_products(
        responses.filter(col("fetched_at") <= timestamp_ntz_literal(as_of))
    )
    last_fetched_at = col("last_fetched_at")
    max_fetched_at = F.max("fetched_at").alias("last_fetched_at")
    last_fetches = materialize(valid_products.groupBy(LISTING_KEY).agg(max_fetched_at))
    earliest, latest = (
        dt or as_of
        for dt in last_fetches.agg(
            F.min(last_fetched_at), F.max(last_fetched_at)
        ).first()
    )
    in_range = col("date").between(
        timestamp_ntz_literal(earliest - lookback), timestamp_ntz_literal(latest)
    )
    # The date range bounds the distinct timestamps per listing, which prevents join skew.
    timestamps = (
        stack_histories(histories)
        .filter(in_range)
        .select("history", *LISTING_KEY, "date")
    )
    activity = (
        timestamps.distinct()
        .join(last_fetches, LISTING_KEY)
        .filter(
            (col("date") > last_fetched_at - lit(lookback))
            & (col("date") <= last_fetched_at)
        )
        .groupBy(LISTING_KEY)
        .agg(count("*").alias("points"))
    )
    recent_points = when(last_fetched_at.isNotNull(), zeroifnull("points"))
    listings = (
        requests.distinct()
        .join(last_fetches, LISTING_KEY, "left")
        .join(activity, LISTING_KEY, "left")
    )
    # Sort on an integer weight so that equal estimates tie exactly.
    weight = recent_points * seconds_between(
        last_fetched_at, timestamp_ntz_literal(as_of)
    )
    weighted_df = listings.select(
        *requests.columns,
        last_fetched_at,
        recent_points.alias("recent_points"),
        (weight / lookback.total_seconds()).alias("expected_points"),
        weight.alias("weight"),
    )
    sort_order = [desc_nulls_first("weight"), last_fetched_at, *LISTING_KEY]
    return numbered(weighted_df, sort_order, "priority").drop("weight")


def get_responses_table(spark: SparkSession, landing: str) -> Table:
    return Table(spark, get_table_path(landing, "responses"), LANDED_SCHEMA)


class _FetchRun:
    """State of a landing folder's open fetch run: requests with IDs and journaled responses."""

    def __init__(self, spark: SparkSession, landing: str):
        self.spark = spark
        self.landed = get_responses_table(spark, landing)
        self.versions = VersionLog(spark, f"{landing}/_journal")
        self.version = self.versions.latest()

    def is_open(self, digest: str | None = None) -> bool:
        _, tables, metadata = self.version
        return bool(tables.get(_RUN)) and digest in (None, metadata["digest"])

    def path(self, name: str) -> str:
        return f"{self.versions.folder}/{self.version.tables[_RUN][0].folder}/{name}"

    def open(self, requests: DataFrame, digest: str) -> None:
        (max_id,) = self.landed.read().agg(F.max("response_id")).first()
        first_id = 0 if max_id is None else max_id + 1
        folder = self.versions.folder
        part = Part(
            allocate_owned_folder(f"{folder}/run-").removeprefix(f"{folder}/"), rows=0
        )
        with_ids = requests.withColumn(
            "response_id", monotonically_increasing_id() + first_id
        )
        with_ids.write.parquet(f"{folder}/{part.folder}/requests")
        self._record([part], digest=digest, first_id=first_id)

    def answers(self) -> DataFrame:
        if not exists(self.spark, path := self.path("answers")):
            return empty_dataframe(self.spark, LANDED_SCHEMA)
        return self.spark.read.schema(LANDED_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )

    def unanswered(self) -> DataFrame:
        requests = self.spark.read.parquet(self.path("requests"))
        return requests.join(self.answers(), "response_id", "left_anti")

    def responses(self) -> DataFrame:
        return self.landed.read(col("response_id") >= self.version.notes["first_id"])

    def close(self) -> None:
        """Idempotently append the journaled responses to the landing table and close the run."""
        deduplicated_df = self.answers().dropDuplicates(["response_id"])
        self.landed.append(
            deduplicated_df.join(self.responses(), "response_id", "left_anti")
        )
        self._record([])
        for folder in self.versions.retire(keep=1):
            log.info("the journal %s has been landed and can be deleted", folder)

    def _record(self, parts: list[Part], **notes: object) -> None:
        def build_version(latest: Version) -> Version:
            latest.check_unchanged(_RUN, since=self.version)
            return latest.changed({_RUN: parts}, notes)

        self.version = self.versions.publish(build_version)


def _fingerprint_requests(requests: DataFrame) -> str:
    """Compute an order-independent fingerprint of the requests, including duplicates."""
    hashes = xxhash64("domain_id", *LISTING_KEY).cast("decimal(38, 0)")
    return "{} requests with digest {}".format(
        *requests.agg(count("*"), F.sum(hashes)).first()
    )


def recover_interrupted_run(spark: SparkSession, landing: str) -> None:
    """Append any responses journaled by an interrupted run to the landing table."""
    if (run := _FetchRun(spark, landing)).is_open():
        run.close()


def run_fetch(
    requests: DataFrame,
    client: Client,
    landing: str,
    limits: FetchLimits = FetchLimits(),
) -> DataFrame:
    """Send all requests, append the responses to the landing table and return the appended rows.

    Failures do not abort the run; they are written to ``failed_requests``. Each task journals its
    responses, so only the last few seconds of work are repeated after an executor loss or an
    interruption. An interrupted run resumes if the requests are the same. Otherwise, its responses
    are recovered before a new run starts.
    """
    spark = requests.sparkSession
    digest = _fingerprint_requests(requests)
    if not (run := _FetchRun(spark, landing)).is_open(digest):
        recover_interrupted_run(spark, landing)
        run = _FetchRun(spark, landing)
        run.open(requests, digest)
    fetch_into_journal(run.unanswered(), client, run.path("answers"), limits)
    run.close()

    responses = run.responses()
    _, failed_df = split_by_status(responses)
    store(failed_df.drop("body"), landing, "failed_requests")
    return responses
