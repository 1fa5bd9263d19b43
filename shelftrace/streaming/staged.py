"""Streaming jobs for staged price points."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, when

from shelftrace.functions.money import price_to_cents
from shelftrace.functions.times import (
    SERIES_EPOCH,
    seconds_between,
    timestamp_ntz_literal,
    week_bucket,
)
from shelftrace.operators import timeline
from shelftrace.operators.daily import filter_valid_prices
from shelftrace.operators.relational import latest_per_key, only_keys, union_all
from shelftrace.operators.staged import ARRIVAL_ORDER, split_staged
from shelftrace.operators.time_range import with_timestamps
from shelftrace.schemas import DOUBLE, LISTING_KEY, LONG, STRING, TIMESTAMP, struct
from shelftrace.sinks.keyed import get_keyed_table
from shelftrace.sinks.tables import Table, table_like
from shelftrace.sources.tables import get_table_path
from shelftrace.storage import materialize, row_count
from shelftrace.streaming.runner import (
    StreamJob,
    start_append_stream,
    start_foreach_batch,
)

ALERTS_SCHEMA = struct(
    staged_id=LONG,
    marketplace=STRING,
    asin=STRING,
    date=TIMESTAMP,
    previous_price=DOUBLE,
    price=DOUBLE,
    batch=LONG,
)


def route_rows(
    staged: DataFrame,
    target: str,
    late_after: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> StreamJob:
    """Deduplicate staged rows and write them partitioned by route: invalid, late or on time."""
    route = (
        when(col("date").isNull() | col("price").isNull(), "invalid")
        .when(col("received_at") - col("date") > lit(late_after), "late")
        .otherwise("on_time")
    )
    routed = (
        with_timestamps(staged).dropDuplicates(["staged_id"]).withColumn("route", route)
    )
    table = table_like(routed, target, "routed_prices", ["route"])
    return StreamJob([start_append_stream(routed, table, every)], table.read)


def upsert_latest_prices(
    staged: DataFrame, target: str, every: str | None = None
) -> StreamJob:
    """Upsert each listing's latest price. Corrections replace it; late, older points do not."""
    valid_df, _ = split_staged(staged)
    table = get_keyed_table(
        staged.sparkSession, target, "current_prices", valid_df.schema
    )

    def get_latest_prices(*dfs: DataFrame) -> DataFrame:
        return latest_per_key(union_all(dfs), LISTING_KEY, ["date", *ARRIVAL_ORDER])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(get_latest_prices(batch), get_latest_prices)

    query = start_foreach_batch(valid_df, table.path, process_batch, every)
    return StreamJob(
        [query], lambda: table.read().select(*LISTING_KEY, "date", "price", "staged_id")
    )


def drop_out_of_order_points(
    last_accepted: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Union both inputs and keep the points that were their listing's latest on arrival.

    This needs no iteration: a point was the latest if and only if it arrived before all other
    points with the same or a later date. If an incoming point arrived before its listing's
    ``last_accepted`` row, ``incoming`` must also include all earlier arrivals for that listing.
    """
    first_arrivals = (
        union_all([incoming, last_accepted])
        .groupBy(*LISTING_KEY, "date")
        .agg(F.min(F.struct(*ARRIVAL_ORDER, "price")).alias("arrival"))
        .withColumn(
            "backwards", seconds_between("date", timestamp_ntz_literal(SERIES_EPOCH))
        )
    )
    with_earliest = timeline.scan(
        first_arrivals,
        LISTING_KEY,
        {"earliest": timeline.least("arrival")},
        order="backwards",
        slices=-unix_date(week_bucket("date")),
    )
    accepted = with_earliest.filter(col("arrival") == col("earliest"))
    return accepted.select(*LISTING_KEY, "date", "arrival.*")


def price_drop_alerts(
    staged: DataFrame, target: str, drop_percent: int = 10, every: str | None = None
) -> StreamJob:
    """Append an alert when a listing's price drops ``drop_percent`` or more between accepted offers.

    Late points, corrections and duplicates never trigger alerts. Offers are evaluated in the order
    they were received. Existing files may be in any order, because this call first ingests them all
    into an inbox table. If an offer lands later but was received before its listing's last accepted
    offer, that listing is reprocessed from the inbox and any missing alerts are appended. Alerts
    are never retracted; those that no longer apply are recorded in ``outdated_alerts``.
    """
    spark = staged.sparkSession
    offers = filter_valid_prices(split_staged(staged)[0])
    inbox = table_like(offers, target, "offer_inbox", [])
    alerts = Table(
        spark, get_table_path(target, "price_drop_alerts"), ALERTS_SCHEMA, ["batch"]
    )
    outdated = Table(
        spark, get_table_path(target, "outdated_alerts"), ALERTS_SCHEMA, ["batch"]
    )
    last_accepted = get_keyed_table(spark, target, "last_accepted", offers.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if last_accepted.last_batch() == batch_id:
            return
        prior_state = materialize(
            last_accepted.read(among=batch.select(LISTING_KEY).distinct())
        )
        arrival = F.struct(*ARRIVAL_ORDER)
        first_arrivals = (
            batch.groupBy(LISTING_KEY)
            .agg(F.min(arrival).alias("first"))
            .join(prior_state, LISTING_KEY)
        )
        keys_to_reprocess = materialize(
            first_arrivals.filter(col("first") < arrival).select(LISTING_KEY)
        )
        if row_count(keys_to_reprocess):
            batch = batch.unionByName(only_keys(inbox.read(), keys_to_reprocess))

        accepted = materialize(drop_out_of_order_points(prior_state, batch))
        with_previous = timeline.scan(
            accepted, LISTING_KEY, {"previous_price": timeline.previous("price")}
        )
        threshold = price_to_cents("previous_price") * (100 - drop_percent)
        price_drops = with_previous.filter(price_to_cents("price") * 100 <= threshold)
        batch_col = lit(batch_id)
        if row_count(keys_to_reprocess):
            prior_alerts = only_keys(
                alerts.read(col("batch") < batch_id), keys_to_reprocess
            ).drop("batch")
            already_outdated = outdated.read(col("batch") < batch_id).drop("batch")
            newly_outdated = prior_alerts.subtract(
                price_drops.select(prior_alerts.columns)
            ).subtract(already_outdated)
            outdated.replace_if_nonempty(newly_outdated.withColumn("batch", batch_col))
            price_drops = price_drops.join(prior_alerts, "staged_id", "left_anti")
        alerts.replace_if_nonempty(price_drops.withColumn("batch", batch_col))
        latest = latest_per_key(accepted, LISTING_KEY, ["date"]).select(
            prior_state.columns
        )
        last_accepted.upsert(latest.subtract(prior_state), batch=batch_id)

    start_append_stream(offers, inbox, every=None).awaitTermination()
    inbox_stream = spark.readStream.schema(offers.schema).parquet(inbox.path)
    queries = [start_foreach_batch(inbox_stream, alerts.path, process_batch, every)]
    if every:
        queries.append(start_append_stream(offers, inbox, every))
    return StreamJob(queries, lambda: alerts.read().drop("batch"))
