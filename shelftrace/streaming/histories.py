"""Streaming jobs for price, deal and rank observations."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lit,
    sequence,
)

from shelftrace import storage
from shelftrace.functions.times import day_bucket, encode_minutes, week_bucket
from shelftrace.operators.daily import (
    classify_category,
    daily_max_price,
    filter_valid_prices,
    filter_valid_ranks,
)
from shelftrace.operators.gapfill import forward_fill_daily
from shelftrace.operators.relational import only_keys, union_all
from shelftrace.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LISTING_KEY,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    extended,
    struct,
)
from shelftrace.sinks.keyed import get_keyed_table
from shelftrace.sinks.tables import table_like
from shelftrace.streaming.runner import StreamJob, start_foreach_batch

DAILY_RANKS_SCHEMA = struct(
    marketplace=STRING,
    date=DATE,
    category_type=STRING,
    category=STRING,
    asin=STRING,
    best_rank=LONG,
    last_seen=TIMESTAMP,
)
PRICE_RANGES_SCHEMA = struct(
    marketplace=STRING, asin=STRING, date=TIMESTAMP, low_price=DOUBLE, high_price=DOUBLE
)
BURSTS_SCHEMA = struct(
    marketplace=STRING,
    asin=STRING,
    first_date=TIMESTAMP,
    last_date=TIMESTAMP,
    points=LONG,
    low_price=DOUBLE,
    high_price=DOUBLE,
)


def daily_best_ranks(
    category_ranks: DataFrame,
    top_categories: DataFrame,
    target: str,
    every: str | None = None,
) -> StreamJob:
    """Maintain each listing's minimum rank per day and category.

    The stored table is the only state. A batch writes only the rows that it changes, so
    reprocessing it is idempotent.
    """
    spark = category_ranks.sparkSession
    table = get_keyed_table(
        spark, target, "daily_best_ranks", DAILY_RANKS_SCHEMA, "date", "category"
    )

    def aggregate_best_ranks(*dfs: DataFrame) -> DataFrame:
        return (
            union_all(dfs)
            .groupBy("marketplace", "date", "category_type", "category", "asin")
            .agg(
                F.min("best_rank").alias("best_rank"),
                F.max("last_seen").alias("last_seen"),
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        observations = batch.withColumnsRenamed(
            {"date": "last_seen", "rank": "best_rank"}
        )
        daily = observations.withColumn("date", day_bucket("last_seen"))
        table.merge(
            aggregate_best_ranks(classify_category(daily, top_categories)),
            aggregate_best_ranks,
        )

    return StreamJob(
        [start_foreach_batch(category_ranks, table.path, process_batch, every)],
        table.read,
    )


def price_panel(
    prices: DataFrame,
    target: str,
    last_day: date | None = None,
    every: str | None = None,
) -> StreamJob:
    """Maintain each listing's forward-filled daily price through ``last_day`` (default: today).

    Each batch is merged into a table of observed daily prices. Its listings are forward-filled
    again, and only changed days are written. When the end date advances, all listings are extended
    to cover the new days.
    """
    spark = prices.sparkSession
    schema = TABLE_SCHEMAS["price_panel"]
    observed = get_keyed_table(spark, target, "observed_prices", schema, "date")
    panel_schema = extended(schema, observed=BOOLEAN)
    panel = get_keyed_table(spark, target, "live_price_panel", panel_schema, "date")
    end_file = f"{panel.path}.last_day"

    def aggregate_daily_max(*dfs: DataFrame) -> DataFrame:
        return daily_max_price(union_all(dfs))

    def forward_fill(daily: DataFrame, end: date) -> DataFrame:
        return forward_fill_daily(daily, LISTING_KEY, end).withColumn(
            "observed", col("age_days") == 0
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        daily_prices = storage.materialize(aggregate_daily_max(batch))
        observed.merge(daily_prices, aggregate_daily_max)
        end = last_day or datetime.now(timezone.utc).date()
        stored_end = date.fromisoformat(
            storage.read_text(spark, end_file) or end.isoformat()
        )
        if stored_end < end:
            panel.upsert(
                forward_fill(observed.read(), end).filter(col("date") > stored_end)
            )
        storage.write_text(spark, end_file, end.isoformat())
        listings = daily_prices.select(LISTING_KEY).distinct()
        panel.restate(forward_fill(observed.read(among=listings), end), listings)

    query = start_foreach_batch(
        prices.dropna(subset="price"), panel.path, process_batch, every
    )
    return StreamJob([query], panel.read)


def _merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each key's non-overlapping sessions that are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_date")
    return (
        sessions.withColumn("pause", col("first_date") - lag("last_date").over(window))
        .withColumn("run", count_if(col("pause") > lit(gap)).over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("points").alias("points"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )
    )


def repricing_bursts(
    prices: DataFrame,
    target: str,
    gap: timedelta = timedelta(minutes=120),
    min_points: int = 3,
    every: str | None = None,
) -> StreamJob:
    """Maintain sessions of at least ``min_points`` offers, each within ``gap`` of the previous one.

    Offers are sessionized per week, and only for the listings and weeks affected by a batch.
    Sessions that are already bursts, or could extend into another week, are stored as candidates
    and then merged across weeks. Candidates are more than ``gap`` apart, so the time range bounds
    their number per listing.
    """
    spark = prices.sparkSession
    point_schema, session_schema = (
        extended(schema, week=DATE) for schema in (PRICE_RANGES_SCHEMA, BURSTS_SCHEMA)
    )
    points = get_keyed_table(
        spark, target, "price_ranges", point_schema, "week", "date"
    )
    candidates = get_keyed_table(
        spark, target, "burst_candidates", session_schema, "week", "first_date"
    )
    bursts = get_keyed_table(
        spark, target, "repricing_bursts", BURSTS_SCHEMA, "first_date"
    )

    def aggregate_price_ranges(*dfs: DataFrame) -> DataFrame:
        return (
            union_all(dfs)
            .groupBy(*LISTING_KEY, week_bucket("date").alias("week"), "date")
            .agg(
                F.min("low_price").alias("low_price"),
                F.max("high_price").alias("high_price"),
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_points = storage.materialize(aggregate_price_ranges(batch))
        points.merge(batch_points, aggregate_price_ranges)
        listing_weeks = batch_points.select("week", *LISTING_KEY).distinct()
        event_time = col("date")
        point_sessions = points.read(among=listing_weeks).withColumns(
            {"first_date": event_time, "last_date": event_time, "points": lit(1)}
        )
        is_burst = col("points") >= min_points
        padded_bounds = col("first_date") - lit(gap), col("last_date") + lit(gap)
        may_span_weeks = week_bucket(padded_bounds[0]) != week_bucket(padded_bounds[1])
        weekly_sessions = _merge_sessions(point_sessions, [*LISTING_KEY, "week"], gap)
        candidates.restate(
            weekly_sessions.filter(is_burst | may_span_weeks), listing_weeks
        )
        listings = batch_points.select(LISTING_KEY).distinct()
        merged_sessions = _merge_sessions(
            candidates.read(among=listings), LISTING_KEY, gap
        )
        bursts.restate(merged_sessions.filter(is_burst), listings)

    price = col("price")
    offers = filter_valid_prices(prices).withColumns(
        {"low_price": price, "high_price": price}
    )
    return StreamJob(
        [start_foreach_batch(offers, bursts.path, process_batch, every)], bursts.read
    )


def _range_join_deals_to_ranks(
    deals: DataFrame, ranks: DataFrame, within: timedelta
) -> DataFrame:
    """Join each deal price to its listing's ranks observed up to ``within`` after the deal starts.

    Time is split into bins a quarter as long as ``within``, and each deal is exploded into the bins
    it overlaps. Adding the bin to the join key reduces skew from high-volume listings, and most
    candidate pairs pass the range filter.
    """
    bin_minutes = max(1, within // timedelta(minutes=4))

    def to_bin(timestamp: Column) -> Column:
        return floor(encode_minutes(timestamp) / bin_minutes)

    start = col("deal_date")
    end = col("deal_date") + lit(within)
    rank_date = col("rank_date")
    deals = filter_valid_prices(deals).selectExpr(
        *LISTING_KEY, "date AS deal_date", "price AS deal_price"
    )
    ranks = filter_valid_ranks(ranks).select(
        *LISTING_KEY, col("date").alias("rank_date"), "rank"
    )
    return (
        deals.withColumn("slot", explode(sequence(to_bin(start), to_bin(end))))
        .join(ranks.withColumn("slot", to_bin(rank_date)), [*LISTING_KEY, "slot"])
        .filter(rank_date.between(start, end))
        .drop("slot")
    )


def ranks_after_deals(
    deal_prices: DataFrame,
    ranks: DataFrame,
    target: str,
    within: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> StreamJob:
    """Append each pair of a deal price and a rank observed up to ``within`` after the deal starts.

    Either side may arrive first. Both streams are deduplicated and appended to one table,
    partitioned by week. Each batch is joined to its listings' events in the weeks within join
    range, and writes its own partitions, which a replay of the batch overwrites.
    """
    events = union_all([filter_valid_prices(deal_prices), filter_valid_ranks(ranks)])
    batch_col = lit(0).cast(LONG).alias("batch")
    event_table = table_like(
        events.select("*", batch_col), target, "deals_and_ranks", ["week", "batch"]
    )
    empty_df = event_table.read().limit(0)
    template_df = _range_join_deals_to_ranks(empty_df, empty_df, within).select(
        "*", batch_col
    )
    pair_table = table_like(template_df, target, "ranks_after_deals", ["batch"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        week_bounds = [
            week_bucket(col("date") + lit(offset)) for offset in (-within, within)
        ]
        weeks = batch.select(
            explode(sequence(*week_bounds, expr("INTERVAL 7 DAYS")))
        ).distinct()
        is_in_range = col("week").isin([week for (week,) in weeks.collect()])
        prior_events = event_table.read(is_in_range & (col("batch") < batch_id)).drop(
            "batch"
        )
        old = storage.materialize(
            only_keys(prior_events, batch.select(LISTING_KEY).distinct())
        )
        event_table.replace_if_nonempty(
            batch.subtract(old).withColumn("batch", lit(batch_id))
        )
        new = event_table.read(col("batch") == batch_id).drop("batch")
        pairs = _range_join_deals_to_ranks(new, old.union(new), within).union(
            _range_join_deals_to_ranks(old, new, within)
        )
        pair_table.replace_if_nonempty(pairs.withColumn("batch", lit(batch_id)))

    query = start_foreach_batch(events, pair_table.path, process_batch, every)
    return StreamJob([query], lambda: pair_table.read().drop("batch"))
