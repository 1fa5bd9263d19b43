"""Build daily panels from the history tables and update them incrementally."""

from collections.abc import Collection
from contextlib import ExitStack
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by

from shelftrace.functions.times import day_bucket
from shelftrace.jobs.ingest import run_ingest
from shelftrace.operators import panels
from shelftrace.operators.daily import (
    SUB_LEVEL,
    TOP_LEVEL,
    daily_best_rank,
    daily_max_price,
)
from shelftrace.operators.gapfill import (
    to_dense_rows,
    fill_frame,
    build_filled_spans,
    sort_spans,
)
from shelftrace.operators.grid import build_panel_frame
from shelftrace.operators.relational import prefilter_by_keys, union_all
from shelftrace.schemas import DATE, LISTING_KEY, TABLE_SCHEMAS, extended
from shelftrace.session import (
    UNSORTED_WRITE_SETTINGS,
    cached,
    run_concurrently,
    default_settings,
    writes_preserve_order,
)
from shelftrace.sinks.keyed import KeyedTable, get_keyed_table
from shelftrace.sinks.tables import CsvTable, Table, WriteResult
from shelftrace.sinks.versioned import (
    Replacement,
    get_versioned_table,
    publish_atomically,
)
from shelftrace.sources.tables import (
    read_parts,
    read_tables,
    read_top_categories,
    get_table_path,
)
from shelftrace.storage import materialize

PANELS = ("price_panel", "category_panel", "sub_category_panel")

# Avoid small files: otherwise each shuffle partition of the cached spans becomes its own file.
_FILL_SPARK_CONF = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def get_csv_table(spark: SparkSession, target: str, panel: str) -> CsvTable:
    """Return a panel's CSV export. Each marketplace's rows are sorted across files by filename."""
    return CsvTable(spark, f"{target}/{panel}.csv", TABLE_SCHEMAS[panel])


def run_panels(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: datetime,
    top_categories: DataFrame | None = None,
    marketplaces: Collection[str] | None = None,
) -> dict[str, WriteResult]:
    """Rebuild the three panels and their CSV exports under ``target``, and print a preview of each.

    Overwrites ``marketplaces`` if given, otherwise all marketplaces. A marketplace with no ranked
    listings ends up empty. ``top_categories`` is read from ``source`` by default. The three tables
    are published atomically as one version. A failed write aborts the run before publishing, and
    rerunning is always safe.
    """
    prices, ranks = read_tables(
        spark, source, "new_price_history", "category_rank_history"
    )
    if top_categories is None:
        top_categories = read_top_categories(spark, source)
    if marketplaces is not None:
        marketplace_filter = col("marketplace").isin(list(marketplaces))
        prices = prices.filter(marketplace_filter)
        ranks = ranks.filter(marketplace_filter)

    # Scan the histories once. Downstream steps use the much smaller daily aggregates.
    daily = {
        "prices": daily_max_price(prices),
        "ranks": daily_best_rank(ranks, top_categories),
    }
    daily = run_concurrently(spark, lambda name: materialize(daily[name]), daily)
    frame = materialize(build_panel_frame(daily["prices"], daily["ranks"]))
    rank_spans = partial(
        panels.rank_spans, frame, daily["ranks"], as_of.date(), ordered=True
    )
    spans = {
        "price_panel": build_filled_spans(
            frame, daily["prices"], as_of.date(), ordered=True
        ),
        "category_panel": rank_spans(TOP_LEVEL),
        "sub_category_panel": rank_spans(SUB_LEVEL),
    }
    head_listings = panels.select_head_listings(frame)

    def write_table(name: str) -> Replacement:
        table = get_versioned_table(spark, target, name)
        part = table.write(to_dense_rows(spans[name]))
        written = read_parts(spark, target, [part] if part.rows else [], table.schema)
        panels.panel_head(written.join(head_listings, LISTING_KEY, "left_semi")).show(
            truncate=40
        )
        return Replacement(table, part, marketplaces)

    def write_csv(name: str) -> WriteResult:
        if not writes_preserve_order(spark, len(replacements[name].part.marketplaces)):
            # The writer sorts by marketplace only, which could reorder rows within a file.
            rows = to_dense_rows(spans[name], sorted_by=LISTING_KEY)
        elif name == "sub_category_panel":
            # Forward-filling a null category can change the row's sort position within its day.
            rows = to_dense_rows(sort_spans(spans[name], LISTING_KEY))
        else:
            # Gap filling has already sorted these by listing, day and category.
            rows = to_dense_rows(spans[name])
        return get_csv_table(spark, target, name).replace(rows, marketplaces)

    # Cache the sparse spans so each panel is gap-filled once for both its table and its CSV export.
    with default_settings(
        spark, _FILL_SPARK_CONF | UNSORTED_WRITE_SETTINGS
    ), ExitStack() as stack:
        for panel_spans in spans.values():
            stack.enter_context(cached(panel_spans))
        replacements = run_concurrently(spark, write_table, PANELS)
        exports = run_concurrently(spark, write_csv, PANELS)
    published = publish_atomically(list(replacements.values()))
    return published | {f"{name}.csv": result for name, result in exports.items()}


def run_ingest_and_panels(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: datetime,
    fetched_since: datetime | None = None,
) -> dict[str, WriteResult]:
    """Ingest the responses in ``source`` and build the panels from the resulting histories.

    Resuming an interrupted run skips histories that were already fully ingested.
    """
    ingest_results = run_ingest(
        spark, source, target, as_of, fetched_since=fetched_since
    )
    top_categories = read_top_categories(spark, source)
    return ingest_results | run_panels(spark, target, target, as_of, top_categories)


def growing_price_panel(spark: SparkSession, target: str) -> Table:
    """Return the append-only price panel. ``loaded_on`` is the last day covered by a row's load."""
    schema = extended(TABLE_SCHEMAS["price_panel"], loaded_on=DATE)
    path = get_table_path(target, "growing_price_panel")
    return Table(spark, path, schema, ("marketplace", "loaded_on"))


def _filter_prices_to_append(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Keep prices after the earliest watermark, plus the full history of newly ranked listings."""
    (watermark,) = listings.agg(F.min("stored_until")).first()
    if watermark is None:
        return prices
    is_recent = day_bucket("date") > watermark
    new_listings = listings.filter(col("stored_until").isNull()).select(LISTING_KEY)
    return prices.filter(is_recent).unionByName(
        prefilter_by_keys(prices.filter(~is_recent), new_listings)
    )


def extend_price_panel(
    table: Table, prices: DataFrame, category_ranks: DataFrame, day: date
) -> WriteResult:
    """Append the rows missing from a :func:`growing_price_panel`, up to and including ``day``.

    Existing listings resume from their last row, and newly ranked listings are fully backfilled.
    Observations after ``day`` are ignored. Each listing has its own watermark, so rerunning never
    creates duplicates, even after an interrupted run.
    """
    within_cutoff = day_bucket("date") <= day
    prices = prices.filter(within_cutoff)
    category_ranks = category_ranks.filter(within_cutoff)

    watermarks = (
        table.read(col("date") == col("loaded_on"))
        .groupBy(LISTING_KEY)
        .agg(
            F.max("date").alias("stored_until"),
            max_by("price", "date").alias("last_price"),
        )
    )
    listings = materialize(
        build_panel_frame(prices, category_ranks).join(watermarks, LISTING_KEY, "left")
    )

    def filter_new_rows(df: DataFrame) -> DataFrame:
        is_new = col("stored_until").isNull() | (col("date") > col("stored_until"))
        return df.filter(is_new)

    last_rows = listings.dropna(subset="stored_until").select(
        *LISTING_KEY,
        col("stored_until").alias("date"),
        col("last_price").alias("price"),
        "stored_until",
    )
    daily = daily_max_price(_filter_prices_to_append(prices, listings))
    new_days = filter_new_rows(
        daily.join(listings.select(*LISTING_KEY, "stored_until"), LISTING_KEY)
    )
    frame = listings.select(
        *LISTING_KEY, coalesce("stored_until", "first_day").alias("first_day")
    )
    filled = panels.price_panel(frame, new_days.unionByName(last_rows), day)
    return table.append(filter_new_rows(filled).withColumn("loaded_on", lit(day)))


def published_price_panel(spark: SparkSession, target: str) -> KeyedTable:
    """Return the keyed price panel, which supports row-level corrections."""
    return get_keyed_table(
        spark, target, "published_price_panel", TABLE_SCHEMAS["price_panel"], "date"
    )


def restate_price_panel(
    table: KeyedTable, prices: DataFrame, late_prices: DataFrame, last_day: date
) -> DataFrame:
    """Restate a stored price panel with late-arriving observations.

    ``late_prices`` supplements ``prices``, from which the panel was built through ``last_day``.
    Only the affected listings are read and gap-filled again, and only changed rows are upserted.
    Returns the changed rows with ``old_price`` and ``new_price``.
    """
    late_daily = materialize(daily_max_price(late_prices))
    affected_keys = late_daily.select(LISTING_KEY).distinct()
    known_daily = daily_max_price(prefilter_by_keys(prices, affected_keys)).withColumn(
        "known", col("price")
    )
    daily = (
        union_all([known_daily, late_daily])
        .groupBy(*LISTING_KEY, "date")
        .agg(F.max("known").alias("known"), F.max("price").alias("new_price"))
    )
    existing = materialize(
        table.read(among=affected_keys).withColumnRenamed("price", "old_price")
    )
    frame = existing.groupBy(LISTING_KEY).agg(F.min("date").alias("first_day"))

    def filter_changed(df: DataFrame, price_col: str) -> DataFrame:
        return df.filter(~col(price_col).eqNullSafe(col("new_price")))

    # Late prices change few rows, so filter to those before joining the existing panel.
    join_keys = ["marketplace", "date", "asin"]
    changed = filter_changed(fill_frame(frame, daily, last_day), "known").drop("known")
    corrections = materialize(
        filter_changed(existing.join(changed, join_keys), "old_price")
    )
    table.upsert(corrections.select(*join_keys, col("new_price").alias("price")))
    return corrections
