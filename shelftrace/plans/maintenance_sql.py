"""DuckDB SQL reference queries for :mod:`shelftrace.plans.maintenance`."""

from shelftrace.plans.common_sql import (
    ALL_HISTORIES,
    EPOCH,
    POINTS,
    REQUESTS,
    STAGED,
    IS_YEAR_TO_DATE,
    TODAY,
    max_price_per_timestamp,
)

CONVERT_AND_CUT_STAGED_ROWS = f"""
SELECT staged_id, marketplace, asin, date, date::DATE AS day, price FROM {STAGED} WHERE {IS_YEAR_TO_DATE}
"""

REPLACE_HISTORY_UNLESS_EMPTY = f"""
WITH loaded AS (SELECT marketplace, asin, date, price FROM {STAGED} WHERE {IS_YEAR_TO_DATE})
SELECT * FROM loaded
UNION ALL
SELECT marketplace, asin, date, price FROM new_price_history ANTI JOIN loaded USING (marketplace)
"""

UPSERT_STAGED_PRICES = f"""
WITH old AS (
    SELECT marketplace, asin, date, max(price) AS price FROM new_price_history GROUP BY ALL
),
new AS (
    FROM {STAGED} WHERE date IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY marketplace, asin, date ORDER BY received_at DESC, staged_id DESC) = 1
)
SELECT marketplace, asin, date, coalesce(new.price, old.price) AS price,
    CASE WHEN old.asin IS NULL THEN 'inserted'
        WHEN new.price IS NULL OR new.price = old.price THEN 'unchanged' ELSE 'updated'
    END AS action
FROM old FULL JOIN new USING (marketplace, asin, date)
"""

COMPACT_RANK_HISTORY = """
SELECT marketplace, asin, category, date, min(rank) AS rank, count(*) AS copies
FROM category_rank_history GROUP BY ALL
"""

PACK_PRICE_HISTORY = f"""
SELECT marketplace, asin, count(*) AS points,
    flatten(list([date_diff('minute', {EPOCH}, date), round(price * 100)::BIGINT] ORDER BY date))
        AS series
FROM {max_price_per_timestamp("new_price_history")} GROUP BY ALL
"""

_NUMERIC_HISTORIES = """(
    SELECT 'category_rank_history' AS history, marketplace, asin, category, date,
        rank::DOUBLE AS number
    FROM category_rank_history
    UNION ALL SELECT 'sales_rank', marketplace, asin, NULL, date, rank FROM sales_rank
    UNION ALL SELECT 'new_price_history', marketplace, asin, NULL, date, price
    FROM new_price_history
    UNION ALL SELECT 'sales_history', marketplace, asin, NULL, date, price FROM sales_history
    UNION ALL SELECT 'lightning_deal', marketplace, asin, NULL, date, price FROM lightning_deal
)"""

UNION_HISTORIES = f"""
SELECT * EXCLUDE (number), CASE WHEN number >= 0 THEN number END AS value,
    (number < 0) IS TRUE AS is_marker
FROM {_NUMERIC_HISTORIES}
"""

HISTORY_QUALITY_PROFILE = f"""
SELECT history, marketplace, count(*) AS row_count, count(DISTINCT asin) AS listings,
    count(*) - count(number) AS null_values, count(*) FILTER (number < 0) AS markers,
    count(*) FILTER (NOT {IS_YEAR_TO_DATE}) AS outside_year,
    count(*) - count(DISTINCT (asin, category, date, number)) AS repeated_rows,
    count(DISTINCT (asin, category, date)) FILTER (clashes) AS clashing_points
FROM (
    SELECT *, min(number) OVER point <> max(number) OVER point AS clashes FROM {_NUMERIC_HISTORIES}
    WINDOW point AS (PARTITION BY history, marketplace, asin, category, date)
)
GROUP BY ALL
"""

WATCHLIST_COVERAGE = f"""
SELECT marketplace, asin, coalesce(w.n, 0) AS times_listed, coalesce(p.n, 0) AS price_rows,
    coalesce(r.n, 0) AS rank_rows, greatest(p.latest, r.latest) AS last_date,
    CASE WHEN w.n IS NULL THEN 'unwatched' WHEN r.n > 0 THEN 'in_panels'
        WHEN p.n > 0 THEN 'price_only' ELSE 'no_data' END AS status
FROM (SELECT marketplace, asin, count(*) AS n FROM {REQUESTS} GROUP BY ALL) w
FULL JOIN (
    SELECT marketplace, asin, count(*) AS n, max(date) AS latest FROM new_price_history GROUP BY ALL
) p USING (marketplace, asin)
FULL JOIN (
    SELECT marketplace, asin, count(*) AS n, max(date) AS latest
    FROM category_rank_history GROUP BY ALL
) r USING (marketplace, asin)
"""

STALE_PANEL_LISTINGS = f"""
SELECT marketplace, asin, last_price_day, last_rank_day,
    ({TODAY} - greatest(last_price_day, last_rank_day))::INT AS idle_days
FROM (SELECT DISTINCT marketplace, asin FROM category_rank_history)
LEFT JOIN (
    SELECT marketplace, asin, max(date)::DATE AS last_price_day
    FROM new_price_history WHERE price IS NOT NULL AND date < {TODAY} + 1 GROUP BY ALL
) USING (marketplace, asin)
LEFT JOIN (
    SELECT marketplace, asin, max(date)::DATE AS last_rank_day
    FROM category_rank_history WHERE rank IS NOT NULL AND date < {TODAY} + 1 GROUP BY ALL
) USING (marketplace, asin)
WHERE idle_days IS NULL OR idle_days > 14
"""

_FETCHED_PRICES = f"""(
    SELECT *, value / 100 AS price FROM {POINTS} WHERE history = 'new_price_history'
)"""

MERGE_REFETCHED_PRICES = f"""
SELECT marketplace, asin, date,
    last(price ORDER BY fetched_at, response_id, position) AS price,
    last(response_id ORDER BY fetched_at, response_id) AS response_id,
    count(DISTINCT response_id) AS fetches, count(DISTINCT value) > 1 AS revised
FROM {_FETCHED_PRICES} GROUP BY marketplace, asin, date
"""

HISTORY_REFRESH_DIFF = f"""
WITH newest AS MATERIALIZED (
    FROM {_FETCHED_PRICES}
    QUALIFY rank()
        OVER (PARTITION BY marketplace, asin ORDER BY fetched_at DESC, response_id DESC) = 1
),
compared AS (FROM new_price_history SEMI JOIN newest USING (marketplace, asin))
SELECT marketplace, asin, date,
    CASE WHEN old.price IS NULL THEN 'added' WHEN new.price IS NULL THEN 'removed' ELSE 'changed'
    END AS change,
    old.price AS old_price, new.price AS new_price
FROM {max_price_per_timestamp("compared")} old
FULL JOIN {max_price_per_timestamp("newest")} new USING (marketplace, asin, date)
WHERE {IS_YEAR_TO_DATE} AND round(old.price * 100) IS DISTINCT FROM round(new.price * 100)
"""

EXPIRE_STORED_HISTORIES = f"""
SELECT history, marketplace, asin, category, date, price, rank, one_time_coupon,
    subscribe_and_save_coupon,
    if(bool_or(fate = 'kept') OVER (PARTITION BY history, marketplace), fate, 'kept') AS status
FROM (
    SELECT *, CASE WHEN watched IS NULL THEN 'unwatched'
        WHEN {IS_YEAR_TO_DATE} THEN 'kept' ELSE 'outside_year' END AS fate
    FROM {ALL_HISTORIES}
    NATURAL LEFT JOIN (SELECT DISTINCT marketplace, asin, true AS watched FROM {REQUESTS})
)
"""
