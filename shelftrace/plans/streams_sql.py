"""DuckDB SQL equivalents of the final results of the jobs in :mod:`shelftrace.plans.streams`."""

from shelftrace.plans.common_sql import (
    CATEGORY_TYPE,
    OFFERS,
    STAGED,
    forward_fill_prices,
)
from shelftrace.plans.ingestion_sql import INGEST_HISTORIES

STREAM_INGEST_HISTORIES = f"SELECT DISTINCT * FROM ({INGEST_HISTORIES})"

STREAM_FETCH_HEALTH = """
SELECT marketplace, period_start, count(*) AS requests,
    count(*) FILTER (status_code IS DISTINCT FROM 200) AS failed,
    count(*) - count(status_code) AS transport_errors, failed / requests AS failed_share
FROM (
    SELECT DISTINCT response_id, marketplace, status_code,
        time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS period_start
    FROM responses
)
GROUP BY marketplace, period_start
"""

STREAM_ROUTE_STAGED_ROWS = f"""
SELECT DISTINCT staged_id, marketplace, asin, date, price, received_at,
    CASE WHEN date IS NULL OR price IS NULL THEN 'invalid'
        WHEN received_at > date + INTERVAL 24 HOUR THEN 'late' ELSE 'on_time' END AS route
FROM {STAGED}
"""

STREAM_LATEST_PRICE = f"""
SELECT marketplace, asin, date, price, staged_id
FROM {STAGED} WHERE date IS NOT NULL AND price IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY marketplace, asin ORDER BY date DESC, received_at DESC, staged_id DESC) = 1
"""

STREAM_PRICE_DROP_ALERTS = f"""
WITH accepted AS (
    FROM {STAGED} WHERE date IS NOT NULL AND price > 0
    QUALIFY coalesce(date > max(date) OVER (
        PARTITION BY marketplace, asin ORDER BY received_at, staged_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT staged_id, marketplace, asin, date,
    lag(price)
        OVER (PARTITION BY marketplace, asin ORDER BY received_at, staged_id) AS previous_price,
    price
FROM accepted QUALIFY 10 * round(price * 100) <= 9 * round(previous_price * 100)
"""

STREAM_DAILY_BEST_RANK = f"""
SELECT marketplace, day AS date, {CATEGORY_TYPE} AS category_type, category, asin, best_rank,
    last_seen
FROM (
    SELECT marketplace, date::DATE AS day, category, asin, min(rank) AS best_rank,
        max(date) AS last_seen
    FROM category_rank_history GROUP BY ALL
)
"""

STREAM_PRICE_PANEL = (
    f"SELECT marketplace, date, asin, price, observed FROM {forward_fill_prices()}"
)

STREAM_REPRICING_BURSTS = f"""
WITH starts AS (
    SELECT marketplace, asin, date FROM (SELECT DISTINCT marketplace, asin, date FROM {OFFERS})
    QUALIFY coalesce(
        date > lag(date)
            OVER (PARTITION BY marketplace, asin ORDER BY date) + INTERVAL 120 MINUTE, true
    )
)
SELECT marketplace, asin, s.date AS first_date, max(o.date) AS last_date,
    count(DISTINCT o.date) AS points, min(price) AS low_price, max(price) AS high_price
FROM {OFFERS} o ASOF JOIN starts s USING (marketplace, asin, date) GROUP BY ALL HAVING points >= 3
"""

STREAM_RANKS_AFTER_DEALS = """
SELECT DISTINCT marketplace, asin, d.date AS deal_date, price AS deal_price, r.date AS rank_date,
    rank
FROM lightning_deal d JOIN sales_rank r USING (marketplace, asin)
WHERE price > 0 AND rank > 0 AND r.date BETWEEN d.date AND d.date + INTERVAL 24 HOUR
"""
