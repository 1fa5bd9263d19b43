"""DuckDB reference queries for :mod:`shelftrace.plans.ingestion`."""

from shelftrace.plans.common_sql import (
    ALL_HISTORIES,
    EPOCH,
    YEAR_START,
    NOW,
    POINTS,
    PRODUCTS,
    VALID_MINUTE_RANGE,
    REQUESTS,
    SERIES,
    IS_YEAR_TO_DATE,
    TODAY,
    points,
)

IS_LATEST_RESPONSE = """
row_number() OVER (PARTITION BY marketplace, asin ORDER BY fetched_at DESC, response_id DESC) = 1
"""

WATCHLIST_REQUESTS = f"SELECT * FROM {REQUESTS}"

FETCH_WATCHLIST_PRODUCTS = f"""
SELECT marketplace, domain_id, asin, status_code, body
FROM {REQUESTS} LEFT JOIN (FROM responses QUALIFY {IS_LATEST_RESPONSE}) USING (marketplace, asin)
"""

RESUME_STOPPED_FETCH = f"""
WITH run AS (SELECT DISTINCT * EXCLUDE (body) FROM responses WHERE fetched_at >= {TODAY}),
tried AS (
    SELECT *, count(*) OVER (PARTITION BY marketplace, asin) AS attempts FROM run
    QUALIFY {IS_LATEST_RESPONSE}
)
SELECT DISTINCT marketplace, domain_id, asin, coalesce(attempts, 0) AS attempts,
    status_code AS last_status, fetched_at AS last_attempt_at
FROM {REQUESTS}
ANTI JOIN (FROM run WHERE status_code = 200) USING (marketplace, asin)
LEFT JOIN tried USING (marketplace, asin)
"""


def _coupon_label_sql(value: str) -> str:
    return f"""CASE WHEN {value} < 0 THEN printf('%d%%', -{value})
        WHEN {value} > 0 THEN printf('$%.2f', {value} / 100) END"""


INGEST_HISTORIES = f"""
SELECT history, marketplace, asin, category, date,
    CASE WHEN history = 'sales_history' AND value = -1 THEN -1
        WHEN history IN ('lightning_deal', 'new_price_history', 'sales_history') THEN value / 100
    END AS price,
    CASE WHEN history IN ('sales_rank', 'category_rank_history') THEN value END AS rank,
    CASE WHEN history = 'coupon_history' THEN {_coupon_label_sql("value")} END AS one_time_coupon,
    {_coupon_label_sql("second_value")} AS subscribe_and_save_coupon
FROM {POINTS} WHERE {IS_YEAR_TO_DATE}
"""

RESUME_STOPPED_INGEST = f"""
SELECT history, marketplace, count(*) AS row_count, count(DISTINCT asin) AS listings,
    min(date) AS first_date, max(date) AS last_date
FROM ({INGEST_HISTORIES}) GROUP BY ALL
"""

PUBLISH_HISTORY_VERSIONS = f"""
WITH loads AS (SELECT n AS load, {NOW} - to_weeks((3 - n)::INT) AS as_of FROM range(1, 4) t(n)),
sources AS (
    SELECT 0 AS load, history, marketplace, asin, NULL::TIMESTAMP AS fetched_at,
        NULL::BIGINT AS response_id, date, coalesce(price, rank) AS value
    FROM {ALL_HISTORIES}
    UNION ALL
    SELECT load, history, marketplace, asin, fetched_at, response_id, date,
        CASE WHEN history LIKE '%rank%' THEN value
            WHEN history <> 'coupon_history' THEN value / 100 END
    FROM {points("(SELECT DISTINCT * FROM responses)")} p
    ASOF JOIN loads ON p.fetched_at <= loads.as_of
    WHERE date BETWEEN {YEAR_START} AND as_of
)
SELECT n::INT AS version, history, marketplace, asin, response_id, count(*) AS row_count,
    max(date) AS last_date, avg(value) FILTER (value > 0) AS mean_value
FROM sources JOIN range(4) t(n) ON load <= n
GROUP BY n, history, marketplace, asin, fetched_at, response_id
QUALIFY row_number() OVER (
    PARTITION BY n, history, marketplace, asin ORDER BY fetched_at DESC NULLS LAST, response_id DESC
) = 1
"""


def _select_history_sql(history: str, columns: str) -> str:
    return f"SELECT marketplace, asin, {columns} FROM ({INGEST_HISTORIES}) WHERE history = '{history}'"


INGEST_COUPON_HISTORY = _select_history_sql(
    "coupon_history", "date, one_time_coupon, subscribe_and_save_coupon"
)
INGEST_LIGHTNING_DEALS = _select_history_sql("lightning_deal", "date, price")
INGEST_NEW_PRICES = _select_history_sql("new_price_history", "date, price")
INGEST_SALES_PRICES = _select_history_sql("sales_history", "date, price")
INGEST_SALES_RANKS = _select_history_sql("sales_rank", "date, rank")
INGEST_CATEGORY_RANKS = _select_history_sql(
    "category_rank_history", "category, date, rank"
)

QUARANTINE_BAD_RESPONSES = f"""
WITH first_broken AS (
    FROM {SERIES} WHERE broken
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY turn) = 1
)
SELECT response_id, r.marketplace, r.asin, status_code,
    CASE WHEN status_code IS DISTINCT FROM 200 THEN 'fetch'
        WHEN d.response_id IS NULL THEN 'parse' ELSE history END AS stage,
    CASE WHEN status_code IS NULL THEN 'the service did not answer'
        WHEN status_code <> 200 THEN 'the service answered with status ' || status_code
        WHEN d.response_id IS NULL THEN 'the body is not a document with a product'
        WHEN malformed AND turn = 2 THEN 'the list of series has no slot 8'
        WHEN malformed AND p.categoryTree[turn - 5] IS NULL
            THEN 'the category path has a null entry'
        WHEN malformed THEN 'the series of a category is null'
        WHEN len(numbers) % stride <> 0 THEN 'the last point is incomplete'
        ELSE 'a point lacks its time or value, or its time is outside the years 1 to 9999'
    END AS reason
FROM responses r
LEFT JOIN {PRODUCTS} d USING (response_id)
LEFT JOIN first_broken USING (response_id)
WHERE d.response_id IS NULL OR broken
"""

BACKFILL_ALL_SERIES = f"""
WITH slots AS (
    SELECT marketplace, asin, unnest(p.csv) AS numbers, generate_subscripts(p.csv, 1) - 1 AS slot
    FROM (FROM {PRODUCTS} QUALIFY {IS_LATEST_RESPONSE})
),
pairs AS (
    SELECT marketplace, asin, slot, unnest(range(len(numbers) // 2)) AS point_no,
        unnest(numbers[1:-1:2]) AS minutes, unnest(numbers[2:-1:2]) AS value
    FROM slots WHERE len(numbers) % 2 = 0
)
SELECT marketplace, asin, slot::INT AS slot, point_no::INT AS point_no,
    {EPOCH} + to_minutes(minutes) AS date, value
FROM pairs
QUALIFY bool_and(coalesce(minutes BETWEEN {VALID_MINUTE_RANGE}, false))
    OVER (PARTITION BY marketplace, asin, slot)
"""

FETCH_PRIORITY = f"""
WITH fetches AS (
    SELECT marketplace, asin, max(fetched_at) AS last_fetched_at
    FROM {PRODUCTS} WHERE fetched_at <= {NOW} GROUP BY ALL
),
activity AS (
    SELECT marketplace, asin, last_fetched_at, count(date) FILTER (
        date > last_fetched_at - INTERVAL 30 DAYS AND date <= last_fetched_at) AS recent_points
    FROM fetches
    NATURAL LEFT JOIN (SELECT DISTINCT history, marketplace, asin, date FROM {ALL_HISTORIES})
    GROUP BY marketplace, asin, last_fetched_at
)
SELECT row_number() OVER (
    ORDER BY expected_points DESC NULLS FIRST, last_fetched_at, marketplace, asin) AS priority, *
FROM (
    SELECT DISTINCT marketplace, domain_id, asin, last_fetched_at, recent_points,
        recent_points * date_diff('second', last_fetched_at, {NOW}) / 2592000 AS expected_points
    FROM {REQUESTS} LEFT JOIN activity USING (marketplace, asin)
)
"""

RESPONSE_FIELD_DRIFT = """
WITH RECURSIVE nodes(response_id, path, value) AS (
    SELECT DISTINCT response_id, '$', CASE WHEN json_valid(body) THEN body::JSON END
    FROM responses WHERE status_code = 200
    UNION ALL
    SELECT response_id, nodes.path || CASE
            WHEN json_type(nodes.value) = 'ARRAY'
                THEN if(nodes.path = '$.products[].csv', '[' || member.key || ']', '[]')
            ELSE if(nodes.path = '$.products[].salesRanks', '.*', '.' || member.key)
        END, coalesce(member.value, 'null')
    FROM nodes, json_each(nodes.value) AS member
    WHERE json_type(nodes.value) IN ('ARRAY', 'OBJECT')
)
SELECT marketplace, path,
    CASE WHEN value IS NULL THEN 'invalid'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(value)) END AS kind,
    count(*) AS occurrences, count(DISTINCT response_id) AS responses,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes NATURAL JOIN (SELECT DISTINCT response_id, marketplace, fetched_at FROM responses)
GROUP BY ALL
"""
