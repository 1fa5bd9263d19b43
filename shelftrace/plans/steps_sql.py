"""DuckDB SQL equivalents of the queries in :mod:`shelftrace.plans.steps`."""

from shelftrace.operators.validation import HISTORIES
from shelftrace.plans.common_sql import (
    CALENDAR,
    CATEGORY_TYPE,
    GRID,
    PRODUCTS,
    MARKETPLACE_START_DATES,
    IS_YEAR_TO_DATE,
    USABLE_SERIES,
)
from shelftrace.plans.ingestion_sql import QUARANTINE_BAD_RESPONSES
from shelftrace.plans.panels_sql import DAILY_BEST_RANK, DAILY_PRICE_PANEL

FAILED_REQUESTS = """
SELECT response_id, marketplace, asin, status_code FROM responses
WHERE status_code IS DISTINCT FROM 200
"""

DOCUMENT_SHAPES = f"""
SELECT response_id, r.marketplace, r.asin, p.productType AS product_type, len(p.csv)::INT AS slots,
    len(p.categoryTree)::INT AS path_entries, cardinality(p.salesRanks)::INT AS rank_series
FROM responses r JOIN {PRODUCTS} USING (response_id)
"""

_SERIES_COUNTS = ", ".join(
    f"(count(*) FILTER (history = '{name}' AND len(numbers) > 0))::INT AS {name}"
    for name in HISTORIES
)

USABLE_SERIES_COUNTS = f"""
SELECT response_id, marketplace, asin, stage, sizes.* EXCLUDE (response_id)
FROM responses
LEFT JOIN (SELECT DISTINCT response_id, stage FROM ({QUARANTINE_BAD_RESPONSES})) USING (response_id)
JOIN (
    SELECT response_id, {_SERIES_COUNTS}
    FROM (SELECT DISTINCT response_id FROM responses) LEFT JOIN {USABLE_SERIES} USING (response_id)
    GROUP BY ALL
) sizes USING (response_id)
"""

RESPONSES_WITH_COUPONS = f"""
SELECT response_id, marketplace, asin FROM responses JOIN {USABLE_SERIES} USING (response_id)
WHERE history = 'coupon_history' AND len(numbers) > 0
"""

RAW_COUPON_POINTS = f"""
SELECT response_id, r.marketplace, r.asin, (i // 3)::INT AS point_no,
    p.couponHistory[i + 1] AS minute, p.couponHistory[i + 2] AS one_time,
    p.couponHistory[i + 3] AS subscribe_and_save
FROM responses r
JOIN (SELECT *, unnest(range(0, len(p.couponHistory), 3)) AS i FROM {PRODUCTS}) USING (response_id)
"""

MATCHED_CATEGORIES = f"""
SELECT response_id, marketplace, asin, category, (len(numbers) // 2)::INT AS points
FROM responses JOIN {USABLE_SERIES} USING (response_id)
WHERE history = 'category_rank_history' AND len(numbers) > 0
"""

RANKS_THIS_YEAR = (
    f"SELECT marketplace, asin, date, rank FROM sales_rank WHERE {IS_YEAR_TO_DATE}"
)

PRICES_AS_STAGED = """
SELECT marketplace, asin, strftime(date, '%Y-%m-%d %H:%M:%S') AS date, price FROM new_price_history
"""

CATEGORY_TYPES = f"""
SELECT DISTINCT marketplace, category, {CATEGORY_TYPE} AS category_type FROM category_rank_history
"""

DAILY_MAX_PRICE = """
SELECT marketplace, date::DATE AS date, asin, round(max(price), 2) AS price
FROM new_price_history GROUP BY ALL
"""

CALENDAR_STARTS = f"SELECT * FROM {MARKETPLACE_START_DATES}"
PANEL_LISTINGS = "SELECT DISTINCT marketplace, asin FROM category_rank_history"
PANEL_DAYS = f"SELECT * FROM {CALENDAR}"
PANEL_CELLS = f"SELECT * FROM {GRID}"

UNFILLED_PRICE_PANEL = f"""
SELECT * FROM {GRID} LEFT JOIN ({DAILY_MAX_PRICE}) USING (marketplace, asin, date)
"""

UNFILLED_CATEGORY_PANEL = f"""
SELECT * FROM (SELECT *, 'Category' AS category_type FROM {GRID})
LEFT JOIN ({DAILY_BEST_RANK}) USING (marketplace, asin, date, category_type)
"""

FILLED_DAILY_PRICES = f"""
SELECT * REPLACE (
    last_value(price IGNORE NULLS) OVER (PARTITION BY marketplace, asin ORDER BY date) AS price
)
FROM ({DAILY_MAX_PRICE})
"""

FILLED_DAILY_SUB_RANKS = f"""
SELECT marketplace, date, category_type, last_value(d.category IGNORE NULLS) OVER w AS category,
    asin, last_value(d.avg_rank IGNORE NULLS) OVER w AS avg_rank
FROM ({DAILY_BEST_RANK}) d WHERE category_type = 'Sub_category'
WINDOW w AS (PARTITION BY marketplace, asin ORDER BY date, d.category NULLS FIRST)
"""

SORTED_PRICE_PANEL = f"{DAILY_PRICE_PANEL} ORDER BY marketplace, asin, date"
