"""DuckDB SQL reference queries for :mod:`shelftrace.plans.panels`."""

from shelftrace.plans.common_sql import (
    CATEGORY_TYPE,
    GRID,
    YEAR_START,
    STAGED,
    TODAY,
    max_price_per_day,
    price_panel,
)
from shelftrace.plans.ingestion_sql import INGEST_HISTORIES

DAILY_BEST_RANK = f"""
SELECT marketplace, date, {CATEGORY_TYPE} AS category_type, category, asin, avg_rank
FROM (
    SELECT marketplace, date::DATE AS date, category, asin, min(rank) AS avg_rank
    FROM category_rank_history GROUP BY ALL
)
"""

PRICE_PANEL = f"SELECT * FROM {price_panel()}"
DAILY_PRICE_PANEL = PRICE_PANEL


def _rank_panel_sql(category_type: str, prefix: str) -> str:
    return f"""
    SELECT marketplace, date, asin, '{category_type}' AS category_type,
        last_value(category IGNORE NULLS) OVER so_far AS {prefix}_name,
        last_value(avg_rank::DOUBLE IGNORE NULLS) OVER so_far AS {prefix}_rank
    FROM {GRID}
    LEFT JOIN (FROM ({DAILY_BEST_RANK}) WHERE category_type = '{category_type}')
        USING (marketplace, asin, date)
    WINDOW so_far AS (
        PARTITION BY marketplace, asin ORDER BY date, category NULLS FIRST ROWS UNBOUNDED PRECEDING
    )
    """


DAILY_CATEGORY_PANEL = _rank_panel_sql("Category", "category")
DAILY_SUB_CATEGORY_PANEL = _rank_panel_sql("Sub_category", "sub_category")

REFRESH_DAILY_PANELS = f"""
SELECT 'price' AS panel, marketplace, date, asin, NULL::VARCHAR AS name, price AS value
FROM ({DAILY_PRICE_PANEL})
UNION ALL
SELECT category_type, marketplace, date, asin, category_name, category_rank
FROM ({DAILY_CATEGORY_PANEL})
UNION ALL
SELECT category_type, marketplace, date, asin, sub_category_name, sub_category_rank
FROM ({DAILY_SUB_CATEGORY_PANEL})
"""

RESPONSES_TO_PANELS = f"""
WITH ingested AS MATERIALIZED ({INGEST_HISTORIES}),
new_price_history AS (FROM ingested WHERE history = 'new_price_history'),
category_rank_history AS (FROM ingested WHERE history = 'category_rank_history')
{DAILY_PRICE_PANEL}
"""

EXPORT_PANEL_CSV = f"""
SELECT * REPLACE (nullif(sub_category_name, '') AS sub_category_name)
FROM ({DAILY_SUB_CATEGORY_PANEL})
"""

PANEL_PREVIEW = f"""
SELECT marketplace, row_number() OVER (PARTITION BY marketplace ORDER BY asin, date)::INT AS row_no,
    date, asin, price
FROM {price_panel()} QUALIFY row_no <= 5
"""

LISTING_DAY_FACTS = f"""
WITH ranks AS (
    SELECT marketplace, asin, date, category_type, min(avg_rank) AS rank
    FROM ({DAILY_BEST_RANK}) WHERE avg_rank IS NOT NULL GROUP BY ALL
)
SELECT g.marketplace, g.date, g.asin, price, (g.date - p.date)::INT AS price_age_days,
    top.rank AS category_rank, sub.rank AS sub_category_rank
FROM {GRID} g
ASOF LEFT JOIN {max_price_per_day("new_price_history")} p USING (marketplace, asin, date)
ASOF LEFT JOIN (FROM ranks WHERE category_type = 'Category') top USING (marketplace, asin, date)
ASOF LEFT JOIN (FROM ranks WHERE category_type <> 'Category') sub USING (marketplace, asin, date)
"""

EXTEND_PRICE_PANEL = f"""
SELECT marketplace, date, asin, price,
    CASE WHEN greatest(date, first_ranked) <= {TODAY} - 7 THEN {TODAY} - 7
        ELSE {TODAY} END AS loaded_on
FROM {price_panel()}
JOIN (
    SELECT marketplace, asin, min(date)::DATE AS first_ranked
    FROM category_rank_history GROUP BY ALL
) USING (marketplace, asin)
WHERE first_ranked <= {TODAY}
"""

_ALL_PRICES = f"(FROM new_price_history UNION ALL BY NAME FROM {STAGED} WHERE date >= {YEAR_START})"

RESTATE_PRICE_PANEL = f"""
SELECT marketplace, date, asin, old.price AS old_price, new.price AS new_price
FROM {price_panel()} old JOIN {price_panel(_ALL_PRICES)} new USING (marketplace, date, asin)
WHERE old.price IS DISTINCT FROM new.price
"""
