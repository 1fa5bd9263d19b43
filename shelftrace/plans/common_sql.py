"""Subqueries shared by the DuckDB reference queries."""

from shelftrace.plans import AS_OF

NOW = f"TIMESTAMP '{AS_OF}'"
TODAY = f"DATE '{AS_OF.date()}'"
YEAR_START = f"TIMESTAMP '{AS_OF.year}-01-01'"
IS_YEAR_TO_DATE = f"date BETWEEN {YEAR_START} AND {NOW}"

EPOCH = "TIMESTAMP '2011-01-01'"
VALID_MINUTE_RANGE = f"""date_diff('minute', {EPOCH}, TIMESTAMP '0001-01-01')
    AND date_diff('minute', {EPOCH}, TIMESTAMP '9999-12-31 23:59:00')"""

CATEGORY_TYPE = """
CASE WHEN category IN (SELECT category FROM top_categories) THEN 'Category' ELSE 'Sub_category' END
"""

REQUESTS = """(
    SELECT marketplace, domain_id, asin FROM watchlist JOIN marketplaces USING (list_name)
)"""

_DECLARED_TYPES = {
    "'OBJECT'": ["", ".categoryTree[*]", ".salesRanks"],
    "'ARRAY'": [".couponHistory", ".csv", ".csv[*]", ".categoryTree", ".salesRanks.*"],
    "'BIGINT', 'UBIGINT'": [
        ".productType",
        ".couponHistory[*]",
        ".csv[*][*]",
        ".categoryTree[*].catId",
        ".salesRanks.*[*]",
    ],
}
_MATCHES_SCHEMA = " AND ".join(
    f"list_has_all([{types}, 'NULL'], json_type(body, '$.products[*]{path}'))"
    for types, paths in _DECLARED_TYPES.items()
    for path in paths
)
_PRODUCT_SCHEMA = """{
    "productType": "INTEGER", "couponHistory": ["BIGINT"], "csv": [["BIGINT"]],
    "categoryTree": [{"catId": "BIGINT", "name": "VARCHAR"}], "salesRanks": "MAP(VARCHAR, BIGINT[])"
}"""

# Deduplicated successful responses with a parseable body, with the first product as p.
PRODUCTS = f"""(
    SELECT DISTINCT ON (response_id) response_id, marketplace, asin, fetched_at,
        from_json(body -> '$.products[0]', '{_PRODUCT_SCHEMA}') AS p
    FROM responses
    WHERE CASE WHEN status_code = 200 AND json_valid(body)
        THEN json_type(body, '$.products[0]') = 'OBJECT' AND {_MATCHES_SCHEMA} END
)"""

# One row per series read from PRODUCTS, with its read order (turn) and an invalid flag (broken).
SERIES = f"""(
    WITH products AS MATERIALIZED (FROM {PRODUCTS}),
    entries AS (
        SELECT response_id, p.salesRanks AS ranks, unnest(p.categoryTree) AS entry,
            generate_subscripts(p.categoryTree, 1) AS position
        FROM products
    ),
    listed(response_id, turn, history, category, numbers, malformed) AS (
        SELECT response_id, 1, 'coupon_history', NULL::VARCHAR, p.couponHistory, false
        FROM products WHERE p.productType = 0
        UNION ALL
        SELECT response_id, 2, 'lightning_deal', NULL, p.csv[9], len(p.csv) BETWEEN 1 AND 8
        FROM products
        UNION ALL SELECT response_id, 3, 'new_price_history', NULL, p.csv[2], false FROM products
        UNION ALL SELECT response_id, 4, 'sales_history', NULL, p.csv[1], false FROM products
        UNION ALL SELECT response_id, 5, 'sales_rank', NULL, p.csv[4], false FROM products
        UNION ALL
        SELECT response_id, 5 + position, 'category_rank_history', entry.name,
            ranks[entry.catId::VARCHAR],
            entry IS NULL
                OR (map_contains(ranks, entry.catId::VARCHAR)
                    AND ranks[entry.catId::VARCHAR] IS NULL)
        FROM entries
    )
    SELECT *, CASE history WHEN 'coupon_history' THEN 3 ELSE 2 END AS stride,
        coalesce(malformed OR len(numbers) % stride <> 0 OR list_bool_or(list_transform(
            numbers, lambda n, i: CASE WHEN i % stride = 1
                THEN n IS NULL OR n NOT BETWEEN {VALID_MINUTE_RANGE}
                ELSE n IS NULL AND history NOT LIKE '%rank%' END)), false) AS broken
    FROM listed
)"""

USABLE_SERIES = f"""(
    FROM {SERIES} QUALIFY NOT bool_or(broken) OVER (PARTITION BY response_id ORDER BY turn)
)"""


def points(responses_sql: str) -> str:
    """Build SQL for the points of usable series across all years, per row of ``responses_sql``."""
    return f"""(
    SELECT response_id, marketplace, asin, fetched_at, history, category, position,
        {EPOCH} + to_minutes(minutes) AS date, value, second_value
    FROM {responses_sql} JOIN (
        SELECT response_id, history, category, unnest(range(1, len(numbers), stride)) AS position,
            unnest(numbers[1:-1:stride]) AS minutes, unnest(numbers[2:-1:stride]) AS value,
            unnest(CASE stride WHEN 3 THEN numbers[3:-1:3] END) AS second_value
        FROM {USABLE_SERIES}
    ) USING (response_id)
)"""


POINTS = points("responses")

# Staged rows with date cast to a timestamp, or null if it does not round-trip to the same string.
STAGED = """(
    SELECT * REPLACE (CASE WHEN strftime(try_cast(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date
        AND length(date) = 19 AND date >= '0001' THEN try_cast(date AS TIMESTAMP) END AS date)
    FROM staged_prices
)"""


def max_price_per_timestamp(prices_sql: str) -> str:
    return f"""(
        SELECT marketplace, asin, date, max(price) AS price FROM {prices_sql}
        WHERE price IS NOT NULL GROUP BY ALL
    )"""


def max_price_per_day(prices_sql: str) -> str:
    return max_price_per_timestamp(
        f"(SELECT marketplace, asin, date::DATE AS date, price FROM {prices_sql})"
    )


def date_series(start_date: str, end_date: str = TODAY) -> str:
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE"


ALL_HISTORIES = """(
    SELECT 'coupon_history' AS history, * FROM coupon_history
    UNION ALL BY NAME SELECT 'lightning_deal' AS history, * FROM lightning_deal
    UNION ALL BY NAME SELECT 'new_price_history' AS history, * FROM new_price_history
    UNION ALL BY NAME SELECT 'sales_history' AS history, * FROM sales_history
    UNION ALL BY NAME SELECT 'sales_rank' AS history, * FROM sales_rank
    UNION ALL BY NAME SELECT 'category_rank_history' AS history, * FROM category_rank_history
)"""

OFFERS = "(FROM new_price_history WHERE price > 0)"

MARKETPLACE_START_DATES = """(
    SELECT marketplace, min(date)::DATE AS first_day
    FROM (FROM new_price_history UNION ALL BY NAME FROM category_rank_history) GROUP BY ALL
)"""

CALENDAR = f"(SELECT marketplace, {date_series('first_day')} AS date FROM {MARKETPLACE_START_DATES})"

GRID = f"""(
    SELECT marketplace, asin, date
    FROM (SELECT DISTINCT marketplace, asin FROM category_rank_history)
    JOIN {CALENDAR} USING (marketplace)
)"""


def price_panel(prices_sql: str = "new_price_history") -> str:
    return f"""(
        SELECT marketplace, g.date, asin, price
        FROM {GRID} g ASOF LEFT JOIN {max_price_per_day(prices_sql)} USING (marketplace, asin, date)
    )"""


def forward_fill_prices(prices_sql: str = "new_price_history") -> str:
    """Build SQL that forward-fills each listing's daily price from its first observed date."""
    return f"""(
        SELECT marketplace, asin, days.date, price, days.date = seen.date AS observed
        FROM (
            SELECT marketplace, asin, {date_series("min(date)")} AS date
            FROM {max_price_per_day(prices_sql)} GROUP BY marketplace, asin
        ) days ASOF JOIN {max_price_per_day(prices_sql)} seen USING (marketplace, asin, date)
    )"""


def assign_run_ids(
    points_sql: str, state: str, keys: str = "marketplace, asin", order: str = "date"
) -> str:
    """Build SQL that assigns a shared ``run`` ID to consecutive points with the same ``state``."""
    return f"""(
        SELECT *, {state} AS state, row_number() OVER (PARTITION BY {keys} ORDER BY {order})
            - row_number() OVER (PARTITION BY {keys}, {state} ORDER BY {order}) AS run
        FROM {points_sql}
    )"""
