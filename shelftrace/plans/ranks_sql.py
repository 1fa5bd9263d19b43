"""DuckDB SQL reference queries for :mod:`shelftrace.plans.ranks`."""

from shelftrace.plans.common_sql import (
    CATEGORY_TYPE,
    PRODUCTS,
    TODAY,
    date_series,
    max_price_per_day,
    max_price_per_timestamp,
    assign_run_ids,
)
from shelftrace.plans.ingestion_sql import IS_LATEST_RESPONSE

PRICE_AT_RANK_OBSERVATION = f"""
SELECT marketplace, asin, r.date, rank, price, p.date AS price_date
FROM sales_rank r
ASOF LEFT JOIN {max_price_per_timestamp("new_price_history")} p USING (marketplace, asin, date)
"""

_FORWARD_FILLED_RANKS = f"""(
    WITH daily AS (
        SELECT marketplace, asin, category, date::DATE AS date, min(rank) AS rank
        FROM category_rank_history WHERE rank IS NOT NULL GROUP BY ALL
    )
    SELECT c.*, rank, (c.date - d.date)::INT AS age_days
    FROM (
        SELECT marketplace, asin, category, {date_series("min(date)")} AS date
        FROM daily GROUP BY marketplace, asin, category
    ) c
    ASOF JOIN daily d ON c.marketplace = d.marketplace AND c.asin = d.asin
        AND c.category IS NOT DISTINCT FROM d.category AND c.date >= d.date
)"""

RANK_PANEL_PER_CATEGORY = f"SELECT * FROM {_FORWARD_FILLED_RANKS} WHERE age_days <= 7"

CATEGORY_DAILY_LEADERS = """
SELECT marketplace, category, date,
    row_number()
        OVER (PARTITION BY marketplace, category, date ORDER BY best_rank, asin)::INT AS place,
    asin, best_rank
FROM (
    SELECT marketplace, category, date::DATE AS date, asin, min(rank) AS best_rank
    FROM category_rank_history WHERE category IS NOT NULL AND rank > 0 GROUP BY ALL
)
QUALIFY place <= 10
"""

_DAILY_CATEGORY_RANKS = """(
    SELECT marketplace, asin, category, date::DATE AS date, min(rank) AS rank
    FROM category_rank_history WHERE category IS NOT NULL AND rank > 0 GROUP BY ALL
)"""

UNDERCUTTING_RIVALS = f"""
WITH offers AS MATERIALIZED (
    SELECT marketplace, category, r.date, asin, price, rank
    FROM {_DAILY_CATEGORY_RANKS} r
    ASOF JOIN {max_price_per_day("new_price_history")} USING (marketplace, asin, date)
    WHERE price > 0 AND r.date <= {TODAY}
)
SELECT marketplace, category, date, asin, price, rank, count(*) - 1 AS rivals,
    count(*) FILTER (r.price < price) AS cheaper_rivals, count(*) FILTER (cuts) AS undercutters,
    first(r.asin ORDER BY r.price DESC, r.rank, r.asin) FILTER (cuts) AS closest_asin,
    max(r.price) FILTER (cuts) AS closest_price
FROM (
    SELECT o.*, r, r.price < o.price AND r.rank < o.rank AS cuts
    FROM offers o JOIN offers r USING (marketplace, category, date)
)
GROUP BY ALL
"""

# Isotonic regression via the max-min formula: the fitted value at rank r is the maximum over
# i <= r of the minimum over j >= r of the mean across ranks i..j.
EQUATE_CATEGORY_RANKS = f"""
WITH days AS MATERIALIZED (
    SELECT marketplace, asin, category, date, rank AS category_rank, overall_rank
    FROM {_DAILY_CATEGORY_RANKS} LEFT JOIN (
        SELECT marketplace, asin, date::DATE AS date, min(rank) AS overall_rank
        FROM sales_rank WHERE rank > 0 GROUP BY ALL
    ) USING (marketplace, asin, date)
),
points AS MATERIALIZED (
    SELECT marketplace, category, category_rank, count(*) AS n, sum(ln(overall_rank)) AS total
    FROM days WHERE overall_rank IS NOT NULL GROUP BY ALL
),
means AS (
    SELECT marketplace, category, a.category_rank AS since, b.category_rank,
        sum(b.total) OVER so_far / sum(b.n) OVER so_far AS mean
    FROM points a JOIN points b USING (marketplace, category) WHERE since <= b.category_rank
    WINDOW so_far AS (PARTITION BY marketplace, category, since ORDER BY b.category_rank)
),
curves AS MATERIALIZED (
    SELECT marketplace, category, category_rank, max(least_mean) AS level
    FROM (
        SELECT *, min(mean)
            OVER (PARTITION BY marketplace, category, since ORDER BY category_rank DESC) least_mean
        FROM means
    )
    GROUP BY ALL
)
SELECT days.*, exp(coalesce(level, first_level)) AS equivalent_rank
FROM days ASOF LEFT JOIN curves USING (marketplace, category, category_rank)
LEFT JOIN (SELECT marketplace, category, min(level) AS first_level FROM curves GROUP BY ALL)
    USING (marketplace, category)
"""

WEEKLY_RANK_MOVERS = """
WITH weekly AS (
    SELECT marketplace, asin, date_trunc('week', date)::DATE AS week, min(rank) AS rank
    FROM sales_rank WHERE rank > 0 GROUP BY ALL
)
SELECT w.marketplace, w.week,
    row_number()
        OVER (PARTITION BY w.marketplace, w.week ORDER BY p.rank / w.rank DESC, w.asin)::INT
        AS place,
    w.asin, p.rank AS previous_rank, w.rank AS best_rank, p.rank / w.rank AS gain
FROM weekly w JOIN weekly p
    ON p.marketplace = w.marketplace AND p.asin = w.asin AND p.week = w.week - 7
WHERE w.rank < p.rank
QUALIFY place <= 20
"""

TOP_RANK_STREAKS = f"""
SELECT marketplace, asin, category, min(date) AS first_day, max(date) AS last_day,
    count(*)::INT AS days, min(rank) AS best_rank
FROM {assign_run_ids(_FORWARD_FILLED_RANKS, "rank BETWEEN 1 AND 100", keys="marketplace, asin, category")}
WHERE state AND category IS NOT NULL GROUP BY marketplace, asin, category, run
"""

_SUMMARY_AGGREGATES = """count(DISTINCT asin) AS listings, count(*) AS daily_ranks, min(rank) AS best_rank,
    avg(rank) AS mean_rank FROM daily GROUP BY ALL"""

MONTHLY_CATEGORY_SUMMARY = f"""
WITH daily AS (
    SELECT *, date_trunc('month', day)::DATE AS month, {CATEGORY_TYPE} AS category_type
    FROM (
        SELECT marketplace, asin, category, date::DATE AS day, min(rank) AS rank
        FROM category_rank_history WHERE rank > 0 GROUP BY ALL
    )
)
SELECT marketplace, month, 'category' AS level, category_type, category, {_SUMMARY_AGGREGATES}
UNION ALL SELECT marketplace, month, 'type', category_type, NULL, {_SUMMARY_AGGREGATES}
UNION ALL SELECT marketplace, month, 'marketplace', NULL, NULL, {_SUMMARY_AGGREGATES}
"""

MAP_CATEGORIES_TO_TOP = """
WITH members AS (SELECT DISTINCT marketplace, category, asin FROM category_rank_history),
held AS (
    SELECT DISTINCT asin, category AS top_category FROM members JOIN top_categories USING (category)
),
winners AS (
    FROM (
        SELECT marketplace, category, top_category, count(*) AS votes
        FROM members JOIN held USING (asin) GROUP BY ALL
    )
    QUALIFY row_number()
        OVER (PARTITION BY marketplace, category ORDER BY votes DESC, top_category) = 1
)
SELECT marketplace, category, count(*) AS asins, top_category, coalesce(votes, 0) AS votes
FROM members ANTI JOIN top_categories USING (category)
LEFT JOIN winners USING (marketplace, category)
WHERE category IS NOT NULL GROUP BY ALL
"""

LATEST_PRODUCT_CATALOG = f"""
SELECT marketplace, asin, response_id, fetched_at, p.productType AS product_type,
    coalesce(len(path), 0)::INT AS depth, path[1].name AS root_category, path[-1].catId AS leaf_id,
    path[-1].name AS leaf_category
FROM (SELECT *, [e FOR e IN p.categoryTree IF e IS NOT NULL] AS path FROM {PRODUCTS})
QUALIFY {IS_LATEST_RESPONSE}
"""

_CATEGORY_PATHS = f"""(
    SELECT *, [e.catId FOR e IN p.categoryTree IF e.catId IS NOT NULL] AS ids FROM {PRODUCTS}
)"""

CATEGORY_MATCH_AUDIT = f"""
WITH paths AS MATERIALIZED (FROM {_CATEGORY_PATHS}),
t AS (SELECT DISTINCT response_id, marketplace, unnest(ids)::VARCHAR AS category_id FROM paths),
r AS (
    SELECT DISTINCT response_id, marketplace, unnest(map_keys(p.salesRanks)) AS category_id
    FROM paths
)
SELECT marketplace, category_id, count(t.response_id + r.response_id) AS matched,
    count(*) - count(r.response_id) AS tree_only, count(*) - count(t.response_id) AS ranks_only
FROM t FULL JOIN r USING (response_id, marketplace, category_id) GROUP BY ALL
"""

_CATEGORY_PATH_STRINGS = f"(SELECT *, array_to_string(ids, '>') AS path FROM {_CATEGORY_PATHS} WHERE len(ids) > 0)"

CATEGORY_PATH_VERSIONS = f"""
SELECT marketplace, asin, (row_number() OVER w)::INT AS version, path, valid_from,
    lead(valid_from) OVER w AS valid_to, fetches
FROM (
    SELECT marketplace, asin, path, run, min(fetched_at) AS valid_from, count(*) AS fetches,
        first(response_id ORDER BY fetched_at, response_id) AS first_id
    FROM {assign_run_ids(_CATEGORY_PATH_STRINGS, "path", order="fetched_at, response_id")} GROUP BY ALL
)
WINDOW w AS (PARTITION BY marketplace, asin ORDER BY valid_from, first_id)
"""

CATEGORY_ANCESTORS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT marketplace, unnest(ids[2:]) AS child, unnest(ids[:-2]) AS parent FROM {_CATEGORY_PATHS}
),
reach(marketplace, category_id, distance, found, seen) AS (
    SELECT DISTINCT marketplace, child, 0, [child], [child] FROM links
    UNION ALL
    SELECT marketplace, category_id, distance + 1, list(DISTINCT parent),
        seen || list(DISTINCT parent)
    FROM (SELECT *, unnest(found) AS child FROM reach) JOIN links USING (marketplace, child)
    WHERE NOT list_contains(seen, parent) GROUP BY marketplace, category_id, distance, seen
)
SELECT marketplace, category_id, unnest(found) AS ancestor_id, distance
FROM reach WHERE distance > 0
"""
