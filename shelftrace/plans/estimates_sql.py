"""DuckDB reference queries for :mod:`shelftrace.plans.estimates`, where SQL can match exactly."""

from shelftrace.plans.common_sql import OFFERS, max_price_per_day

REPRICING_FAMILIES = f"""
WITH RECURSIVE points AS (SELECT DISTINCT * FROM {OFFERS}),
links AS MATERIALIZED (
    SELECT marketplace, a.asin AS member, b.asin AS other
    FROM points a JOIN points b USING (marketplace, date, price) GROUP BY ALL HAVING count(*) >= 3
),
related(marketplace, asin, member) AS (
    SELECT marketplace, asin, asin FROM points
    UNION SELECT marketplace, asin, other FROM related JOIN links USING (marketplace, member)
)
SELECT marketplace, asin, min(member) AS family, count(*) AS family_size FROM related GROUP BY ALL
"""

PRICE_RANK_ELASTICITY = f"""
WITH centred AS (
    SELECT marketplace, category, asin, ln(price) - avg(ln(price)) OVER listing AS x,
        ln(rank) - avg(ln(rank)) OVER listing AS y
    FROM (
        SELECT marketplace, category, asin, date::DATE AS date, min(rank) AS rank
        FROM category_rank_history WHERE category IS NOT NULL AND rank > 0 GROUP BY ALL
    )
    ASOF JOIN {max_price_per_day(OFFERS)} USING (marketplace, asin, date)
    WINDOW listing AS (PARTITION BY marketplace, category, asin)
    QUALIFY count(DISTINCT price) OVER listing > 1
)
SELECT marketplace, category, count(DISTINCT asin) AS listings, count(*) AS observations,
    sum(x * y) / sum(x * x) AS elasticity
FROM centred GROUP BY ALL
"""
