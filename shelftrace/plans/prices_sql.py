"""DuckDB SQL reference queries for :mod:`shelftrace.plans.prices`."""

from shelftrace.plans.common_sql import (
    NOW,
    OFFERS,
    forward_fill_prices,
    max_price_per_timestamp,
    assign_run_ids,
)

_NEW_PRICES = max_price_per_timestamp("new_price_history")
_SALES_PRICES = max_price_per_timestamp("sales_history")
_DEAL_PRICES = max_price_per_timestamp("lightning_deal")

PRICE_VALIDITY_INTERVALS = f"""
SELECT marketplace, asin, (row_number() OVER w)::INT AS version, price, valid_from,
    lead(valid_from) OVER w AS valid_to, points
FROM (
    SELECT marketplace, asin, price, run, min(date) AS valid_from, count(*) AS points
    FROM {assign_run_ids(_NEW_PRICES, "price")} GROUP BY ALL
)
WINDOW w AS (PARTITION BY marketplace, asin ORDER BY valid_from)
"""


def _price_runs_sql(table: str, condition: str) -> str:
    """Build SQL for runs of rows matching ``condition``, with the prices before and after each."""
    return f"""(
        SELECT marketplace, asin, started_at, lead(started_at) OVER w AS ended_at, lowest,
            lag(closing) OVER w AS price_before, lead(opening) OVER w AS price_after
        FROM (
            SELECT marketplace, asin, state, run, min(date) AS started_at, min(price) AS lowest,
                arg_min(price, date) AS opening, arg_max(price, date) AS closing
            FROM {assign_run_ids(table, condition)} GROUP BY ALL
        )
        WINDOW w AS (PARTITION BY marketplace, asin ORDER BY started_at)
        QUALIFY state
    )"""


UNAVAILABLE_SPELLS = f"""
SELECT marketplace, asin, started_at, ended_at,
    date_diff('minute', started_at, ended_at) AS minutes, price_before, price_after
FROM {_price_runs_sql(_NEW_PRICES, "price < 0")}
"""

MONTHLY_TIME_WEIGHTED_PRICE = f"""
WITH spans AS (
    SELECT *, lead(date, 1, {NOW}) OVER (PARTITION BY marketplace, asin ORDER BY date) AS until
    FROM {_NEW_PRICES} WHERE date < {NOW}
),
pieces AS (
    SELECT *,
        date_diff('minute', greatest(date, month), least(until, month + INTERVAL 1 MONTH)) AS held
    FROM (
        SELECT *, unnest(range(date_trunc('month', date), until, INTERVAL 1 MONTH)) AS month
        FROM spans
    )
)
SELECT marketplace, asin, month::DATE AS month,
    coalesce(sum(held) FILTER (price > 0), 0)::BIGINT AS offered_minutes,
    coalesce(sum(held) FILTER (price <= 0), 0)::BIGINT AS unavailable_minutes,
    sum(price * held) FILTER (price > 0) / sum(held) FILTER (price > 0) AS mean_price
FROM pieces GROUP BY ALL
"""

WEEKLY_PRICE_BARS = f"""
SELECT marketplace, asin, date_trunc('week', date)::DATE AS week,
    first(price ORDER BY date, price DESC) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY date, price) AS close_price,
    count(DISTINCT date) AS points
FROM {OFFERS} GROUP BY ALL
"""

ROLLING_30_DAY_PRICES = f"""
WITH daily AS (FROM {forward_fill_prices()})
SELECT d.marketplace, d.asin, d.date, d.price, count(e.price) AS days_30, min(e.price) AS low_30,
    max(e.price) AS high_30, avg(e.price) AS mean_30
FROM daily d
LEFT JOIN daily e ON e.marketplace = d.marketplace AND e.asin = d.asin AND e.price > 0
    AND e.date BETWEEN d.date - 30 AND d.date - 1
GROUP BY ALL
"""

CROSS_MARKET_PRICE_RATIO = f"""
WITH daily AS (FROM {forward_fill_prices()} WHERE price > 0)
SELECT asin, a.marketplace AS market_a, b.marketplace AS market_b, count(*) AS days,
    avg(b.price / a.price) AS mean_ratio, min(b.price / a.price) AS min_ratio,
    max(b.price / a.price) AS max_ratio
FROM daily a JOIN daily b USING (asin, date) WHERE a.marketplace < b.marketplace GROUP BY ALL
"""

PRICE_OUTLIERS = """
SELECT marketplace, asin, date, price, median(cents) OVER w / 100 AS median_price
FROM (SELECT DISTINCT *, round(price * 100) AS cents FROM new_price_history WHERE price >= 0)
WINDOW w AS (PARTITION BY marketplace, asin)
QUALIFY count(*) OVER w >= 5
    AND (cents > 5 * median(cents) OVER w OR 5 * cents < median(cents) OVER w)
"""

BEST_OFFER_TIMELINE = f"""
WITH moments AS (
    SELECT DISTINCT marketplace, asin, date
    FROM (FROM {_NEW_PRICES} UNION ALL FROM {_SALES_PRICES} UNION ALL FROM {_DEAL_PRICES})
)
SELECT m.marketplace, m.asin, m.date,
    CASE WHEN n.price > 0 THEN n.price END AS new_price,
    CASE WHEN s.price > 0 THEN s.price END AS sales_price,
    CASE WHEN d.price > 0 THEN d.price END AS deal_price,
    least(new_price, sales_price, deal_price) AS best_price,
    CASE best_price WHEN new_price THEN 'new' WHEN sales_price THEN 'sales'
        WHEN deal_price THEN 'deal'
    END AS best_source
FROM moments m
ASOF LEFT JOIN {_NEW_PRICES} n USING (marketplace, asin, date)
ASOF LEFT JOIN {_SALES_PRICES} s USING (marketplace, asin, date)
ASOF LEFT JOIN {_DEAL_PRICES} d USING (marketplace, asin, date)
"""


def _latest_value_sql(table: str, value_col: str, direction: str) -> str:
    return f"""(
        SELECT marketplace, asin, max(date) AS seen,
            first({value_col} ORDER BY date DESC, {value_col} {direction})
                FILTER ({value_col} IS NOT NULL) AS v
        FROM {table} WHERE date <= {NOW} GROUP BY ALL
    )"""


LATEST_LISTING_SNAPSHOT = f"""
SELECT marketplace, asin, CASE WHEN n.v >= 0 THEN n.v END AS new_price,
    CASE WHEN s.v >= 0 THEN s.v END AS sales_price, CASE WHEN d.v >= 0 THEN d.v END AS deal_price,
    CASE WHEN r.v >= 0 THEN r.v END AS overall_rank,
    greatest(n.seen, s.seen, d.seen, r.seen) AS last_seen
FROM {_latest_value_sql("new_price_history", "price", "DESC")} n
FULL JOIN {_latest_value_sql("sales_history", "price", "DESC")} s USING (marketplace, asin)
FULL JOIN {_latest_value_sql("lightning_deal", "price", "DESC")} d USING (marketplace, asin)
FULL JOIN {_latest_value_sql("sales_rank", "rank", "ASC")} r USING (marketplace, asin)
"""

_DEALS = _price_runs_sql(_DEAL_PRICES, "price > 0")

DEAL_EPISODES = f"""
SELECT d.marketplace, d.asin, started_at, ended_at, lowest AS deal_price, p.price AS regular_price,
    lowest / p.price AS price_ratio
FROM {_DEALS} d ASOF LEFT JOIN {max_price_per_timestamp(OFFERS)} p
    ON d.marketplace = p.marketplace AND d.asin = p.asin AND started_at > p.date
"""

DEAL_RANK_LIFT = f"""
SELECT d.marketplace, d.asin, started_at,
    count(rank) FILTER (date < started_at) AS points_before,
    count(rank) FILTER (date >= started_at) AS points_after,
    avg(rank) FILTER (date < started_at) AS rank_before,
    avg(rank) FILTER (date >= started_at) AS rank_after,
    rank_before / rank_after AS lift
FROM {_DEALS} d LEFT JOIN (SELECT DISTINCT * FROM sales_rank WHERE rank > 0) r
    ON d.marketplace = r.marketplace AND d.asin = r.asin
    AND date >= started_at - INTERVAL 72 HOUR AND date < started_at + INTERVAL 72 HOUR
GROUP BY d.marketplace, d.asin, started_at
"""

DAILY_PRICE_AFTER_COUPON = rf"""
WITH coupons AS (
    SELECT marketplace, asin, date, max(one_time_coupon) AS coupon FROM coupon_history GROUP BY ALL
)
SELECT p.marketplace, p.asin, p.date, round(price * 100)::BIGINT AS price_cents, coupon,
    greatest(0, price_cents - CASE
        WHEN regexp_full_match(coupon, '\d+%') THEN price_cents * coupon[:-2]::HUGEINT // 100
        WHEN regexp_full_match(coupon, '\$\d+\.\d\d') THEN replace(coupon[2:], '.', '')::HUGEINT
        ELSE 0 END)::BIGINT AS net_cents
FROM {forward_fill_prices()} p ASOF LEFT JOIN coupons c
    ON p.marketplace = c.marketplace AND p.asin = c.asin AND p.date + INTERVAL 1 DAY > c.date
WHERE price > 0
"""

DEAL_COUPON_OVERLAPS = f"""
WITH notices AS (
    SELECT marketplace, asin, date,
        count(one_time_coupon) + count(subscribe_and_save_coupon) AS price
    FROM coupon_history GROUP BY ALL
),
shared AS (
    SELECT marketplace, asin, greatest(d.started_at, c.started_at) AS started_at,
        least(d.ended_at, c.ended_at, {NOW}) AS ended_at
    FROM {_DEALS} d JOIN {_price_runs_sql("notices", "price > 0")} c USING (marketplace, asin)
)
SELECT *, date_diff('minute', started_at, ended_at) AS minutes
FROM shared WHERE started_at < ended_at
"""
