"""Test sketches and models against brute force, synthetic effects and held-out days."""

import functools
import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, weekday, when

from shelftrace.models import (
    anomalies,
    price_drops,
    price_effects,
    rank_estimates,
    uplift,
)
from shelftrace.plans import estimates
from shelftrace.plans.common_sql import (
    OFFERS,
    forward_fill_prices,
    date_series,
    max_price_per_day,
)
from shelftrace.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, at, day, make_df, run_sql

LISTING_KEY = ["marketplace", "asin"]

DAILY_RANKS = """(
    SELECT marketplace, asin, date::DATE AS date, min(rank) AS rank
    FROM sales_rank WHERE rank > 0 GROUP BY ALL
)"""


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def run_sql_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    return run_sql(data_dir, query).to_pandas()


def rms_log_error(predicted: pd.Series, actual: pd.Series) -> float:
    return math.sqrt(np.mean(np.log(predicted / actual) ** 2))


def test_price_bands_match_exact_quantiles(spark, data):
    quantiles_sql = f"""
        SELECT marketplace, category, count(*), quantile_disc(price, 0.1),
            quantile_disc(price, 0.5), quantile_disc(price, 0.9)
        FROM (SELECT DISTINCT * FROM {OFFERS})
        NATURAL JOIN (SELECT DISTINCT marketplace, asin, category FROM category_rank_history)
        WHERE category IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(
        estimates.approx_category_price_bands(spark, data), run_sql(data, quantiles_sql)
    )


def test_rank_percentiles_are_within_one_percent_and_monotonic(spark, data):
    percentiles_sql = f"""
        SELECT *, cume_dist() OVER (PARTITION BY marketplace, week ORDER BY best_rank) AS truth
        FROM (
            SELECT marketplace, date_trunc('week', date)::DATE AS week, asin, min(rank) AS best_rank
            FROM {DAILY_RANKS} GROUP BY ALL
        )
    """
    pdf = estimates.approx_rank_percentiles(spark, data).toPandas()
    pdf = pdf.merge(run_sql_to_pandas(data, percentiles_sql), "outer")
    assert ((pdf.share - pdf.truth).abs() <= 0.01).all() and pdf.share.between(
        0, 1
    ).all()
    sorted_pdf = pdf.sort_values(["best_rank", "share"], ascending=[True, False])
    assert sorted_pdf.groupby(
        ["marketplace", "week"]
    ).share.is_monotonic_increasing.all()


def test_active_listings_approximate_exact_distinct_count(spark, data):
    counts_sql = """
        WITH seen AS (
            SELECT DISTINCT marketplace, category, date::DATE AS date, asin
            FROM category_rank_history WHERE rank > 0
        )
        SELECT marketplace, category, d.date, count(DISTINCT s.asin) AS truth
        FROM seen d JOIN seen s USING (marketplace, category)
        WHERE s.date BETWEEN d.date - 6 AND d.date GROUP BY ALL
    """
    pdf = estimates.approx_active_listings(spark, data).toPandas()
    pdf = pdf.merge(run_sql_to_pandas(data, counts_sql), "outer")
    assert (
        (pdf.active_listings - pdf.truth).abs() <= np.maximum(1, 0.05 * pdf.truth)
    ).all()


def test_price_index_matches_least_squares_fit(spark, data):
    weekly_prices_sql = f"""
        SELECT marketplace, asin, date_trunc('week', date)::DATE AS week, ln(max(price)) AS level
        FROM {OFFERS} GROUP BY ALL
    """
    expected = []
    for marketplace, group in run_sql_to_pandas(data, weekly_prices_sql).groupby(
        "marketplace"
    ):
        week_dummies = pd.get_dummies(group.week, dtype=float)
        design_matrix = np.c_[
            week_dummies.to_numpy(), pd.get_dummies(group.asin, dtype=float)
        ]
        effects = np.linalg.lstsq(design_matrix, group.level, rcond=None)[0]
        for (week, num_listings), effect in zip(
            week_dummies.sum().items(), effects - effects[0]
        ):
            expected.append(
                (marketplace, week, int(num_listings), 100 * math.exp(effect))
            )
    assert_same_rows(estimates.weekly_price_index(spark, data), expected)


def test_price_index_is_null_for_week_disconnected_from_base_week(spark):
    points = [
        ("A", "01-01", 10),
        ("A", "01-15", 20),
        ("B", "01-15", 4),
        ("B", "01-22", 2),
    ]
    rows = [
        ("CA", asin, at(week), price)
        for asin, week, price in [*points, ("C", "01-08", 7)]
    ]
    index_df = price_effects.weekly_price_index(
        make_df(spark, "new_price_history", rows)
    )
    expected = {"01-01": 100.0, "01-08": None, "01-15": 200.0, "01-22": 100.0}
    expected_rows = [(day(week), level) for week, level in expected.items()]
    assert_same_rows(index_df.select("week", "price_index"), expected_rows)


def test_level_shifts_minimize_segmentation_cost(spark, data):
    actual = {
        (r.marketplace, r.asin): r
        for r in estimates.rank_level_shifts(spark, data).collect()
    }
    listings = run_sql_to_pandas(data, f"FROM {DAILY_RANKS} ORDER BY date").groupby(
        LISTING_KEY
    )
    assert actual.keys() == listings.groups.keys()
    for key, group in listings:
        log_ranks, days = np.log(group["rank"].to_numpy()), group.date.tolist()
        sums, sq_sums = (
            [0, *np.cumsum(values).tolist()] for values in (log_ranks, log_ranks**2)
        )

        def segment_cost(start, end):
            explained = (sums[end] - sums[start]) ** 2 / (end - start)
            return 1 + sq_sums[end] - sq_sums[start] - explained

        @functools.cache
        def min_cost(end):
            return min(
                (min_cost(start) + segment_cost(start, end) for start in range(end)),
                default=0,
            )

        boundaries = [0, *map(days.index, actual[key].shift_days), len(days)]
        assert actual[key].days == len(days)
        assert actual[key].cost == pytest.approx(min_cost(len(days)))
        assert actual[key].cost == pytest.approx(
            sum(map(segment_cost, boundaries, boundaries[1:]))
        )


def test_similar_rank_curves_have_high_nearest_neighbour_recall(spark, data):
    sundays = [date(2024, 1, 7) + timedelta(weeks=n) for n in range(17)]
    daily_pdf = run_sql_to_pandas(
        data, f"FROM {DAILY_RANKS} WHERE date <= '{sundays[-1]}' ORDER BY date"
    )
    curves = {}
    for key, group in daily_pdf.groupby(LISTING_KEY):
        latest_indices = np.maximum(
            group.date.searchsorted(sundays, side="right") - 1, 0
        )
        log_ranks = np.log(group["rank"].to_numpy()[latest_indices])
        curves[key] = log_ranks - log_ranks.mean()

    neighbours_pdf = (
        estimates.similar_rank_curves(spark, data).toPandas().sort_values("place")
    )
    assert neighbours_pdf.groupby(LISTING_KEY).groups.keys() == curves.keys()
    hits = []
    for key, group in neighbours_pdf.groupby(LISTING_KEY):
        candidates = (other for other in curves if other[0] == key[0] and other != key)
        exact_distances = pd.Series(
            {other[1]: math.dist(curves[key], curves[other]) for other in candidates}
        )
        assert (
            group.neighbour_asin.nunique() == len(group) == min(5, len(exact_distances))
        )
        assert np.allclose(
            group.distance, exact_distances[group.neighbour_asin], rtol=0, atol=1e-6
        )
        assert group.distance.is_monotonic_increasing
        hits += list(group.distance <= exact_distances.nsmallest(5).max() + 1e-9)
    assert np.mean(hits) >= 0.9


def test_pricing_style_features_and_cluster_assignments(spark, data):
    features_sql = f"""
        SELECT marketplace, asin, count(*), avg((price < before)::INT),
            avg(abs(price - before) / (price + before))
        FROM (
            SELECT *, lag(price) OVER (PARTITION BY marketplace, asin ORDER BY date) AS before
            FROM {max_price_per_day(OFFERS)}
        )
        GROUP BY ALL HAVING count(*) >= 5
    """
    result = estimates.cluster_pricing_styles(spark, data).toArrow()
    assert_same_rows(result.drop("cluster"), run_sql(data, features_sql))

    pdf = result.to_pandas()
    features = pdf[["cut_share", "mean_move"]].assign(days=np.log(pdf.days))
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.cluster).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(sq_distances.argmin(axis=1) == pdf.cluster) >= 0.95
    assert (
        sq_distances[pdf.index, pdf.cluster].sum() <= 0.5 * (scaled**2).to_numpy().sum()
    )


def test_forecasts_cover_month_and_beat_naive_baseline(spark, data, medium_data):
    expected_sql = f"""
        SELECT *, lag(rank) OVER (PARTITION BY marketplace, asin ORDER BY date) AS last_rank
        FROM {DAILY_RANKS} QUALIFY last_rank > 0 AND date BETWEEN '2024-04-01' AND '2024-04-30'
    """
    result = estimates.forecast_sales_rank(spark, data).toArrow()
    assert_same_rows(result.drop("predicted_rank"), run_sql(data, expected_sql))
    pdf = result.to_pandas()
    assert np.isfinite(pdf.predicted_rank).all() and (pdf.predicted_rank >= 1).all()
    if data == medium_data:
        baseline_error = rms_log_error(pdf.last_rank, pdf.actual_rank)
        assert rms_log_error(pdf.predicted_rank, pdf.actual_rank) < 0.9 * baseline_error


def test_forecasts_have_no_lookahead_leakage(spark, small_data):
    tables = read_tables(
        spark, small_data, "sales_rank", "new_price_history", "lightning_deal"
    )
    factor = when(col("date").cast("date") >= day("04-10"), 3).otherwise(1)
    perturbed_tables = [df.withColumn(df.columns[-1], df[-1] * factor) for df in tables]
    original_df, perturbed_df = (
        rank_estimates.forecast_ranks(*inputs, day("04-01"), day("04-10")).drop(
            "actual_rank"
        )
        for inputs in (tables, perturbed_tables)
    )
    assert_same_rows(original_df, perturbed_df)


def test_imputed_ranks_fill_all_gaps_and_beat_forward_fill(spark, data, medium_data):
    gaps_sql = f"""
        WITH shown AS (FROM {DAILY_RANKS} WHERE isodow(date) <> 3)
        SELECT marketplace, asin, days.date, shown.rank, hidden.rank AS actual
        FROM (
            SELECT marketplace, asin, {date_series("min(date)")} AS date
            FROM shown GROUP BY marketplace, asin
        ) days
        LEFT JOIN {DAILY_RANKS} hidden USING (marketplace, asin, date)
        ASOF JOIN shown USING (marketplace, asin, date)
        WHERE shown.date < days.date
    """
    result = estimates.impute_rank_gaps(spark, data).toArrow()
    assert_same_rows(result.drop("imputed_rank"), run_sql(data, gaps_sql))
    pdf = result.to_pandas()
    assert np.isfinite(pdf.imputed_rank).all() and (pdf.imputed_rank >= 1).all()
    if data == medium_data:
        held_out = pdf.dropna()
        baseline_error = rms_log_error(held_out.carried_rank, held_out.actual_rank)
        assert (
            rms_log_error(held_out.imputed_rank, held_out.actual_rank)
            < 0.9 * baseline_error
        )


def test_held_out_days_do_not_leak_into_imputation(spark, small_data):
    ranks_df = read_table(spark, small_data, "sales_rank")
    original_df, filtered_df = (
        rank_estimates.impute_ranks(df, day("04-30")).drop("actual_rank")
        for df in (
            ranks_df,
            ranks_df.where(weekday("date") != rank_estimates.WEDNESDAY),
        )
    )
    assert_same_rows(original_df, filtered_df)


def test_price_drop_labels_match_sql_and_auc_exceeds_threshold(
    spark, data, medium_data
):
    labels_sql = f"""
        SELECT marketplace, asin, date, price, 100 * min(round(price * 100)) OVER (
            PARTITION BY marketplace, asin ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING
        ) <= 95 * round(price * 100)
        FROM {forward_fill_prices(OFFERS)}
        QUALIFY date IN ('2024-04-01', '2024-04-08', '2024-04-15', '2024-04-22')
    """
    result = estimates.predict_price_drop(spark, data).toArrow()
    assert_same_rows(result.drop("probability"), run_sql(data, labels_sql))
    pdf = result.to_pandas()
    assert pdf.probability.between(0, 1).all()
    if data == medium_data:
        pos_scores, neg_scores = (
            pdf.probability[pdf.dropped == label].to_numpy() for label in (True, False)
        )
        assert np.mean(pos_scores[:, None] > neg_scores) > 0.78


def test_price_drop_scores_have_no_lookahead_leakage(spark, small_data):
    prices_df = read_table(spark, small_data, "new_price_history")
    original_df, truncated_df = (
        price_drops.score_price_drops(df, day("04-01"), day("04-08")).drop("dropped")
        for df in (prices_df, prices_df.where(col("date").cast("date") <= day("04-01")))
    )
    assert_same_rows(original_df, truncated_df)


def march_timestamp(day_offset: int):
    return at("03-01 09:00") + timedelta(days=day_offset)


def test_uplift_recovers_synthetic_effect_despite_market_wide_trend(spark):
    def simulate_rank(asin, n):
        return 1000 * (3 if n >= 10 else 1) // (2 if asin == "deal" and n >= 10 else 1)

    asins = ["deal", "coupon", *"ABCDE"]
    started_at = march_timestamp(10)
    ended_at = march_timestamp(13)
    tables = {
        "lightning_deal": [
            ("CA", "deal", started_at, 5),
            ("CA", "deal", ended_at, -0.01),
        ],
        "coupon_history": [
            ("CA", "coupon", started_at, None, "5%"),
            ("IT", "X", started_at, "5%", None),
        ],
        "sales_rank": [
            ("CA", asin, march_timestamp(n), simulate_rank(asin, n))
            for asin in asins
            for n in range(20)
        ],
        "new_price_history": [
            ("CA", a, march_timestamp(0), 900 if a == "coupon" else 10) for a in asins
        ],
        "category_rank_history": [
            ("CA", asin, "Bins", march_timestamp(0), 5) for asin in asins
        ],
    }
    inputs = [make_df(spark, name, rows) for name, rows in tables.items()]
    result_df = uplift.promotion_uplift(*inputs, day("03-31"))
    assert_same_rows(
        result_df.select(
            "asin", "kind", "ended_at", "matched_on", "controls", "uplift"
        ),
        [
            ("deal", "deal", ended_at, "price_band", 5, 2.0),
            ("coupon", "coupon", None, "category", 5, 1.0),
            ("X", "coupon", None, None, 0, None),
        ],
    )


def test_uplift_measures_each_promotion_over_its_own_window(spark):
    def at_hour(day_offset, hour):
        return march_timestamp(day_offset).replace(hour=hour)

    ranks = [(asin, march_timestamp(n), 1000) for asin in "ABCDE" for n in range(30)]
    ranks += [
        ("short", at_hour(10, h), 250 if h >= 12 else 1000) for h in (1, 11, 13, 17)
    ]
    ranks += [("short", at_hour(12, 1), 1000)]
    ranks += [("long", march_timestamp(n), 1000 if n < 15 else 250) for n in range(25)]
    ranks += [
        ("rare", march_timestamp(0), 900),
        ("rare", at_hour(20, 13), 300),
        ("new", at_hour(20, 13), 300),
    ]
    deal_days = {"short": 10, "rare": 20, "new": 20, "unranked": 20}
    tables = {
        "lightning_deal": [
            ("CA", asin, at_hour(n, hour), price)
            for asin, n in deal_days.items()
            for hour, price in ((12, 5), (18, -0.01))
        ],
        "coupon_history": [("CA", "long", march_timestamp(5), "5%", None)],
        "sales_rank": [("CA", *row) for row in ranks],
        "new_price_history": [],
        "category_rank_history": [],
    }
    inputs = [make_df(spark, name, rows) for name, rows in tables.items()]
    assert_same_rows(
        uplift.promotion_uplift(*inputs, day("03-31")).select(
            "asin", "uplift", "missing"
        ),
        [
            ("short", 4.0, None),
            ("long", 2.0, None),
            ("rare", 3.0, None),
            ("new", None, "an unpromoted rank before the promotion"),
            ("unranked", None, "a rank during the promotion or its tail"),
        ],
    )


def test_uplift_returns_one_estimate_per_deal(spark, awkward_data):
    deal_starts_sql = """
        SELECT marketplace, asin, date FROM (
            SELECT marketplace, asin, date, max(price) > 0 AS running
            FROM lightning_deal WHERE price IS NOT NULL GROUP BY ALL
        )
        QUALIFY running AND NOT lag(running, 1, false)
            OVER (PARTITION BY marketplace, asin ORDER BY date)
    """
    deals_df = estimates.promotion_uplift(spark, awkward_data).where("kind = 'deal'")
    assert_same_rows(
        deals_df.select(*LISTING_KEY, "started_at"),
        run_sql(awkward_data, deal_starts_sql),
    )


def test_price_outlier_and_correlation_break_have_highest_anomaly_scores(spark):
    sales_noise = np.random.default_rng(7).uniform(-0.6, 0.6, size=100)
    sales_noise[40] = 0.55
    category_noise = np.where(np.arange(100) == 40, -sales_noise, sales_noise)
    sales_ranks = [
        ("CA", "A", march_timestamp(n), round(5000 * math.exp(x)))
        for n, x in enumerate(sales_noise)
    ]
    prices = [
        ("CA", "A", march_timestamp(n), 2000 if n == 70 else 20) for n in range(100)
    ]
    category_ranks = [
        ("CA", "A", "Bins", march_timestamp(n), round(90 * math.exp(x)))
        for n, x in enumerate(category_noise)
    ]
    scores_df = anomalies.anomaly_scores(
        make_df(spark, "sales_rank", sales_ranks),
        make_df(spark, "new_price_history", prices),
        make_df(spark, "category_rank_history", category_ranks),
    )
    price_outlier, correlation_break, inlier = scores_df.orderBy(desc("score")).take(3)
    assert (price_outlier.date, price_outlier.is_anomaly) == (
        march_timestamp(70).date(),
        True,
    )
    assert (
        correlation_break.date == march_timestamp(40).date()
        and correlation_break.score > 2 * inlier.score
    )
    assert (
        max(abs(correlation_break.sales_rank_z), abs(correlation_break.category_rank_z))
        < 2
    )
    assert not inlier.is_anomaly


def test_every_observed_day_has_finite_anomaly_score(spark, awkward_data):
    observed_days_sql = f"""
        SELECT marketplace, asin, date::DATE FROM {OFFERS}
        UNION SELECT marketplace, asin, date::DATE FROM sales_rank WHERE rank > 0
        UNION SELECT marketplace, asin, date::DATE FROM category_rank_history WHERE rank > 0
    """
    scores = estimates.history_anomaly_scores(spark, awkward_data).toArrow()
    assert_same_rows(
        scores.select([*LISTING_KEY, "date"]), run_sql(awkward_data, observed_days_sql)
    )
    assert np.isfinite(scores["score"].to_numpy()).all()
