import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, when, xxhash64

from shelftrace.llm.boosting import BoostingConfig, fit_trees
from shelftrace.llm.corpus import sample_by_hash
from shelftrace.llm.queries import URL_RULES
from shelftrace.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    UrlTrainingConfig,
    classify_urls,
    label_by_rules,
    lexical_features,
    train_url_model,
)
from tests.llm.support import prose
from tests.support import assert_same_rows, make_df

# All URLs in this module are synthetic.
LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(count: int, seed: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs.

    A URL is blocked if it has a numeric host, an .exe file on an .invalid host, or a deep path
    with many query parameters.
    """
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = prose(seed + i, 8)
        is_numeric = rng.random() < 0.15
        tld = rng.choice(["test", "example", "invalid"])
        depth, num_params, ext = (
            rng.randint(1, 6),
            rng.randint(0, 4),
            rng.choice(["htm", "exe"]),
        )
        host = f"{rng.randrange(10**6, 10**9) if is_numeric else words[7]}.{tld}"
        query = "&".join(f"{word}=1" for word in words[:num_params])
        blocked = (
            is_numeric
            or (tld, ext) == ("invalid", "exe")
            or depth > 3
            and num_params > 2
        )
        rows.append(
            (f"https://{host}/{'/'.join(words[:depth])}.{ext}?{query}", blocked)
        )
    return rows


def reference_boosting(
    x: np.ndarray, y: np.ndarray, config: BoostingConfig
) -> np.ndarray:
    """Return fitted probabilities from gradient boosting with an exhaustive split search."""
    margin = np.full(len(y), math.log((y.sum() + 0.5) / (len(y) - y.sum() + 1)))

    def grow_tree(node: np.ndarray, prob: np.ndarray, depth: int) -> None:
        def leaf_weight(mask):
            return (y - prob)[mask].sum() / (
                (prob - prob**2)[mask].sum() + config.penalty
            )

        def split_gain(left):
            terms = ((node & left, 1), (node & ~left, 1), (node, -1))
            return (
                sum(
                    sign * leaf_weight(mask) * (y - prob)[mask].sum()
                    for mask, sign in terms
                )
                / 2
            )

        left = max(
            (column <= value for column in x.T for value in np.unique(column)),
            key=split_gain,
        )
        if depth < config.depth and split_gain(left) >= config.min_gain:
            grow_tree(node & left, prob, depth + 1)
            grow_tree(node & ~left, prob, depth + 1)
        elif depth:
            margin[node] += config.learning_rate * leaf_weight(node)

    for _ in range(config.trees):
        grow_tree(np.ones(len(y), bool), 1 / (1 + np.exp(-margin)), 0)
    return 1 / (1 + np.exp(-margin))


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_urls(1500, 0)
    rows += [*rows[:1] * 700, (None, False), ("", None), ("x" * 50_000, True)]
    return train_url_model(
        make_df(spark, LABELLED_URL_SCHEMA, rows),
        UrlTrainingConfig(boosting=BoostingConfig(trees=5)),
    )


def test_fit_trees_matches_exhaustive_split_search(spread):
    rng = np.random.default_rng(0)
    config = BoostingConfig(trees=3, depth=3)
    x = rng.integers(0, 6, (600, 3))
    y = ((x[:, 0] > 2) & (x[:, 1] < 4) | (x[:, 2] == 5)) ^ (rng.random(600) < 0.1)
    rows = [(i, *map(int, x[i]), int(y[i])) for i in range(600)]
    df = make_df(spread, "at int, a int, b int, c int, label int", rows).repartition(3)
    trees = fit_trees(df, ["a", "b", "c"], config)
    actual = [
        prob for _, prob in sorted(df.select("at", trees.probability()).collect())
    ]
    assert actual == pytest.approx(
        reference_boosting(x, y.astype(float), config), abs=1e-5
    )


def test_classifies_held_out_urls_without_python_udfs_or_shuffle(spark, model):
    classified_df = classify_urls(
        make_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(600, 9000)), model
    )
    confusion = Counter((row.blocked, row.verdict) for row in classified_df.collect())
    assert confusion[True, BLOCK] >= 0.97 * (
        confusion[True, BLOCK] + confusion[True, ALLOW]
    )
    assert confusion[True, BLOCK] >= 0.97 * (
        confusion[True, BLOCK] + confusion[False, BLOCK]
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Python|Pandas|Arrow|\bExchange", plan)


def test_lexical_features_match_hand_computed_values(spark):
    url = "http://a1.b/c//d?x=1&&y&z=#?q=2"
    df = make_df(
        spark,
        "url string, host string, path string",
        [(url, "a1.b", "/c//d"), ("",) * 3],
    )
    entropy = -sum(n / 31 * math.log2(n / 31) for n in Counter(url).values())
    expected = [31, 4, 9, 2, 2, 3 / 31, 1 / 4, 10 / 31, entropy, 2, 3, 1]
    features, empty_url_features = df.select(*lexical_features().values()).collect()
    assert list(features) == pytest.approx(expected) and not any(empty_url_features)


def test_longest_matching_rule_takes_precedence(spark, model):
    long_path = "/es/" + "é😀" * 100_000
    cases = [
        (
            "HTTP://Shop.EXAMPLE.com/en/a?b#c",
            "shop.example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("x://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("x://example.com/EN/\n://b", "example.com", "/EN/\n://b", "com/", ALLOW),
        ("://net/fr/", "net", "/fr/", "net/fr/", BLOCK),
        (f"x://a.net{long_path}", "a.net", long_path, "net/es/", BLOCK),
        ("x://a.org/tie", "a.org", "/tie", "org/tie", BLOCK),
        ("x://Ä.com?/en/", "Ä.com", "", None, None),
        ("x://a.com:80/", "a.com:80", "/", None, None),
        ("x://a.net/es#/", "a.net", "/es", None, None),
        *[(url, "", "", None, None) for url in ("example.com/en/", "", None, None)],
    ]
    rules = [*URL_RULES, Rule(ALLOW, "org", "/tie"), Rule(BLOCK, "org", "/tie")]
    pages_df = make_df(spark, "url string", [case[:1] for case in cases])
    pages_df = pages_df.selectExpr(
        "*", "1 row", "2 host", "3 length", "4 affix", "5 verdict"
    )
    classified_df = classify_urls(pages_df, model, rules)
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", rule_verdict), cases
    )
    for row in classified_df.where("rule IS NULL").collect():
        assert (row.verdict, row.row, row.length) == (
            BLOCK if row.score >= 0.5 else ALLOW,
            1,
            3,
        )
    expected_labels = [(case[0], case[-1] and case[-1] == BLOCK) for case in cases]
    assert_same_rows(label_by_rules(pages_df, rules), expected_labels)
    assert classify_urls(pages_df.limit(0), model, rules).collect() == []


def test_model_trained_without_labels_allows_all_urls(spark):
    pages_df = make_df(spark, LABELLED_URL_SCHEMA, [("x://a.test/", None)])
    assert classify_urls(pages_df, train_url_model(pages_df)).first().verdict == ALLOW


def test_sample_by_hash_selects_keys_with_smallest_hashes(spark):
    df = spark.range(9000).select((col("id") % 3000).alias("key"))
    expected = df.groupBy("key").count().orderBy(shiftrightunsigned(xxhash64("key"), 1))
    assert_same_rows(
        sample_by_hash(df, "key", F.count("*").alias("n"), 50), expected.limit(50)
    )
