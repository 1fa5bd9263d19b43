"""Allowing and blocking URLs, by rules where one fits and otherwise by boosted trees.

The *host* runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z in lower case,
and the *path* from there to the next ``?`` or ``#``. A null URL is an empty one, and without
``://`` both parts are empty. Nothing is decoded or shortened.

The trees see the spelling of a URL, and how often its suffixes were blocked among the examples.
Everything here is a built-in function, in training too.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    inline,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from shelftrace.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from shelftrace.llm.corpus import sample_by_hash, text_or_empty
from shelftrace.storage import discard, materialize

ALLOW, BLOCK = "allow", "block"
THRESHOLD = 0.5

# The parts of a URL that statistics are kept of: its three suffixes, and its first folder.
_AFFIX_EXPRS = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "lower(regexp_extract(substring_index(path, '/', -1), '[.]([^.]*+)$'))",
    "section": "regexp_extract(path, '^/([^/]*+)/')",
}


class Rule(NamedTuple):
    """It fits ``host`` and all its subdomains, if the path begins with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlTrainingConfig:
    """A model learns from at most ``max_examples`` distinct URLs, chosen by their hashes.

    A suffix of fewer than ``min_support`` examples counts as unknown, since its statistics would
    mostly repeat their own labels.
    """

    max_examples: int = 1_000_000
    min_support: int = 10
    boosting: BoostingConfig = BoostingConfig()


@dataclass(frozen=True)
class UrlModel:
    statistics: DataFrame
    """The hash of each known ``affix``, its ``kind``, its ``share`` and its ``rate`` of blocks."""
    trees: BoostedTrees


def _parse_urls(rows: DataFrame, column: str) -> DataFrame:
    """``url``, ``host`` and ``path`` beside the struct ``row``, so that no other column clashes."""
    url = text_or_empty(rows, column)
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return rows.select(struct("*"), url, host, path).toDF("row", "url", "host", "path")


def _unwrap_rows(rows: DataFrame, **added: Column) -> DataFrame:
    row = col("row")
    for name, value in added.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def _match_longest_rule(rules: Iterable[Rule]) -> Column:
    """The ``rule`` and ``verdict`` that fit. A tie goes to the longer host, then to blocking."""
    found = lit(None).cast("struct<rule: string, verdict: string>")
    found = when(lit(False), found)
    dotted = concat(lit("."), "host")
    for verdict, host, path in sorted(rules, key=_rule_precedence, reverse=True):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, and not {verdict!r}")
        fits = dotted.endswith(f".{host}") & col("path").startswith(path)
        outcome = struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict"))
        found = found.when(fits, outcome)
    return found


def _rule_precedence(rule: Rule) -> tuple:
    return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK


def _entropy(text: Column) -> Column:
    """Bits per character."""
    length = F.length(text)
    characters = array_remove(array_distinct(split(text, "")), "")
    shares = transform(
        characters, lambda one: 1 - F.length(replace(text, one)) / length
    )
    return aggregate(shares, lit(0.0), lambda bits, share: bits - share * log2(share))


def lexical_features() -> dict[str, Column]:
    """What the columns ``url``, ``host`` and ``path`` look like, whatever they mean."""
    url = col("url")
    query = regexp_extract(url, "^[^?#]*+[?]([^#]*)", 1)

    def count(text: Column | str, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def ratio(text: Column | str, pattern: str) -> Column:
        return count(text, pattern) / greatest(F.length(text), lit(1))

    return {
        "length": F.length(url),
        "host_length": F.length("host"),
        "query_length": F.length(query),
        "host_depth": count("host", "[^.]+"),
        "path_depth": count("path", "[^/]+"),
        "digit_ratio": ratio(url, "[0-9]"),
        "host_digit_ratio": ratio("host", "[0-9]"),
        "symbol_ratio": ratio(url, "[^A-Za-z0-9./]"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(col("host")),
        "parameters": count(query, "[^&]+"),
        "valued_parameters": count(query, "=[^&]+"),
    }


def _hash_affix(kind: str) -> Column:
    return xxhash64(expr(_AFFIX_EXPRS[kind]))


def _compute_affix_stats(examples: DataFrame, min_support: int) -> DataFrame:
    """Rates are shrunk, and relative to that of all examples, so an unknown suffix has 0."""
    total, overall = examples.agg(F.count("*"), zeroifnull(avg("label"))).first()
    kinds = (
        struct(lit(kind).alias("kind"), _hash_affix(kind).alias("affix"))
        for kind in _AFFIX_EXPRS
    )
    affixes = examples.select(inline(array(*kinds)), "label").groupBy("kind", "affix")
    seen = F.count("*")
    rate = (F.sum("label") - overall * seen) / (seen + min_support)
    counted = affixes.agg(
        seen.alias("seen"), rate.alias("rate"), (seen / total).alias("share")
    )
    return materialize(counted.filter(col("seen") >= min_support).drop("seen"))


def _with_features(parsed: DataFrame, statistics: DataFrame) -> DataFrame:
    """Each table that is broadcast has three numbers per ``min_support`` examples at most."""
    for kind in _AFFIX_EXPRS:
        figures = [f"{kind}_rate", f"{kind}_share"]
        known = (
            statistics.filter(col("kind") == kind).drop("kind").toDF("affix", *figures)
        )
        joined = parsed.withColumn("affix", _hash_affix(kind)).join(
            broadcast(known), "affix", "left"
        )
        parsed = joined.drop("affix").fillna(0.0, figures)
    return parsed.withColumns(lexical_features())


def label_by_rules(
    rows: DataFrame, rules: Iterable[Rule], column: str = "url"
) -> DataFrame:
    """Each ``url`` with whether it is ``blocked``, or null if no rule fits it."""
    blocked = _match_longest_rule(rules)["verdict"] == BLOCK
    return (
        _parse_urls(rows, column)
        .select(col("row")[column], blocked)
        .toDF("url", "blocked")
    )


def train_url_model(
    labelled: DataFrame, training: UrlTrainingConfig = UrlTrainingConfig()
) -> UrlModel:
    """Fit trees to the columns ``url`` and ``blocked``.

    Null labels are ignored. A repeated URL counts once, as blocked if any of its rows is. A model
    without examples allows everything.
    """
    label = col("blocked").cast("boolean").cast("int").alias("label")
    known = labelled.select(text_or_empty(labelled, "url").alias("url"), label).dropna()
    sample = sample_by_hash(
        known, "url", F.max("label").alias("label"), training.max_examples
    )
    parsed = _parse_urls(sample, "url").select("url", "host", "path", "row.label")
    statistics = _compute_affix_stats(parsed, training.min_support)
    examples = materialize(
        _with_features(parsed, statistics).drop("url", "host", "path")
    )
    trees = fit_trees(examples, examples.drop("label").columns, training.boosting)
    discard(sample, examples)
    return UrlModel(statistics, trees)


def classify_urls(
    rows: DataFrame, model: UrlModel, rules: Iterable[Rule] = (), column: str = "url"
) -> DataFrame:
    """Every row with ``host``, ``path``, the longest fitting ``rule``, ``score`` and ``verdict``.

    The score is the model's chance of a block, and decides where the rule is null. Nothing is
    shuffled. Null and empty URLs fit no rule and share one score, and repeated rows stay. The rules
    become one expression, which suits a list that is kept by hand.
    """
    featured = _with_features(_parse_urls(rows, column), model.statistics)
    ruled = featured.withColumns(
        {"score": model.trees.probability(), "by": _match_longest_rule(rules)}
    )
    learned = when(col("score") >= THRESHOLD, BLOCK).otherwise(ALLOW)
    added = {name: col(name) for name in ("host", "path", "score")}
    verdict = coalesce("by.verdict", learned)
    return _unwrap_rows(ruled, **added, rule=col("by.rule"), verdict=verdict)
