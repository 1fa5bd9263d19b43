"""Gradient-boosted trees that are trained and applied with built-in functions only.

Features are rounded up to their quantiles, and equal rows are counted. Each level of a tree is then
one aggregation, of the gradients by node, feature and quantile. Only that histogram, whose size the
settings fix, is collected. A trained model is a SQL expression. The gains and leaf values are
those of Chen and Guestrin, "XGBoost" (2016), for the logistic loss.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    get,
    lit,
    percentile,
    struct,
    zeroifnull,
)

from shelftrace.storage import discard, materialize

# Gradients are summed as whole multiples of this, so that the order of the rows cannot break a tie.
_FIXED_POINT_UNIT = 2.0**-24


@dataclass(frozen=True)
class BoostingConfig:
    """At most ``trees`` trees; training ends at the first that has no split worth ``min_gain``."""

    trees: int = 12
    depth: int = 4
    bins: int = 32
    learning_rate: float = 0.5
    penalty: float = 1.0
    min_gain: float = 2.0


@dataclass
class Node:
    """A leaf with a ``value``, or a fork to ``low`` where ``feature`` is at most ``threshold``."""

    value: float = 0.0
    feature: str | None = None
    threshold: float = 0.0
    low: "Node | None" = None
    high: "Node | None" = None

    def leaves(self) -> list["Node"]:
        return self.low.leaves() + self.high.leaves() if self.feature else [self]

    def sql(self, outcomes: Iterator | None = None) -> str:
        """The value of a row's leaf, or that one of ``outcomes``, which has one for each leaf."""
        if not self.feature:
            return str(next(outcomes)) if outcomes else f"{self.value!r}D"
        sides = f"{self.low.sql(outcomes)}, {self.high.sql(outcomes)}"
        return f"if(`{self.feature}` <= {self.threshold!r}D, {sides})"


@dataclass(frozen=True)
class BoostedTrees:
    bias: float
    trees: list[Node]

    def probability(self) -> Column:
        """The chance of label 1, for rows that have the features as columns."""
        margin = " + ".join([f"{self.bias!r}D", *(tree.sql() for tree in self.trees)])
        return 1 / (1 + exp(-expr(margin)))


class _GradientStats(NamedTuple):
    slope: int = 0
    curvature: int = 0

    def step(self, penalty: float) -> float:
        return (
            -self.slope
            * _FIXED_POINT_UNIT
            / (self.curvature * _FIXED_POINT_UNIT + penalty)
        )

    def gain(self, penalty: float) -> float:
        return -self.slope * _FIXED_POINT_UNIT * self.step(penalty) / 2


class _Split(NamedTuple):
    feature: int
    threshold: float
    low: _GradientStats
    high: _GradientStats


def _bin_features(examples: DataFrame, features: Sequence[str], bins: int) -> DataFrame:
    """Each combination of rounded features, with its ``rows``, ``ones`` and ``least`` values."""
    shares = lit([step / bins for step in range(1, bins)])
    quantiles = examples.agg(*(percentile(name, shares) for name in features)).first()

    def rounded(name: str, edges: list[float] | None) -> Column:
        cases = (
            f"WHEN `{name}` <= {edge!r}D THEN {edge!r}D"
            for edge in sorted({*(edges or [0])})
        )
        return expr(f"CASE {' '.join(cases)} ELSE double('inf') END").alias(name)

    rows = examples.select(*map(rounded, features, quantiles), struct("*").alias("raw"))
    least = array([F.min(col("raw")[name]).cast("double") for name in features])
    counts = count("*").alias("rows"), F.sum("raw.label").alias("ones")
    return materialize(rows.groupBy(*features).agg(*counts, least.alias("least")))


def _build_gradient_histogram(
    binned: DataFrame, features: Sequence[str], model: BoostedTrees, tree: Node
) -> list:
    """Both derivatives of the loss, summed by ``leaf`` of ``tree``, ``feature`` and ``edge``."""
    leaf = expr(tree.sql(iter(range(len(tree.leaves())))))
    scored = binned.withColumns({"leaf": leaf, "chance": model.probability()})
    cells = scored.selectExpr(
        "leaf",
        f"posexplode(array(`{'`, `'.join(features)}`)) AS (feature, edge)",
        f"bigint((rows * chance - ones) / {_FIXED_POINT_UNIT!r}D) AS slope",
        f"bigint(rows * chance * (1 - chance) / {_FIXED_POINT_UNIT!r}D) AS curvature",
        "least",
    )
    figures = F.sum("slope"), F.sum("curvature"), F.min(get("least", "feature"))
    sums = cells.groupBy("leaf", "feature", "edge").agg(*figures)
    return sorted(sums.toDF(*cells.columns).collect())


def _iter_candidate_splits(cells: Iterator[Row]) -> Iterator[_Split]:
    """The splits of one leaf. Each lies in the middle of its gap, for the sake of unseen values."""
    for feature, own in groupby(cells, lambda cell: cell.feature):
        own, low = list(own), _GradientStats()
        slope, curvature = (
            sum(cell[name] for cell in own) for name in _GradientStats._fields
        )
        for cell, following in pairwise(own):
            low = _GradientStats(low.slope + cell.slope, low.curvature + cell.curvature)
            high = _GradientStats(slope - low.slope, curvature - low.curvature)
            yield _Split(feature, (cell.edge + following.least) / 2, low, high)


def _split_leaves(
    tree: Node, histogram: list, features: Sequence[str], settings: BoostingConfig
) -> bool:
    """Give each leaf its best split, if that gains enough. Returns whether any has got one."""
    penalty = settings.penalty

    def gain(split: _Split) -> float:
        *_, low, high = split
        whole = _GradientStats(low.slope + high.slope, low.curvature + high.curvature)
        return low.gain(penalty) + high.gain(penalty) - whole.gain(penalty)

    leaves = tree.leaves()
    for number, cells in groupby(histogram, lambda cell: cell.leaf):
        best = max(_iter_candidate_splits(cells), key=gain, default=None)
        if best and gain(best) >= settings.min_gain:
            fork, sides = leaves[number], (best.low, best.high)
            fork.feature, fork.threshold = features[best.feature], best.threshold
            steps = (settings.learning_rate * side.step(penalty) for side in sides)
            fork.low, fork.high = map(Node, steps)
    return any(leaf.feature for leaf in leaves)


def fit_trees(
    examples: DataFrame,
    features: Sequence[str],
    settings: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Learn the ``label``, 0 or 1, of a stored table from numeric ``features`` without nulls.

    If nothing tells the labels apart, the model has no tree and gives about their mean; without
    examples, a third. Of equally good splits, that of the earlier feature is taken.
    """
    binned = _bin_features(examples, features, settings.bins)
    rows, ones = binned.agg(
        *(zeroifnull(F.sum(name)) for name in ("rows", "ones"))
    ).first()
    model = BoostedTrees(math.log((ones + 0.5) / (rows - ones + 1)), [])
    for _ in range(settings.trees):
        tree = Node()
        for _ in range(settings.depth):
            if not _split_leaves(
                tree,
                _build_gradient_histogram(binned, features, model, tree),
                features,
                settings,
            ):
                break
        if not tree.feature:
            break
        model.trees.append(tree)
    discard(binned)
    return model
