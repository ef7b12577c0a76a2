"""Gradient-boosted trees for binary classification, trained with aggregations and evaluated as a SQL expression.

Features are binned once and identical rows are merged. Each tree level then aggregates gradients into one histogram,
whose size depends only on the hyperparameters. Splits and leaf values use Newton steps (Chen and Guestrin, 2016).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx

from ringfence.session import materialize

# Added to each leaf's Hessian sum to shrink the values of leaves with few rows.
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1e-3


@dataclass
class Node:
    """A tree node: either a leaf with a ``value``, or a split that sends rows with ``feature <= cut`` to ``left``."""

    value: float = 0.0
    feature: str | None = None
    cut: float = 0.0
    left: Node | None = None
    right: Node | None = None

    def sql(self, leaves: Sequence[Node] | None = None) -> str:
        """Return SQL for a row's leaf value or, if ``leaves`` is given, its leaf's index there (NULL if absent)."""
        if self.feature:
            return f"if(`{self.feature}` <= {self.cut!r}D, {self.left.sql(leaves)}, {self.right.sql(leaves)})"
        if leaves is None:
            return f"{self.value!r}D"
        return next(
            (str(index) for index, leaf in enumerate(leaves) if leaf is self), "NULL"
        )


@dataclass(frozen=True)
class BoostedTrees:
    prior: float
    trees: tuple[Node, ...] = ()

    def probability(self) -> Column:
        """Return the predicted probability of label 1, computed from the row's feature columns."""
        log_odds = " + ".join(
            [f"{self.prior!r}D", *(tree.sql() for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def fit(
    examples: DataFrame,
    features: Sequence[str],
    n_trees: int = 10,
    depth: int = 3,
    rate: float = 0.5,
    n_bins: int = 32,
) -> BoostedTrees:
    """Fit boosted trees on all ``examples``. ``label`` must be 0 or 1, and ``features`` must be numeric and non-null.

    Training stops early when no split exceeds the minimum gain. With no examples, the model predicts 0.5.
    """
    binned = materialize(_bin_features(examples, features, n_bins))
    positives, total = binned.agg(F.sum("positives"), F.sum("total")).first()
    model = BoostedTrees(
        math.log((positives + 1) / (total - positives + 1)) if total else 0.0
    )
    for _ in range(n_trees):
        tree = _grow_tree(
            binned.withColumn("chance", model.probability()), features, depth, rate
        )
        if tree.feature is None:
            break
        model = BoostedTrees(model.prior, (*model.trees, tree))
    return model


def _bin_features(
    examples: DataFrame, features: Sequence[str], n_bins: int
) -> DataFrame:
    """Round features up to their bin's upper edge, then count ``total`` and ``positives`` per distinct binned row.

    Bin edges are the union of per-label quantiles, so a minority class does not collapse into a single bin.
    """
    fractions = [i / n_bins for i in range(n_bins + 1)]
    quantiles = examples.groupBy("label").agg(
        *(percentile_approx(name, fractions).alias(name) for name in features)
    )
    label_quantiles = quantiles.collect()
    binned_columns = []
    for name in features:
        edges = sorted(
            {float(edge) for row in label_quantiles for edge in row[name]}
        ) or [0.0]
        cases = " ".join(f"WHEN `{name}` <= {edge!r}D THEN {edge!r}D" for edge in edges)
        binned_columns.append(expr(f"CASE {cases} END").alias(name))
    return examples.groupBy(binned_columns).agg(
        F.sum("label").alias("positives"), count("*").alias("total")
    )


def _grow_tree(
    binned: DataFrame, features: Sequence[str], depth: int, rate: float
) -> Node:
    root = Node()
    frontier, bin_entries = [root], ", ".join(
        f"'{name}', `{name}`" for name in features
    )
    for _ in range(depth):
        gradients = binned.selectExpr(
            f"{root.sql(frontier)} AS leaf",
            "positives - total * chance AS slope",
            "total * chance * (1 - chance) AS curvature",
            f"map({bin_entries}) AS bins",
        )
        exploded = gradients.filter("leaf IS NOT NULL").selectExpr(
            "*", "explode(bins) AS (feature, edge)"
        )
        histograms = [defaultdict(list) for _ in frontier]
        bin_stats = exploded.groupBy("leaf", "feature", "edge").sum(
            "slope", "curvature"
        )
        for leaf_index, feature, *stats in sorted(bin_stats.collect()):
            histograms[leaf_index][feature].append(stats)
        frontier = [
            child
            for leaf, hist in zip(frontier, histograms)
            for child in _split_leaf(leaf, hist, rate)
        ]
        if not frontier:
            break
    return root


def _split_leaf(leaf: Node, histogram: dict[str, list], rate: float) -> list[Node]:
    """Apply the highest-gain split, if any, and return the children. Bins are (edge, negative gradient, Hessian)."""
    best_gain = _MIN_SPLIT_GAIN
    for feature, bins in histogram.items():
        _, total_grad, total_hess = map(sum, zip(*bins))
        left_grad = left_hess = 0.0
        for edge, bin_grad, bin_hess in bins[:-1]:
            left_grad = left_grad + bin_grad
            left_hess = left_hess + bin_hess
            child_stats = [
                (left_grad, left_hess + _L2_REGULARIZATION),
                (total_grad - left_grad, total_hess - left_hess + _L2_REGULARIZATION),
            ]
            gain = sum(g * g / h for g, h in child_stats) - total_grad**2 / (
                total_hess + _L2_REGULARIZATION
            )
            # The tolerance keeps tie-breaking independent of Spark's floating-point summation order.
            if gain > best_gain * (1 + 1e-9):
                best_gain, leaf.feature, leaf.cut = gain, feature, edge
                leaf.left, leaf.right = (
                    Node(rate * max(-4.0, min(4.0, g / h))) for g, h in child_stats
                )
    return [leaf.left, leaf.right] if leaf.feature else []
