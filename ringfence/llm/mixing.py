"""Sample a corpus to target weights over a hierarchy (e.g. domain, language, source) using only DataFrame functions.

Token budgets are allocated top-down. Budget that a node cannot use is redistributed to its siblings first, and any
remainder to its parent's siblings. Each leaf then samples its documents in seeded epochs until its budget is spent.
The sampling cutoff is computed from token histograms, which avoids sorting leaves or shuffling text to find it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    element_at,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ringfence.llm.rows import unpack_doc
from ringfence.operators.joins import skew_aware_join
from ringfence.session import materialize

# Refine the last epoch's cutoff using the top byte of the sampling hash, then the top two bytes, then all eight.
_SHIFTS = (56, 48, 0)


@dataclass(frozen=True)
class Level:
    """A hierarchy level: the column or expression that names its nodes, and their weights relative to siblings.

    Keys of ``weights`` are node names or tuples giving the full path from the root; paths take precedence.
    All other nodes, including those with a null name, use ``default``. A weight of 0 excludes the subtree.
    """

    name: str | Column
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight(self, path: Column) -> Column:
        weight = lit(float(self.default))
        for key in sorted(self.weights, key=lambda key: isinstance(key, tuple)):
            matches_key = (
                path == array(*map(lit, key))
                if isinstance(key, tuple)
                else element_at(path, -1) == key
            )
            weight = when(matches_key, float(self.weights[key])).otherwise(weight)
        return weight


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    budget: int | None = None,
    max_epochs: float = 4,
    seed: int = 0,
    token_count: Column | None = None,
) -> DataFrame:
    """Sample ``docs``, returning a row per document and zero-based ``epoch`` with ``n_tokens`` and ``tokens_used``.

    ``budget`` is the target number of tokens and defaults to the corpus total. Each leaf is read at most
    ``max_epochs`` times. ``token_count`` gives the tokens per row and defaults to the word count. Rows without
    tokens, such as null texts, are never sampled. Texts are not truncated, so a leaf's last document may have
    ``tokens_used`` below ``n_tokens``. Duplicate rows are counted individually but sampled together, and split
    the remaining budget evenly, rounded up. Sort a leaf by ``epoch`` and ``draw`` to get its read order.
    """
    token_count = (
        regexp_count("text", lit(r"\S+")) if token_count is None else token_count
    )
    level_cols = [
        col(level.name) if isinstance(level.name, str) else level.name
        for level in levels
    ]
    docs_with_path = docs.select(
        struct("*").alias("doc"),
        array(*(level_col.cast("string") for level_col in level_cols)).alias("path"),
        xxhash64("doc_id", "text").alias("identity"),
        explode(array(token_count.cast("bigint"))).alias("n_tokens"),
    ).filter("n_tokens > 0")
    doc_sizes = materialize(docs_with_path.drop("doc"))
    leaves = materialize(
        doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("tokens"))
    )
    cutoffs = _compute_sampling_cutoffs(
        doc_sizes, allocate_leaf_budgets(leaves, levels, budget, max_epochs), seed
    )

    doc_epochs = skew_aware_join(docs_with_path, cutoffs, "path").withColumn(
        "epoch", explode(sequence(lit(0), "last_epoch"))
    )
    sampled = doc_epochs.withColumn("draw", _sampling_hash(seed, "epoch")).filter(
        "epoch < last_epoch OR draw <= cut"
    )
    return unpack_doc(
        sampled,
        **{name: col(name) for name in ("epoch", "draw", "n_tokens")},
        tokens_used=expr(
            "if(epoch = last_epoch AND draw = cut, least(n_tokens, ceil(rest / n_rows)), n_tokens)"
        ),
    )


def allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[Level], budget: int | None, max_epochs: float
) -> DataFrame:
    """Add an integer token ``budget`` to ``leaves`` (``path``, ``tokens``), dropping leaves that receive none."""
    if not levels or max_epochs <= 0 or (budget or 0) < 0:
        raise ValueError(
            "Mixing needs a level, a positive max_epochs and a budget that is not negative"
        )
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    nodes_by_level = []
    nodes = leaves.select("path", floor(col("tokens") * max_epochs).alias("capacity"))
    for depth, level in reversed(list(enumerate(levels))):
        weighted = nodes.withColumns(
            {"weight": level.weight(col("path")), "parent": F.slice("path", 1, depth)}
        )
        nodes_by_level.append(weighted.filter("weight > 0"))
        nodes = (
            nodes_by_level[-1]
            .groupBy(col("parent").alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
        )

    allocations = _allocate_to_children(
        nodes_by_level.pop().withColumn("available", lit(float(budget)))
    )
    for children in reversed(nodes_by_level):
        allocations = _allocate_to_children(
            children.join(allocations.toDF("parent", "available"), "parent")
        )
    budgets = allocations.selectExpr("path", "bigint(round(share)) AS budget")
    return leaves.join(budgets.filter("budget > 0"), "path")


def _allocate_to_children(children: DataFrame) -> DataFrame:
    """Split each parent's ``available`` budget among its children by weight, capped at each child's capacity.

    This is weighted water-filling: children saturate in order of capacity per unit weight. A child's ``rate`` is the
    remaining tokens per unit weight if all earlier children are saturated, and the final rate is the maximum of these.
    """
    sibling_window = Window.partitionBy("parent")
    order_cols = [col("capacity") / col("weight"), col("path")]
    preceding_capacity = F.sum("capacity").over(
        sibling_window.orderBy(*order_cols)
    ) - col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(*map(desc, order_cols))
    )
    with_rate = children.withColumn(
        "rate", (col("available") - preceding_capacity) / remaining_weight
    )
    return with_rate.select(
        "path",
        least("capacity", col("weight") * F.max("rate").over(sibling_window)).alias(
            "share"
        ),
    )


def _sampling_hash(seed: int, epoch_col: str) -> Column:
    return xxhash64(lit(seed), epoch_col, "identity")


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's ``last_epoch`` and the inclusive sampling hash cutoff (``cut``) for that epoch.

    ``rest`` is the token budget remaining for the ``n_rows`` rows whose hash equals the cutoff.
    """
    cutoffs = materialize(
        budgets.selectExpr(
            "path",
            "int((budget - 1) DIV tokens) AS last_epoch",
            "(budget - 1) % tokens + 1 AS rest",
        )
    )
    sample_hash = _sampling_hash(seed, "last_epoch")
    in_cutoff_bin = lit(True)
    for shift in _SHIFTS:
        candidates = (
            skew_aware_join(doc_sizes, cutoffs, "path")
            .filter(in_cutoff_bin)
            .withColumn("cut", shiftright(sample_hash, shift))
        )
        bins = candidates.groupBy("path", "last_epoch", "rest", "cut").agg(
            F.sum("n_tokens").alias("tokens"), count("*").alias("n_rows")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy("cut")
        ) - col("tokens")
        cutoffs = materialize(
            bins.withColumn("rest", col("rest") - preceding_tokens).filter(
                "rest BETWEEN 1 AND tokens"
            )
        )
        in_cutoff_bin = shiftright(sample_hash, shift) == col("cut")
    return cutoffs.drop("tokens")
