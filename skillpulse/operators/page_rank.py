"""Weighted PageRank over an item co-occurrence graph.

The solver works on each item's rank divided by its strength (weighted degree). Each iteration sets that value to
`base + damping * weighted mean of the neighbours' values`. The graph is undirected, so the iteration matrix has real
eigenvalues and Chebyshev acceleration applies, which needs about a third as many iterations as power iteration.

Narrow baskets are expanded into weighted edges. Wide baskets are never expanded into pairs: each item instead
receives one message with the mean value of the other items in the basket.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skillpulse.operators.graphs import symmetrize_edges
from skillpulse.operators.pairs import MAX_NARROW_WIDTH, split_by_width
from skillpulse.operators.records import union_by_name
from skillpulse.operators.skew import HotKeys
from skillpulse.runtime.scratch import Scratch, materialize

_SWEEPS_PER_PASS = 8


def page_rank(
    basket_items: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    narrow: int = MAX_NARROW_WIDTH,
) -> DataFrame:
    """Compute PageRank from materialized, distinct `(basket, item)` rows, weighting edges by shared basket count.

    Returns one row per `node` with at least one edge, with its degree (`neighbours`), its `strength` (the sum of
    its edge weights) and a `rank` whose relative error is at most `tolerance`.
    """
    with Scratch(basket_items.sparkSession) as scratch:
        pairs, wide_df = split_by_width(basket_items, narrow)
        edges = symmetrize_edges(scratch.keep(pairs)).withColumnRenamed(
            "together", "weight"
        )
        degrees = edges.select("node", "weight", F.lit(1).alias("neighbours"))
        if wide_df is not None:
            wide_df = scratch.keep(
                wide_df.select("basket", "item", F.col("width") - 1).toDF(
                    "basket", "node", "weight"
                )
            )
            degrees = union_by_name(
                degrees, wide_df, _count_wide_only_neighbours(wide_df, edges)
            )
        agg_exprs = F.sum("neighbours").alias("neighbours"), F.sum("weight").alias(
            "strength"
        )
        nodes = scratch.keep(degrees.groupBy("node").agg(*agg_exprs))

        state = _converge(scratch, nodes, edges, wide_df, damping, tolerance)
        rank = F.col("swept") * F.col("strength")
        return materialize(
            nodes.join(state, "node").select(*nodes.columns, rank.alias("rank"))
        )


def _count_wide_only_neighbours(wide_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Return signed counts that sum to the number of `neighbours` each node has only through wide baskets.

    Nodes in the same set of wide baskets co-occur with the same nodes, so the count is computed once per set.
    """
    signatures = wide_df.groupBy("node").agg(
        F.bit_xor(F.xxhash64("basket")).alias("circle")
    )
    neighbours = wide_df.select("basket", F.col("node").alias("neighbour"))
    adjacency = (
        wide_df.join(signatures, "node")
        .select("circle", "basket")
        .distinct()
        .join(neighbours, "basket")
    )
    degrees = adjacency.groupBy("circle").agg(
        (F.count_distinct("neighbour") - 1).alias("neighbours")
    )
    overlap = edges.join(wide_df.drop("weight"), "node").join(
        neighbours, ["basket", "neighbour"], "left_semi"
    )
    overlap_correction = overlap.groupBy("node").agg(
        (-F.count_distinct("neighbour")).alias("neighbours")
    )
    return union_by_name(signatures.join(degrees, "circle"), overlap_correction)


def _converge(
    scratch: Scratch,
    nodes: DataFrame,
    edges: DataFrame,
    wide_df: DataFrame | None,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Iterate until each node's `swept` value is within the tolerance."""
    num_nodes, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    if not num_nodes:
        return nodes.select("node", F.lit(0.0).alias("swept"))
    # Zero-weight self-loops carry each node's own state forward. Without wide baskets, an iteration then reads
    # the state only once, so several iterations can be chained in one query plan.
    edges = union_by_name(
        edges,
        nodes.select(
            "node", F.col("node").alias("neighbour"), F.lit(0).alias("weight")
        ),
    )
    iterations_per_pass = _SWEEPS_PER_PASS if wide_df is None else 1
    hot_nodes = HotKeys.from_counts(nodes, "node", "neighbours")
    hot_baskets = None if wide_df is None else HotKeys.find(wide_df, "basket")

    initial_value = F.lit(1 / total_strength)
    state = nodes.select(
        "node", initial_value.alias("value"), initial_value.alias("previous")
    )
    relaxation_factors = _chebyshev_weights(damping)
    while True:
        for relaxation_factor in islice(relaxation_factors, iterations_per_pass):
            messages = hot_nodes.join(
                edges, state.select("node", "value", "previous").hint("shuffle_hash")
            )
            if wide_df is not None:
                messages = union_by_name(
                    messages, _basket_messages(wide_df, state, hot_baskets)
                )
            state = _sweep(
                messages, (1 - damping) / num_nodes, damping, relaxation_factor
            )
        observation = Observation()
        state = scratch.keep(
            state.observe(
                observation, _has_converged(tolerance, damping).alias("converged")
            )
        )
        if observation.get["converged"]:
            return state


def _basket_messages(
    wide_df: DataFrame, state: DataFrame, hot_baskets: HotKeys
) -> DataFrame:
    item_values = wide_df.join(state, "node")
    basket_totals = item_values.groupBy("basket").agg(F.sum("value").alias("total"))
    mean_of_others = (F.col("total") - F.col("value")) / F.col("weight")
    return hot_baskets.join(item_values, basket_totals).select(
        F.col("node").alias("neighbour"), "weight", mean_of_others.alias("value")
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    relaxation_factor = 2.0
    while True:
        relaxation_factor = 1 / (1 - spectral_radius**2 * relaxation_factor / 4)
        yield relaxation_factor


def _sweep(
    messages: DataFrame, teleport: float, damping: float, relaxation_factor: float
) -> DataFrame:
    is_self_loop = F.col("node") == F.col("neighbour")
    aggregated = messages.groupBy(F.col("neighbour").alias("node")).agg(
        (teleport / F.sum("weight")).alias("base"),
        (F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias("mean"),
        F.max(F.when(is_self_loop, F.col("value"))).alias("previous"),
        F.max(F.when(is_self_loop, F.col("previous"))).alias("older"),
    )
    updated = F.col("base") + damping * F.col("mean")
    extrapolated = F.col("older") + relaxation_factor * (updated - F.col("older"))
    return aggregated.select(
        "node", "base", "previous", updated.alias("swept"), extrapolated.alias("value")
    )


def _has_converged(tolerance: float, damping: float) -> Column:
    """Check whether the relative error of every `swept` value is guaranteed to be within `tolerance`.

    If no value changed by more than `a * (base + (1 - damping) * smallest value)` in the last iteration, each
    error is bounded by `a * (exact value + smallest value)`, a relative error of at most `2a / (1 - a)`.
    """
    residual_tolerance = tolerance / (2 + tolerance)
    residual = F.abs(F.col("swept") - F.col("previous"))
    return F.max(residual / residual_tolerance - F.col("base")) <= (
        1 - damping
    ) * F.min("swept")
