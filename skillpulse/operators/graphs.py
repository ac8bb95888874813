"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is checkpointed to the cluster's shared directory, which truncates lineage and limits recomputation
after an executor failure to one iteration. Adjacency lists are never collected: messages to high-degree nodes are
combined before the shuffle. Every loop runs until convergence rather than for a fixed number of iterations.
"""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skillpulse.operators.records import union_by_name
from skillpulse.operators.skew import HotKeys
from skillpulse.runtime.scratch import Scratch, materialize
from skillpulse.runtime.session import run_concurrently


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each `(item_a, item_b)` edge into one `(node, neighbour)` row per direction, keeping other columns."""
    directed_edges = F.array(
        F.struct(F.col("item_a").alias("node"), F.col("item_b").alias("neighbour")),
        F.struct(F.col("item_b").alias("node"), F.col("item_a").alias("neighbour")),
    )
    return edges.select("*", F.inline(directed_edges)).drop("item_a", "item_b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node ID in its `component`. Edges must satisfy `item_a < item_b`.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Path lengths halve with each iteration, and the number of edges never grows.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(edges.select("item_a", "item_b"))
        while True:
            nodes = _neighbourhoods(edges)
            has_converged, hot_keys = run_concurrently(
                edges.sparkSession,
                nodes.filter("unsettled").isEmpty,
                lambda: HotKeys.from_counts(nodes, "node", "neighbours").values,
            )
            if has_converged:
                break
            edges = scratch.keep(_small_star(_large_star(edges, hot_keys), hot_keys))
        component = F.min(F.least("node", "neighbour")).alias("component")
        return materialize(symmetrize_edges(edges).groupBy("node").agg(component))


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and flag the nodes that have not converged.

    The algorithm converges when the edges form stars, in which any node with a smaller neighbour has degree 1.
    """
    degree = F.count("*")
    has_smaller = F.bool_or(F.col("neighbour") < F.col("node"))
    by_node = symmetrize_edges(edges).groupBy("node")
    return by_node.agg(
        degree.alias("neighbours"), (has_smaller & (degree > 1)).alias("unsettled")
    )


def _large_star(edges: DataFrame, hot_keys: tuple) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("item_b").alias("item_a")).agg(
        F.min("item_a").alias("lowest")
    )
    joined = HotKeys("item_a", hot_keys).join(edges, min_neighbours, "left")
    return joined.select(F.coalesce("lowest", "item_a").alias("item_a"), "item_b")


def _small_star(edges: DataFrame, hot_keys: tuple) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = HotKeys("item_b", hot_keys).join(
        edges, edges.groupBy("item_b").agg(F.min("item_a").alias("lowest"))
    )
    relinked_node = F.when(
        F.col("item_a") == F.col("lowest"), F.col("item_b")
    ).otherwise(F.col("item_a"))
    return joined.select(
        F.col("lowest").alias("item_a"), relinked_node.alias("item_b")
    ).distinct()


def find_nearest_sources(basket_items: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `item` with its nearest `source` and distance in `hops`. Ties go to the smallest source.

    `basket_items` has `(basket, item)` rows and `sources` has distinct `item` rows. Items in the same basket are
    one hop apart. The multi-source breadth-first search alternates between items and baskets, so it never
    enumerates the pairs within a basket.
    """
    with Scratch(basket_items.sparkSession) as scratch:
        visited = scratch.keep(
            sources.select(
                "item", F.lit(0).alias("hops"), F.col("item").alias("source")
            )
        )
        for hops in count(1):
            frontier = visited.filter(F.col("hops") == hops - 1)
            baskets = (
                basket_items.join(frontier, "item")
                .groupBy("basket")
                .agg(F.min("source").alias("source"))
            )
            candidates = basket_items.join(baskets, "basket").select(
                "item", F.lit(hops).alias("hops"), "source"
            )
            nearest = (
                union_by_name(visited, candidates)
                .groupBy("item")
                .agg(F.min(F.struct("hops", "source")).alias("best"))
            )

            observation = Observation()
            new_item_count = F.count_if(F.col("hops") == hops).alias("items")
            visited = scratch.keep(
                nearest.select("item", "best.*").observe(observation, new_item_count)
            )
            if not observation.get["items"]:
                return materialize(visited)
