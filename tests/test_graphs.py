"""Tests for the graph algorithms against known results and a direct linear solve."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skillpulse.operators.graphs import connected_components, find_nearest_sources
from skillpulse.operators.page_rank import page_rank
from skillpulse.reports.tag_network import tag_centrality
from tests.support import assert_rows_equal, make_df, sql_rows

TAG_EDGES_SQL = """
SELECT a.tag, b.tag, count(*)
FROM $question_tags a JOIN $question_tags b ON a.question_id = b.question_id AND a.tag < b.tag
GROUP BY ALL
"""


def assert_matches_pagerank(actual_df, edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights += weights.T
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    expected_ranks = np.linalg.solve(
        coefficients, np.full(len(nodes), 0.15 / len(nodes))
    )

    rows = sorted(actual_df.collect())
    assert [row[:3] for row in rows] == list(
        zip(nodes, (weights > 0).sum(axis=0), weights.sum(axis=0))
    )
    assert [row[3] for row in rows] == pytest.approx(expected_ranks, rel=0.01)


def test_connected_components_handles_long_chains_and_hubs(spark, small_hot_keys):
    chain = Random(4).sample(range(100), 100)
    components = [chain, range(200, 230), range(300, 303)]
    edges = [
        *pairwise(chain),
        *((229, n) for n in range(200, 229)),
        (300, 301),
        (301, 302),
        (300, 302),
    ]
    actual = connected_components(
        make_df(spark, map(sorted, edges), "item_a int, item_b int")
    )
    assert_rows_equal(
        actual,
        [(node, min(component)) for component in components for node in component],
    )


def test_nearest_sources_breaks_ties_by_smallest_source(spark):
    baskets = ["za", "ab", "yc", "cb", "bde", "yz", "mn"]
    members = make_df(
        spark,
        [(basket, item) for basket in baskets for item in basket],
        "basket string, item string",
    )
    actual = find_nearest_sources(
        members, make_df(spark, [("y",), ("z",)], "item string")
    )
    assert_rows_equal(actual, zip("yzacbde", [0, 0, 1, 1, 2, 3, 3], "yzzyyyy"))


def test_page_rank_is_accurate_when_power_iteration_converges_slowly(
    spark, small_hot_keys
):
    heavy_star = spark.range(29 * 100_000).select(
        "id", F.explode(F.array(F.lit(0), F.col("id") % 29 + 1))
    )
    light_edges = [(40, 41), *pairwise(range(50, 71))]
    light_members = make_df(
        spark,
        [(-pair[0], item) for pair in light_edges for item in pair],
        "basket int, item int",
    )
    edges = [(0, leaf, 100_000) for leaf in range(1, 30)] + [
        (*pair, 1) for pair in light_edges
    ]
    assert_matches_pagerank(page_rank(light_members.union(heavy_star)), edges)


def test_page_rank_handles_overlapping_wide_baskets_without_pair_expansion(spark):
    rng = Random(6)
    baskets = [range(20), range(10, 35), range(10, 35), range(60, 70), [99]]
    baskets += [rng.sample(range(45), 3) for _ in range(40)]
    members = make_df(
        spark,
        [(n, item) for n, items in enumerate(baskets) for item in items],
        "basket int, item int",
    )
    weights = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    assert_matches_pagerank(
        page_rank(members, narrow=4),
        [(*pair, weight) for pair, weight in weights.items()],
    )


def test_tag_centrality(spark, odd_lake, empty_lake):
    assert_matches_pagerank(
        tag_centrality(spark, odd_lake), sql_rows(odd_lake, TAG_EDGES_SQL)
    )
    assert tag_centrality(spark, empty_lake).isEmpty()
