import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skillpulse.llm import chi_square
from skillpulse.llm.kd_tree import KdTree
from skillpulse.llm.neighbours import ProjectionIndex
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    "degrees, value",
    [(1, 3.8415), (2, 5.9915), (5, 11.0705), (12, 21.0261), (61, 80.2321)],
)
def test_chi_square_quantile_matches_reference_values(degrees, value):
    assert chi_square.quantile(0.95, degrees) == pytest.approx(value, abs=1e-3)


def test_leaf_region_distance_is_lower_bound_on_point_distances():
    points, queries = np.random.default_rng(1).standard_normal((2, 500, 4))
    tree = KdTree(points, 5)
    lower_bounds = tree.gaps(queries)
    assert sorted(np.concatenate(tree.leaves)) == list(range(500))
    assert not lower_bounds[np.arange(500), tree.leaf_of(queries)].any()
    for leaf, rows in enumerate(tree.leaves):
        assert (
            lower_bounds[:, leaf]
            <= ((queries[:, None] - points[rows]) ** 2).sum(axis=2).min(axis=1)
        ).all()


@pytest.mark.parametrize("spread", [0.0, 20.0])
def test_recall_against_brute_force(spark, spread):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 24)) + spread * rng.standard_normal(
        (30, 24)
    ).repeat(100, axis=0)
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = ProjectionIndex.build(df, part_rows=200, sample_rows=500)
    assert index.rows.count() == 3000
    assert index.rows.groupBy("part").count().agg(F.max("count")).first()[0] < 300

    actual = (
        index.search(df.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    )
    hits = 0
    for i, query_id in enumerate(range(0, 3000, 50)):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        rows = actual[10 * i : 10 * i + 10]
        assert [(row.query_id, row.rank) for row in rows] == [
            (query_id, rank) for rank in range(1, 11)
        ]
        assert [row.score for row in rows] == pytest.approx(
            sorted(distances[row.vec_id] for row in rows), abs=1e-12
        )
        assert query_id % 3 or [row.vec_id for row in rows] == nearest_ids
        hits += len({row.vec_id for row in rows} & set(nearest_ids))
    assert hits / len(actual) >= 0.95


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (4, [4.0, 4.0]),
        (5, None),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [1.0, math.nan]),
        (9, [1.0, -math.inf]),
        (10, []),
        (11, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    actual = ProjectionIndex.build(df).search(df.filter("vec_id = 1 or vec_id > 4"))
    assert sorted(actual.collect()) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 5.0)]
    assert ProjectionIndex.build(df.limit(0)).search(df).collect() == []
