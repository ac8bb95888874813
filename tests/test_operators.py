"""Tests that compare the shared operators with brute-force results on skewed data."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skillpulse.operators.pairs import one_edit_join, pair_counts
from skillpulse.operators.quantiles import (
    discrete_quantile,
    interpolated_quantile,
    cumulative_value_counts,
)
from skillpulse.operators.ranking import numbered, rank_by_count
from skillpulse.operators.records import drop_by_prefix, flatten_records
from skillpulse.operators.series import (
    forward_fill,
    forward_fill_across_tags,
    merge_intervals,
    percent_of_peak,
)
from skillpulse.operators.skew import HotKeys
from skillpulse.operators.versions import get_latest_versions
from tests.samples import at
from tests.support import assert_rows_equal, few_examples, make_df


@few_examples
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 3), st.integers(0, 9)),
        st.none() | st.integers(0, 5),
        min_size=6,
    )
)
def test_get_latest_versions_keeps_whole_row_and_is_idempotent(spark, versions):
    rows = [(*version, value) for version, value in versions.items()]
    latest = get_latest_versions(
        make_df(spark, rows * 2, "id int, version int, `a.b` int"), ["id"], ["version"]
    )
    expected = {row[0]: row for row in sorted(rows, key=lambda row: row[1])}.values()
    assert_rows_equal(latest, expected)
    assert_rows_equal(get_latest_versions(latest, ["id"], ["version"]), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, small_hot_keys, how):
    skewed_df = make_df(
        spark, [([1, 2, None, n][n % 4], n) for n in range(400)], "id int, n int"
    )
    lookup_df = make_df(
        spark,
        [(1, "hot"), (3, "cold"), (4, "unmatched"), (None, "null")],
        "id int, name string",
    )
    hot_keys = HotKeys.find(skewed_df, "id")
    assert set(hot_keys.values) == {1, 2, None}
    assert_rows_equal(
        hot_keys.join(skewed_df, lookup_df, how), skewed_df.join(lookup_df, "id", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, small_hot_keys, session_settings
):
    session_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = make_df(spark, [(1, n) for n in range(400)], "id int, n int")
    joined = HotKeys.find(skewed_df, "id").join(
        skewed_df, make_df(spark, [(1,)], "id int")
    )
    assert joined.select(F.spark_partition_id()).distinct().count() > 2
    with pytest.raises(ValueError):
        HotKeys("id").join(skewed_df, skewed_df, "full")


def test_row_numbers_and_ranks_span_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(1)
    rows = [
        (f"name{n}", n % 2, rng.choice([1, 1, rng.randint(2, 30)])) for n in range(300)
    ]
    df = make_df(spark, rows, "name string, week int, n long")
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    assert_rows_equal(
        numbered(df, [F.desc("n"), "name"]),
        [(*row, i) for i, row in enumerate(sorted_rows, 1)],
    )
    ranks = [
        (*row, 1 + sum(other[1] == row[1] and other[2] > row[2] for other in rows))
        for row in rows
    ]
    assert_rows_equal(
        rank_by_count(df, ["week"], "n").select("name", "week", "n", "rank"), ranks
    )


def test_quantiles_are_exact(spark):
    rng = Random(2)
    groups = {
        "one": [5.0],
        "ten": [float(n) for n in range(10)],
        "close": [1000 + rng.random() for _ in range(101)],
        "wide": [
            rng.choice([0.0, 7.0, rng.uniform(-1e9, 1e9), 1e-300]) for _ in range(400)
        ],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    cumulative_counts = cumulative_value_counts(
        make_df(spark, rows, "name string, value double"), ["name"], "value"
    )
    actual = cumulative_counts.groupBy("name").agg(
        interpolated_quantile("value", 25), discrete_quantile("value", 90)
    )
    expected = [
        (
            name,
            float(np.quantile(values, 0.25)),
            sorted(values)[(len(values) * 9 - 1) // 10],
        )
        for name, values in groups.items()
    ]
    assert_rows_equal(actual, [*expected, ("none", None, None)])


@pytest.mark.parametrize("min_count", [1, 2, 3])
def test_pair_counts_are_exact_for_small_and_large_baskets(spark, min_count):
    rng = Random(min_count)
    baskets = [
        rng.sample(range(40), size) for size in [0, 1, 5, 6, 25, 30, 12] + [3, 4] * 60
    ]
    basket_items = make_df(
        spark,
        [(n, item) for n, items in enumerate(baskets) for item in items],
        "basket int, item int",
    )
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    assert_rows_equal(
        pair_counts(basket_items, min_count, narrow=5),
        [(*pair, n) for pair, n in counts.items() if n >= min_count],
    )


def test_pair_counts_avoids_pair_explosion_for_large_basket(spark):
    large_basket = spark.range(200_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    basket_items = large_basket.union(
        make_df(spark, [(1, 5), (1, 7), (1, -1)], "basket int, item long")
    )
    assert_rows_equal(pair_counts(basket_items, min_count=2), [(5, 7, 2)])


def test_one_edit_join_finds_all_pairs_at_edit_distance_one(spark):
    rng, alphabet = Random(3), "aé🦀"

    def generate_edits(name):
        splits = [(name[:i], name[i:]) for i in range(len(name) + 1)]
        variants = {
            head + char + tail[skip:]
            for head, tail in splits
            for char in [*alphabet, ""]
            for skip in (0, 1)
        }
        return variants - {name}

    base_names = [
        "".join(rng.choices(alphabet, k=size)) for size in (1, 2, 5, 11, 12, 13, 25, 60)
    ]
    names = sorted(
        {name for base in base_names for name in [base, *generate_edits(base)] if name}
    )
    expected = [
        (name, other)
        for name in names
        for other in generate_edits(name).intersection(names)
    ]
    df = make_df(spark, [(name,) for name in names], "name string")
    assert_rows_equal(
        one_edit_join(df.toDF("skill"), "skill", df.toDF("tag"), "tag"), expected
    )


def test_peak_normalizes_to_exactly_100_unless_zero(spark):
    series = make_df(
        spark, [("a", 0.1), ("a", 0.3), ("b", 0.0)], "tag string, value double"
    )
    normalized = dict(series.select("value", percent_of_peak("value")).collect())
    assert normalized == {0.1: 0.1 / 0.3 * 100, 0.3: 100, 0.0: None}


@few_examples
@given(st.lists(st.none() | st.none() | st.integers(0, 9), min_size=12, max_size=12))
def test_forward_fill_uses_last_non_null_value(spark, values):
    keys = list(product("cadb", [date(2022, 4, day) for day in (1, 2, 5)]))
    series = make_df(
        spark,
        [(*key, value) for key, value in zip(keys, values)],
        "tag string, day date, n int",
    )
    tag_order = make_df(spark, zip("cadb", range(4)), "tag string, position int")

    def build_expected(window_start):
        windows = (
            [value for value in values[window_start(n) : n + 1] if value is not None]
            for n in range(12)
        )
        return [
            (*key, non_null[-1] if non_null else None)
            for key, non_null in zip(keys, windows)
        ]

    assert_rows_equal(forward_fill(series, ["n"]), build_expected(lambda n: n - n % 3))
    assert_rows_equal(
        forward_fill_across_tags(series, ["n"], tag_order), build_expected(lambda n: 0)
    )


def test_intervals_merge_unless_gap_exceeds_limit(spark):
    max_gap, start = timedelta(hours=96), at("03-10")
    times = [start, start + max_gap, start + 2 * max_gap + timedelta(microseconds=1)]
    long_interval = ("b", start, start + 9 * max_gap, 10)
    rows = [("a", ts, ts, 1) for ts in times] + [
        long_interval,
        *(("b", *span, 2) for span in pairwise(times)),
    ]
    intervals = make_df(
        spark,
        rows,
        "id string, first_seen timestamp_ntz, last_seen timestamp_ntz, sightings long",
    )
    expected = [
        ("a", times[0], times[1], 2),
        ("a", times[2], times[2], 1),
        (*long_interval[:3], 14),
    ]
    assert_rows_equal(merge_intervals(intervals, "id", max_gap), expected)


def test_flattens_nested_structs_recursively(spark):
    schema = "tags array<string>, owner struct<id int, site struct<name string>>, migrated_to struct<id int>"
    nested = make_df(
        spark,
        [(["a"], {"id": 1, "site": {"name": "x"}}, {"id": 2}), (None, None, None)],
        schema,
    )
    flat = drop_by_prefix(flatten_records(nested), "migrated")
    assert flat.columns == ["tags", "owner_id", "owner_site_name"]
    assert_rows_equal(flat, [(["a"], 1, "x"), (None, None, None)])
