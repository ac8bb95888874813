"""Item co-occurrence counts, pair generation and fuzzy name matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.operators.graphs import symmetrize_edges
from skillpulse.operators.records import union_by_name
from skillpulse.operators.skew import HotKeys
from skillpulse.runtime.scratch import Scratch, materialize

# Maximum number of items from one basket to collect into a single row.
MAX_NARROW_WIDTH = 64

_EDIT_SEGMENTS = 12


def split_by_width(
    basket_items: DataFrame, narrow: int = MAX_NARROW_WIDTH
) -> tuple[DataFrame, DataFrame | None]:
    """Return pair counts for narrow baskets, and the rows of wide baskets with their `width` (None if absent).

    `basket_items` has distinct `(basket, item)` rows and is read several times, so it should be materialized.
    """
    widths = basket_items.groupBy("basket").agg(F.count("*").alias("width"))
    wide_df = materialize(widths.filter(F.col("width") > narrow))
    if wide_df.isEmpty():
        return _count_narrow_pairs(basket_items), None
    return _count_narrow_pairs(
        basket_items.join(wide_df, "basket", "left_anti")
    ), basket_items.join(wide_df, "basket")


def group_equivalent_items(basket_items: DataFrame) -> DataFrame:
    """Return one materialized row per `item` with its number of `baskets` and its representative item (`twin`).

    The representative is the smallest item that appears in exactly the same baskets. Such items have identical
    co-occurrences, so one can represent the group. Basket sets are compared using two 64-bit hashes.
    """
    signature = F.concat_ws(
        " ", *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (1, 2))
    )
    with Scratch(basket_items.sparkSession) as scratch:
        items = scratch.keep(
            basket_items.groupBy("item").agg(
                F.count("*").alias("baskets"), signature.alias("set")
            )
        )
        representatives = items.groupBy("set").agg(F.min("item").alias("twin"))
        return materialize(
            HotKeys.find(items, "set").join(items, representatives).drop("set")
        )


def pair_counts(
    basket_items: DataFrame, min_count: int, narrow: int = MAX_NARROW_WIDTH
) -> DataFrame:
    """Return `(item_a, item_b)` pairs that share at least `min_count` baskets, with the count in `together`.

    Narrow baskets produce a bounded number of pairs, which are partially aggregated before the shuffle. Wide
    baskets are never collected or expanded as a whole, but their counts are still exact: see `_count_wide_pairs`.
    """
    counts, wide_df = split_by_width(basket_items, narrow)
    if wide_df is not None:
        narrow_counts = materialize(counts)
        combined = union_by_name(
            narrow_counts,
            _count_wide_pairs(wide_df, narrow_counts, min_count, tile=narrow),
        )
        counts = combined.groupBy("item_a", "item_b").agg(
            F.sum("together").alias("together")
        )
    return counts.filter(F.col("together") >= min_count)


def _count_narrow_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", F.posexplode("items").alias("place", "item_a"))
    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return _count_pairs(
        exploded.select("item_a", F.explode(later_items).alias("item_b"))
    )


def _count_wide_pairs(
    wide_df: DataFrame, narrow_counts: DataFrame, min_count: int, tile: int
) -> DataFrame:
    """Count co-occurrences in wide baskets for pairs that can reach `min_count`.

    If either item appears in fewer than `min_count` wide baskets, the pair must also occur in a narrow basket,
    so it can be looked up in `narrow_counts`. Only items that are frequent in wide baskets need pair generation.
    """
    frequency_flags = wide_df.groupBy("item").agg(
        (F.count("*") >= min_count).alias("recurs")
    )
    wide_df = materialize(wide_df.join(frequency_flags, "item"))
    return _count_pairs(
        union_by_name(
            _look_up_rare_pairs(wide_df, narrow_counts),
            _tiled_pairs(wide_df.filter("recurs"), tile),
        )
    )


def _look_up_rare_pairs(wide_df: DataFrame, narrow_counts: DataFrame) -> DataFrame:
    """Return one row per basket and known pair with a rare item, joining on that item to limit fan-out."""
    rare = wide_df.filter(~F.col("recurs")).select(
        "basket", F.col("item").alias("node")
    )
    neighbours = wide_df.select("basket", F.col("item").alias("neighbour"))
    matched = (
        symmetrize_edges(narrow_counts)
        .join(rare, "node")
        .join(neighbours, ["basket", "neighbour"], "left_semi")
    )
    return (
        matched.select("basket", *_canonical_pair("node", "neighbour"))
        .distinct()
        .drop("basket")
    )


def _tiled_pairs(wide_df: DataFrame, tile: int) -> DataFrame:
    """Return one row per basket and pair. Items are hashed into buckets, and bucket pairs are spread across tasks."""
    bucket = F.col("strip")
    num_buckets = F.ceil(F.col("width") / tile)
    buckets = wide_df.groupBy(
        "basket", "width", F.pmod(F.xxhash64("item"), num_buckets).alias("strip")
    ).agg(F.collect_list("item").alias("items"))
    high_bucket = F.explode(F.sequence(bucket, num_buckets - 1))
    low_bucket = F.explode(F.sequence(F.lit(0), bucket))
    left = buckets.select(
        "basket", bucket.alias("low"), high_bucket.alias("high"), "items"
    )
    right = buckets.select(
        "basket",
        low_bucket.alias("low"),
        bucket.alias("high"),
        F.col("items").alias("partners"),
    )
    return (
        left.hint("merge")
        .join(right, ["basket", "low", "high"])
        .withColumn("item", F.explode("items"))
        .withColumn("partner", F.explode("partners"))
        .filter((F.col("low") < F.col("high")) | (F.col("item") < F.col("partner")))
        .select(*_canonical_pair("item", "partner"))
    )


def _canonical_pair(left_col: str, right_col: str) -> tuple[Column, Column]:
    return F.least(left_col, right_col).alias("item_a"), F.greatest(
        left_col, right_col
    ).alias("item_b")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("together"))


def ordered_pairs(entries: DataFrame) -> DataFrame:
    """Return all row pairs of a list such as the registry as structs `a` and `b`, with `a.position < b.position`.

    Positions must be unique and 1-based. Intended for reports that need exactly one row per pair.
    """
    position = F.col("position")
    earlier_position = F.explode(F.sequence(F.lit(1), position - 1)).alias("position")
    right = entries.filter(position > 1).select(
        F.struct("*").alias("b"), earlier_position
    )
    return (
        entries.select(F.struct("*").alias("a"), position)
        .join(right, "position")
        .select("a", "b")
    )


def one_edit_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Join rows whose names have a Levenshtein distance of exactly 1.

    Names must be unique on each side, and left names must be non-empty. Each left name is split into segments.
    A single edit affects only one segment, so the unchanged prefix and suffix serve as an equi-join key.
    Only names that match outside one segment are compared, and no matching pair is missed.
    """
    right_length = F.length(right_col)
    candidate_lengths = F.explode(
        F.sequence(F.greatest(right_length - 1, F.lit(1)), right_length + 1)
    )
    left_segments = _split_at_segments(
        left.withColumn("_length", F.length(left_col)), left_col, "_left"
    )
    right_segments = _split_at_segments(
        right.withColumn("_length", candidate_lengths), right_col, "_right"
    )
    # Avoid a broadcast join: exploding into segments grows both sides, which Spark's size estimate ignores.
    candidates = left_segments.hint("merge").join(
        right_segments, ["_length", "_before", "_after"]
    )
    return (
        candidates.filter(F.levenshtein("_left", "_right", 1) == 1)
        .select(*left.columns, *right.columns)
        .distinct()
    )


def _split_at_segments(df: DataFrame, name_col: str, segment_col: str) -> DataFrame:
    """Return one row per segment with its prefix, text and suffix, based on a left name of `_length` characters."""
    length = F.col("_length")
    segment = F.col("_segment")
    num_segments = F.least(length, F.lit(_EDIT_SEGMENTS))
    start, end = (
        F.floor(index * length / num_segments).cast("int")
        for index in (segment, segment + 1)
    )
    parts = {
        "_before": F.left(name_col, start),
        segment_col: F.substr(
            name_col, start + 1, F.length(name_col) - start - (length - end)
        ),
        "_after": F.right(name_col, length - end),
    }
    return df.withColumn(
        "_segment", F.explode(F.sequence(F.lit(0), num_segments - 1))
    ).withColumns(parts)
