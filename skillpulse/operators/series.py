"""Operators for daily time series with one row per `tag` and `day`.

Aggregate before calling these functions, so that their windows hold one row per calendar day.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def percent_of_peak(value_col: str) -> Column:
    """Return the value as a percentage of its tag's maximum, or null if the maximum is 0."""
    return (
        F.try_divide(F.col(value_col), F.max(value_col).over(Window.partitionBy("tag")))
        * 100
    )


def day_range_window(
    start: int, end: int, key: str = "tag", day: str = "day"
) -> WindowSpec:
    """Return a per-key window from `start` to `end` calendar days after the current row. Gaps are not filled."""
    return Window.partitionBy(key).orderBy(F.unix_date(day)).rangeBetween(start, end)


def forward_fill(series: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Replace each null with the tag's last non-null value. Leading nulls are left unchanged."""
    window = (
        Window.partitionBy("tag")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return series.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in value_cols}
    )


def forward_fill_across_tags(
    series: DataFrame, value_cols: Sequence[str], tag_order: DataFrame
) -> DataFrame:
    """Forward-fill as if all rows were globally ordered by their tag's `position` and then by day.

    Each tag is filled independently. The global window holds only one row per tag, with its last non-null
    values, and supplies the fill values for the leading nulls of later tags.
    """
    last_values = series.groupBy("tag").agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col("day"))).alias(name)
            for name in value_cols
        )
    )
    earlier_tags = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    fill_values = F.struct(
        *(
            F.last(name, ignorenulls=True).over(earlier_tags).alias(name)
            for name in value_cols
        )
    )
    fill_values_by_tag = last_values.join(tag_order, "tag").select(
        "tag", fill_values.alias("_inherited")
    )
    return (
        forward_fill(series, value_cols)
        .join(fill_values_by_tag, "tag", "left")
        .withColumns(
            {name: F.coalesce(name, F.col("_inherited")[name]) for name in value_cols}
        )
        .select(*series.columns)
    )


def merge_intervals(intervals: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Merge each key's `(first_seen, last_seen, sightings)` intervals that overlap or are at most `max_gap` apart.

    Intervals that start in the same time bucket of length `max_gap` always merge, so they are pre-aggregated.
    The window then processes at most one row per key and bucket.
    """
    agg_exprs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    ]
    gap_seconds = int(max_gap.total_seconds())
    epoch_seconds = F.timestamp_diff(
        "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "first_seen"
    )
    buckets = intervals.groupBy(
        key, F.floor(epoch_seconds / gap_seconds).alias("_slot")
    ).agg(*agg_exprs)

    window = Window.partitionBy(key).orderBy("_slot")
    previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_breaks",
            F.col("first_seen")
            > previous_end + F.make_dt_interval(secs=F.lit(gap_seconds)),
        )
        .withColumn("_spell", F.count_if("_breaks").over(window))
        .groupBy(key, "_spell")
        .agg(*agg_exprs)
        .drop("_spell")
    )
