"""Exact quantiles for groups of any size.

Spark's built-in exact percentile holds a group's values in the memory of one task. This module builds a
histogram with cumulative counts instead, so that a quantile becomes a simple aggregate::

    histogram = cumulative_value_counts(waits, ["keyword"], "wait")
    histogram.groupBy("keyword").agg(discrete_quantile("wait", 90))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values are sorted within log-scale bands, each about 1.6% of its magnitude wide. All doubles fit in 91,000 bands.
_BANDS_PER_LOG_UNIT = 64


def cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and value, with its number of `occurrences` and cumulative counts.

    `below` counts the group's smaller values and `total` counts all its non-null values. Null values get a row
    with a null `below`. Rows with a null group column are dropped.
    """
    value = F.col(value_col).cast("double")
    band = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    histogram = (
        df.dropna(subset=list(group_cols))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("occurrences"))
        .withColumn("_band", F.coalesce(band, F.lit(0)))
        .withColumn(
            "_placed", F.when(value.isNotNull(), F.col("occurrences")).otherwise(0)
        )
    )

    group_window = Window.partitionBy(*group_cols)
    band_offsets = (
        histogram.groupBy(*group_cols, "_band")
        .agg(F.sum("_placed").alias("_size"))
        .select(
            *group_cols,
            "_band",
            (F.sum("_size").over(group_window.orderBy("_band")) - F.col("_size")).alias(
                "_below_band"
            ),
            F.sum("_size").over(group_window).alias("total"),
        )
    )

    below_in_band = F.sum("_placed").over(
        Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    ) - F.col("_placed")
    below = F.when(value.isNotNull(), F.col("_below_band") + below_in_band)
    joined = histogram.join(band_offsets, [*group_cols, "_band"])
    return joined.select(
        *group_cols, value_col, "occurrences", below.alias("below"), "total"
    )


def discrete_quantile(value_col: str, percent: int) -> Column:
    """Return the smallest value whose cumulative percentage is at least `percent` (nearest-rank method)."""
    reaches_percentile = (F.col("below") + F.col("occurrences")) * 100 >= F.col(
        "total"
    ) * percent
    return F.min(F.when(reaches_percentile, F.col(value_col)))


def interpolated_quantile(value_col: str, percent: int) -> Column:
    """Return the value at zero-based position `percent` / 100 * (n - 1), using linear interpolation."""
    position = (F.col("total") - 1) * percent / 100

    def value_at(index: Column) -> Column:
        return F.min(
            F.when(F.col("below") + F.col("occurrences") > index, F.col(value_col))
        )

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position - F.floor(position))
    )
