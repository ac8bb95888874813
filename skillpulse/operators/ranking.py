"""Ranking and row numbering without sorting an entire table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.runtime.scratch import materialize


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `position`.

    Spark plans this filter as a window group limit before the shuffle, so each task emits at most `k` rows per
    group regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def numbered(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Add a global, 1-based row number as `position`.

    Rows are range-partitioned, numbered in parallel and offset by the row count of the preceding partitions.
    The partitioned data is materialized because Spark resamples the range boundaries on every evaluation.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_cols).withColumn("_range", F.spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    local_row_number = (
        F.row_number()
        .over(Window.partitionBy("_range").orderBy(*order_cols))
        .cast("long")
    )
    return partitioned.withColumn(
        "position", F.get(F.lit(offsets), "_range") + local_row_number
    ).drop("_range")


def rank_by_count(
    df: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Add `rank`: 1 plus the number of rows in the group with a greater count, so that ties share a rank.

    Only distinct counts are sorted; counts that sum to n have fewer than sqrt(2n) distinct values.
    The ranks are materialized so that Spark can split the skewed join when most rows share the same count.
    """
    ties = df.groupBy(*group_cols, count_col).agg(F.count("*").alias("_tied"))
    window = Window.partitionBy(*group_cols).orderBy(F.desc(count_col))
    rank = F.sum("_tied").over(window) - F.col("_tied") + 1
    return df.join(
        materialize(
            ties.select(*group_cols, count_col, rank.cast("int").alias("rank"))
        ),
        [*group_cols, count_col],
    )
