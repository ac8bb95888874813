"""Convert search-interest responses to long-format tables of readings.

A reading is one keyword's `score` at timestamp `ts`. Null timestamps and missing scores are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.operators.registry import Registry


def keyword_at(index: int) -> Column:
    """Return a response's first (0) or second (1) keyword."""
    return F.get("keywords", index)


def is_single_keyword() -> Column:
    """Check whether a response has exactly one keyword."""
    return F.size("keywords") == 1


def is_tracked_pair(registry: Registry) -> Column:
    """Check whether a response compares two distinct tracked technologies, matched by exact spelling."""
    first, second = keyword_at(0), keyword_at(1)
    both_tracked = registry.is_technology(first) & registry.is_technology(second)
    return (F.size("keywords") == 2) & (first != second) & both_tracked


def has_reading() -> Column:
    """Check whether a response contains at least one reading."""

    def is_valid_point(point: Column) -> Column:
        scores = F.slice(point["scores"], 1, F.greatest(F.size("keywords"), F.lit(0)))
        return point["ts"].isNotNull() & F.array_max(scores).isNotNull()

    return F.exists("points", is_valid_point)


def melt_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Explode responses into one `(keyword, ts, score)` row per reading, keeping the given `columns`."""
    series = responses.select(
        *columns, "points", F.posexplode("keywords").alias("place", "keyword")
    )
    points = series.select(
        *columns, "keyword", "place", F.explode("points").alias("point")
    )
    readings = points.select(
        *columns,
        "keyword",
        "point.ts",
        F.get("point.scores", F.col("place")).alias("score")
    )
    return readings.filter(F.col("ts").isNotNull() & F.col("score").isNotNull())


def single_keyword_readings(responses: DataFrame, *columns: str) -> DataFrame:
    """Return `(tag, ts, score)` readings from single-keyword responses, with the lowercased keyword as `tag`."""
    single_keyword_df = responses.filter(is_single_keyword()).withColumn(
        "keywords", F.array(F.lower(keyword_at(0)))
    )
    return melt_responses(single_keyword_df, *columns).withColumnRenamed(
        "keyword", "tag"
    )


def tag_readings(responses: DataFrame, registry: Registry, *columns: str) -> DataFrame:
    """Return `single_keyword_readings` for tracked keywords only."""
    return single_keyword_readings(
        responses.filter(registry.is_keyword(F.lower(keyword_at(0)))), *columns
    )


def pairwise_scores(responses: DataFrame, registry: Registry) -> DataFrame:
    """Return the mean `score` per `technology` and `ts` across all its pairwise comparisons.

    Each response is normalized to its own peak, so only comparisons put technologies on a common scale. The mean
    is rounded half to even, giving a whole number like the source scores.
    """
    readings = melt_responses(responses.filter(is_tracked_pair(registry)))
    grouped = readings.groupBy("ts", F.col("keyword").alias("technology"))
    return grouped.agg(F.bround(F.avg("score")).alias("score"))
