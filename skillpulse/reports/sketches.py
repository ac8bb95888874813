"""Approximate aggregations using mergeable, bounded-size sketches."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.functions.dates import month_label, month_start
from skillpulse.functions.salary import salary_or_null
from skillpulse.operators.pairs import ordered_pairs
from skillpulse.operators.postings import with_day, with_skill
from skillpulse.operators.posts import (
    keyword_answers,
    get_latest_questions,
    explode_tags,
)
from skillpulse.operators.records import union_by_name
from skillpulse.reports.job_market import explode_with_subtotal
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.warehouse import Warehouse

JOB_SKETCHES = "daily_job_sketches"
COMMUNITY_SKETCHES = "community_sketches"

# HyperLogLog with 2^13 registers: at most 8 KB, with a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13
# Theta sketches of 2^14 hashes: at most 256 KB, with a standard error of 0.8%.
_THETA_LG_NOM_ENTRIES = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Bounds the error in a tag's count to 0.022% of all tag occurrences.
_MAX_TAG_COUNTERS = 10_000
# Midpoint between 0.1% of all tag occurrences (must be reported) and 0.05% (must not be reported).
_MIN_FREQUENT_TAG_SHARE = 0.00075
_MERGE_PARTITIONS = 64


def approx_distinct_jobs(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Estimate distinct jobs per technology, by month and overall, from stored daily HyperLogLog sketches.

    If `since` is set, refresh incrementally: read the lake from that date onward and reuse earlier stored sketches.
    """
    postings = with_day(Inputs(spark, data_dir)["job_postings"]).filter(
        F.col("technology").isNotNull()
    )
    sketches = postings.groupBy("day", "technology").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("job_id", _HLL_LG_CONFIG_K).alias("jobs"),
    )
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        if since and transaction.has(JOB_SKETCHES):
            is_recent = F.col("day") >= since
            sketches = union_by_name(
                transaction.read(JOB_SKETCHES).filter(~is_recent),
                sketches.filter(is_recent),
            )
        return distinct_jobs_from_sketches(
            transaction.replace(JOB_SKETCHES, sketches).read()
        )


def distinct_jobs_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored daily sketches into monthly and overall distinct job estimates, without reading the lake."""
    return (
        sketches.withColumn("period", explode_with_subtotal(month_label("day")))
        .groupBy("technology", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("jobs")).alias("jobs_estimate"),
        )
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Estimate salary quantiles per skill and month. Every row is counted, so jobs are weighted by time online."""
    offers = with_skill(with_day(Inputs(spark, data_dir)["job_postings"])).filter(
        salary_or_null().isNotNull()
    )
    percentiles = (10, 50, 90)
    monthly = offers.groupBy("skill", month_start("day").alias("month")).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(
            "salary_avg", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_cols = [
        F.col("quantiles")[i].alias(f"salary_p{p}") for i, p in enumerate(percentiles)
    ]
    return monthly.select(
        "skill", month_label("month").alias("period"), "row_count", *quantile_cols
    )


def approx_frequent_tags(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Find all tags with at least 0.1% of tag occurrences in bounded memory, to identify popular untracked tags."""
    inputs = Inputs(spark, data_dir)
    question_tags = explode_tags(get_latest_questions(inputs["questions"], "tags"))
    # Merge the partial sketches in two stages so that no single task receives all of them.
    partials = (
        question_tags.withColumn("merger", F.spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(
            F.count("*").alias("uses"),
            F.expr(f"approx_top_k_accumulate(tag, {_MAX_TAG_COUNTERS})").alias(
                "counters"
            ),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant returns no rows for empty input instead.
    merged = partials.groupBy(F.lit("all")).agg(
        F.sum("uses").alias("uses"),
        F.expr(f"approx_top_k_combine(counters, {_MAX_TAG_COUNTERS})").alias(
            "counters"
        ),
    )
    top_k = F.expr(
        f"approx_top_k_estimate(counters, {math.ceil(2 / _MIN_FREQUENT_TAG_SHARE)})"
    )
    candidates = merged.select("uses", F.inline(top_k).alias("tag", "count_estimate"))
    return candidates.filter(
        F.col("count_estimate") >= F.col("uses") * _MIN_FREQUENT_TAG_SHARE
    ).select(
        "tag",
        "count_estimate",
        inputs.registry.is_keyword(F.col("tag")).alias("is_tracked"),
    )


def approx_community_overlap(
    spark: SparkSession, data_dir: InputDirs, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of answerers shared by each keyword pair, from one stored Theta sketch per keyword."""
    inputs = Inputs(spark, data_dir)
    answerers = keyword_answers(
        inputs["questions"], inputs["answers"], inputs.registry, "owner_user_id"
    )
    sketches = (
        union_by_name(answerers, inputs.registry.keywords())
        .groupBy("keyword")
        .agg(
            F.min("position").alias("position"),
            F.theta_sketch_agg("owner_user_id", _THETA_LG_NOM_ENTRIES).alias("users"),
        )
    )
    return overlap_from_sketches(
        Warehouse(spark, warehouse_dir).publish(COMMUNITY_SKETCHES, sketches)
    )


def overlap_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of each pair of community sketches, without reading the posts."""
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.users", "b.users", _THETA_LG_NOM_ENTRIES)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.users", "b.users")
    )
    return ordered_pairs(sketches).select(
        F.least("a.keyword", "b.keyword").alias("keyword_a"),
        F.greatest("a.keyword", "b.keyword").alias("keyword_b"),
        union_size.alias("users_either"),
        F.least(intersection_size, union_size).alias("users_both"),
    )
