"""Search interest matrices for charting, and audits of the raw responses."""

import re
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.defaults import RUN_TIME
from skillpulse.functions.dates import timestamp_to_date, timestamp_literal
from skillpulse.operators.pairs import ordered_pairs
from skillpulse.operators.readings import (
    is_single_keyword,
    is_tracked_pair,
    keyword_at,
    pairwise_scores,
)
from skillpulse.operators.records import union_by_name
from skillpulse.operators.registry import Registry
from skillpulse.plans.interest import newest_single_series
from skillpulse.runtime.session import run_concurrently
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.warehouse import Warehouse

# Default technologies to chart, in column order.
CHART_KEYWORDS = (
    ".net",
    "angular",
    "c#",
    "c++",
    "docker",
    "go",
    "java",
    "javascript",
    "node.js",
    "python",
    "react",
    "spring boot",
    "sql",
    "typescript",
)
# Number of keywords in the first of the two chart panels.
FIRST_PANEL_SIZE = 5


def keyword_column_name(keyword: str) -> str:
    """Convert a keyword to a column name that is safe for charting tools, e.g. 'kw_dotnet', 'kw_cpp' or 'kw_nodejs'."""
    normalized = re.sub(r"^\.", "dot", keyword).translate(
        str.maketrans({".": "", "#": "sharp", "+": "p"})
    )
    return "kw_" + re.sub(r"\W", "_", normalized)


def build_interest_matrix(scores: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Pivot scores to one row per `ts` and one column per keyword. Case variants of a keyword are averaged."""
    columns = [keyword_column_name(keyword) for keyword in keywords]
    if len(set(columns)) < len(columns):
        raise ValueError(f"Two keywords would share a column among {columns}.")
    position = F.array_position(F.lit(list(keywords)), F.lower("technology"))
    matched = scores.withColumn("place", position).filter(F.col("place") > 0)
    return (
        matched.groupBy("ts")
        .pivot("place", list(range(1, len(keywords) + 1)))
        .avg("score")
        .toDF("ts", *columns)
    )


def resolve_chart_keywords(
    keywords: Sequence[str], registry: Registry
) -> Sequence[str]:
    """Return `keywords`, or all tracked keywords in alphabetical order if it is empty."""
    if keywords:
        return keywords
    if not registry.has_keywords():
        raise ValueError(
            "The registry has no keywords. Name those that the matrix should show."
        )
    return sorted(row.keyword for row in registry.keywords().collect())


def publish_matrix(warehouse: Warehouse, name: str, matrix: DataFrame) -> DataFrame:
    """Write the full matrix and two panel tables, since a single chart of all series would be unreadable."""
    with warehouse.transaction() as transaction:
        wide = transaction.replace(name, matrix).read()
        time_col, *score_cols = wide.columns
        panels = {
            f"{name}_panel_1": score_cols[:FIRST_PANEL_SIZE],
            f"{name}_panel_2": score_cols[FIRST_PANEL_SIZE:],
        }
        run_concurrently(
            warehouse.spark,
            *(
                partial(transaction.replace, panel, wide.select(time_col, *cols))
                for panel, cols in panels.items()
            ),
        )
    return wide


def interest_matrix_alltime(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    keywords: tuple[str, ...] = CHART_KEYWORDS,
) -> DataFrame:
    """Pivot the all-time single-keyword series into a month-by-technology matrix.

    If `keywords` is empty, all tracked keywords are used.
    """
    inputs = Inputs(spark, data_dir)
    series = newest_single_series(inputs["interest_alltime"], inputs.registry)
    matrix = build_interest_matrix(
        series, resolve_chart_keywords(keywords, inputs.registry)
    )
    return publish_matrix(
        Warehouse(spark, warehouse_dir), "interest_matrix_alltime", matrix
    )


def interest_matrix_recent(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    keywords: tuple[str, ...] = CHART_KEYWORDS,
    run_time: datetime = RUN_TIME,
    days: int = 5,
) -> DataFrame:
    """Pivot hourly pairwise scores, starting `days` days before `run_time`, into an hour-by-technology matrix.

    If `keywords` is empty, all tracked keywords are used.
    """
    inputs = Inputs(spark, data_dir)
    scores = pairwise_scores(inputs["interest_hourly"], inputs.registry)
    recent_scores = scores.filter(
        F.col("ts") >= timestamp_literal(run_time - timedelta(days=days))
    )
    matrix = build_interest_matrix(
        recent_scores, resolve_chart_keywords(keywords, inputs.registry)
    )
    return publish_matrix(
        Warehouse(spark, warehouse_dir), "interest_matrix_recent", matrix
    )


def keyword_pair_coverage(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Count all-time comparison responses for every pair of tracked technologies, to identify pairs to refetch."""
    inputs = Inputs(spark, data_dir)
    is_usable = F.size("points") > 0
    comparisons = inputs["interest_alltime"].filter(is_tracked_pair(inputs.registry))
    response_stats = comparisons.groupBy(F.sort_array("keywords").alias("pair")).agg(
        F.count("*").alias("responses"),
        F.count_if(is_usable).alias("usable_responses"),
        F.max(F.when(is_usable, F.col("fetched_at"))).alias("last_usable_at"),
    )
    expected_pairs = ordered_pairs(inputs.registry.technologies()).select(
        F.sort_array(F.array("a.technology", "b.technology")).alias("pair"),
        F.col("a.technology").alias("technology_a"),
        F.col("b.technology").alias("technology_b"),
    )
    return expected_pairs.join(response_stats, "pair", "left").drop("pair").fillna(0)


def interest_response_audit(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Count responses by feed, day and status, where status is the first failed validation check or 'ok'."""
    inputs = Inputs(spark, data_dir)
    keyword_count = F.size("keywords")
    first = keyword_at(0)
    last = F.when(is_single_keyword(), keyword_at(0)).otherwise(keyword_at(1))
    point_count = F.coalesce(F.array_size("points"), F.lit(0))

    def is_complete(point: Column) -> Column:
        scores = point["scores"]
        has_all_scores = (F.size(scores) == keyword_count) & F.forall(
            scores, lambda score: score.isNotNull()
        )
        return (point["ts"].isNotNull() & has_all_scores).eqNullSafe(True)

    status = (
        F.when(first.isNull() | last.isNull() | (keyword_count > 2), "bad_keywords")
        .when(
            ~(
                inputs.registry.is_keyword(F.lower(first))
                & inputs.registry.is_keyword(F.lower(last))
            ),
            "untracked",
        )
        .when(point_count == 0, "no_points")
        .when(~F.forall("points", is_complete), "incomplete")
        .otherwise("ok")
    )
    feeds = [
        inputs[f"interest_{feed}"].withColumn("feed", F.lit(feed))
        for feed in ("hourly", "alltime")
    ]
    classified = union_by_name(*feeds).withColumns(
        {"day": timestamp_to_date("fetched_at"), "status": status}
    )
    return classified.groupBy("feed", "day", "status").agg(
        F.count("*").alias("responses"), F.sum(point_count).alias("point_count")
    )
