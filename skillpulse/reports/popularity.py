"""Rankings and dashboard extracts for the tracked technologies.

All window functions here run over daily aggregates, with at most one row per registry entry and calendar day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillpulse.defaults import RUN_DAY, START_DAY
from skillpulse.functions.dates import Period, week_start
from skillpulse.operators.records import union_by_name
from skillpulse.operators.series import day_range_window, forward_fill
from skillpulse.plans.mart import align_series, combine_series
from skillpulse.plans.staging import daily_offers, daily_series
from skillpulse.runtime.session import run_concurrently
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.warehouse import Warehouse

COMMUNITY_EXTRACT = "dashboard_community"
JOB_MARKET_EXTRACT = "dashboard_job_market"


def popularity_leaderboard(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    start_day: date = START_DAY,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Rank technologies daily by the 7-day moving average of their combined index, with week-over-week rank change."""
    mart = combine_series(
        *daily_series(Inputs(spark, data_dir), Period.until(start_day, run_day))
    )
    rolling_window = day_range_window(-6, 0)
    smoothed = mart.select(
        "day",
        "tag",
        F.avg("avg_indexed").over(rolling_window).alias("smoothed"),
        F.count("avg_indexed").over(rolling_window).cast("int").alias("days_used"),
    )
    # Round to six decimals so that ties are not broken by floating-point error.
    rank_window = Window.partitionBy("day").orderBy(
        F.round("smoothed", 6).desc(), "tag"
    )
    ranked = smoothed.filter(F.col("days_used") > 0).withColumn(
        "position", F.row_number().over(rank_window)
    )
    return ranked.withColumn(
        "position_gain",
        F.max("position").over(day_range_window(-7, -7)) - F.col("position"),
    )


def mart_fill_audit(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    start_day: date = START_DAY,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Report the age in days of each mart row's job and Q&A metrics, since forward filling hides stale values.

    An age of 0 means the value was observed that day. Null means no value has been observed yet.
    """
    aligned = align_series(
        *daily_series(Inputs(spark, data_dir), Period.until(start_day, run_day))
    )
    feeds = ("job", "qa")
    observed_days = {
        f"{feed}_day": F.when(F.col(f"{feed}_count").isNotNull(), F.col("day"))
        for feed in feeds
    }
    age_cols = [
        F.datediff("day", f"{feed}_day").alias(f"{feed}_age_days") for feed in feeds
    ]
    return forward_fill(aligned.withColumns(observed_days), list(observed_days)).select(
        "day", "tag", *age_cols
    )


def weekly_totals(
    interest: DataFrame, offers: DataFrame, activity: DataFrame
) -> DataFrame:
    """Aggregate the three daily series by `week_start` and `tag`, without filling gaps.

    `open_ads` is averaged over the days on which the job feed was loaded, so a missed load does not lower it.
    `salary_avg` is averaged over the week's `daily_offers` that have a salary.
    """
    daily = union_by_name(interest, offers, activity).withColumn(
        "week_start", week_start("day")
    )
    snapshot_day = F.when(F.col("job_count").isNotNull(), F.col("day"))
    return (
        daily.withColumn(
            "snapshot_days",
            F.size(F.collect_set(snapshot_day).over(Window.partitionBy("week_start"))),
        )
        .groupBy("week_start", "tag")
        .agg(
            F.avg("interest").alias("search_interest"),
            F.coalesce(F.sum("qa_count"), F.lit(0)).alias("mentions"),
            F.try_divide(
                F.coalesce(F.sum("job_count"), F.lit(0)), F.max("snapshot_days")
            ).alias("open_ads"),
            F.try_divide(
                F.sum(F.col("salary_avg") * F.col("salaries")), F.sum("salaries")
            ).alias("salary_avg"),
        )
    )


def dashboard_extracts(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    start_day: date = START_DAY,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Write the weekly community and job market dashboard extracts, and return them joined on week and tag.

    Each extract has a technology's metric value, share of the tracked total, rank and week-over-week change in
    share. The community extract ranks by tag mentions and the job market extract by open postings.
    """
    week_window = Window.partitionBy("week_start")
    previous_week_window = day_range_window(-7, -7, day="week_start")

    def build_extract(
        weekly: DataFrame, prefix: str, metric_col: str, extra_col: str
    ) -> DataFrame:
        share = F.col(f"{prefix}_share")
        rank = F.when(
            F.col(metric_col).isNotNull(),
            F.rank().over(week_window.orderBy(F.desc(metric_col))),
        )
        return (
            weekly.select("week_start", "tag", metric_col, extra_col)
            .withColumn(
                f"{prefix}_share",
                F.try_divide(metric_col, F.sum(metric_col).over(week_window)),
            )
            .withColumn(f"{prefix}_rank", rank)
            .withColumn(
                f"{prefix}_share_change",
                share - F.max(share).over(previous_week_window),
            )
        )

    inputs = Inputs(spark, data_dir)
    period = Period.until(start_day, run_day)
    interest, _, activity = daily_series(inputs, period)
    offers = daily_offers(inputs["job_postings"], inputs.registry).filter(
        period.holds_day("day")
    )
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        weekly = transaction.stage(weekly_totals(interest, offers, activity))
        community, job_market = run_concurrently(
            spark,
            lambda: transaction.replace(
                COMMUNITY_EXTRACT,
                build_extract(weekly, "community", "mentions", "search_interest"),
            ),
            lambda: transaction.replace(
                JOB_MARKET_EXTRACT,
                build_extract(weekly, "demand", "open_ads", "salary_avg"),
            ),
        )
    return community.read().join(job_market.read(), ["week_start", "tag"])
