"""Streaming jobs for job-feed documents and postings. Late data is always accepted, so there are no watermarks."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.functions.dates import timestamp_to_date, week_start
from skillpulse.operators.postings import tracked_offers, with_day
from skillpulse.operators.records import union_by_name
from skillpulse.operators.registry import Registry
from skillpulse.operators.series import merge_intervals, percent_of_peak
from skillpulse.plans.incremental import insert_new_rows
from skillpulse.plans.job_feed import DOCUMENTS, POSTINGS, load_job_feed
from skillpulse.sources.inputs import InputDirs
from skillpulse.sources.warehouse import Transaction
from skillpulse.streaming.runner import DEFAULT_NUM_BATCHES, StreamRunner

OFFERS = "live_offers"
DAILY_DEMAND = "live_daily_demand"
AD_OBSERVATIONS = "live_sightings"
AD_SESSIONS = "live_ad_spells"


def add_offers(
    transaction: Transaction, postings: DataFrame, registry: Registry
) -> None:
    """Add new offers to the daily totals, and recompute the index for all days in case a peak changed."""
    new_offers = insert_new_rows(
        transaction, OFFERS, tracked_offers(postings, registry)
    )
    deltas = new_offers.groupBy("day", "tag").agg(
        F.count("*").alias("job_count"),
        F.count("salary_avg").alias("salaries"),
        F.sum("salary_avg").alias("salary_sum"),
    )
    totals = (
        union_by_name(transaction.read_or_empty(DAILY_DEMAND, deltas.schema), deltas)
        .groupBy("day", "tag")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("job_count", "salaries", "salary_sum")
            )
        )
    )
    derived_cols = {
        "salary_avg": F.try_divide("salary_sum", "salaries"),
        "job_index": percent_of_peak("job_count"),
    }
    transaction.replace(DAILY_DEMAND, totals.withColumns(derived_cols))


def add_sightings(
    transaction: Transaction, postings: DataFrame, max_gap: timedelta
) -> None:
    """Merge new ad observations into the ad sessions.

    Sessions are partitioned by the week in which they end. Those that ended well before the batch's earliest
    observation cannot change, and are neither read nor rewritten.
    """
    observations = insert_new_rows(
        transaction,
        AD_OBSERVATIONS,
        with_day(postings).select("day", "job_id", "request_date"),
    )
    seen_at = F.col("request_date")
    sessions = observations.select(
        "job_id",
        seen_at.alias("first_seen"),
        seen_at.alias("last_seen"),
        F.lit(1).cast("long").alias("sightings"),
    )
    affected_weeks = []
    if transaction.has(AD_SESSIONS) and (
        min_seen_at := observations.agg(F.min(seen_at)).first()[0]
    ):
        cutoff = (min_seen_at - max_gap - timedelta(weeks=1)).date()
        affected_weeks = [
            week
            for week in transaction.partitions(AD_SESSIONS)
            if date.fromisoformat(week) > cutoff
        ]
        sessions = union_by_name(
            sessions, transaction.read(AD_SESSIONS, affected_weeks)
        )
    merged = merge_intervals(sessions, "job_id", max_gap).withColumn(
        "last_week", week_start(timestamp_to_date("last_seen"))
    )
    transaction.replace_partitions(AD_SESSIONS, merged, "last_week", affected_weeks)


def stream_job_feed_ingest(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Load job-feed documents exactly once as they land, and return the load totals per feed snapshot."""
    runner = StreamRunner(spark, data_dir, warehouse_dir, batches, every)
    snapshot = runner.run("job_feed", runner.follow("job_feed"), load_job_feed)

    document_stats = (
        snapshot.read(DOCUMENTS)
        .groupBy("request_date")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(~F.col("is_readable")).alias("bad_documents"),
            F.sum("jobs_loaded").alias("jobs_loaded"),
            F.sum("jobs_rejected").alias("jobs_rejected"),
        )
    )
    posting_stats = (
        snapshot.read(POSTINGS)
        .groupBy("request_date")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.count_distinct("technology").alias("technologies"),
        )
    )
    return document_stats.join(posting_stats, "request_date", "left").fillna(0)


def stream_daily_demand(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily job demand, mean salary and peak index per tracked technology as postings arrive."""
    runner = StreamRunner(spark, data_dir, warehouse_dir, batches, every)
    postings = runner.follow("job_postings").select(
        "job_id", "technology", "salary_avg", "request_date"
    )
    snapshot = runner.run(
        "daily_demand", postings, partial(add_offers, registry=runner.inputs.registry)
    )
    return snapshot.read(DAILY_DEMAND).select(
        "day", "tag", "job_count", "salary_avg", "job_index"
    )


def stream_ad_spells(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    every: str | None = None,
    max_gap_hours: int = 96,
) -> DataFrame:
    """Sessionize each ad's observations into online periods. Only a gap longer than a feed outage ends a session."""
    runner = StreamRunner(spark, data_dir, warehouse_dir, batches, every)
    postings = runner.follow("job_postings").select("job_id", "request_date")
    snapshot = runner.run(
        "ad_spells",
        postings,
        partial(add_sightings, max_gap=timedelta(hours=max_gap_hours)),
    )
    return snapshot.read(AD_SESSIONS).drop("last_week")
