"""Streaming aggregation of hourly search-interest responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.functions.dates import timestamp_to_date
from skillpulse.operators.readings import tag_readings
from skillpulse.operators.records import union_by_name
from skillpulse.operators.versions import get_latest_versions
from skillpulse.sources.inputs import InputDirs
from skillpulse.sources.warehouse import Transaction
from skillpulse.streaming.runner import DEFAULT_NUM_BATCHES, StreamRunner

WINDOWS = "live_interest_windows"


def aggregate_sliding_windows(readings: DataFrame, window_days: int) -> DataFrame:
    """Aggregate each tag's readings over sliding windows of `window_days` days, one starting every midnight."""
    by_window = readings.groupBy("tag", F.window("ts", f"{window_days} days", "1 day"))
    summary = by_window.agg(
        F.count("*").alias("readings"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("peak_score"),
    )
    bounds = timestamp_to_date("window.start").alias("window_start"), timestamp_to_date(
        "window.end"
    ).alias("window_end")
    return summary.select("tag", *bounds, "readings", "mean_score", "peak_score")


def upsert_windows(transaction: Transaction, updated: DataFrame) -> None:
    """Upsert the updated windows. Readings are append-only, so the row with the most readings is the latest."""
    versions = union_by_name(
        transaction.read_or_empty(WINDOWS, updated.schema), updated
    )
    transaction.replace(
        WINDOWS, get_latest_versions(versions, ["tag", "window_start"], ["readings"])
    )


def stream_trailing_interest(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    every: str | None = None,
    window_days: int = 5,
) -> DataFrame:
    """Maintain sliding averages of search interest per tracked technology as responses land.

    Responses restate past hours, so there is no watermark. The state is one small row per technology and day.
    """
    runner = StreamRunner(spark, data_dir, warehouse_dir, batches, every)
    readings = tag_readings(runner.follow("interest_hourly"), runner.inputs.registry)
    return runner.run(
        "trailing_interest",
        aggregate_sliding_windows(readings, window_days),
        upsert_windows,
    ).read(WINDOWS)
