"""Shared views of the job postings in the data lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpulse.functions.dates import timestamp_to_date
from skillpulse.functions.salary import salary_or_null
from skillpulse.functions.text import normalize_skill_name
from skillpulse.operators.registry import Registry


def with_day(postings: DataFrame) -> DataFrame:
    """Add the snapshot `day` if missing. An existing column is kept to preserve partition pruning."""
    return (
        postings
        if "day" in postings.columns
        else postings.withColumn("day", timestamp_to_date("request_date"))
    )


def with_skill(postings: DataFrame) -> DataFrame:
    """Add `skill`, the trimmed and lowercased technology, and drop rows with a null or blank technology."""
    return postings.filter(F.trim("technology") != "").withColumn(
        "skill", normalize_skill_name("technology")
    )


def job_skills(postings: DataFrame) -> DataFrame:
    """Return the distinct `(job_id, skill)` pairs across all snapshots."""
    return with_skill(postings).select("job_id", "skill").distinct()


def skill_counts(skills: DataFrame) -> DataFrame:
    """Return the `job_count` per `skill` from the output of `job_skills`."""
    return skills.groupBy("skill").agg(F.count("*").alias("job_count"))


def technology_counts(postings: DataFrame, *group_cols: str) -> DataFrame:
    """Return the `posting_count` per exact spelling, optionally by group. Includes empty names but not nulls."""
    non_null = postings.filter(F.col("technology").isNotNull())
    return non_null.groupBy(*group_cols, "technology").agg(
        F.count("*").alias("posting_count")
    )


def tracked_offers(postings: DataFrame, registry: Registry) -> DataFrame:
    """Return `(day, tag, job_id, salary_avg)` for tracked technologies. Duplicate rows represent the same offer."""
    tracked = with_day(postings).filter(registry.is_technology(F.col("technology")))
    return tracked.select(
        "day",
        F.lower("technology").alias("tag"),
        "job_id",
        salary_or_null().alias("salary_avg"),
    )


def snapshot_calendar(postings: DataFrame) -> DataFrame:
    """Return one row per snapshot `day`, with the preceding snapshot date as `previous_day`."""
    days = with_day(postings).agg(F.sort_array(F.collect_set("day")).alias("days"))
    indexed_days = days.select("days", F.posexplode("days").alias("place", "day"))
    return indexed_days.select(
        "day", F.get("days", F.col("place") - 1).alias("previous_day")
    )
