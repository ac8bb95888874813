"""Data quality checks for the job lake. Technology names are matched exactly, and duplicate rows are counted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillpulse.functions.dates import timestamp_to_date
from skillpulse.functions.text import normalize_spelling
from skillpulse.operators.postings import snapshot_calendar, with_day
from skillpulse.operators.ranking import numbered
from skillpulse.runtime.scratch import materialize
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.schemas import JOB_POSTINGS

# Publication date of the postings in the lake's initial load.
FIRST_LOAD_PUB_DATE = "03.04.2022"


def job_lake_profile(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    initial_pub_date: str = FIRST_LOAD_PUB_DATE,
    check_day: date = date(2022, 4, 13),
) -> DataFrame:
    """Profile the lake in one row: row counts, distinct counts and spot checks of a publication and a load date."""
    technology = F.col("technology")
    return Inputs(spark, data_dir)["job_postings"].agg(
        F.count("*").alias("row_count"),
        F.count(technology).alias("technology_rows"),
        F.count_if(technology == "").alias("blank_rows"),
        F.count_distinct(technology).alias("technologies"),
        F.count_distinct("job_id").alias("jobs"),
        F.count_distinct("request_date").alias("snapshots"),
        F.count_if(F.col("pub_date") == initial_pub_date).alias("initial_load_rows"),
        F.count_if(timestamp_to_date("request_date") == check_day).alias(
            "check_day_rows"
        ),
    )


def technology_ranking(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Rank technologies by row count, with distinct job counts and shares of all rows with a non-null technology."""
    postings = Inputs(spark, data_dir)["job_postings"].filter(
        F.col("technology").isNotNull()
    )
    counts = postings.groupBy("technology").agg(
        F.count("*").alias("row_count"), F.count_distinct("job_id").alias("job_count")
    )
    ranking = numbered(counts, [F.desc("row_count"), "technology"])
    share = F.col("row_count") / ranking.agg(F.sum("row_count")).scalar()
    return ranking.select(
        "technology", "row_count", "job_count", share.alias("share"), "position"
    ).orderBy("position")


def blank_technology_postings(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Return the rows of postings that had an empty technology list."""
    return (
        Inputs(spark, data_dir)["job_postings"]
        .filter(F.col("technology") == "")
        .select(*JOB_POSTINGS.names)
    )


def postings_published_on(
    spark: SparkSession, data_dir: InputDirs, *, pub_date: str = FIRST_LOAD_PUB_DATE
) -> DataFrame:
    """Return the rows with the given publication date, e.g. to review them before a purge."""
    return (
        Inputs(spark, data_dir)["job_postings"]
        .filter(F.col("pub_date") == pub_date)
        .select(*JOB_POSTINGS.names)
    )


def snapshot_load_log(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Report row counts for each job feed load, to detect reruns, duplicate appends and missed runs."""
    postings = Inputs(spark, data_dir)["job_postings"]
    distinct_rows = postings.groupBy(*JOB_POSTINGS.names).agg(
        F.count("*").alias("copies")
    )
    loads = distinct_rows.groupBy("request_date").agg(
        F.sum("copies").alias("row_count"),
        F.count_distinct("job_id").alias("job_count"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
    )
    loads = materialize(loads)
    run_of_day = F.row_number().over(Window.partitionBy("day").orderBy("request_date"))
    runs = (
        with_day(loads)
        .join(snapshot_calendar(loads), "day")
        .withColumn("run_of_day", run_of_day)
    )
    days_since_previous = F.when(F.col("run_of_day") > 1, 0).otherwise(
        F.datediff("day", "previous_day")
    )
    return runs.select(
        "request_date",
        "run_of_day",
        "row_count",
        "job_count",
        "repeated_rows",
        days_since_previous.alias("days_since_previous"),
    )


def technology_spellings(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Find technologies with multiple spelling variants, to show the demand that exact matching misses.

    The `canonical` spelling is the variant with the highest job count.
    """
    inputs = Inputs(spark, data_dir)
    spellings = (
        inputs["job_postings"]
        .groupBy("technology")
        .agg(F.count_distinct("job_id").alias("job_count"))
        .withColumn("folded", normalize_spelling("technology"))
    )
    spellings = materialize(spellings).filter(F.col("folded") != "")
    spelling_groups = spellings.groupBy("folded").agg(
        F.count("*").alias("spellings"),
        F.min_by("technology", F.struct(-F.col("job_count"), "technology")).alias(
            "canonical"
        ),
    )
    is_tracked = inputs.registry.is_technology(F.col("technology"))
    variants = spellings.join(spelling_groups.filter(F.col("spellings") > 1), "folded")
    return variants.select(
        "technology", "folded", "canonical", "job_count", is_tracked.alias("is_tracked")
    )
