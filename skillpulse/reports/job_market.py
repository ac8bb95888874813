"""Job market reports on skill demand, salaries and posting lifetimes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillpulse.functions.dates import (
    month_label,
    month_start,
    single_bit_mask,
    week_start,
)
from skillpulse.functions.salary import salary_or_null
from skillpulse.operators.postings import with_day, with_skill
from skillpulse.operators.quantiles import (
    interpolated_quantile,
    cumulative_value_counts,
)
from skillpulse.operators.ranking import rank_by_count
from skillpulse.operators.series import day_range_window
from skillpulse.sources.inputs import InputDirs, Inputs

# Label for subtotal rows. Skills are lowercase, so it cannot collide with a skill name.
ALL = "ALL"


def explode_with_subtotal(label: Column) -> Column:
    """Explode each row into two: one with its own label and one with the subtotal label."""
    return F.explode(F.array(label, F.lit(ALL)))


def salary_by_technology(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Compute the mean salary and exact quartiles per skill. Each job is counted once, using its latest salary."""
    offers = with_skill(Inputs(spark, data_dir)["job_postings"]).filter(
        salary_or_null().isNotNull()
    )
    distinct_offers = offers.groupBy("skill", "job_id", "salary_avg").agg(
        F.max("request_date").alias("request_date")
    )
    latest_salary = F.max(F.struct("request_date", "salary_avg"))["salary_avg"]
    job_salaries = distinct_offers.groupBy("skill", "job_id").agg(
        latest_salary.alias("salary")
    )
    return (
        cumulative_value_counts(job_salaries, ["skill"], "salary")
        .groupBy("skill")
        .agg(
            F.sum("occurrences").alias("job_count"),
            (
                F.sum(F.col("salary") * F.col("occurrences")) / F.sum("occurrences")
            ).alias("salary_mean"),
            interpolated_quantile("salary", 25).alias("salary_p25"),
            interpolated_quantile("salary", 50).alias("salary_median"),
            interpolated_quantile("salary", 75).alias("salary_p75"),
        )
    )


def weekly_technology_movers(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Rank all skills by open postings per week, with the week-over-week rank change."""
    postings = with_skill(with_day(Inputs(spark, data_dir)["job_postings"]))
    weekly_counts = postings.groupBy(
        week_start("day").alias("week_start"), "skill"
    ).agg(F.count_distinct("job_id").alias("job_count"))
    previous_week_window = day_range_window(-7, -7, key="skill", day="week_start")
    return rank_by_count(weekly_counts, ["week_start"], "job_count").select(
        "week_start",
        "skill",
        "job_count",
        F.col("rank").alias("week_rank"),
        F.coalesce(F.max("job_count").over(previous_week_window), F.lit(0)).alias(
            "previous_count"
        ),
        (F.max("rank").over(previous_week_window) - F.col("rank")).alias("rank_gain"),
    )


def demand_rollup(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Aggregate job counts, job-days and salary ranges by month and skill, with exact subtotals under 'ALL'.

    A job's active days are encoded as one bitmask per month. This shuffles one row per job, skill and month,
    whereas a cube with distinct counts would shuffle a dozen rows for each active day.
    """
    postings = with_skill(with_day(Inputs(spark, data_dir)["job_postings"]))
    job_months = (
        postings.withColumn("skill", explode_with_subtotal(F.col("skill")))
        .groupBy("job_id", "skill", month_start("day").alias("month"))
        .agg(
            F.bit_count(F.bit_or(single_bit_mask(F.dayofmonth("day")))).alias("days"),
            F.min(salary_or_null()).alias("salary_min"),
            F.max(salary_or_null()).alias("salary_max"),
        )
    )
    return (
        job_months.withColumn("period", explode_with_subtotal(month_label("month")))
        .groupBy("period", "skill")
        .agg(
            F.count_distinct("job_id").alias("job_count"),
            F.sum("days").alias("job_days"),
            F.min("salary_min").alias("salary_min"),
            F.max("salary_max").alias("salary_max"),
        )
    )


def ad_survival(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of postings, by days open, for each tracked technology.

    Postings seen on the lake's last day may still be open, so they are right-censored: at risk, but not closed.
    Postings seen on its first day are excluded because their start date is unknown.
    """
    inputs = Inputs(spark, data_dir)
    postings = with_day(inputs["job_postings"])
    tag = F.when(
        inputs.registry.is_technology(F.col("technology")), F.lower("technology")
    )
    date_range = postings.agg(
        F.struct(F.min("day").alias("first"), F.max("day").alias("last"))
    ).scalar()

    job_tags = (
        postings.withColumn("tag", tag)
        .groupBy("job_id", "tag")
        .agg(F.min("day").alias("opened"), F.max("day").alias("last_seen"))
    )
    # A job has at most one tag per registry entry, so the collected list stays small regardless of its row count.
    jobs = job_tags.groupBy("job_id").agg(
        F.min("opened").alias("opened"),
        F.max("last_seen").alias("last_seen"),
        F.collect_list("tag").alias("tags"),
    )
    lifetimes = jobs.filter(F.col("opened") > date_range["first"]).select(
        F.explode("tags").alias("tag"),
        (F.datediff("last_seen", "opened") + 1).alias("days_open"),
        (F.col("last_seen") < date_range["last"]).alias("is_closed"),
    )
    lifetime_counts = lifetimes.groupBy("tag", "days_open").agg(
        F.count("*").alias("jobs"), F.count_if("is_closed").alias("closed_count")
    )

    tag_window = Window.partitionBy("tag")
    survival = F.product(1 - F.col("closed_count") / F.col("at_risk")).over(
        tag_window.orderBy("days_open")
    )
    at_risk = lifetime_counts.withColumn(
        "at_risk", F.sum("jobs").over(tag_window.orderBy(F.desc("days_open")))
    )
    return at_risk.select(
        "tag", "days_open", "at_risk", "closed_count", survival.alias("survival")
    )
