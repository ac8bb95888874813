"""Comparisons between the job, Q&A and search-interest feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillpulse.defaults import RUN_DAY, START_DAY
from skillpulse.functions.dates import Period, timestamp_to_date, epoch_seconds_to_date
from skillpulse.functions.text import distinct_tags
from skillpulse.operators.pairs import one_edit_join
from skillpulse.operators.postings import job_skills, skill_counts, with_day
from skillpulse.operators.posts import get_latest_questions, tag_question_counts
from skillpulse.operators.ranking import top_per_group
from skillpulse.operators.readings import is_single_keyword
from skillpulse.operators.records import union_by_name
from skillpulse.plans.staging import daily_series
from skillpulse.runtime.scratch import materialize
from skillpulse.runtime.session import run_concurrently
from skillpulse.sources.inputs import InputDirs, Inputs

# Correlations closer to zero than this are floating-point noise.
_EPSILON = 1e-9


def feed_calendar_gaps(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    start_day: date = START_DAY,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Join each feed to a date spine to find missing days that the mart's gap filling would hide.

    `observed` is the day's count of distinct jobs, posts or reading timestamps. `gap_days` is the length of the
    run of consecutive empty days that the day belongs to.
    """
    inputs = Inputs(spark, data_dir)
    period = Period.until(start_day, run_day)
    timestamps = (
        inputs["interest_hourly"]
        .filter(is_single_keyword())
        .select(F.explode("points.ts").alias("ts"))
    )
    feeds = {
        "jobs": (with_day(inputs["job_postings"]), "job_id"),
        "questions": (
            inputs["questions"].withColumn(
                "day", epoch_seconds_to_date("creation_date")
            ),
            "question_id",
        ),
        "answers": (
            inputs["answers"].withColumn("day", epoch_seconds_to_date("creation_date")),
            "answer_id",
        ),
        "interest": (timestamps.withColumn("day", timestamp_to_date("ts")), "ts"),
    }
    counts = [
        df.filter(period.holds_day("day"))
        .groupBy("day", F.lit(feed).alias("feed"))
        .agg(F.count_distinct(key).alias("observed"))
        for feed, (df, key) in feeds.items()
    ]
    date_spine = period.calendar(spark).withColumn(
        "feed", F.explode(F.lit(list(feeds)))
    )
    daily_counts = date_spine.join(
        union_by_name(*counts), ["feed", "day"], "left"
    ).fillna({"observed": 0})

    is_empty = F.col("observed") == 0
    runs = daily_counts.withColumn(
        "run", F.count_if(~is_empty).over(Window.partitionBy("feed").orderBy("day"))
    )
    gap_days = F.when(
        is_empty, F.count_if(is_empty).over(Window.partitionBy("feed", "run"))
    ).otherwise(0)
    return runs.withColumn("gap_days", gap_days.cast("int")).drop("run")


def demand_discussion_gap(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    start_day: date = START_DAY,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Compare each technology's share of job postings with its share of questions.

    A `demand_ratio` above 1 means its share of postings exceeds its share of questions.
    """
    inputs = Inputs(spark, data_dir)
    period = Period.until(start_day, run_day)
    skills = job_skills(
        with_day(inputs["job_postings"]).filter(period.holds_day("day"))
    )
    questions = get_latest_questions(
        inputs["questions"], "tags", "creation_date"
    ).filter(period.holds_epoch("creation_date"))
    names = F.array_distinct(
        F.transform(distinct_tags("tags"), lambda tag: F.lower(tag))
    )

    # Names are never empty, so use the empty string as a sentinel key to compute the totals in the same pass.
    total_key = F.lit("")
    job_tags = skills.select(
        "job_id", F.explode(F.array("skill", total_key)).alias("name")
    )
    question_tags = questions.select(
        F.explode(F.when(F.size(names) > 0, F.array_append(names, total_key))).alias(
            "name"
        )
    )
    counts = (
        job_tags.groupBy("name")
        .agg(F.count_distinct("job_id").alias("job_count"))
        .join(
            question_tags.groupBy("name").agg(F.count("*").alias("question_count")),
            "name",
            "full",
        )
    )
    counts = materialize(counts.fillna(0))

    totals = (
        counts.filter(F.col("name") == total_key)
        .select(F.struct("job_count", "question_count"))
        .scalar()
    )
    shares = {
        f"{feed}_share": F.try_divide(f"{feed}_count", totals[f"{feed}_count"])
        for feed in ("job", "question")
    }
    comparison = counts.filter(F.col("name") != total_key).withColumns(shares)
    return comparison.withColumn(
        "demand_ratio", F.try_divide("job_share", "question_share")
    )


def technology_tag_links(
    spark: SparkSession, data_dir: InputDirs, *, min_fuzzy_length: int = 5
) -> DataFrame:
    """Match job skills to question tags within edit distance 1 and flag the best match for each skill.

    Names shorter than `min_fuzzy_length` must match exactly, because a single edit turns 'c#' into 'f#'.
    """
    inputs = Inputs(spark, data_dir)
    skills, tags = run_concurrently(
        spark,
        lambda: materialize(skill_counts(job_skills(inputs["job_postings"]))),
        lambda: materialize(tag_question_counts(inputs["questions"])),
    )
    exact_matches = skills.join(tags, F.col("skill") == F.col("tag")).withColumn(
        "distance", F.lit(0)
    )
    long_skills = skills.filter(F.length("skill") >= min_fuzzy_length)
    long_tags = tags.filter(F.length("tag") >= min_fuzzy_length)
    fuzzy_matches = one_edit_join(long_skills, "skill", long_tags, "tag").withColumn(
        "distance", F.lit(1)
    )

    matches = materialize(union_by_name(exact_matches, fuzzy_matches))
    best_matches = top_per_group(
        matches, ["skill"], ["distance", F.desc("question_count"), "tag"], 1
    )
    is_best = (F.col("tag") == F.col("best_tag")).alias("is_best")
    with_best_tag = matches.join(
        best_matches.select("skill", F.col("tag").alias("best_tag")), "skill"
    )
    return with_best_tag.select(
        "skill", "tag", "distance", "job_count", "question_count", is_best
    )


def signal_lead_lag(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    start_day: date = START_DAY,
    run_day: date = RUN_DAY,
    max_lag_days: int = 7,
    min_pairs: int = 3,
) -> DataFrame:
    """Compute lagged correlations of search interest and Q&A activity with job demand.

    A positive `lag_days` means that the signal leads demand. The series are not gap-filled, since repeated values
    would introduce spurious correlation.
    """
    interest, demand, activity = daily_series(
        Inputs(spark, data_dir), Period.until(start_day, run_day)
    )
    signals = union_by_name(
        interest.select(
            "day",
            "tag",
            F.lit("interest").alias("signal"),
            F.col("interest").alias("value"),
        ),
        activity.select(
            "day",
            "tag",
            F.lit("qa").alias("signal"),
            F.col("qa_count").cast("double").alias("value"),
        ),
    )
    lags = F.explode(F.sequence(F.lit(-max_lag_days), F.lit(max_lag_days)))
    shifted = signals.withColumn("lag_days", lags).withColumn(
        "day", F.date_add("day", "lag_days")
    )

    both_vary = (F.min("value") < F.max("value")) & (
        F.min("job_count") < F.max("job_count")
    )
    pearson = F.try_divide(
        F.covar_pop("value", "job_count"),
        F.stddev_pop("value") * F.stddev_pop("job_count"),
    )
    correlations = (
        shifted.join(demand, ["day", "tag"])
        .groupBy("tag", "signal", "lag_days")
        .agg(
            F.count("*").cast("int").alias("pair_count"),
            F.when(
                both_vary, F.when(F.abs(pearson) <= _EPSILON, 0.0).otherwise(pearson)
            ).alias("correlation"),
        )
    )
    return correlations.filter(F.col("pair_count") >= min_pairs)
