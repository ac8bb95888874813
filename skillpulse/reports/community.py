"""Reports on Q&A community activity, based on the latest version of each post.

Keywords match a question's tag text by substring, so 'java' also matches JavaScript questions.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.defaults import RUN_DAY, START_DAY
from skillpulse.functions.dates import (
    Period,
    epoch_seconds_to_date,
    epoch_seconds,
    week_start,
)
from skillpulse.operators.posts import (
    keyword_answers,
    keyword_questions,
    get_latest_answers,
    get_latest_questions,
    explode_tags,
    with_first_answer_wait,
)
from skillpulse.operators.quantiles import discrete_quantile, cumulative_value_counts
from skillpulse.operators.ranking import top_per_group
from skillpulse.operators.series import day_range_window
from skillpulse.operators.skew import HotKeys
from skillpulse.runtime.scratch import materialize
from skillpulse.sources.inputs import InputDirs, Inputs


def qa_daily_overview(
    spark: SparkSession, data_dir: InputDirs, *, start_day: date = START_DAY
) -> DataFrame:
    """Count daily questions and answers created after `start_day` begins. Days missing either are excluded."""
    inputs = Inputs(spark, data_dir)

    def count_by_day(posts: DataFrame, count_col: str) -> DataFrame:
        recent = posts.filter(F.col("creation_date") > epoch_seconds(start_day))
        return recent.groupBy(epoch_seconds_to_date("creation_date").alias("day")).agg(
            F.count("*").alias(count_col)
        )

    question_counts = count_by_day(
        get_latest_questions(inputs["questions"], "creation_date"), "question_count"
    )
    answer_counts = count_by_day(
        get_latest_answers(inputs["answers"], "creation_date"), "answer_count"
    )
    return question_counts.join(answer_counts, "day").orderBy("day")


def qa_keyword_share(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Count questions and answers per keyword, with zeros for keywords that have no matches."""
    inputs = Inputs(spark, data_dir)
    answer_counts = (
        get_latest_answers(inputs["answers"], "question_id")
        .groupBy("question_id")
        .count()
    )
    threads = keyword_questions(inputs["questions"], inputs.registry).join(
        answer_counts, "question_id", "left"
    )
    totals = (
        threads.withColumn("keyword", F.explode("keywords"))
        .groupBy("keyword")
        .agg(F.count("*").alias("question_count"), F.sum("count").alias("answer_count"))
    )
    return (
        inputs.registry.keywords()
        .select("keyword")
        .join(totals, "keyword", "left")
        .fillna(0)
    )


def enrich_answers_with_questions(
    spark: SparkSession, data_dir: InputDirs
) -> DataFrame:
    """Join each answer to its question's tags and title. Answers with no matching question are dropped."""
    inputs = Inputs(spark, data_dir)
    answer_cols = ("question_id", "creation_date", "score", "is_accepted")
    answers = inputs["answers"]
    questions = get_latest_questions(inputs["questions"], "tags", "title")
    enriched = HotKeys.find(answers, "question_id").join(
        get_latest_answers(answers, *answer_cols), questions
    )
    return enriched.select("answer_id", *answer_cols, "tags", "title")


def time_to_first_answer(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    start_day: date = START_DAY,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Report answered question counts and the median and p90 seconds to first answer, per keyword and week."""
    inputs = Inputs(spark, data_dir)
    questions = keyword_questions(inputs["questions"], inputs.registry, "creation_date")
    in_period = questions.filter(
        Period.until(start_day, run_day).holds_epoch("creation_date")
    )
    wait_times = with_first_answer_wait(in_period, inputs["answers"]).select(
        F.explode("keywords").alias("keyword"),
        week_start(epoch_seconds_to_date("creation_date")).alias("week_start"),
        "wait",
    )
    return (
        cumulative_value_counts(wait_times, ["keyword", "week_start"], "wait")
        .groupBy("keyword", "week_start")
        .agg(
            F.sum("occurrences").alias("question_count"),
            F.max("total").alias("answered_count"),
            discrete_quantile("wait", 50).alias("median_wait"),
            discrete_quantile("wait", 90).alias("p90_wait"),
        )
    )


def top_answerers(
    spark: SparkSession, data_dir: InputDirs, *, top_k: int = 10
) -> DataFrame:
    """Return the most active answerers per keyword, with each user's `share` of that keyword's answers."""
    inputs = Inputs(spark, data_dir)
    answers = keyword_answers(
        inputs["questions"],
        inputs["answers"],
        inputs.registry,
        "owner_user_id",
        "is_accepted",
        "score",
    )
    user_stats = (
        answers.dropna(subset="owner_user_id")
        .groupBy("keyword", "owner_user_id")
        .agg(
            F.count("*").alias("answer_count"),
            F.count_if("is_accepted").alias("accepted_count"),
            F.sum(F.coalesce("score", F.lit(0))).alias("score_sum"),
        )
    )
    user_stats = materialize(user_stats)
    top_users = top_per_group(
        user_stats,
        ["keyword"],
        [F.desc("answer_count"), F.desc("score_sum"), "owner_user_id"],
        top_k,
    )
    totals = user_stats.groupBy("keyword").agg(
        F.sum("answer_count").alias("all_answers")
    )
    share = (F.col("answer_count") / F.col("all_answers")).alias("share")
    return top_users.join(totals, "keyword").select(
        "keyword",
        "position",
        "owner_user_id",
        "answer_count",
        "accepted_count",
        "score_sum",
        share,
    )


def tag_activity_spikes(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    start_day: date = START_DAY,
    run_day: date = RUN_DAY,
    baseline_days: int = 14,
    min_questions: int = 5,
    min_ratio: int = 3,
) -> DataFrame:
    """Detect days when a tag's question count spikes above its trailing average, including untracked tags.

    The first `baseline_days` days are excluded because their baseline is incomplete.
    """
    question_tags = explode_tags(
        get_latest_questions(
            Inputs(spark, data_dir)["questions"], "tags", "creation_date"
        )
    )
    in_period = question_tags.filter(
        Period.until(start_day, run_day).holds_epoch("creation_date")
    )
    daily_counts = in_period.groupBy(
        "tag", epoch_seconds_to_date("creation_date").alias("day")
    ).agg(F.count("*").alias("question_count"))

    count = F.col("question_count")
    trailing_total = F.col("earlier")
    is_spike = (count >= min_questions) & (
        count * baseline_days >= trailing_total * min_ratio
    )
    baseline = trailing_total / baseline_days
    return (
        daily_counts.withColumn(
            "earlier",
            F.coalesce(
                F.sum(count).over(day_range_window(-baseline_days, -1)), F.lit(0)
            ),
        )
        .filter(is_spike & (F.col("day") >= start_day + timedelta(days=baseline_days)))
        .select(
            "tag",
            "day",
            count,
            baseline.alias("baseline"),
            F.try_divide(count, baseline).alias("ratio"),
        )
    )
