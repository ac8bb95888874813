"""Shared views of the question and answer logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.functions.text import distinct_tags
from skillpulse.operators.registry import Registry
from skillpulse.operators.skew import HotKeys
from skillpulse.operators.versions import get_latest_versions

# Order versions by last activity first, so a stale copy fetched later cannot replace a newer version.
VERSION_COLS = ("last_activity_date", "fetched_at")
# Source of each ingested item, used as a tiebreaker. Null for legacy rows that predate the lake's migration.
LINEAGE_COLS = ("response_id", "item_no")


def get_latest_posts(
    log: DataFrame, key: str, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return the latest version of each post, with optional `aggregates` computed over all its versions.

    Pass `columns` to avoid reading and shuffling unused columns. All columns are kept by default.
    """
    order_cols = [name for name in VERSION_COLS + LINEAGE_COLS if name in log.columns]
    if columns:
        log = log.select(*dict.fromkeys([key, *columns, *order_cols]))
    return get_latest_versions(
        log.filter(F.col(key).isNotNull()), [key], order_cols, **aggregates
    )


def get_latest_questions(questions: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each question."""
    return get_latest_posts(questions, "question_id", *columns)


def get_latest_answers(answers: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each answer."""
    return get_latest_posts(answers, "answer_id", *columns)


def explode_tags(questions: DataFrame) -> DataFrame:
    """Return one row per question and distinct non-empty `tag`."""
    return questions.withColumn("tag", F.explode(distinct_tags("tags")))


def tag_question_counts(questions: DataFrame) -> DataFrame:
    """Return the `question_count` per `tag`, using the latest version of each question in the log."""
    tagged = explode_tags(get_latest_questions(questions, "tags"))
    return tagged.groupBy("tag").agg(F.count("*").alias("question_count"))


def keyword_questions(
    questions: DataFrame, registry: Registry, *columns: str
) -> DataFrame:
    """Return the latest question versions whose tag string contains a keyword, with the matching `keywords`."""
    matched = registry.with_keywords_in(
        get_latest_questions(questions, "tags", *columns), "tags"
    )
    return matched.filter(F.size("keywords") > 0).select(
        "question_id", "keywords", *columns
    )


def keyword_answers(
    questions: DataFrame, answers: DataFrame, registry: Registry, *columns: str
) -> DataFrame:
    """Return one row per latest answer version and `keyword` matched by its question."""
    latest = get_latest_answers(answers, "question_id", *columns)
    matched = HotKeys.find(answers, "question_id").join(
        latest, keyword_questions(questions, registry)
    )
    return matched.select(F.explode("keywords").alias("keyword"), *columns)


def with_first_answer_wait(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Add `wait`, the seconds until the first answer in the log, to deduplicated questions. Null if unanswered.

    Answers that predate their question were moved from another question and are ignored.
    """
    asked = questions.select("question_id", F.col("creation_date").alias("asked_at"))
    joined = HotKeys.find(answers, "question_id").join(
        get_latest_answers(answers, "question_id", "creation_date"), asked
    )
    wait_seconds = F.try_subtract("creation_date", "asked_at")
    min_waits = joined.groupBy("question_id").agg(
        F.min(F.when(wait_seconds >= 0, wait_seconds)).alias("wait")
    )
    return questions.join(min_waits, "question_id", "left")
