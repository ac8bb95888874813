"""Streaming jobs for Q&A responses and post versions.

A post can be edited years after it was created, so no watermark could ever evict it from executor state.
Versions are therefore stored in keyed warehouse tables, where each batch looks up its ids and appends its changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.functions.dates import epoch_seconds_to_date
from skillpulse.operators.lookup import Lookup
from skillpulse.operators.posts import LINEAGE_COLS, VERSION_COLS, explode_tags
from skillpulse.operators.records import union_by_name
from skillpulse.operators.skew import HotKeys
from skillpulse.operators.versions import get_latest_versions
from skillpulse.plans.incremental import (
    KeyedTable,
    net_changes,
    read_current,
    sum_counts,
    upsert_versions,
    version_changes,
)
from skillpulse.plans.qa_ingest import POST_IDS, load_responses
from skillpulse.runtime.session import run_concurrently
from skillpulse.sources.inputs import InputDirs
from skillpulse.sources.warehouse import Transaction
from skillpulse.streaming.runner import DEFAULT_NUM_BATCHES, StreamRunner

POSTS = "live_posts"
COUNTED_QUESTIONS = "live_counted_questions"
TAG_ACTIVITY = "live_tag_activity"
KNOWN_QUESTIONS = "live_known_questions"
MATCHED_ANSWERS = "live_matched_answers"

_POST_COLUMNS = (
    "object_type",
    "post_id",
    "question_id",
    "tags",
    "last_activity_date",
    "score",
    "fetched_at",
    "copies",
)
_QUESTION_COLUMNS = ("question_id", "tags", "creation_date", *VERSION_COLS)
_ANSWER_COLUMNS = ("answer_id", "question_id", "creation_date", *VERSION_COLS)


def upsert_posts(transaction: Transaction, responses: DataFrame) -> None:
    """Append new responses to the logs, and upsert the new log rows into the table of latest versions.

    That table tracks its own offset in each log, so it also picks up rows loaded by other jobs.
    """
    load_responses(transaction, responses)
    offsets_key = f"merged/{POSTS}"
    logs = [
        transaction.read(
            name, after=transaction.notes.get(offsets_key, {}).get(name, -1)
        ).withColumns(
            {"object_type": F.lit(name), "post_id": F.col(id_col), "copies": F.lit(1)}
        )
        for name, id_col in POST_IDS.items()
    ]
    log_rows = union_by_name(
        *(
            df.select(
                *(name for name in _POST_COLUMNS + LINEAGE_COLS if name in df.columns)
            )
            for df in logs
        )
    )
    posts_table = KeyedTable(POSTS, ("post_id", "object_type"))

    def deduplicate(versions: DataFrame) -> DataFrame:
        return get_latest_versions(
            versions,
            posts_table.keys,
            VERSION_COLS + LINEAGE_COLS,
            copies=F.sum("copies"),
        )

    incoming = transaction.stage(
        deduplicate(log_rows.filter(F.col("response_id").isNotNull()))
    )
    posts_table.update(
        transaction,
        deduplicate(union_by_name(posts_table.find(transaction, incoming), incoming)),
    )
    transaction.record(
        offsets_key, **{name: transaction.version(name) for name in POST_IDS}
    )


def count_questions(transaction: Transaction, questions: DataFrame) -> None:
    """Add newly current question versions to the daily tag counts, and retract the versions they supersede."""
    sign = F.col("sign")
    count_cols = ["question_count", "view_sum"]
    changes = explode_tags(
        upsert_versions(transaction, COUNTED_QUESTIONS, questions, "question_id")
    ).select(
        epoch_seconds_to_date("creation_date").alias("day"),
        "tag",
        sign.alias("question_count"),
        (sign * F.coalesce("view_count", F.lit(0))).alias("view_sum"),
    )
    activity_table = KeyedTable(TAG_ACTIVITY, ("day", "tag"))
    deltas = transaction.stage(net_changes(changes, count_cols))
    totals = sum_counts(
        union_by_name(activity_table.find(transaction, deltas), deltas), count_cols
    )
    activity_table.update(
        transaction,
        totals.filter("question_count > 0"),
        removed=totals.filter("question_count = 0"),
    )


def match_answers(transaction: Transaction, posts: DataFrame) -> None:
    """Join new or edited answers to their questions, and rejoin existing answers whose question is new or edited."""
    is_answer = F.col("answer_id").isNotNull()
    matched_table = KeyedTable(MATCHED_ANSWERS, ("answer_id",))
    new_questions = posts.filter(~is_answer).select(*_QUESTION_COLUMNS)
    new_answers = posts.filter(is_answer).select(*_ANSWER_COLUMNS)
    question_changes, answer_changes = run_concurrently(
        transaction.spark,
        lambda: upsert_versions(
            transaction, KNOWN_QUESTIONS, new_questions, "question_id"
        ),
        lambda: version_changes(transaction, matched_table, new_answers),
    )
    answers = answer_changes.filter(F.col("sign") > 0).select(*_ANSWER_COLUMNS)
    if transaction.has(MATCHED_ANSWERS):
        # Most new versions of a question change none of the columns joined to its answers.
        changed_questions = transaction.stage(
            net_changes(question_changes.drop(*VERSION_COLS), ["sign"])
        )
        stale_answers = matched_table.read(
            transaction, Lookup(changed_questions, "question_id")
        ).select(*_ANSWER_COLUMNS)
        answers = transaction.stage(
            union_by_name(
                answers, stale_answers.join(answers, "answer_id", "left_anti")
            )
        )

    questions = KeyedTable(KNOWN_QUESTIONS, ("question_id",)).read(
        transaction, Lookup(answers, "question_id")
    )
    questions = questions.select(
        "question_id", "tags", F.col("creation_date").alias("asked_at")
    )
    joined = HotKeys.find(answers, "question_id").join(answers, questions, "left")
    asked_at = F.col("asked_at")
    delay = F.try_subtract("creation_date", asked_at).alias("delay_seconds")
    matched_table.update(
        transaction,
        joined.select(
            *_ANSWER_COLUMNS, "tags", delay, asked_at.isNull().alias("is_orphan")
        ),
    )


def stream_post_upsert(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Ingest Q&A responses as they land, and keep the latest version of every post with its number of copies."""
    runner = StreamRunner(spark, data_dir, warehouse_dir, batches, every)
    return read_current(
        runner.run("posts", runner.follow("qa_responses"), upsert_posts), POSTS
    ).select(*_POST_COLUMNS)


def stream_tag_activity(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Maintain question and view counts per creation day and tag, accounting for retagged questions."""
    runner = StreamRunner(spark, data_dir, warehouse_dir, batches, every)
    questions = runner.follow("questions").select(*_QUESTION_COLUMNS, "view_count")
    return read_current(
        runner.run("tag_activity", questions, count_questions), TAG_ACTIVITY
    )


def stream_answer_matching(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Enrich incoming answers with their question's tags, flagging them as orphans until that question arrives."""
    runner = StreamRunner(spark, data_dir, warehouse_dir, batches, every)
    posts = union_by_name(
        runner.follow("questions").select(*_QUESTION_COLUMNS),
        runner.follow("answers").select(*_ANSWER_COLUMNS),
    )
    matched = read_current(
        runner.run("answer_matching", posts, match_answers), MATCHED_ANSWERS
    )
    return matched.select(
        "answer_id", "question_id", "tags", "delay_seconds", "is_orphan"
    )
