"""Incrementally update daily tag mention counts for late-arriving and retagged questions.

The counted version of each question is stored alongside the counts. A newer version retracts the old version's
mentions and adds its own. Only day partitions with a net change are rewritten.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.defaults import RUN_DAY, START_DAY
from skillpulse.functions.dates import Period, timestamp_literal
from skillpulse.operators.posts import VERSION_COLS, get_latest_questions
from skillpulse.plans.incremental import (
    KeyedTable,
    add_to_counts,
    read_current,
    upsert_versions,
)
from skillpulse.plans.staging import mention_counts, with_each_mention
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.warehouse import Transaction, Warehouse

TAG_MENTIONS = "tag_mentions"
COUNTED_VERSIONS = "tag_mention_versions"


def ensure_mention_counts(
    transaction: Transaction, questions: DataFrame, period: Period
) -> None:
    """Adjust the stored counts to cover `period`. They are built from `questions` only if none exist yet."""
    stored_range = transaction.notes.get(TAG_MENTIONS)
    requested_range = {
        "first_day": str(period.first_day),
        "last_day": str(period.last_day),
    }
    if stored_range == requested_range:
        return
    if stored_range is None:
        KeyedTable(COUNTED_VERSIONS, ("question_id",)).replace(
            transaction, get_latest_questions(questions)
        )
        transaction.replace(
            TAG_MENTIONS,
            mention_counts(read_current(transaction, COUNTED_VERSIONS), period),
            "day",
        )
    else:
        previous_period = Period(
            **{bound: date.fromisoformat(day) for bound, day in stored_range.items()}
        )
        is_in_period = period.holds_epoch("creation_date")
        affected = read_current(transaction, COUNTED_VERSIONS).filter(
            is_in_period != previous_period.holds_epoch("creation_date")
        )
        _apply_count_changes(
            transaction,
            affected.withColumn("sign", F.when(is_in_period, 1).otherwise(-1)),
        )
    transaction.record(TAG_MENTIONS, **requested_range)


def refresh_mentions(
    transaction: Transaction, incoming: DataFrame, period: Period
) -> DataFrame:
    """Apply incoming question rows to the stored counts and return the counts that changed."""
    before = transaction.read(TAG_MENTIONS).withColumnRenamed(
        "mentions", "mentions_before"
    )
    changes = upsert_versions(transaction, COUNTED_VERSIONS, incoming, "question_id")
    days = _apply_count_changes(
        transaction, changes.filter(period.holds_epoch("creation_date"))
    )
    after = transaction.read(TAG_MENTIONS, days).withColumnRenamed(
        "mentions", "mentions_after"
    )
    comparison = (
        before.filter(F.col("day").isin(days))
        .join(after, ["day", "raw_tag"], "full")
        .fillna(0)
    )
    return comparison.filter(F.col("mentions_before") != F.col("mentions_after"))


def tag_staging_late_refresh(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    start_day: date = START_DAY,
    run_day: date = RUN_DAY,
    fetched_since: datetime = datetime(2022, 6, 24),
) -> DataFrame:
    """Update the daily mention counts with questions fetched at or after `fetched_since` and return the changes.

    On the first run, the initial counts are built from the rows fetched before that time.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    period = Period.until(start_day, run_day)
    questions = Inputs(spark, data_dir)["questions"].select(
        "question_id", "tags", "creation_date", *VERSION_COLS
    )
    is_late = F.col("fetched_at") >= timestamp_literal(fetched_since)
    with warehouse.transaction() as transaction:
        ensure_mention_counts(transaction, questions.filter(~is_late), period)
    with warehouse.transaction() as transaction:
        return refresh_mentions(transaction, questions.filter(is_late), period)


def _apply_count_changes(transaction: Transaction, changes: DataFrame) -> list[date]:
    deltas = with_each_mention(changes).select(
        "day", "raw_tag", F.col("sign").alias("mentions")
    )
    return add_to_counts(transaction, TAG_MENTIONS, deltas, ["mentions"], "day")
