"""Audits of the raw Q&A responses, the post logs and the tag assignment rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillpulse.defaults import RUN_TIME
from skillpulse.functions.dates import (
    timestamp_to_date,
    epoch_seconds_to_date,
    timestamp_literal,
)
from skillpulse.operators.posts import tag_question_counts
from skillpulse.operators.records import union_by_name
from skillpulse.plans.qa_curation import (
    counted_latest,
    curation_figures,
    summarise_threads,
)
from skillpulse.plans.qa_ingest import (
    POST_LOGS,
    item_defect,
    item_shapes,
    parse_responses,
    scan_items,
    warn_about_fetches,
)
from skillpulse.runtime.scratch import materialize
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.warehouse import Warehouse

LOAD_AUDIT = "qa_load_audit"


def qa_load_audit(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Count the duplicate, pruned and retained rows in both post logs, and append the metrics to the audit table."""
    inputs = Inputs(spark, data_dir)
    questions = counted_latest(inputs["questions"], "question_id", "tags")
    answers = counted_latest(inputs["answers"], "answer_id", "question_id")
    threads = summarise_threads(questions, answers, inputs.registry)
    metrics = curation_figures(threads).drop("posts_backfilled")
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        appended = transaction.append(
            LOAD_AUDIT, metrics.withColumn("run_time", timestamp_literal(run_time))
        )
    return appended.read().drop("run_time")


def qa_response_audit(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Check each raw response for a malformed body, rejected items, truncated results and a low API quota."""
    items = F.coalesce("items", F.array())
    audit = parse_responses(Inputs(spark, data_dir)["qa_responses"]).select(
        "response_id",
        "object_type",
        "deliveries",
        "status",
        F.size(items).cast("long").alias("item_count"),
        F.size(F.filter(items, lambda item: item_defect(item).isNotNull()))
        .cast("long")
        .alias("rejected_items"),
        "has_more",
        "low_quota",
    )
    audit = materialize(audit)
    warn_about_fetches(audit)
    return audit


def qa_schema_drift(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """List the fields in the raw items with their first-seen time, flagging those missing from the log schemas."""
    inputs = Inputs(spark, data_dir)
    paths = F.array_distinct(
        F.transform("fields", lambda field: F.array_join(field["path"], "."))
    )
    item_schemas = item_shapes(scan_items(inputs["qa_responses"]))
    fields = (
        item_schemas.withColumn("field_path", F.explode(paths))
        .groupBy("object_type", "field_path")
        .agg(
            F.sum("item_count").alias("item_count"),
            F.min("first_seen").alias("first_seen"),
        )
    )
    existing_cols = [
        f"{log}/{column}"
        for log in POST_LOGS
        for column in inputs.with_all_columns(log).columns
    ]
    qualified_name = F.concat_ws(
        "/", "object_type", F.translate("field_path", ".", "_")
    )
    return fields.withColumn("is_new", ~qualified_name.isin(existing_cols))


def post_arrival_delays(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Count posts by ingestion delay: the number of days between creation and first fetch.

    `share_arrived` is the cumulative share of posts. It shows how long late-arriving data affects a day's counts.
    """
    inputs = Inputs(spark, data_dir)

    def compute_delays(log: str, id_col: str) -> DataFrame:
        days_late = F.min(
            F.datediff(
                timestamp_to_date("fetched_at"), epoch_seconds_to_date("creation_date")
            )
        ).alias("days_late")
        return (
            inputs[log]
            .groupBy(id_col)
            .agg(days_late)
            .select(F.lit(log).alias("object_type"), "days_late")
        )

    posts = union_by_name(
        compute_delays("questions", "question_id"),
        compute_delays("answers", "answer_id"),
    )
    counts = posts.groupBy("object_type", "days_late").agg(
        F.count("*").alias("post_count")
    )
    window = Window.partitionBy("object_type")
    post_total = F.sum("post_count")
    return counts.withColumn(
        "share_arrived",
        post_total.over(window.orderBy("days_late")) / post_total.over(window),
    )


def tag_match_audit(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """List the keywords each tag contains and flag the assigned one, to detect false positive matches."""
    inputs = Inputs(spark, data_dir)
    tags = inputs.registry.with_main_tag(
        tag_question_counts(inputs["questions"]), "tag"
    )
    return (
        tags.withColumn("keyword", F.explode_outer("keywords"))
        .dropna(subset="keyword")
        .select(
            F.col("tag").alias("raw_tag"),
            "keyword",
            "question_count",
            (F.col("tag") == F.col("keyword")).alias("is_exact"),
            (F.size("keywords") - 1).alias("rivals"),
            (F.col("main_tag") == F.col("keyword")).alias("is_assigned"),
        )
    )
