"""Reports on the tag co-occurrence graph, where two tags share an edge if they appear on the same question."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.operators.graphs import find_nearest_sources
from skillpulse.operators.page_rank import page_rank
from skillpulse.operators.posts import get_latest_questions, explode_tags
from skillpulse.runtime.scratch import materialize
from skillpulse.sources.inputs import InputDirs, Inputs


def tag_centrality(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    damping: float = 0.85,
    tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank for all non-isolated tags, weighting each edge by its question count."""
    question_tags = explode_tags(
        get_latest_questions(Inputs(spark, data_dir)["questions"], "tags")
    )
    basket_items = materialize(
        question_tags.select(
            F.col("question_id").alias("basket"), F.col("tag").alias("item")
        )
    )
    return page_rank(basket_items, damping, tolerance).withColumnsRenamed(
        {"node": "tag", "rank": "centrality"}
    )


def tag_nearest_keyword(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    """Map each tag to its nearest keyword by number of `hops`, or to null if no keyword is reachable.

    Questions with identical tags produce the same edges, so the search uses one basket per distinct `tags` value.
    """
    inputs = Inputs(spark, data_dir)
    baskets = (
        get_latest_questions(inputs["questions"], "tags")
        .groupBy("tags")
        .agg(F.min("question_id").alias("basket"), F.count("*").alias("questions"))
    )
    basket_items = materialize(
        explode_tags(baskets).select("basket", F.col("tag").alias("item"), "questions")
    )
    tag_counts = basket_items.groupBy("item").agg(
        F.sum("questions").alias("question_count")
    )
    nearest_keywords = find_nearest_sources(
        basket_items, tag_counts.filter(inputs.registry.is_keyword(F.col("item")))
    )
    return tag_counts.join(nearest_keywords, "item", "left").select(
        F.col("item").alias("tag"),
        F.col("source").alias("keyword"),
        "hops",
        "question_count",
    )
