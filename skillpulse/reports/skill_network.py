"""Skill co-occurrence in job postings. A job's skills are the union across all its snapshots."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.operators.graphs import connected_components
from skillpulse.operators.pairs import pair_counts, group_equivalent_items
from skillpulse.operators.postings import job_skills, skill_counts
from skillpulse.operators.skew import HotKeys
from skillpulse.runtime.scratch import materialize
from skillpulse.runtime.session import get_shuffle_partitions
from skillpulse.sources.inputs import InputDirs, Inputs

MIN_SHARED_JOBS = 2


def count_skill_pairs(skills: DataFrame, min_jobs: int = MIN_SHARED_JOBS) -> DataFrame:
    """Count the pairs shared by at least `min_jobs` jobs in the materialized `job_skills`, with per-skill counts."""
    counts = materialize(skill_counts(skills))
    basket_items = skills.select(
        F.col("job_id").alias("basket"), F.col("skill").alias("item")
    )
    pairs = pair_counts(basket_items, min_jobs).toDF("skill_a", "skill_b", "jobs_both")
    joined = pairs.join(counts.toDF("skill_a", "jobs_a"), "skill_a").join(
        counts.toDF("skill_b", "jobs_b"), "skill_b"
    )
    jobs_either = F.col("jobs_a") + F.col("jobs_b") - F.col("jobs_both")
    return joined.select(
        "skill_a",
        "skill_b",
        "jobs_both",
        "jobs_a",
        "jobs_b",
        jobs_either.alias("jobs_either"),
    )


def technology_pairs(
    spark: SparkSession, data_dir: InputDirs, *, min_jobs: int = MIN_SHARED_JOBS
) -> DataFrame:
    """Find co-occurring skill pairs and compute their lift and Jaccard similarity."""
    skills = _materialize_job_skills(spark, data_dir)
    jobs_both = F.col("jobs_both")
    total_jobs = skills.agg(F.count_distinct("job_id")).scalar()
    lift = (
        jobs_both.cast("double")
        * total_jobs
        / (F.col("jobs_a").cast("double") * F.col("jobs_b"))
    )
    metrics = {"lift": lift, "jaccard": jobs_both / F.col("jobs_either")}
    return count_skill_pairs(skills, min_jobs).withColumns(metrics).drop("jobs_either")


def technology_stacks(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    min_jobs: int = MIN_SHARED_JOBS,
    min_overlap_percent: int = 15
) -> DataFrame:
    """Cluster skills into stacks, each named after its first skill.

    Stacks are connected components, where an edge requires at least `min_jobs` shared jobs and a Jaccard similarity
    of at least `min_overlap_percent`. Skills with identical job sets are collapsed into one node before pairing, so
    the cost for jobs that share a long skill list is linear in its length.
    """
    skills = _materialize_job_skills(spark, data_dir)
    nodes = group_equivalent_items(skills.toDF("basket", "item")).toDF(
        "skill", "job_count", "node"
    )
    can_link = (F.col("job_count") >= min_jobs) & F.lit(min_overlap_percent <= 100)
    collapsed = materialize(
        skills.join(
            nodes.filter(can_link & (F.col("skill") == F.col("node"))),
            "skill",
            "left_semi",
        )
    )
    is_edge = F.col("jobs_both") * 100 >= F.col("jobs_either") * min_overlap_percent
    edges = (
        count_skill_pairs(collapsed, min_jobs)
        .filter(is_edge)
        .select("skill_a", "skill_b")
    )
    components = connected_components(edges.toDF("item_a", "item_b"))

    stack_name = F.when(can_link, F.coalesce("component", "node")).otherwise(
        F.col("skill")
    )
    stacks = materialize(
        nodes.join(components, "node", "left").withColumn("stack_name", stack_name)
    )
    sizes = stacks.groupBy("stack_name").agg(F.count("*").alias("stack_size"))
    return (
        HotKeys.find(stacks, "stack_name")
        .join(stacks, sizes)
        .select("skill", "stack_name", "stack_size", "job_count")
    )


def frequent_skill_sets(
    spark: SparkSession, data_dir: InputDirs, *, min_jobs: int = 5, min_percent: int = 1
) -> DataFrame:
    """Find all skill sets, of any size, that appear in at least `min_jobs` jobs and `min_percent` percent of jobs.

    Infrequent skills cannot be part of a frequent itemset, so they are pruned before the baskets are built. This
    bounds basket size by the number of frequent skills, which does not grow with the lake.
    """
    skills = _materialize_job_skills(spark, data_dir)
    total_jobs = skills.select("job_id").distinct().count()
    threshold = max(min_jobs, (total_jobs * min_percent + 99) // 100)
    frequent = materialize(skill_counts(skills).filter(F.col("job_count") >= threshold))
    frequent_skill = F.when(F.col("job_count").isNotNull(), F.col("skill"))
    baskets = (
        skills.join(frequent, "skill", "left")
        .groupBy("job_id")
        .agg(F.collect_list(frequent_skill).alias("items"))
    )

    # FPGrowth uses ceil(min_support * total_jobs). Subtract 0.5 so floating-point error cannot raise the threshold.
    min_support = (threshold - 0.5) / max(total_jobs, threshold)
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=get_shuffle_partitions(spark))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.select(
        F.sort_array("items").alias("skills"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("job_count"),
        F.try_divide("freq", F.lit(total_jobs)).alias("support"),
    )


def _materialize_job_skills(spark: SparkSession, data_dir: InputDirs) -> DataFrame:
    return materialize(job_skills(Inputs(spark, data_dir)["job_postings"]))
