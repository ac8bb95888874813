"""Cluster job postings into profiles by their required skills."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.models.features import (
    build_job_features,
    aggregate_job_skills,
    build_term_hasher,
)
from skillpulse.models.store import load_model, save_model
from skillpulse.operators.ranking import top_per_group
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.warehouse import Snapshot, Transaction, Warehouse

NAME = "job_profiles"
ASSIGNMENTS = "job_profile_assignments"
PROFILES = "job_profiles"

_TOP_SKILL_COUNT = 10


def fit_profiles(transaction: Transaction, jobs: DataFrame, num_clusters: int) -> bool:
    """Fit and save a k-means model on the output of `build_job_features`.

    Identical skill sets are first merged into one weighted point. Return whether a model was fitted, which
    requires at least two distinct points.
    """
    points = transaction.stage(jobs.groupBy("terms").agg(F.count("*").alias("weight")))
    if points.count() < 2:
        return False
    k_means = KMeans(
        k=num_clusters, seed=0, weightCol="weight", predictionCol="cluster_id", tol=0.02
    )
    save_model(
        transaction,
        NAME,
        Pipeline(stages=[build_term_hasher(1 << 14), k_means]).fit(points),
    )
    return True


def assign_profiles(tables: Snapshot, jobs: DataFrame) -> DataFrame:
    """Add the saved model's `cluster_id` to the output of `build_job_features`."""
    return load_model(tables, NAME).transform(jobs).drop("features")


def describe_profiles(assignments: DataFrame, skills: DataFrame) -> DataFrame:
    """Return one row per cluster with its `job_count` and `top_skills`, most frequent first."""
    counts = skills.join(assignments, "job_id").groupBy("cluster_id", "skill").count()
    top_skills = top_per_group(
        counts, ["cluster_id"], [F.desc("count"), "skill"], _TOP_SKILL_COUNT
    )
    ranked_skills = F.sort_array(F.collect_list(F.struct("position", "skill")))["skill"]
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("job_count")
    )
    return cluster_sizes.join(
        top_skills.groupBy("cluster_id").agg(ranked_skills.alias("top_skills")),
        "cluster_id",
    )


def job_profile_clusters(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    profiles: int = 8
) -> DataFrame:
    """Cluster all postings with at least one skill into profiles, and store a summary of each profile."""
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        skills = transaction.stage(
            aggregate_job_skills(Inputs(spark, data_dir)["job_postings"]).dropna(
                subset="skill"
            )
        )
        jobs = transaction.stage(build_job_features(skills))
        if fit_profiles(transaction, jobs, profiles):
            assigned = assign_profiles(transaction, jobs)
        else:
            assigned = jobs.withColumn("cluster_id", F.lit(0))
        assignments = transaction.replace(
            ASSIGNMENTS, assigned.select("job_id", "skill_count", "cluster_id")
        ).read()
        transaction.replace(PROFILES, describe_profiles(assignments, skills))
    return assignments
