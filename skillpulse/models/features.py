"""Feature engineering. Each model input is an array of `terms` that is hashed into a fixed-size vector."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.functions.salary import salary_or_null
from skillpulse.functions.text import empty_to_null, normalize_skill_name

# Hash skills into this many buckets before collecting them, to bound the size of each job's array.
_SKILL_HASH_BUCKETS = 1 << 17


def build_term_hasher(num_features: int) -> HashingTF:
    """Build a hasher from `terms` to binary `features`. Feature hashing avoids collecting a vocabulary."""
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )


def aggregate_job_skills(postings: DataFrame) -> DataFrame:
    """Return the maximum `salary` and the `first_seen` time per job and skill. Missing skills are grouped as null."""
    return postings.groupBy(
        "job_id", empty_to_null(normalize_skill_name("technology")).alias("skill")
    ).agg(
        F.max(salary_or_null()).alias("salary"),
        F.min("request_date").alias("first_seen"),
    )


def build_job_features(job_skills: DataFrame) -> DataFrame:
    """Roll up the output of `aggregate_job_skills` to one row per job.

    Each row has the hashed skills as `terms`, plus `skill_count`, `salary` and `first_seen`.
    """
    skill = F.col("skill")
    skill_bucket = F.when(
        skill.isNotNull(), F.pmod(F.xxhash64(skill), F.lit(_SKILL_HASH_BUCKETS))
    )
    return job_skills.groupBy("job_id").agg(
        F.sort_array(F.collect_set(skill_bucket)).alias("terms"),
        F.count(skill).cast("int").alias("skill_count"),
        F.max("salary").alias("salary"),
        F.min("first_seen").alias("first_seen"),
    )


def tokenize_title(title: Column | str) -> Column:
    """Split a title into lowercase tokens, preserving names such as 'c#', '.net' and 'node.js'. Never returns null."""
    text = F.regexp_replace(F.lower(F.coalesce(title, F.lit(""))), r"&#?\w+;", " ")
    return F.regexp_extract_all(text, F.lit(r"(?:\.?[\p{L}\p{N}]++)++[#+]*"), 0)
