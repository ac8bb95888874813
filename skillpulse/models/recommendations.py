"""Recommend additional skills for a given set of skills.

The model consists of skill-to-skill association rules and a popularity ranking, used as a fallback when the rules
yield too few candidates. A wide job (one with very many skills) would generate too many rules to materialize, so
the model stores its job-skill membership instead and propagates scores through it at prediction time.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.defaults import HOLDOUT_DAY
from skillpulse.functions.dates import timestamp_literal
from skillpulse.models.features import aggregate_job_skills
from skillpulse.models.rule_tiles import SCORE_DECIMALS, score_top_candidates
from skillpulse.models.store import report_quality
from skillpulse.operators.graphs import symmetrize_edges
from skillpulse.operators.pairs import split_by_width, group_equivalent_items
from skillpulse.operators.postings import skill_counts
from skillpulse.operators.ranking import numbered, top_per_group
from skillpulse.operators.records import union_by_name
from skillpulse.operators.skew import HotKeys
from skillpulse.runtime.session import run_concurrently
from skillpulse.runtime.shuffle_files import short_lived_shuffles
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.warehouse import Snapshot, Transaction, Warehouse

NAME = "skill_recommendations"
RULES = "skill_rules"
POPULARITY = "skill_popularity"
WIDE_JOBS = "skill_wide_jobs"
WIDE_SKILLS = "skill_wide_skills"

# A rule's confidence is the fraction of a skill's jobs that also list the partner skill. This pseudo-count is
# added to the denominator, so that chance co-occurrences with a rare skill do not dominate.
_PRIOR_JOBS = 5

# Approximate limits on the job-skill rows and rules that a task holds in memory at once.
TILE_SKILLS = 100_000
TILE_RULES = 500_000


def fit_recommender(
    transaction: Transaction, skills: DataFrame, min_rule_jobs: int = 2
) -> None:
    """Fit and save the model from materialized `(job_id, skill)` rows. `min_rule_jobs` is a rule's minimum support."""
    counts = transaction.stage(skill_counts(skills))
    pairs, wide_jobs = split_by_width(
        skills.select("job_id", "skill").toDF("basket", "item")
    )
    weight = 1 / (F.col("job_count") + _PRIOR_JOBS)

    def write_rules() -> None:
        directed = symmetrize_edges(
            pairs.filter(F.col("together") >= min_rule_jobs)
        ).toDF("together", "skill", "partner")
        confidence = (F.col("together") * weight).alias("confidence")
        transaction.replace(
            RULES, directed.join(counts, "skill").select("skill", "partner", confidence)
        )

    def write_wide_jobs() -> None:
        """Write the wide job tables. Skills that occur in exactly the same wide jobs share a `twin` group ID.

        Each group occupies a contiguous range of positions, most popular skill first.
        """
        transaction.record(WIDE_JOBS, any=wide_jobs is not None)
        if wide_jobs is not None:
            skill_groups = (
                group_equivalent_items(wide_jobs)
                .withColumnRenamed("item", "skill")
                .join(counts, "skill")
            )
            ranked = numbered(
                skill_groups, ["twin", F.desc("job_count"), "skill"]
            ).withColumn("weight", weight)
            ranked = transaction.replace(
                WIDE_SKILLS, ranked.select("skill", "twin", "position", "weight")
            ).read()
            ranges = ranked.groupBy("twin").agg(
                F.min("position").alias("first"), F.max("position").alias("last")
            )
            transaction.replace(
                WIDE_JOBS,
                wide_jobs.select("basket", F.col("item").alias("twin")).join(
                    ranges, "twin"
                ),
            )

    run_concurrently(
        transaction.spark,
        write_rules,
        write_wide_jobs,
        lambda: transaction.replace(
            POPULARITY, numbered(counts, [F.desc("job_count"), "skill"])
        ),
    )


def _score_by_rules(tables: Snapshot, known_skills: DataFrame, count: int) -> DataFrame:
    """Sum rule confidences per job for the candidates that could rank in its top `count`.

    A common skill has a rule for nearly every other, so joining jobs to rules would explode the row count. Instead,
    each block of jobs is cogrouped with each shard of rules to form a tile. Rules are sharded by partner, so the
    sums within a tile are complete.
    """
    rules = tables.read(RULES)
    partners = tables.read(POPULARITY).select("skill", "position")
    if tables.notes[WIDE_JOBS]["any"]:
        partners = partners.join(
            tables.read(WIDE_SKILLS).select("skill", "twin"), "skill", "left"
        )
    else:
        partners = partners.withColumn("twin", F.lit(None).cast("string"))
    num_blocks = max(
        known_skills.count() // TILE_SKILLS + 1,
        tables.spark.sparkContext.defaultParallelism,
    )
    num_shards = rules.count() // TILE_RULES + 1

    block_skills = known_skills.select(
        F.pmod(F.xxhash64("job_id"), F.lit(num_blocks)).alias("block"),
        "job_id",
        "skill",
    )
    block_rules = (
        block_skills.select("block", "skill")
        .distinct()
        .join(
            rules.join(partners.withColumnRenamed("skill", "partner"), "partner"),
            "skill",
        )
        .withColumn("lot", F.xxhash64("partner"))
        .withColumn("shard", F.pmod("lot", F.lit(num_shards)))
    )
    block_skills = block_skills.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1).cast("long")))
    )
    # Both sides derive from `known_skills`. Re-alias the columns to avoid ambiguous references.
    block_skills, block_rules = (
        df.toDF(*df.columns).groupBy("block", "shard")
        for df in (block_skills, block_rules)
    )
    schema = known_skills.select(
        "job_id", "skill", F.lit(0.0).alias("confidence")
    ).schema.toNullable()
    return block_skills.cogroup(block_rules).applyInArrow(
        lambda jobs, tile_rules: score_top_candidates(jobs, tile_rules, count), schema
    )


def _score_by_wide_jobs(
    tables: Snapshot, known_skills: DataFrame, other_candidates: DataFrame, count: int
) -> DataFrame:
    """Compute the confidence that wide jobs contribute to `other_candidates` and any skill that could outrank them.

    All skills in a `twin` group get the same contribution, so apart from `other_candidates`, only the first few
    in each group can reach the top `count`.
    """
    skills = tables.read(WIDE_SKILLS)
    jobs = tables.read(WIDE_JOBS)
    total_weight = F.sum("weight").alias("weight")
    source_weights = (
        known_skills.join(skills, "skill").groupBy("job_id", "twin").agg(total_weight)
    )
    basket_weights = (
        source_weights.join(jobs, "twin").groupBy("job_id", "basket").agg(total_weight)
    )
    scores = (
        basket_weights.join(jobs, "basket")
        .groupBy("job_id", "twin", "first", "last")
        .agg(total_weight)
    )

    positions = F.explode(
        F.sequence("first", F.least("last", F.col("first") + F.col("count") + count))
    ).alias("position")
    top_skills = (
        scores.join(known_skills.groupBy("job_id").count(), "job_id")
        .select("job_id", positions)
        .join(skills, "position")
    )
    candidates = (
        union_by_name(top_skills, other_candidates.join(skills, "skill"))
        .select("job_id", "skill", "twin")
        .distinct()
    )
    return candidates.join(scores, ["job_id", "twin"]).select(
        "job_id", "skill", F.col("weight").alias("confidence")
    )


def recommend(
    tables: Snapshot, known_skills: DataFrame, count: int = 5, use_rules: bool = True
) -> DataFrame:
    """Return the saved model's top `count` `recommended` skills per job, best first, given `(job_id, skill)` rows.

    A candidate's score is the sum of its rule confidences. Without rules, candidates are ranked by popularity only.
    """
    # Fetch enough popular skills that `count` remain after excluding the job's known skills.
    positions = known_skills.groupBy("job_id").agg(
        F.explode(F.sequence(F.lit(1), F.count("*") + count)).alias("position")
    )
    signals = [
        known_skills.select(
            "job_id",
            "skill",
            F.lit(True).alias("is_known"),
            F.lit(0.0).alias("confidence"),
        ),
        positions.join(tables.read(POPULARITY), "position").select(
            "job_id", "skill", "position"
        ),
    ]
    if use_rules:
        signals.append(_score_by_rules(tables, known_skills, count))
        if tables.notes[WIDE_JOBS]["any"]:
            signals.append(
                _score_by_wide_jobs(
                    tables,
                    known_skills,
                    union_by_name(*signals).select("job_id", "skill"),
                    count,
                )
            )
    candidates = (
        union_by_name(*signals)
        .groupBy("job_id", "skill")
        .agg(
            F.round(F.sum("confidence"), SCORE_DECIMALS).alias("score"),
            F.min("position").alias("popularity"),
            F.count("is_known").alias("known"),
        )
    )
    sort_order = [
        F.desc_nulls_last("score"),
        F.asc_nulls_last("popularity"),
        F.xxhash64("skill"),
    ]
    top_candidates = top_per_group(
        candidates.filter(F.col("known") == 0), ["job_id"], sort_order, count
    )
    ranked_skills = F.sort_array(F.collect_list(F.struct("position", "skill")))["skill"]
    return top_candidates.groupBy("job_id").agg(ranked_skills.alias("recommended"))


def evaluate_held_out_skills(
    tables: Snapshot, held_out: DataFrame, count: int, use_rules: bool = True
) -> DataFrame:
    """Run a leave-one-out evaluation: withhold each job's `hidden_skill` and set `is_hit` if it is recommended."""
    skill = F.col("skill")
    hidden_skill = F.col("hidden_skill")
    recommendations = recommend(
        tables, held_out.filter(skill != hidden_skill), count, use_rules
    )
    return (
        held_out.filter(skill == hidden_skill)
        .join(recommendations, "job_id", "left")
        .select(
            "job_id",
            hidden_skill,
            F.coalesce("recommended", F.array()).alias("recommended"),
        )
        .withColumn("is_hit", F.array_contains("recommended", hidden_skill))
    )


def skill_recommendations(
    spark: SparkSession,
    data_dir: InputDirs,
    *,
    warehouse_dir: str | None = None,
    holdout_day: date = HOLDOUT_DAY,
    count: int = 5,
) -> DataFrame:
    """Train on postings first seen before `holdout_day`, then evaluate on one withheld skill per later posting."""
    with short_lived_shuffles(spark), Warehouse(
        spark, warehouse_dir
    ).transaction() as transaction:
        job_skills = transaction.stage(
            aggregate_job_skills(Inputs(spark, data_dir)["job_postings"]).drop("salary")
        )
        jobs = job_skills.groupBy("job_id").agg(
            (F.min("first_seen") < timestamp_literal(holdout_day)).alias("trains"),
            F.when(F.count("skill") > 1, F.min("skill")).alias("hidden_skill"),
        )
        non_null_skills = job_skills.select("job_id", "skill").dropna()
        skills = transaction.stage(
            HotKeys.find(non_null_skills, "job_id").join(non_null_skills, jobs)
        )
        fit_recommender(transaction, skills.filter("trains"))

        held_out = skills.filter(~F.col("trains"))
        results, baseline = run_concurrently(
            spark,
            lambda: transaction.replace(
                NAME, evaluate_held_out_skills(transaction, held_out, count)
            ).read(),
            lambda: _hit_rate(
                evaluate_held_out_skills(transaction, held_out, count, use_rules=False)
            ),
        )
        report_quality(transaction, NAME, "hit rate", _hit_rate(results), baseline)
    return results


def _hit_rate(results: DataFrame) -> float | None:
    return results.agg(F.avg(F.col("is_hit").cast("int"))).first()[0]
