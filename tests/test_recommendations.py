"""Tests for recommendation scoring when a job's skills have many association rules."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from skillpulse.models import recommendations
from skillpulse.models.recommendations import fit_recommender, recommend
from tests.support import assert_rows_equal, make_df


def make_skills_df(spark, jobs: list[set[str]]):
    rows = [(job_id, skill) for job_id, skills in enumerate(jobs) for skill in skills]
    return make_df(spark, rows, "job_id long, skill string")


def get_recommendations(
    warehouse, train_jobs: list[set[str]], query_jobs: list[set[str]]
):
    with warehouse.transaction() as transaction:
        fit_recommender(transaction, make_skills_df(warehouse.spark, train_jobs))
    return recommend(warehouse.snapshot(), make_skills_df(warehouse.spark, query_jobs))


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_frequent_skill_rules_are_not_shuffled_per_job(warehouse):
    top_skills = [f"s{n}" for n in range(5)]
    train_jobs = [{"java", f"s{n}"} for n in range(500) for _ in range(max(7 - n, 2))]
    actual = get_recommendations(
        warehouse, train_jobs, [{"java", f"new{n}"} for n in range(400)]
    )
    assert_rows_equal(actual, [(job_id, top_skills) for job_id in range(400)])
    assert (
        0
        < count_shuffled_rows(actual._jdf.queryExecution().executedPlan())
        < 400 * 500 / 10
    )


@pytest.mark.parametrize("tile_size", [100, 100_000])
def test_ranking_matches_brute_force_for_any_tile_size(
    spark, warehouse, monkeypatch, tile_size
):
    monkeypatch.setattr(recommendations, "TILE_SKILLS", tile_size)
    monkeypatch.setattr(recommendations, "TILE_RULES", tile_size)
    rng = random.Random(2)
    names = [f"s{n}" for n in range(80)]
    weights = [1 / rank for rank in range(1, 81)]
    jobs = [set(rng.choices(names, weights, k=rng.randint(1, 8))) for _ in range(500)]
    train_jobs = jobs[:300]
    query_jobs = [*jobs[300:], *({name} for name in names), {"unheard of"}]

    counts = Counter(skill for skills in train_jobs for skill in skills)
    pair_counts = Counter(
        pair for skills in train_jobs for pair in permutations(skills, 2)
    )
    by_popularity = sorted(counts, key=lambda skill: (-counts[skill], skill))
    skill_hashes = dict(
        make_skills_df(spark, [set(names)])
        .select("skill", F.xxhash64("skill"))
        .collect()
    )

    def get_top_skills(job_skills: set[str]) -> list[str]:
        def sort_key(candidate: str) -> tuple:
            score = sum(
                pair_counts[s, candidate] / (counts[s] + 5)
                for s in job_skills
                if pair_counts[s, candidate] >= 2
            )
            return (
                -round(score, 9),
                min(by_popularity.index(candidate), len(job_skills) + 5),
                skill_hashes[candidate],
            )

        return sorted(counts.keys() - job_skills, key=sort_key)[:5]

    assert_rows_equal(
        get_recommendations(warehouse, train_jobs, query_jobs),
        enumerate(map(get_top_skills, query_jobs)),
    )


def test_job_with_many_skills_boosts_skill_ranked_low_by_rules(warehouse):
    strong_rule_jobs = [{"java", f"s{n}"} for n in range(8) for _ in range(3)]
    large_skill_set = {"java", "lifted", *(f"w{n}" for n in range(70))}
    popular_skill_jobs = [{f"w{n}"} for n in range(20) for _ in range(5)]
    train_jobs = [
        *strong_rule_jobs,
        *popular_skill_jobs,
        *[{"java", "lifted"}, large_skill_set] * 2,
    ]
    assert (
        get_recommendations(warehouse, train_jobs, [{"java"}]).first().recommended[0]
        == "lifted"
    )
