"""Tests for jobs with very large skill sets, whose skill pairs must not be materialized."""

import random
from collections import Counter

from skillpulse.models.recommendations import (
    RULES,
    fit_recommender,
    recommend,
    skill_recommendations,
)
from skillpulse.reports.skill_network import technology_stacks
from tests.samples import make_posting
from tests.support import assert_rows_equal, make_df, write_lake


def test_handles_two_jobs_sharing_fifty_thousand_skills(
    spark, tmp_path, warehouse, warehouse_dir
):
    wide_postings = [
        make_posting(job_id, f"s{i:05}", "05-01")
        for job_id in "ab"
        for i in range(50_000)
    ]
    other_postings = [make_posting(job_id, "popular", "05-01") for job_id in "cde"]
    other_postings += [
        make_posting("new", skill, "06-02") for skill in ("s00000", "s40000")
    ]
    lake = write_lake(tmp_path / "lake", job_postings=wide_postings + other_postings)

    stacks_df = (
        technology_stacks(spark, lake).groupBy("stack_name", "stack_size").count()
    )
    assert_rows_equal(stacks_df, [("s00000", 50_000, 50_000), ("popular", 1, 1)])
    recommendations_df = skill_recommendations(spark, lake, warehouse_dir=warehouse_dir)
    assert_rows_equal(
        recommendations_df, [("new", "s00000", [f"s0000{i}" for i in range(5)], True)]
    )
    assert warehouse.read(RULES).isEmpty()


def test_wide_job_recommendations_match_pairwise_rule_scores(spark, warehouse):
    rng = random.Random(4)
    train_jobs = [
        set(rng.sample(range(160), size)) for size in [70, 90, 120, *[6] * 40]
    ]
    query_jobs = [set(rng.sample(range(160), 4)) for _ in range(25)]
    skill_counts = Counter(skill for skills in train_jobs for skill in skills)

    def make_job_skills_df(skill_sets: list[set]):
        rows = [
            (job_id, str(skill))
            for job_id, skills in enumerate(skill_sets)
            for skill in skills
        ]
        return make_df(spark, rows, "job_id long, skill string")

    def score(query_skills: set, candidate: int) -> float:
        return round(
            sum(
                1 / (skill_counts[s] + 5)
                for skills in train_jobs
                if candidate in skills
                for s in query_skills & skills
            ),
            8,
        )

    with warehouse.transaction() as transaction:
        fit_recommender(transaction, make_job_skills_df(train_jobs), min_rule_jobs=1)
    for job_id, recommendations in recommend(
        warehouse.snapshot(), make_job_skills_df(query_jobs)
    ).collect():
        expected_scores = sorted(
            (
                score(query_jobs[job_id], skill)
                for skill in skill_counts.keys() - query_jobs[job_id]
            ),
            reverse=True,
        )
        assert [
            score(query_jobs[job_id], int(skill)) for skill in recommendations
        ] == expected_scores[:5]
