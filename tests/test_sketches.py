"""Tests that compare sketch estimates with exact results on lakes large enough to force approximation."""

from datetime import date
from itertools import combinations
from random import Random

import pytest

from skillpulse.reports.sketches import (
    JOB_SKETCHES,
    approx_community_overlap,
    approx_distinct_jobs,
    approx_frequent_tags,
    approx_salary_quantiles,
)
from tests.samples import make_answer, make_posting, question, make_registry_rows
from tests.support import assert_rows_equal, sql_rows, write_lake


@pytest.fixture(scope="module")
def crowded_lake(tmp_path_factory):
    rng = Random(5)
    tags = ["{go}", "{sql}", "{go,sql}"] + [
        f"{{t{int(rng.paretovariate(0.5))},rare{n}}}" for n in range(30_000)
    ]
    return write_lake(
        tmp_path_factory.mktemp("crowded"),
        tech_registry=make_registry_rows("Go", "SQL", "Unused"),
        job_postings=[
            make_posting(
                f"j{rng.randrange(40_000)}",
                "Go",
                f"0{4 + n % 2}-0{1 + n % 3}",
                rng.lognormvariate(11, 0.3),
            )
            for n in range(60_000)
        ],
        questions=[question(n, text) for n, text in enumerate(tags)],
        answers=[
            make_answer(n, n % 3, owner_user_id=rng.randrange(80_000))
            for n in range(90_000)
        ],
    )


@pytest.fixture(params=["odd_lake", "crowded_lake", "empty_lake"])
def lake(request):
    return request.getfixturevalue(request.param)


def test_distinct_jobs(spark, lake, warehouse, warehouse_dir):
    exact = sql_rows(
        lake,
        """SELECT technology, period, count(*), count(DISTINCT job_id)
           FROM (SELECT *, unnest([strftime(request_date, '%Y-%m'), 'ALL']) AS period FROM job_postings)
           WHERE technology IS NOT NULL GROUP BY ALL""",
    )
    estimates = approx_distinct_jobs(spark, lake, warehouse_dir=warehouse_dir).collect()
    for row, (*group, job_count) in zip(sorted(estimates), sorted(exact), strict=True):
        assert list(row[:3]) == group and row.jobs_estimate == pytest.approx(
            job_count, rel=0.05, abs=2
        )
    assert warehouse.read(JOB_SKETCHES).filter("length(jobs) > 8300").isEmpty()


def test_incremental_run_reuses_stored_sketches_for_earlier_days(
    spark, tmp_path, warehouse_dir
):
    april_lake = write_lake(
        tmp_path / "april",
        job_postings=[make_posting(job_id, "Go", "04-30") for job_id in "ab"],
    )
    may_lake = write_lake(
        tmp_path / "may",
        job_postings=[make_posting(job_id, "Go", "05-01") for job_id in "bc"],
    )
    approx_distinct_jobs(spark, april_lake, warehouse_dir=warehouse_dir)
    estimates = approx_distinct_jobs(
        spark, may_lake, warehouse_dir=warehouse_dir, since=date(2022, 5, 1)
    )
    assert_rows_equal(
        estimates.drop("technology"),
        [("2022-04", 2, 2), ("2022-05", 2, 2), ("ALL", 4, 3)],
    )


def test_salary_quantiles(spark, lake):
    exact = sql_rows(
        lake,
        """SELECT skill, strftime(day, '%Y-%m'), list(salary ORDER BY salary)
           FROM $skill_postings WHERE salary IS NOT NULL GROUP BY ALL""",
    )
    estimates = approx_salary_quantiles(spark, lake).collect()
    for row, (skill, period, salaries) in zip(
        sorted(estimates), sorted(exact), strict=True
    ):
        size = len(salaries)
        assert row[:3] == (skill, period, size)
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            assert estimate in [
                value
                for n, value in enumerate(salaries, 1)
                if abs(n - quantile * size) <= size / 100 + 1
            ]


def test_frequent_tags(spark, lake):
    exact = dict(
        sql_rows(lake, "SELECT tag, count(*) FROM $question_tags GROUP BY tag")
    )
    keywords = dict(sql_rows(lake, "SELECT * FROM $tracked_keywords"))
    total_count = sum(exact.values())
    estimates = approx_frequent_tags(spark, lake).collect()
    assert {row.tag for row in estimates} >= {
        tag for tag, count in exact.items() if count >= total_count * 0.001
    }
    for tag, estimate, is_tracked in estimates:
        assert abs(estimate - exact[tag]) <= total_count * 0.0005 <= exact[
            tag
        ] and is_tracked == (tag in keywords)


def test_community_overlap(spark, lake):
    exact = sql_rows(
        lake,
        """SELECT keyword, list(a.owner_user_id) FROM $tracked_keywords
           LEFT JOIN $keyword_questions USING (keyword) LEFT JOIN $answer_dedup a USING (question_id) GROUP BY ALL""",
    )
    users = {keyword: set(owners) - {None} for keyword, owners in exact}
    estimates = sorted(approx_community_overlap(spark, lake).collect())
    assert [row[:2] for row in estimates] == list(combinations(sorted(users), 2))
    for left, right, est_union, est_overlap in estimates:
        union = len(users[left] | users[right])
        overlap = len(users[left] & users[right])
        assert (est_union, est_overlap) == pytest.approx(
            (union, overlap), abs=max(2, union * 0.06)
        ) and est_overlap <= est_union
