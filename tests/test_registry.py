"""Tests for updating the technology registry and matching rows against it."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from skillpulse.jobs import find_jobs
from skillpulse.operators import registry as registry_module
from skillpulse.operators.registry import Registry
from skillpulse.plans.registry import REGISTRY, registry_catchup, registry_update
from skillpulse.sources.schemas import TECH_REGISTRY
from tests.samples import at, make_posting, make_registry_rows
from tests.support import (
    assert_rows_equal,
    make_df,
    physical_plan,
    sql_rows,
    write_lake,
)


@pytest.fixture
def large_registries(monkeypatch):
    """Lower the inline limit so that small test registries use the join code path."""
    monkeypatch.setattr(registry_module, "INLINE_LIMIT", 1)


def test_main_tag_is_first_matching_keyword(spark):
    registry = Registry(
        make_df(spark, make_registry_rows("", "SQL", "Python", "a%b"), TECH_REGISTRY)
    )
    expected = {
        "python-sqlalchemy": "sql",
        "javascript-sql": "javascript",
        "rxjava": "java",
        "axb": "not_in_top_10",
    }
    tags = make_df(spark, [(tag,) for tag in expected], "tag string")
    assert (
        dict(registry.with_main_tag(tags, "tag").select("tag", "main_tag").collect())
        == expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "registry_update",
        "tag_match_audit",
        "interest_response_audit",
        "ad_survival",
        "stream_trailing_interest",
    ],
)
def test_registry_above_inline_limit_matches_reference_sql(
    spark, odd_lake, large_registries, name
):
    assert_rows_equal(
        find_jobs()[name](spark, odd_lake), sql_rows(odd_lake, f"SELECT * FROM ${name}")
    )


def test_large_registry_does_not_force_broadcast(
    spark, large_registries, session_settings
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    registry = Registry(
        make_df(spark, make_registry_rows("Java", "SQL"), TECH_REGISTRY)
    )
    tags = make_df(spark, [("mysql",)], "tag string").filter(
        registry.is_keyword(F.col("tag"))
    )
    assert "Broadcast" not in physical_plan(registry.with_main_tag(tags, "tag"))


def test_registry_is_append_only_and_keeps_initial_counts(
    spark, tmp_path, warehouse_dir
):
    postings = [
        make_posting(f"j{n}", name, "04-25")
        for n, name in enumerate(["Rust"] * 3 + ["Java"] * 2 + ["Go"])
    ]
    lake = write_lake(
        tmp_path / "lake",
        job_postings=postings,
        tech_registry=make_registry_rows("Java", "SQL"),
    )
    existing_rows = [
        ("Java", at("04-01"), 1000, False, 1),
        ("SQL", at("04-01"), 999, False, 2),
    ]
    first_run = registry_update(
        spark, lake, warehouse_dir=warehouse_dir, run_time=at("05-01"), top_k=2
    )
    assert_rows_equal(first_run, [*existing_rows, ("Rust", at("05-01"), 3, True, 3)])
    second_run = registry_update(
        spark, lake, warehouse_dir=warehouse_dir, run_time=at("05-02"), top_k=2
    )
    assert_rows_equal(second_run, [*existing_rows, ("Rust", at("05-01"), 3, False, 3)])


def test_registry_catchup_resumes_after_failure(
    spark, odd_lake, warehouse_dir, stopping_at
):
    registry_catchup(
        spark, odd_lake, warehouse_dir=warehouse_dir, last_day=date(2022, 4, 20)
    )
    with stopping_at(REGISTRY):
        registry_catchup(spark, odd_lake, warehouse_dir=warehouse_dir)
    resumed = registry_catchup(
        spark, odd_lake, warehouse_dir=warehouse_dir, first_day=date(2022, 4, 21)
    )
    assert_rows_equal(resumed, sql_rows(odd_lake, "SELECT * FROM $registry_catchup"))
