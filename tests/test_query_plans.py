"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from skillpulse.defaults import RUN_DAY, START_DAY
from skillpulse.functions.dates import Period
from skillpulse.operators.posts import get_latest_questions
from skillpulse.plans.incremental import filter_unloaded_payloads
from skillpulse.plans.registry import backfill_registry_entries
from skillpulse.sources.inputs import Inputs
from tests.support import physical_plan

PERIOD = Period.until(START_DAY, RUN_DAY)


@pytest.fixture
def inputs(spark, small_lake, session_settings):
    """Return inputs with automatic broadcast joins disabled to simulate large tables."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return Inputs(spark, small_lake)


def test_deduplication_prunes_columns_and_aggregates_before_shuffle(inputs):
    _, pre_shuffle_plan = physical_plan(
        get_latest_questions(inputs["questions"], "tags")
    ).split("Exchange")
    assert "partial_max_by" in pre_shuffle_plan and "title" not in pre_shuffle_plan


def test_daily_top_k_limit_is_applied_before_shuffle(inputs):
    plan = physical_plan(
        backfill_registry_entries(inputs["job_postings"], START_DAY, RUN_DAY, 10)
    )
    assert (
        re.search(r"WindowGroupLimit .*Partial", plan) and plan.count("FileScan") == 1
    )


def test_incremental_load_does_not_shuffle_payloads(inputs, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(
            "loaded", inputs["job_feed"].select("fetch_id").filter("fetch_id % 2 = 0")
        )
        plan = physical_plan(
            filter_unloaded_payloads(
                transaction, "loaded", inputs["job_feed"], "fetch_id"
            )
        )
    assert "hashpartitioning" not in plan and "GreaterThanOrEqual(fetch_id" in plan
