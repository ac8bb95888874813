"""Tests for stream failures, restarts and late data. Happy-path results are checked against the reference SQL."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skillpulse.plans import incremental
from skillpulse.sources.schemas import QUESTIONS
from skillpulse.sources.warehouse import MANIFEST_FILE, Transaction
from skillpulse.streaming.interest import stream_trailing_interest
from skillpulse.streaming.postings import (
    AD_SESSIONS,
    stream_ad_spells,
    stream_daily_demand,
)
from skillpulse.streaming.posts import (
    POSTS,
    TAG_ACTIVITY,
    stream_answer_matching,
    stream_post_upsert,
    stream_tag_activity,
)
from tests.samples import (
    make_answer,
    at,
    interest,
    item,
    make_posting,
    question,
    make_registry_rows,
    make_response,
)
from tests.support import (
    InjectedFailure,
    assert_rows_equal,
    make_df,
    append_input_file,
    sql_rows,
    write_lake,
)


@pytest.fixture
def run(spark, tmp_path, warehouse_dir):
    """Return a helper that appends input rows and runs a streaming job to process them."""

    def append_and_run(job, **tables):
        for name, rows in tables.items():
            append_input_file(tmp_path, name, rows)
        return job(spark, tmp_path, warehouse_dir=warehouse_dir)

    return append_and_run


def test_late_event_merges_sessions_without_rewriting_closed_sessions(run, warehouse):
    first_batch = [
        make_posting("old", "Go", "01-05"),
        make_posting("ad", "Go", "04-01"),
        make_posting("ad", "Go", "04-09"),
    ]
    assert run(stream_ad_spells, job_postings=first_batch).count() == 3
    before = warehouse.read(AD_SESSIONS)
    sessions = run(
        stream_ad_spells,
        job_postings=[
            make_posting("ad", "C", "04-05"),
            make_posting("ad", "C", "04-09"),
        ],
    )
    assert_rows_equal(
        sessions,
        [("old", at("01-05"), at("01-05"), 1), ("ad", at("04-01"), at("04-09"), 3)],
    )
    assert len(set(before.inputFiles()) & set(sessions.inputFiles())) == 1


def test_daily_demand_rescales_on_new_peak_and_deduplicates(run):
    no_salary_posting = make_posting("a", "Go", "04-01")
    run(
        stream_daily_demand,
        tech_registry=make_registry_rows("Go"),
        job_postings=[no_salary_posting],
    )
    demand = run(
        stream_daily_demand,
        job_postings=[
            no_salary_posting,
            *(make_posting(job_id, "Go", "03-01", 6.0) for job_id in "ab"),
        ],
    )
    assert_rows_equal(demand.drop("day", "tag"), [(1, None, 50.0), (2, 6.0, 100.0)])


def test_retag_retracts_counts_exactly_once_after_batch_failure(run, stopping_at):
    run(stream_tag_activity, questions=[question(1, "{a,b}", view_count=5)])
    with stopping_at(TAG_ACTIVITY):
        run(
            stream_tag_activity,
            questions=[question(1, "{b,c}", activity=2, view_count=7)],
        )
    counts = run(
        stream_tag_activity,
        questions=[question(1, "{stale}", activity=1, fetched_at=at("06-09"))],
    )
    assert_rows_equal(counts.drop("day"), [("b", 1, 7), ("c", 1, 7)])


def test_upsert_compacts_superseded_versions_after_max_appends(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_APPENDS", 2)
    with warehouse.transaction() as transaction:
        for activity in (1, 3, 2, 4):
            batch_df = make_df(
                spark, [question(1, f"{{v{activity}}}", activity=activity)], QUESTIONS
            )
            changes = incremental.upsert_versions(
                transaction, "versions", batch_df, "question_id"
            )
        assert_rows_equal(changes.select("tags", "sign"), [("{v3}", -1), ("{v4}", 1)])
    assert_rows_equal(warehouse.read("versions").select("tags"), [("{v4}",)])


def test_orphan_answers_match_late_question_and_reflect_updates(run):
    unmatched = run(
        stream_answer_matching,
        questions=[question(2, "{other}")],
        answers=[make_answer(10, 1)],
    )
    assert_rows_equal(unmatched, [(10, 1, None, None, True)])
    assert_rows_equal(
        run(stream_answer_matching, questions=[question(1, None)]),
        [(10, 1, None, 86_400, False)],
    )
    stale_answer = make_answer(10, 2, activity=-1)
    updated = run(
        stream_answer_matching,
        questions=[question(1, "{go}", activity=1)],
        answers=[stale_answer],
    )
    assert_rows_equal(updated, [(10, 1, "{go}", 86_400, False)])


def test_posts_are_logged_once_and_rerun_without_new_files_is_noop(
    run, warehouse, warehouse_dir, stopping_at
):
    newer_response = make_response(1, item(1, activity=5, score=9))
    with stopping_at(POSTS):
        run(stream_post_upsert, qa_responses=[newer_response])
    posts = run(
        stream_post_upsert,
        qa_responses=[
            newer_response,
            make_response(2, item(1, score=1), fetched="07-05"),
        ],
    )
    assert_rows_equal(posts.select("score", "copies"), [(9, 2)])
    assert warehouse.read("questions").count() == 2

    manifest_before = Path(warehouse_dir, MANIFEST_FILE).read_text()
    run(stream_post_upsert)
    assert Path(warehouse_dir, MANIFEST_FILE).read_text() == manifest_before


def test_batch_writes_only_changed_rows(run, tmp_path, warehouse_dir):
    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(warehouse_dir).glob("live_*/**/*.parquet")
        )

    def run_all(**tables) -> list:
        return [
            run(stream_answer_matching, **tables),
            run(stream_tag_activity),
            run(stream_post_upsert),
        ]

    run_all(
        questions=[question(n, f"{{tag{n}}}") for n in range(200)],
        answers=[make_answer(n, n // 2) for n in range(400)],
        qa_responses=[make_response(1, *map(item, range(200)))],
    )
    before = count_rows_on_disk()
    results = run_all(
        questions=[question(5, "{retagged}", activity=1)],
        answers=[make_answer(400, 7)],
        qa_responses=[make_response(2, item(3, activity=1))],
    )
    assert count_rows_on_disk() - before == (1 + 3) + (1 + 2) + 1
    for result, name in zip(
        results, ["answer_matching", "tag_activity", "post_upsert"]
    ):
        assert_rows_equal(result, sql_rows(tmp_path, f"SELECT * FROM $stream_{name}"))


def test_failure_between_publish_and_checkpoint_creates_no_duplicates(
    run, tmp_path, monkeypatch
):
    original_publish = Transaction._publish

    def publish_then_fail(transaction):
        original_publish(transaction)
        raise InjectedFailure("stopped after publishing")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after publishing"
    ):
        patch.setattr(Transaction, "_publish", publish_then_fail)
        first_batch = [interest("a", ["Go"], {"05-03": [10]})]
        run(
            stream_trailing_interest,
            tech_registry=make_registry_rows("Go"),
            interest_hourly=first_batch,
        )
    windows = run(
        stream_trailing_interest,
        interest_hourly=[interest("b", ["go"], {"05-01 23:00": [30]})],
    )
    append_input_file(tmp_path, "interest_alltime", [])
    assert_rows_equal(
        windows, sql_rows(tmp_path, "SELECT * FROM $stream_trailing_interest")
    )


def test_stream_with_trigger_interval_ingests_new_files_while_running(spark, tmp_path):
    (tmp_path / "job_postings.parquet").mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream_ad_spells, spark, tmp_path, every="1 second")
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            append_input_file(
                tmp_path, "job_postings", [make_posting("ad", "Go", "04-01")]
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(future.result(), [("ad", at("04-01"), at("04-01"), 1)])


def test_stream_raises_on_missing_checkpoint_or_rewritten_input(
    spark, tmp_path, warehouse, warehouse_dir
):
    with warehouse.transaction() as transaction:
        transaction.record("stream/ad_spells", batch_id=0)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        stream_ad_spells(
            spark, write_lake(tmp_path / "lake"), warehouse_dir=warehouse_dir
        )
    rewritten_lake = write_lake(
        tmp_path / "lake", job_postings=[make_posting("ad", "Go", "04-01")]
    )
    with pytest.raises(ValueError, match="has changed"):
        stream_ad_spells(spark, rewritten_lake, warehouse_dir=warehouse_dir)


def test_stream_without_input_files_returns_empty_table(run, tmp_path):
    (tmp_path / "job_postings.parquet").mkdir()
    assert run(stream_ad_spells).isEmpty()
