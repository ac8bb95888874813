"""Tests for the staged time series, the data mart and the daily run."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from skillpulse.plans.tag_refresh import TAG_MENTIONS, tag_staging_late_refresh
from skillpulse.sources.schemas import JOB_POSTINGS, QUESTIONS, TECH_REGISTRY
from tests.feed_model import FeedModel
from tests.samples import at, interest, make_posting, question, make_registry_rows
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    append_input_file,
    sql_rows,
    write_lake,
)

THREE_DAYS = {"start_day": date(2022, 4, 25), "run_day": date(2022, 4, 28)}

# Expected rows, calculated by hand from `three_day_lake`.
THREE_DAY_MART = [
    (date(2022, 4, 25), "java", 50.0, 100.0, 2, 100.0, 100_000.0, 2, 100.0, 100.0),
    (date(2022, 4, 26), "java", 25.0, 50.0, 2, 100.0, 100_000.0, 1, 50.0, 200 / 3),
    (date(2022, 4, 27), "java", 10.0, 20.0, 1, 50.0, 90_000.0, 1, 50.0, 40.0),
    (date(2022, 4, 26), "sql", 40.0, 100.0, 1, 100.0, 80_000.0, 1, 100.0, 100.0),
    (date(2022, 4, 27), "sql", 20.0, 50.0, 1, 100.0, 80_000.0, 1, 100.0, 250 / 3),
    (date(2022, 4, 25), "sql", 10.0, 25.0, None, None, None, 1, 100.0, None),
]


@pytest.fixture
def three_day_lake(tmp_path):
    hours = [f"04-{day} {hour}:00" for day in (25, 26, 27) for hour in (10, 11)]
    scores = {"java": [40, 60, 20, 30, 10, 10], "sql": [10, 10, 40, 40, 0, 40]}
    return write_lake(
        tmp_path / "lake",
        tech_registry=make_registry_rows("Java", "SQL"),
        job_postings=[
            *(
                make_posting("j1", "Java", seen_at, 90_000.0)
                for seen_at in ("04-25 06:00", "04-25 07:00", "04-27 06:00")
            ),
            make_posting("j2", "Java", "04-25 06:00", 110_000.0),
            *(
                make_posting("j3", "SQL", seen_at, 80_000.0)
                for seen_at in ("04-26 06:00", "04-28 06:00")
            ),
            make_posting("j4", "Rust", "04-26 06:00", 120_000.0),
        ],
        questions=[
            question(1, "{java}", "04-25"),
            question(1, "{java,java-8}", "04-25", activity=9, fetched_at=at("06-25")),
            question(2, "{mysql,css}", "04-25 23:59:59"),
            question(3, "{javascript}", "04-26"),
            question(4, "{java}", "04-26"),
        ],
        interest_hourly=[
            interest(tag, [tag], {ts: [n] for ts, n in zip(hours, scores[tag])})
            for tag in scores
        ],
    )


def test_late_refresh_rewrites_only_changed_partitions(
    spark, tmp_path, warehouse, warehouse_dir
):
    append_input_file(
        tmp_path,
        "questions",
        [
            question(1, "{a}", "04-25"),
            question(2, "{b}", "04-26"),
            question(3, "{c}", "04-27"),
        ],
    )
    assert tag_staging_late_refresh(
        spark, tmp_path, warehouse_dir=warehouse_dir
    ).isEmpty()
    before = warehouse.read(TAG_MENTIONS)

    late_fetch = {"fetched_at": at("06-25")}
    retagged = [
        question(1, "{z,z}", "04-25", 1, **late_fetch),
        question(2, None, "04-26", 1, **late_fetch),
    ]
    append_input_file(
        tmp_path,
        "questions",
        [*retagged, question(3, "{stale}", "04-27", -1, **late_fetch)],
    )
    changes = tag_staging_late_refresh(spark, tmp_path, warehouse_dir=warehouse_dir)
    assert_rows_equal(changes.drop("day"), [("a", 1, 0), ("z", 0, 2), ("b", 1, 0)])
    assert tag_staging_late_refresh(
        spark, tmp_path, warehouse_dir=warehouse_dir
    ).isEmpty()

    after = warehouse.read(TAG_MENTIONS)
    assert_rows_equal(after.drop("day"), [("z", 2), ("c", 1)])
    [unchanged_file] = set(before.inputFiles()) & set(after.inputFiles())
    assert "day=2022-04-27" in unchanged_file


def test_refreshed_counts_track_sliding_date_range(
    spark, tmp_path, warehouse, warehouse_dir
):
    append_input_file(
        tmp_path,
        "questions",
        [question(day, f"{{t{day}}}", f"04-{day}") for day in (25, 26, 27)],
    )
    for start in (25, 26):
        period = {
            "start_day": date(2022, 4, start),
            "run_day": date(2022, 4, start + 2),
        }
        tag_staging_late_refresh(spark, tmp_path, warehouse_dir=warehouse_dir, **period)
        assert_rows_equal(
            warehouse.read(TAG_MENTIONS).drop("day"),
            [(f"t{start}", 1), (f"t{start + 1}", 1)],
        )


def build_expected_lake(lake: str, output_dir):
    """Copy a lake and update it to its expected state after feed ingestion, without using Spark."""
    shutil.copytree(lake, output_dir)

    def overwrite_table(name, rows, schema):
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")

    overwrite_table(
        "job_postings",
        sql_rows(lake, "SELECT * FROM job_postings") + FeedModel(lake).postings,
        JOB_POSTINGS,
    )
    registry_sql = "SELECT technology, if(is_new, '2022-07-08 06:00', import_ts), posting_count FROM $registry_update"
    overwrite_table("tech_registry", sql_rows(output_dir, registry_sql), TECH_REGISTRY)
    posts = sql_rows(
        output_dir,
        "SELECT post_id, tags, creation_date FROM $qa_lake_refresh WHERE post_type = 'question'",
    )
    overwrite_table(
        "questions",
        [
            question(post_id, tags, creation_date=created)
            for post_id, tags, created in posts
        ],
        QUESTIONS,
    )
    return output_dir
