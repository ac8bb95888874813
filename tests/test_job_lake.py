"""Tests for purging, validating and comparing job lake snapshots."""

from datetime import date
from skillpulse.plans.job_lake import job_snapshot_changes, posting_validation
from tests.samples import make_posting
from tests.support import assert_rows_equal, write_lake

RETAINED_POSTINGS_SQL = """
SELECT * FROM job_postings WHERE pub_date IS DISTINCT FROM '29.03.2022' AND request_date::DATE <> DATE '2022-04-09'
"""


def test_snapshot_changes_track_posting_lifecycle(
    spark, tmp_path, warehouse, warehouse_dir
):
    unchanged = [
        make_posting("always", None, f"04-{day}") for day in (10, 11, 14, 15, 16)
    ]
    versions = [
        make_posting("ad", "Go", "04-11", 1.0),
        make_posting("ad", "C", "04-14", 2.0),
        make_posting("ad", "C", "04-16", 3.0),
    ]
    lake = write_lake(tmp_path / "lake", job_postings=unchanged + versions)
    expected = [
        (11, "opened", 1, 0, False),
        (14, "edited", 1, 1, True),
        (15, "closed", 0, 1, False),
    ]
    expected += [(16, "reopened", 1, 0, False)]
    changes = job_snapshot_changes(spark, lake, warehouse_dir=warehouse_dir)
    assert_rows_equal(
        changes, [(date(2022, 4, day), "ad", *change) for day, *change in expected]
    )
    assert len(warehouse.snapshot().partitions("job_changes")) == 4


def test_quarantined_rows_list_all_failed_rules(
    spark, tmp_path, warehouse, warehouse_dir
):
    bounds = {"salary_lower_bound": 3, "salary_upper_bound": 3}
    rows = [make_posting("good", "Go", "04-10", 3.0, pub_date="10.04.2022", **bounds)]
    rows += [make_posting("bad", "Go ", "04-10", 4.0, pub_date="11.04.2022", **bounds)]
    posting_validation(
        spark,
        write_lake(tmp_path / "lake", job_postings=rows),
        warehouse_dir=warehouse_dir,
    )
    quarantined = warehouse.read("posting_quarantine").select("job_id", "broken_rules")
    assert_rows_equal(
        quarantined,
        [("bad", ["padded_technology", "future_pub_date", "wrong_midpoint"])],
    )
