"""Tests for loading and curating questions and answers."""

from datetime import date

import pytest
from skillpulse.reports.qa_audits import LOAD_AUDIT, qa_load_audit, qa_response_audit
from tests.samples import at, epoch, make_response
from tests.support import assert_rows_equal, write_lake


def test_incomplete_fetch_logs_warning(spark, tmp_path, caplog):
    qa_response_audit(
        spark,
        write_lake(tmp_path / "whole", qa_responses=[make_response(1, has_more=False)]),
    )
    assert "more records" not in caplog.text
    qa_response_audit(
        spark,
        write_lake(tmp_path / "cut", qa_responses=[make_response(1, has_more=True)]),
    )
    assert "more records" in caplog.text


def test_load_audit_appends_rows_for_each_run(
    spark, small_lake, warehouse, warehouse_dir
):
    for day in ("07-01", "07-02"):
        qa_load_audit(spark, small_lake, warehouse_dir=warehouse_dir, run_time=at(day))
    assert_rows_equal(
        warehouse.read(LOAD_AUDIT).groupBy("run_time").count(),
        [(at("07-01"), 2), (at("07-02"), 2)],
    )
