"""Tests that raw landing files produce the same tables as Parquet inputs."""

import json

import pytest

from skillpulse.sources.inputs import Inputs
from skillpulse.streaming.postings import stream_job_feed_ingest
from tests.samples import (
    at,
    description,
    make_feed_xml,
    interest,
    item,
    job,
    make_response,
)
from tests.support import assert_rows_equal

FEED_XML = make_feed_xml(job("007", description("- Größe")))


def write_text_file(directory, name: str, text: str) -> None:
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_reads_whole_files_with_id_and_timestamp_from_filename(spark, tmp_path):
    answers = make_response(
        9, item(1, answer_id=2), object_type="answers", fetched="07-02 06:00"
    )
    points = [{"ts": "2022-03-13T02:00:00", "scores": [2, 40]}]
    record = {
        "request_id": "r1",
        "fetched_at": "2022-07-01T00:00:00",
        "keywords": ["Go", "C"],
        "points": points,
    }
    write_text_file(tmp_path, "job_feed/july/20220702T051740.560295_17.xml", FEED_XML)
    write_text_file(tmp_path, "qa_responses/20220702T060000_9_answers.json", answers[3])
    # The malformed second line is synthetic test data.
    write_text_file(
        tmp_path, "interest_hourly/week.json", json.dumps(record) + "\n{cut off"
    )

    inputs = Inputs(spark, tmp_path)
    assert_rows_equal(inputs["job_feed"], [(17, at("07-02 05:17:40.560295"), FEED_XML)])
    assert_rows_equal(inputs["qa_responses"], [answers])
    responses = [
        tuple(row.asDict(recursive=True).values())
        for row in inputs["interest_hourly"].collect()
    ]
    assert_rows_equal(
        responses, [interest("r1", ["Go", "C"], {"03-13 02:00": [2, 40]}), (None,) * 4]
    )


def test_invalid_filename_raises(spark, tmp_path):
    write_text_file(tmp_path, "job_feed/latest.xml", FEED_XML)
    with pytest.raises(Exception, match="latest.xml"):
        Inputs(spark, tmp_path)["job_feed"].collect()


def test_reads_landing_files_as_stream(spark, tmp_path):
    write_text_file(tmp_path, "job_feed/20220702T060000_1.xml", FEED_XML)
    # This truncated document is synthetic test data.
    write_text_file(tmp_path, "job_feed/20220702T060000_2.xml", FEED_XML[:50])
    assert_rows_equal(
        stream_job_feed_ingest(spark, tmp_path, batches=1),
        [(at("07-02 06:00"), 2, 1, 1, 0, 1, 1)],
    )
