"""Factories for test input rows. All data is synthetic."""

import json
from datetime import UTC, datetime


def at(text: str) -> datetime:
    """Parse a string such as '04-25' or '04-25 06:00' as a timestamp in 2022."""
    return datetime.fromisoformat(f"2022-{text}")


def epoch(text: str) -> int:
    return int(at(text).replace(tzinfo=UTC).timestamp())


def make_registry_rows(*names: str) -> list[tuple]:
    """Build registry rows in the given priority order."""
    return [(name, at("04-01"), 1000 - i) for i, name in enumerate(names)]


def make_posting(
    job_id: str,
    technology: str | None,
    snapshot_ts: str,
    salary: float | None = None,
    **more,
) -> dict:
    return {
        "job_id": job_id,
        "technology": technology,
        "request_date": at(snapshot_ts),
        "salary_avg": salary,
        **more,
    }


def question(
    question_id: int,
    tags: str | None,
    created: str = "04-25",
    activity: int = 0,
    **more,
) -> dict:
    dates = {
        "creation_date": epoch(created),
        "last_activity_date": epoch(created) + activity,
    }
    return {
        "question_id": question_id,
        "tags": tags,
        **dates,
        "fetched_at": at("06-01"),
        **more,
    }


def make_answer(
    answer_id: int, question_id: int, created: str = "04-26", activity: int = 0, **more
) -> dict:
    dates = {
        "creation_date": epoch(created),
        "last_activity_date": epoch(created) + activity,
    }
    return {
        "answer_id": answer_id,
        "question_id": question_id,
        **dates,
        "fetched_at": at("06-01"),
        **more,
    }


def item(question_id: int, activity: int = 0, **fields) -> dict:
    dates = {
        "creation_date": epoch("07-01"),
        "last_activity_date": epoch("07-01") + activity,
    }
    return {"question_id": question_id, **dates, **fields}


def make_response(
    response_id: int,
    *items,
    object_type: str = "questions",
    fetched: str = "07-02",
    **envelope,
) -> tuple:
    return (
        response_id,
        object_type,
        at(fetched),
        json.dumps({"items": items, **envelope}),
    )


def interest(
    request_id: str, keywords: list, points: dict[str, list], fetched: str = "07-01"
) -> tuple:
    return (
        request_id,
        at(fetched),
        keywords,
        [{"ts": at(ts), "scores": scores} for ts, scores in points.items()],
    )


def description(tech_paragraph: str) -> str:
    return "<p>text</p>" * 6 + f"<p>{tech_paragraph}</p>"


def job(
    job_id: str | None,
    html: str | None,
    salary: str | None = "80’000 - 100’000 CHF",
    more: str = "",
) -> str:
    parts = [
        "<job>" if job_id is None else f'<job id="{job_id}">',
        more,
        "" if salary is None else f"<salary>{salary}</salary>",
        "" if html is None else f"<description><![CDATA[{html}]]></description>",
    ]
    return "".join(parts) + "</job>"


def make_feed_xml(*jobs: str) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n<jobs>\n'
        + "\n".join(jobs)
        + "\n</jobs>\n"
    )
