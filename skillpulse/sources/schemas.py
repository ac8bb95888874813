"""Declared schemas of the input tables.

Timestamps are UTC, stored without a time zone. In Q&A data every `*_date` column holds epoch seconds.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Landed XML documents. Rows with the same fetch_id are duplicate deliveries of one document.
JOB_FEED = record(fetch_id=LONG, request_date=TIMESTAMP, body=STRING)

# Job postings in the data lake. Every run appends the full feed: one row per snapshot, job and technology.
JOB_POSTINGS = record(
    job_id=STRING,
    pub_date=STRING,
    salary_range=STRING,
    technology=STRING,
    salary_lower_bound=LONG,
    salary_upper_bound=LONG,
    salary_avg=DOUBLE,
    request_date=TIMESTAMP,
)

# The tracked technologies, each with its registration time and its row count at that time.
TECH_REGISTRY = record(technology=STRING, import_ts=TIMESTAMP, posting_count=LONG)

# Landed JSON responses. Rows with the same response_id are duplicate deliveries of one response.
QA_RESPONSES = record(
    response_id=LONG, object_type=STRING, fetched_at=TIMESTAMP, body=STRING
)

# The question log, one row per question and fetch. Loads evolve the schema by adding columns as new fields arrive.
QUESTIONS = record(
    question_id=LONG,
    tags=STRING,
    creation_date=LONG,
    last_activity_date=LONG,
    title=STRING,
    is_answered=BOOLEAN,
    view_count=LONG,
    answer_count=LONG,
    score=LONG,
    accepted_answer_id=LONG,
    last_edit_date=LONG,
    closed_date=LONG,
    closed_reason=STRING,
    content_license=STRING,
    link=STRING,
    owner_user_id=LONG,
    owner_reputation=LONG,
    owner_user_type=STRING,
    owner_display_name=STRING,
    fetched_at=TIMESTAMP,
)

# The answer log, one row per answer and fetch. Its schema evolves like the question log's.
ANSWERS = record(
    answer_id=LONG,
    question_id=LONG,
    creation_date=LONG,
    last_activity_date=LONG,
    score=LONG,
    is_accepted=BOOLEAN,
    owner_user_id=LONG,
    owner_reputation=LONG,
    owner_user_type=STRING,
    owner_display_name=STRING,
    fetched_at=TIMESTAMP,
)

# Optional post fields. Each is added to a log, with this type, when the first post that has the field is loaded.
OPTIONAL_POST_FIELDS = record(
    tags=STRING,
    title=STRING,
    bounty_amount=LONG,
    bounty_closes_date=LONG,
    community_owned_date=LONG,
    locked_date=LONG,
    protected_date=LONG,
    owner_accept_rate=LONG,
    owner_link=STRING,
    owner_profile_image=STRING,
)

# A dump of the Q&A site's questions, one nested row per question.
QUESTION_ARCHIVE = record(
    question_id=LONG,
    tags=ArrayType(STRING),
    creation_date=LONG,
    last_activity_date=LONG,
    title=STRING,
    is_answered=BOOLEAN,
    view_count=LONG,
    answer_count=LONG,
    score=LONG,
    accepted_answer_id=LONG,
    last_edit_date=LONG,
    closed_date=LONG,
    closed_reason=STRING,
    content_license=STRING,
    link=STRING,
    bounty_amount=LONG,
    owner=record(user_id=LONG, reputation=LONG, user_type=STRING, display_name=STRING),
    migrated_from=record(
        question_id=LONG, on_date=LONG, other_site=record(name=STRING, site_url=STRING)
    ),
)

# Landed search-interest responses. A point's scores[i] is the interest in keywords[i], from 0 to 100.
INTEREST_RESPONSES = record(
    request_id=STRING,
    fetched_at=TIMESTAMP,
    keywords=ArrayType(STRING),
    points=ArrayType(record(ts=TIMESTAMP, scores=ArrayType(LONG))),
)

INPUT_SCHEMAS = {
    "job_feed": JOB_FEED,
    "job_postings": JOB_POSTINGS,
    "tech_registry": TECH_REGISTRY,
    "qa_responses": QA_RESPONSES,
    "questions": QUESTIONS,
    "answers": ANSWERS,
    "question_archive": QUESTION_ARCHIVE,
    "interest_hourly": INTEREST_RESPONSES,
    "interest_alltime": INTEREST_RESPONSES,
}
