"""Readers for raw payloads that the collectors land as plain files, one response per file::

    job_feed/<fetch time>_<fetch id>.xml
    qa_responses/<fetch time>_<response id>_<questions|answers>.json
    interest_hourly/*.json and interest_alltime/*.json, as JSON lines

Fetch times are UTC, formatted as 20220702T051740 or with microseconds as 20220702T051740.560295. Files may be
in subdirectories. Each reader takes `spark.read` or `spark.readStream` and returns rows in the declared input schema.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skillpulse.sources.schemas import INTEREST_RESPONSES

Reader = DataFrameReader | DataStreamReader

_TIMESTAMP_ID_PATTERN = r"^(\d{8}T\d{6}(?:\.\d{6})?)_(\d{1,18})"
_FEED_FILE_PATTERN = _TIMESTAMP_ID_PATTERN + r"\.xml$"
_RESPONSE_FILE_PATTERN = _TIMESTAMP_ID_PATTERN + r"_(\w+)\.json$"


def read_job_feed_files(reader: Reader, folder: str) -> DataFrame:
    """Read one row per XML document. The body is left unparsed so that malformed documents can be quarantined."""
    return _read_whole_files(reader, folder, "*.xml").select(
        _extract_filename_part(_FEED_FILE_PATTERN, 2).cast("long").alias("fetch_id"),
        _parse_fetch_time(_FEED_FILE_PATTERN).alias("request_date"),
        "body",
    )


def read_qa_response_files(reader: Reader, folder: str) -> DataFrame:
    """Read one row per JSON response from the Q&A service."""
    return _read_whole_files(reader, folder, "*.json").select(
        _extract_filename_part(_RESPONSE_FILE_PATTERN, 2)
        .cast("long")
        .alias("response_id"),
        _extract_filename_part(_RESPONSE_FILE_PATTERN, 3).alias("object_type"),
        _parse_fetch_time(_RESPONSE_FILE_PATTERN).alias("fetched_at"),
        "body",
    )


def read_interest_files(reader: Reader, folder: str) -> DataFrame:
    """Read one row per search-interest response. Malformed lines get null keywords; loads skip and count them."""
    return reader.schema(INTEREST_RESPONSES).json(
        folder, pathGlobFilter="*.json", recursiveFileLookup=True
    )


LANDED_READERS = {
    "job_feed": read_job_feed_files,
    "qa_responses": read_qa_response_files,
    "interest_hourly": read_interest_files,
    "interest_alltime": read_interest_files,
}


def _read_whole_files(reader: Reader, folder: str, glob_pattern: str) -> DataFrame:
    """Read one row per file. Only queries that use `body` open the files, so finding new ids costs just a listing."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = reader.load(
        folder,
        "binaryFile",
        schema,
        pathGlobFilter=glob_pattern,
        recursiveFileLookup=True,
    )
    body = F.regexp_replace(F.col("content").cast("string"), r"^\uFEFF", "")
    return files.select(
        F.col("_metadata.file_name").alias("file_name"), body.alias("body")
    )


def _extract_filename_part(pattern: str, group: int) -> Column:
    file_name = F.col("file_name")
    invalid_name_error = F.raise_error(
        F.concat(F.lit("A landed file is not named by fetch time and id: "), file_name)
    )
    return F.when(
        file_name.rlike(pattern), F.regexp_extract(file_name, pattern, group)
    ).otherwise(invalid_name_error)


def _parse_fetch_time(pattern: str) -> Column:
    return F.to_timestamp_ntz(
        _extract_filename_part(pattern, 1), F.lit("yyyyMMdd'T'HHmmss[.SSSSSS]")
    )
