"""Synthetic documents for testing the training-data operators."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = "doc variant content site size start key best host pattern lot turn verdict _0 a.b c`d".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text[, lang[, source]])` rows."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def kept_clashing_columns(row, *replaced: str) -> bool:
    return all(
        row[name] == "mine" for name in CONFLICTING_COLUMN_NAMES if name not in replaced
    )
