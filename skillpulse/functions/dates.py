"""UTC date helpers, independent of the session time zone and the system clock."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_literal(value: date) -> Column:
    """Return a `timestamp_ntz` literal. A plain date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def epoch_seconds(day: date) -> int:
    """Return the Unix timestamp of the start of `day`."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def timestamp_to_date(timestamp_col: str) -> Column:
    """Convert a `timestamp_ntz` column to a date."""
    return F.col(timestamp_col).cast("date")


def epoch_seconds_to_date(epoch_col: str) -> Column:
    """Convert a column of epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(F.col(epoch_col) / SECONDS_PER_DAY).try_cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format a date as year and month, such as '2022-04'."""
    return F.date_format(day, "yyyy-MM")


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` set. OR these masks to encode a set of days as a bitmap."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def parse_dotted_date(text: Column) -> Column:
    """Parse a date in strict dd.MM.yyyy format, returning null for other formats and invalid dates."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )
    return F.when(
        text.rlike(r"^\d\d\.\d\d\.(?!0000)\d{4}\z"), iso_date.try_cast("date")
    )


@dataclass(frozen=True)
class Period:
    """An inclusive date range. It is empty if `last_day` is before `first_day`."""

    first_day: date
    last_day: date

    @classmethod
    def until(cls, start_day: date, run_day: date) -> "Period":
        """Return a run's reporting period. `run_day` is excluded because its data is still incomplete."""
        return cls(start_day, run_day - timedelta(days=1))

    def holds_day(self, date_col: str) -> Column:
        """Check whether a date column falls within the period."""
        return F.col(date_col).between(self.first_day, self.last_day)

    def holds_epoch(self, epoch_col: str) -> Column:
        """Check whether a column of epoch seconds falls within the period. Supports Parquet predicate pushdown."""
        end_epoch = epoch_seconds(self.last_day) + SECONDS_PER_DAY
        return (F.col(epoch_col) >= epoch_seconds(self.first_day)) & (
            F.col(epoch_col) < end_epoch
        )

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one row per `day`, its `start_epoch` (inclusive) and `end_epoch` (exclusive)."""
        day_starts = spark.range(
            epoch_seconds(self.first_day),
            epoch_seconds(self.last_day) + 1,
            SECONDS_PER_DAY,
            1,
        )
        return day_starts.select(
            epoch_seconds_to_date("id").alias("day"),
            F.col("id").alias("start_epoch"),
            (F.col("id") + SECONDS_PER_DAY).alias("end_epoch"),
        )
