"""Column expressions for parsing and cleaning salaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed formats salaries as 85’000 - 115’000 CHF, using this thousands separator.
_THOUSANDS_SEPARATOR = "\N{RIGHT SINGLE QUOTATION MARK}"
_SALARY_RANGE_PATTERN = r"^([0-9]{1,15}) - ([0-9]{1,15})(?: |\z)"


def parse_salary_bounds(text: Column) -> tuple[Column, Column]:
    """Parse a salary range into its lower and upper bounds. Both are null if the format does not match."""
    cleaned = F.replace(text, F.lit(_THOUSANDS_SEPARATOR))
    lower, upper = (
        F.regexp_extract(cleaned, _SALARY_RANGE_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return lower, upper


def midpoint(lower: Column, upper: Column) -> Column:
    """Return the mean of two bounds, casting to double to avoid overflow."""
    return (lower.cast("double") + upper.cast("double")) / 2


def salary_or_null(salary_col: str = "salary_avg") -> Column:
    """Replace NaN salaries with null, since Spark treats NaN as greater than any other value."""
    return F.when(~F.isnan(salary_col), F.col(salary_col))
