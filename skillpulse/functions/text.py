"""Column expressions for parsing question tags and normalizing technology names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators that job ads use inconsistently in technology names.
_NAME_SEPARATORS = " \N{NO-BREAK SPACE}.-/"


def string_array_literal(values: Iterable[str]) -> Column:
    """Return an `array<string>` literal that keeps its type even when empty."""
    return F.lit(list(values)).cast("array<string>")


def tag_mentions(tags: Column | str) -> Column:
    """Split a tag string such as '{java,maven}' into an array, keeping duplicates and empty elements."""
    return F.split(F.replace(F.replace(tags, F.lit("{")), F.lit("}")), ",")


def distinct_tags(tags: Column | str) -> Column:
    """Return the distinct non-empty tags in a tag string, in order of appearance."""
    return F.array_distinct(F.array_remove(tag_mentions(tags), ""))


def format_tags(tags: Column | str) -> Column:
    """Serialize a tag array to the data lake's '{a,b}' format, skipping null elements."""
    return F.concat(F.lit("{"), F.array_join(tags, ","), F.lit("}"))


def normalize_skill_name(technology: Column | str) -> Column:
    """Trim and lowercase a technology name."""
    return F.lower(F.trim(technology))


def normalize_spelling(technology: Column | str) -> Column:
    """Lowercase a name and remove separators, so that 'Node.js' and 'NodeJS' match."""
    return F.translate(F.lower(technology), _NAME_SEPARATORS, "")


def split_bullet_items(text: Column) -> Column:
    """Split a bullet list such as '- Java- SQL' into untrimmed items, keeping empty ones."""
    return F.split(F.substr(text, F.lit(3)), "- ")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)
