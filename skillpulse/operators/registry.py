"""Match rows against the tracked technologies.

A *technology* is a registry entry in its exact spelling, used to match job postings. A *keyword* is a
lowercased technology, used to match tags and searches. The empty string is excluded from both, since it
is a substring of every string.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.functions.text import string_array_literal
from skillpulse.operators.ranking import numbered
from skillpulse.operators.records import column
from skillpulse.operators.skew import HotKeys

# Checked in this order and ahead of the registry order, because one is a substring of the other.
PRIORITY_TAGS = ("javascript", "java")
# Fallback main tag for tags that contain no keyword.
UNTRACKED_LABEL = "not_in_top_10"
# Maximum number of registry rows to inline into a query plan as literals.
INLINE_LIMIT = 200

_PROBE_LENGTH = 4


class Registry:
    """The registry table, ordered by import time, then by posting count descending, then by name.

    A registry of up to `INLINE_LIMIT` rows is inlined as literals, which avoids a join and allows predicate
    pushdown. A larger registry is matched using equi-joins, with the same results.
    """

    def __init__(self, table: DataFrame):
        self.table = table
        self._order = [F.asc("import_ts"), F.desc("posting_count"), F.asc("technology")]
        first_rows = (
            table.orderBy(*self._order)
            .select("technology", F.lower("technology"))
            .head(INLINE_LIMIT + 1)
        )
        self._is_inlined = len(first_rows) <= INLINE_LIMIT
        self._all_names = [row.technology for row in first_rows]
        self._technologies = [name for name in self._all_names if name]
        self._keywords = list(
            dict.fromkeys(keyword for _, keyword in first_rows if keyword)
        )

    @cached_property
    def entries(self) -> DataFrame:
        """All registry rows, with a 1-based `position`."""
        if self._is_inlined:
            position = F.array_position(
                string_array_literal(self._all_names), F.col("technology")
            )
            return self.table.withColumn("position", position.cast("int"))
        return numbered(self.table, self._order).withColumn(
            "position", F.col("position").cast("int")
        )

    def technologies(self) -> DataFrame:
        """Return one row per `technology`, with its `position`."""
        return self.entries.filter(F.col("technology") != "").select(
            "technology", "position"
        )

    def keywords(self) -> DataFrame:
        """Return one row per `keyword`, with the `position` of its first spelling."""
        by_keyword = self.technologies().groupBy(F.lower("technology").alias("keyword"))
        return by_keyword.agg(F.min("position").alias("position"))

    def has_keywords(self) -> bool:
        return bool(self._keywords)

    def is_technology(self, name: Column) -> Column:
        """Check whether `name` exactly matches a technology."""
        return name.isin(
            self._technologies if self._is_inlined else self._names(F.col("technology"))
        )

    def is_keyword(self, name: Column) -> Column:
        """Check whether `name` exactly matches a keyword."""
        return name.isin(
            self._keywords if self._is_inlined else self._names(F.lower("technology"))
        )

    def with_keywords_in(
        self, df: DataFrame, text: str, name: str = "keywords"
    ) -> DataFrame:
        """Add an array of the keywords that are substrings of `text`, in registry order. Empty for null text."""
        if self._is_inlined:
            matches = F.filter(
                string_array_literal(self._keywords),
                lambda keyword: F.col(text).contains(keyword),
            )
            return df.withColumn(name, matches)
        joined = HotKeys.find(df, text).join(
            df, self._keywords_by_text(df, text), "left"
        )
        return joined.select(
            *map(column, df.columns),
            F.coalesce("_found", string_array_literal([])).alias(name)
        )

    def with_main_tag(
        self,
        df: DataFrame,
        tag_col: str,
        priority: Sequence[str] = PRIORITY_TAGS,
        fallback: str = UNTRACKED_LABEL,
    ) -> DataFrame:
        """Add `keywords` and the `main_tag` that each raw tag maps to, such as 'sql' for 'mysql'."""
        overrides = [F.when(F.col(tag_col).contains(name), name) for name in priority]
        main_tag = F.coalesce(*overrides, F.get("keywords", 0), F.lit(fallback))
        return self.with_keywords_in(df, tag_col).withColumn("main_tag", main_tag)

    def _names(self, name_expr: Column) -> DataFrame:
        return self.table.filter(F.col("technology") != "").select(
            name_expr.alias("tracked_name")
        )

    def _keywords_by_text(self, df: DataFrame, text: str) -> DataFrame:
        """Find substring matches by equi-joining text n-grams to keyword prefixes, then checking the full keyword."""

        def ngrams_at(start: Column) -> Column:
            return F.array(
                *(
                    F.substr(F.col(text), start, F.lit(size + 1))
                    for size in range(_PROBE_LENGTH)
                )
            )

        ngrams = F.array_distinct(
            F.flatten(F.transform(F.sequence(F.lit(1), F.length(text)), ngrams_at))
        )
        texts = (
            df.select(text)
            .filter(F.col(text) != "")
            .distinct()
            .withColumn("_probe", F.explode(ngrams))
        )
        keywords = self.keywords().select(
            F.substring("keyword", 1, _PROBE_LENGTH).alias("_probe"),
            F.struct("position", "keyword").alias("_entry"),
        )
        return (
            texts.join(keywords, "_probe")
            .filter(F.col(text).contains(F.col("_entry.keyword")))
            .groupBy(text)
            .agg(F.sort_array(F.collect_list("_entry"))["keyword"].alias("_found"))
        )
