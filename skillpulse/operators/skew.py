"""Salted joins for skewed join keys.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle. That does
not apply when one side has just been aggregated by the join key, as when selecting each question's latest version.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpulse.runtime.session import get_shuffle_partitions

# A key outside the 500 most frequent holds less than 0.2% of the rows and is joined without salting.
_MAX_HOT_KEYS = 500
# Minimum row count for a hot key. A single task can easily handle fewer rows.
HOT_ROWS = 20_000


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of a join key whose rows should be distributed across multiple tasks."""

    key: str
    values: tuple = ()

    @classmethod
    def find(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys by counting `rows` per key. A raw log can substitute for a more expensive derived table."""
        return cls.from_counts(rows.groupBy(key).count(), key, "count")

    @classmethod
    def from_counts(cls, counts: DataFrame, key: str, count: str) -> "HotKeys":
        """Select hot keys from precomputed row counts per key."""
        frequent = counts.filter(F.col(count) >= HOT_ROWS)
        return cls(
            key,
            tuple(
                row[0]
                for row in frequent.orderBy(F.desc(count))
                .select(key)
                .head(_MAX_HOT_KEYS)
            ),
        )

    def join(self, many: DataFrame, one: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a salted join equivalent to `many.join(one, key, how)`.

        Hot-key rows in `many` are salted with a hash of their contents, so task retries are deterministic. The
        matching row in `one` is replicated once per salt value.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join would return the copied rows more than once."
            )
        if not self.values:
            return many.join(one, self.key, how)
        is_hot = F.col(self.key).isin(*self.values) | F.col(self.key).isNull()
        num_salts = F.when(
            is_hot, 4 * get_shuffle_partitions(many.sparkSession)
        ).otherwise(1)
        salted = many.withColumn("_salt", F.pmod(F.hash("*"), num_salts))
        replicated = one.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [self.key, "_salt"], how).drop("_salt")
