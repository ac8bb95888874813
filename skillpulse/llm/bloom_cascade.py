"""Exact set membership using a Bloom filter cascade, built and queried with DataFrame functions.

The first filter stores the member keys. The second stores the first filter's false positives from the key universe,
the third stores the members that pass the second, and so on until a filter has no false positives. See
Larisch et al., "CRLite" (2017).
"""

import json
import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.runtime.scratch import Scratch


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit `words`, with `probes` hash functions per key."""

    seed: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def build(
        cls, keys: DataFrame, num_keys: int, error_rate: float, seed: int
    ) -> "BloomFilter":
        """Build a filter from the `num_keys` values in column `key`. Only the final words are collected to the driver."""
        num_hashes = max(1, math.ceil(-math.log2(error_rate)))
        empty_filter = cls(
            seed, num_hashes, (0,) * math.ceil(num_keys * num_hashes / math.log(2) / 64)
        )
        bits = keys.select(F.explode(empty_filter._bits(F.col("key"))).alias("bit"))
        words = dict(
            bits.groupBy(F.shiftright("bit", 6))
            .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")))
            .collect()
        )
        return replace(
            empty_filter,
            words=tuple(words.get(i, 0) for i in range(len(empty_filter.words))),
        )

    def admits(self, key: Column) -> Column:
        words = F.from_json(F.lit(json.dumps(self.words)), "array<long>")
        return F.forall(
            self._bits(key),
            lambda bit: F.getbit(words[F.shiftright(bit, 6)], bit % 64) == 1,
        )

    def _bits(self, key: Column) -> Column:
        probes = F.sequence(F.lit(1), F.lit(self.probes))
        return F.transform(
            probes,
            lambda probe: F.pmod(
                F.xxhash64(F.lit(self.seed), probe, key), 64 * len(self.words)
            ),
        )


@dataclass(frozen=True)
class BloomCascade:
    """A membership test that is exact for keys in the universe it was built from."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        universe_size: int,
        error_rate: float,
    ) -> "BloomCascade":
        """Build a cascade from two DataFrames that each have a single non-null `key` column.

        `universe_size` is the approximate number of distinct keys. The first level is sized to produce fewer false
        positives than there are members. As a result, the universe is scanned once and never shuffled, and the
        cascade grows with the member count but only logarithmically with the universe.
        """
        levels = []
        with Scratch(members.sparkSession) as scratch:
            included, excluded = scratch.keep(members.distinct()), universe
            while num_keys := included.count():
                level_error_rate = (
                    error_rate
                    if levels
                    else min(error_rate, num_keys / max(universe_size, 1))
                )
                levels.append(
                    BloomFilter.build(
                        included, num_keys, level_error_rate, seed=len(levels)
                    )
                )
                hits = excluded.filter(levels[-1].admits(F.col("key"))).withColumn(
                    "is_inside", F.lit(False)
                )
                combined = hits.union(included.withColumn("is_inside", F.lit(True)))
                false_positives = (
                    combined.groupBy("key")
                    .agg(F.bool_or("is_inside").alias("is_inside"))
                    .filter("not is_inside")
                )
                included, excluded = (
                    scratch.keep(false_positives.select("key")),
                    included,
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership. A key is in a level's set if it passes that filter and is not in the next level's set."""
        return reduce(
            lambda acc, level: level.admits(key) & ~acc,
            reversed(self.levels),
            F.lit(False),
        )
