"""SimHash fingerprints and multi-index hashing, implemented as column expressions.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64


def fingerprint(
    feature_hash: Column, sum_func: Callable[[Column], Column], max_rows: int
) -> Column:
    """Compute a group's SimHash as the bitwise majority of its 64-bit feature hashes, weighted by row count.

    `sum_func` sums over the group: `F.sum` in an aggregation, or a windowed sum. Counters for several bit positions
    are packed into one sum, spaced far enough apart not to overflow into each other. A bias is then added to each
    counter so that its top bit indicates a majority.
    """
    counter_width, parts = max_rows.bit_length(), []
    bias = (2 ** (counter_width - 1) - 1) - F.shiftright(sum_func(F.lit(1)), 1)
    for half_start, offset in product((0, BITS // 2), range(counter_width)):
        mask = F.lit(
            sum(
                1 << position
                for position in range(0, BITS // 2 - offset, counter_width)
            )
        ).cast("long")
        counts = sum_func(
            F.shiftrightunsigned(feature_hash, half_start + offset).bitwiseAND(mask)
        )
        parts.append(
            F.shiftleft(
                F.shiftright(counts + bias * mask, counter_width - 1).bitwiseAND(mask),
                half_start + offset,
            )
        )
    return reduce(lambda left, right: left.bitwiseOR(right), parts)


@dataclass(frozen=True)
class HammingIndex:
    """An index for finding all fingerprints within Hamming distance `radius` using an equi-join.

    The bits are split into `blocks` blocks. Two fingerprints within the radius have at least one block that differs
    by at most `radius // blocks` bits, so a fingerprint is indexed under every such variant of each of its blocks.
    """

    radius: int = 17
    blocks: int = 6

    def keys(self, fingerprint: Column) -> Column:
        """Return the `(block, bits)` join keys used to look up a fingerprint."""
        return self._keys(fingerprint, flips=0)

    def entries(self, fingerprint: Column) -> Column:
        """Return the `(block, bits)` join keys used to index a fingerprint."""
        return self._keys(fingerprint, flips=self.radius // self.blocks)

    def is_within(self, left: Column, right: Column) -> Column:
        return F.bit_count(left.bitwiseXOR(right)) <= self.radius

    def _keys(self, fingerprint: Column, flips: int) -> Column:
        return F.concat(
            *(
                self._block_keys(fingerprint, block, flips)
                for block in range(self.blocks)
            )
        )

    def _block_keys(self, fingerprint: Column, block: int, flips: int) -> Column:
        start = BITS * block // self.blocks
        end = BITS * (block + 1) // self.blocks
        bits = F.shiftrightunsigned(
            F.shiftleft(fingerprint, BITS - end), BITS - end + start
        )

        def build_key(value: Column) -> Column:
            return F.struct(F.lit(block).alias("block"), value.alias("bits"))

        if not flips:
            return F.array(build_key(bits))
        flip_sets = (
            positions
            for count in range(flips + 1)
            for positions in combinations(range(end - start), count)
        )
        masks = ", ".join(
            f"{sum(1 << position for position in positions)}L"
            for positions in flip_sets
        )
        return F.transform(
            F.expr(f"array({masks})"), lambda mask: build_key(bits.bitwiseXOR(mask))
        )
