"""Mix sources to target weights, allowing documents to belong to multiple sources.

Document sizes are aggregated by membership pattern (the set of sources). A minimum-cost flow allocates each pattern's
tokens to its sources, so the problem scales with the number of patterns rather than documents. Each pattern's
documents are then concatenated in a seeded order, repeated per epoch, and its sources get consecutive token intervals.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.llm.quota_flow import (
    Pattern,
    Source,
    allocate_capped_targets,
    route_tokens,
)
from skillpulse.llm.rows import IsolatedFrame, quoted_col, row_hash
from skillpulse.runtime.scratch import Scratch, materialize
from skillpulse.runtime.session import get_shuffle_partitions

WeightFunction = Callable[[list[Source]], Mapping[Source, float]]

_INTERVAL_TYPE = pa.struct([("source", pa.string()), ("end", pa.int64())])
_ROUTES_SCHEMA = pa.schema(
    [
        ("pattern", pa.list_(pa.string())),
        ("total", pa.int64()),
        ("stretches", pa.list_(_INTERVAL_TYPE)),
    ]
)
_SOURCES_SCHEMA = pa.schema(
    [
        ("source", pa.string()),
        ("source_size", pa.int64()),
        ("target", pa.float64()),
        ("routed", pa.int64()),
    ]
)


@dataclass(frozen=True)
class MixResult:
    """The per-document assignments and per-source summary returned by `mix_sources`.

    `docs` holds each row with its `size` and `draws`, the source it is assigned to in each epoch that samples it.
    `sources` holds each `source` with its `source_size`, `target` and `routed` token count. `routed` falls short of
    the target only when sources compete for the same documents.
    """

    docs: DataFrame
    sources: DataFrame


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weight_fn: WeightFunction,
    share: float = 1.5,
    max_epochs: int = 2,
    steps_per_epoch: int = 8,
    seed: int = 0,
    id_col: str = "doc_id",
) -> MixResult:
    """Sample whole documents totalling `share` times the corpus size, using each at most `max_epochs` times.

    `sources` is an array column of each document's sources. `weight_fn` receives all sources in code point order,
    null last, and returns their weights. Each target is capped at `max_epochs` times its source's size and the excess
    is redistributed. A document is assigned to the token interval containing its midpoint, so each interval is filled
    to within one document. The result depends on `seed` but not on partitioning or row order.

    Null is treated as a regular source. Documents with no sources, or with a null, zero or negative size, are never
    sampled. Duplicate rows and rows with a null id count as separate documents. Other columns are preserved unless
    they share a name with an output column. Empty input returns no rows.
    """
    spark = docs.sparkSession
    isolated = IsolatedFrame(
        docs,
        pattern=F.array_sort(
            F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
        ),
        size=F.greatest(size.cast("long"), F.lit(0)),
        id=quoted_col(id_col),
        tie=row_hash(),
    )
    sort_key = F.xxhash64(F.lit(seed), "id", F.when(F.col("id").isNull(), F.col("tie")))
    bucket = F.shiftright(sort_key, 63 - get_shuffle_partitions(spark).bit_length())
    df = isolated.rows.withColumns({"lot": sort_key, "drum": bucket})
    with Scratch(spark) as scratch:
        buckets = scratch.keep(
            df.groupBy("pattern", "drum").agg(F.sum("size").alias("size"))
        )
        totals = buckets.groupBy("pattern").agg(F.sum("size")).collect()
        sizes = {
            tuple(pattern): total
            for pattern, total in sorted(totals, key=lambda row: [*map(_rank, row[0])])
        }
        routes, summary = _plan_allocation(
            sizes, weight_fn, share, max_epochs, steps_per_epoch
        )
        offsets = materialize(
            buckets.select(
                "pattern",
                "drum",
                _cumulative_size_before(["pattern"], ["drum"]).alias("offset"),
            )
        )

    start = F.col("offset") + _cumulative_size_before(
        ["pattern", "drum"], ["lot", "tie"]
    )
    with_midpoint = df.join(offsets, ["pattern", "drum"]).withColumn(
        "middle", start + F.shiftright("size", 1)
    )
    with_routes = with_midpoint.join(spark.createDataFrame(routes), "pattern")
    result = isolated.restore(
        with_routes, {"size": F.col("size"), "draws": _draws_per_epoch(max_epochs)}
    )
    return MixResult(result, spark.createDataFrame(summary))


def _rank(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _plan_allocation(
    sizes: dict[Pattern, int],
    weight_fn: WeightFunction,
    share: float,
    max_epochs: int,
    steps_per_epoch: int,
) -> tuple[pa.Table, pa.Table]:
    """Return the end offsets of each pattern's token intervals, and a per-source summary."""
    source_sizes = dict.fromkeys(
        sorted({source for pattern in sizes for source in pattern}, key=_rank), 0
    )
    for pattern, size in sizes.items():
        for source in pattern:
            source_sizes[source] += size
    caps = {source: max_epochs * size for source, size in source_sizes.items()}
    targets = allocate_capped_targets(
        weight_fn(list(source_sizes)), caps, share * sum(sizes.values())
    )
    quotas = {source: round(target) for source, target in targets.items()}

    routes = []
    routed = dict.fromkeys(source_sizes, 0)
    for pattern, allocations in route_tokens(
        sizes, quotas, max_epochs, steps_per_epoch
    ).items():
        routes.append(
            (
                list(pattern),
                sizes[pattern],
                list(zip(allocations, accumulate(allocations.values()))),
            )
        )
        for source, tokens in allocations.items():
            routed[source] += tokens
    summary = [
        (source, size, targets[source], routed[source])
        for source, size in source_sizes.items()
    ]
    return _table(routes, _ROUTES_SCHEMA), _table(summary, _SOURCES_SCHEMA)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _cumulative_size_before(partition_cols: list, order_cols: list) -> Column:
    """Return the running total of `size`, excluding the current row.

    The caller splits the seeded order into range buckets (`drum`), so no task sums all of a pattern's documents.
    """
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - F.col("size")


def _draws_per_epoch(max_epochs: int) -> Column:
    def lookup_source(offset: Column) -> Column:
        return F.filter("stretches", lambda interval: offset < interval["end"])[0][
            "source"
        ]

    offsets = F.array(
        *(F.col("middle") + epoch * F.col("total") for epoch in range(max_epochs))
    )
    sampled_offsets = F.filter(
        offsets,
        lambda offset: (F.col("size") > 0) & (offset < F.array_max("stretches.end")),
    )
    return F.transform(sampled_offsets, lookup_source)
