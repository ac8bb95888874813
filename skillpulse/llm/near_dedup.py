"""Cluster near-duplicate documents using ProbMinHash LSH banding and exact verification.

Texts that share an LSH bucket are candidate pairs. Clusters are the connected components of all pairs that pass
verification, computed without materialising every pair in a bucket:

1. Deduplicate exact copies.
2. Verify each text against the pivot (smallest id) of each of its buckets. This takes linear time and resolves a
   group of near-identical texts of any size.
3. For buckets that still span several clusters, pack the members into blocks of bounded size. Each block with
   outliers (members outside the bucket's largest cluster) is compared with the bucket's other blocks, and each
   comparison returns only edges that merge two clusters.
"""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.llm.prob_minhash import (
    Shingles,
    band_keys,
    probability_jaccard,
    shingle,
    compute_signature,
)
from skillpulse.llm.rows import IsolatedFrame, quoted_col, sanitize_utf8, row_hash
from skillpulse.operators.graphs import connected_components
from skillpulse.operators.ranking import numbered
from skillpulse.runtime.scratch import Scratch, materialize

# A block holds at most BLOCK_TEXTS texts and, excluding its last text, fewer than BLOCK_SHINGLES shingles.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands. With the defaults, this
    false negative rate is 0.00015 at the threshold and below one in a million for s >= 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    band_size: int = 8

    @property
    def registers(self) -> int:
        return self.bands * self.band_size

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity worth verifying: six standard errors below the threshold."""
        return self.threshold - 6 * math.sqrt(
            self.threshold * (1 - self.threshold) / self.registers
        )

    def holds(self, left: Shingles, right: Shingles) -> bool:
        return probability_jaccard(left, right) >= self.threshold - 1e-9


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per id with `doc_id`, `class_id` (the smallest id in its cluster) and `keep` (true for that id).

    Words are split on whitespace and lower-cased, and shingles are weighted by frequency. A text shorter than one
    shingle matches only texts with the same words; null and blank texts form one cluster. Rows that share an id are
    treated as one document with the edges of all its texts. Rows with a null id are skipped and other columns are
    ignored. Empty input returns no rows.
    """
    texts = docs.select(
        quoted_col(id_col).cast("long").alias("doc"),
        sanitize_utf8(text_col).alias("text"),
    ).dropna(subset="doc")
    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.keep(_compute_signatures(texts, config))
        agg_exprs = [
            F.min("doc").alias("doc"),
            F.first("size").alias("size"),
            F.first("buckets").alias("buckets"),
        ]
        deduped = scratch.keep(signatures.groupBy("digest").agg(*agg_exprs))
        members = _bucket_members(deduped, scratch)
        candidate_ids = members.select(
            F.explode(F.array("doc", "pivot")).alias("doc")
        ).distinct()
        texts = scratch.keep(texts.join(candidate_ids, "doc", "left_semi").distinct())

        edges = _find_pivot_edges(members, texts, config).union(
            _find_same_id_edges(signatures, deduped, scratch)
        )
        clusters = connected_components(edges)
        members = scratch.keep(_with_class_id(members, clusters))
        unresolved = scratch.keep(_find_unresolved_buckets(members))
        if not unresolved.isEmpty():
            known_edges = clusters.filter("component < node").select(
                F.col("component").alias("item_a"), "node"
            )
            matches = _find_block_edges(
                _plan_block_comparisons(members, unresolved, scratch), texts, config
            )
            clusters = connected_components(
                known_edges.withColumnRenamed("node", "item_b").unionByName(matches)
            )

        by_digest = scratch.keep(
            _with_class_id(deduped, clusters).select("digest", "class_id")
        )
        by_doc = signatures.join(by_digest, "digest").groupBy(
            F.col("doc").alias("doc_id")
        )
        matches = by_doc.agg(F.min("class_id").alias("class_id"))
        return materialize(
            matches.withColumn("keep", F.col("doc_id") == F.col("class_id"))
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `cluster_near_duplicates`.

    Ties between rows with that id are broken by a content hash. All rows with a null id are kept.
    """
    isolated = IsolatedFrame(docs, doc=quoted_col(id_col).cast("long"), tie=row_hash())
    keep_ids = (
        cluster_near_duplicates(docs, config, id_col, text_col)
        .filter("keep")
        .select(F.col("doc_id").alias("doc"))
    )
    row_num = F.row_number().over(Window.partitionBy("doc").orderBy("tie"))
    deduped = (
        isolated.rows.join(keep_ids, "doc", "left_semi")
        .withColumn("turn", row_num)
        .filter("turn = 1")
        .drop("turn")
    )
    return isolated.restore(
        deduped.unionByName(isolated.rows.filter(F.col("doc").isNull())), {}
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's weighted-shingle `digest`, shingle count (`size`) and LSH `buckets`."""

    @F.arrow_udf("digest binary, size long, buckets array<long>")
    def signature_udf(batch: pa.Array) -> pa.Array:
        digests, sizes, keys = [], [], []
        for shingles in shingle(batch, config.shingle_words):
            digests.append(
                hashlib.sha256(
                    shingles.hashes.tobytes() + shingles.weights.tobytes()
                ).digest()[:16]
            )
            sizes.append(int(shingles.weights.sum()))
            keys.append(
                band_keys(
                    compute_signature(shingles, config.registers)[None], config.bands
                )[0]
            )
        return pa.StructArray.from_arrays(
            [digests, sizes, pa.array(keys)], ["digest", "size", "buckets"]
        )

    return texts.select("doc", signature_udf("text").alias("signed")).select(
        "doc", "signed.*"
    )


def _bucket_members(deduped: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a `(bucket, doc, size, pivot)` row for each bucket member except the pivot."""
    exploded = deduped.select("doc", "size", F.explode("buckets").alias("bucket"))
    buckets = exploded.groupBy("bucket").agg(
        F.min("doc").alias("pivot"), F.count("*").alias("texts")
    )
    shared_buckets = scratch.keep(buckets.filter("texts > 1").drop("texts"))
    return scratch.keep(exploded.join(shared_buckets, "bucket").filter("doc != pivot"))


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        shingled = (shingle(batch, config.shingle_words) for batch in (left, right))
        return pa.array(map(config.holds, *shingled), pa.bool_())

    pairs = (
        members.select("pivot", "doc")
        .distinct()
        .join(texts, "doc")
        .join(texts.toDF("pivot", "other"), "pivot")
    )
    return (
        pairs.filter(is_near_duplicate("text", "other"))
        .select("pivot", "doc")
        .toDF("item_a", "item_b")
    )


def _find_same_id_edges(
    signatures: DataFrame, deduped: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return edges linking each duplicated id to the smallest id that shares each of its texts."""
    duplicate_ids = (
        signatures.groupBy("doc").agg(F.count("*").alias("rows")).filter("rows > 1")
    )
    digests = signatures.join(duplicate_ids, "doc", "left_semi").select(
        "digest", F.col("doc").alias("item_b")
    )
    return (
        digests.join(deduped, "digest")
        .select(F.col("doc").alias("item_a"), "item_b")
        .filter("item_a < item_b")
    )


def _with_class_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = df.join(clusters.withColumnRenamed("node", "doc"), "doc", "left")
    return joined.withColumn("class_id", F.coalesce("component", "doc")).drop(
        "component"
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple clusters, each with the id of its `largest` cluster."""
    largest = F.max(F.struct("count", "class_id"))["class_id"].alias("largest")
    buckets = (
        members.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(largest, F.count("*").alias("kinds"))
    )
    return buckets.filter("kinds > 1").drop("kinds")


def _assign_blocks(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each text a `block` and an index within it (`seat`), co-locating texts by pivot and then by cluster."""
    texts = members.groupBy("doc", "class_id").agg(
        F.min("pivot").alias("home"), F.max("size").alias("size")
    )
    ranked = numbered(scratch.keep(texts), ["home", "class_id", "doc"])
    split_by_count = ranked.withColumn("shelf", F.ceil(F.col("position") / BLOCK_TEXTS))
    shingle_offset = F.sum("size").over(
        Window.partitionBy("shelf").orderBy("position")
    ) - F.col("size")
    split_by_size = split_by_count.withColumn(
        "section", F.floor(shingle_offset / BLOCK_SHINGLES)
    )
    block = F.min("doc").over(Window.partitionBy("shelf", "section"))
    return split_by_size.select(
        "doc",
        "class_id",
        block.alias("block"),
        (F.col("position") % BLOCK_TEXTS).alias("seat"),
    )


def _plan_block_comparisons(
    members: DataFrame, unresolved: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return one row per text and `other` block to compare it with, regardless of how many buckets they share.

    Comparisons are planned between (bucket, block) groups, with each group's members encoded as a bitmask (`seats`).
    """
    members = scratch.keep(members.join(unresolved, "bucket", "left_semi"))
    blocks = scratch.keep(_assign_blocks(members, scratch))
    mask_words = range(math.ceil(BLOCK_TEXTS / 64))
    groups = (
        members.join(blocks.drop("class_id"), "doc")
        .groupBy("bucket", "block")
        .agg(
            F.array(
                *(
                    F.expr(
                        f"bit_or(if(seat div 64 = {n}, shiftleft(1L, seat % 64), 0))"
                    )
                    for n in mask_words
                )
            ).alias("seats"),
            F.when(F.min("class_id") == F.max("class_id"), F.min("class_id")).alias(
                "only_class"
            ),
        )
    )
    has_outliers = ~F.col("only_class").eqNullSafe(F.col("largest"))
    groups = scratch.keep(
        groups.join(unresolved, "bucket").withColumn("has_strays", has_outliers)
    )

    other_blocks = groups.select(
        "bucket",
        F.col("block").alias("other"),
        F.col("has_strays").alias("hosts_strays"),
    )
    outlier_pairs = groups.filter("has_strays").join(other_blocks, "bucket")
    inlier_pairs = groups.filter("not has_strays").join(
        other_blocks.filter("hosts_strays"), "bucket"
    )
    member_mask = F.array(
        *(F.bit_or(F.col("seats")[word]) for word in mask_words)
    ).alias("seats")
    block_pairs = (
        outlier_pairs.unionByName(inlier_pairs)
        .groupBy("block", "other")
        .agg(member_mask)
    )
    return block_pairs.join(blocks, "block").filter(
        "getbit(seats[seat div 64], seat % 64) = 1"
    )


def _find_block_edges(
    comparisons: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pair_key = [
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ]
    candidates = comparisons.join(texts, "doc").select(
        *pair_key, "block", "class_id", "text"
    )
    return candidates.groupBy("low", "high").applyInArrow(
        lambda table: _verify_block_pair(table, config), "item_a long, item_b long"
    )


def _verify_block_pair(table: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Verify candidate pairs across two blocks, or within one, skipping pairs already in the same cluster."""
    shingles = list(shingle(table["text"].combine_chunks(), config.shingle_words))
    signatures = np.stack(
        [compute_signature(doc_shingles, config.registers) for doc_shingles in shingles]
    )
    buckets = band_keys(signatures, config.bands)
    blocks = table["block"].to_numpy()
    clusters = table["class_id"].to_numpy().copy()
    is_same_block = table["low"][0] == table["high"][0]

    edges = []
    for i in range(1, len(shingles)):
        candidates = np.flatnonzero(
            (clusters[:i] != clusters[i]) & (is_same_block | (blocks[:i] != blocks[i]))
        )
        candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
        estimates = (signatures[candidates] == signatures[i]).mean(axis=1)
        for j in candidates[estimates >= config.least_estimate]:
            if clusters[j] != clusters[i] and config.holds(shingles[i], shingles[j]):
                low, high = sorted((clusters[i], clusters[j]))
                clusters[clusters == high] = low
                edges.append((low, high))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["item_a", "item_b"]
    )
