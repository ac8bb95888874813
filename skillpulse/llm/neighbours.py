"""Approximate nearest neighbour search using a small number of Gaussian random projections.

The squared distance between two projected vectors is their true squared distance times a chi-square variable. The
search stops once the squared projected distance exceeds the chi-square quantile times the k-th best true squared
distance, as a nearer vector would have been found with the requested confidence. See Sun et al., "SRS" (2014).

The projections are indexed by a single kd-tree. Its top levels distribute rows into cells across the cluster,
oversized cells are salted into multiple partitions, and each task builds the lower levels one partition at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.llm import chi_square
from skillpulse.llm.arrays import run_start_mask
from skillpulse.llm.kd_tree import KdTree
from skillpulse.llm.rows import quoted_col
from skillpulse.runtime.scratch import Scratch, materialize

_LEAF_ROWS = 64
_SAMPLE_ROWS_PER_CELL = 16
_QUERY_BLOCK = 512


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null id and a finite, non-zero vector that contains no nulls.

    Duplicate ids are deduplicated by keeping the smallest vector.
    """
    vectors = df.select(
        quoted_col(id_col).cast("long").alias("id"),
        quoted_col(vector_col).cast("array<double>").alias("vector"),
    )
    is_valid = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
        "vector", lambda x: x != 0
    )
    return (
        vectors.filter(F.col("id").isNotNull() & is_valid)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


@dataclass(frozen=True)
class ProjectionIndex:
    """An index that assigns each valid vector to one partition (`part`) of a kd-tree cell.

    `cells` holds the partition count per cell. It is safe to broadcast because the sample size bounds the cell count.
    """

    projection: np.ndarray
    top: KdTree
    cells: DataFrame
    rows: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        n_projections: int = 12,
        part_rows: int = 8192,
        sample_rows: int = 65_536,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> "ProjectionIndex":
        """Index every vector from `select_valid_vectors` that has the most common dimension.

        Sampling is used only to choose the cell boundaries, from at most `sample_rows` projected vectors.
        """
        with Scratch(df.sparkSession) as scratch:
            vectors = scratch.keep(select_valid_vectors(df, id_col, vector_col))
            dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
            dim, count = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
            vectors = vectors.filter(F.size("vector") == dim)

            projection = np.random.default_rng(seed).standard_normal(
                (dim, n_projections)
            )
            project = F.arrow_udf(
                lambda batch: pa.array(list(_to_matrix(batch) @ projection)),
                "array<double>",
            )
            sample_df = scratch.keep(
                vectors.filter(
                    F.pmod(F.xxhash64("id", F.lit(seed)), max(count, 1)) < sample_rows
                )
            )
            sample = (
                sample_df.select("id", project("vector").alias("point"))
                .toArrow()
                .sort_by("id")[:sample_rows]
            )
            points = (
                sample["point"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, n_projections)
            )
            top_tree = KdTree(
                points,
                _tree_depth(
                    min(2 * count / part_rows, len(points) / _SAMPLE_ROWS_PER_CELL)
                ),
            )

            with_cell = scratch.keep(
                vectors.withColumn("cell", _assign_cell(projection, top_tree))
            )
            cells = materialize(
                with_cell.groupBy("cell").agg(
                    F.ceil(F.count("*") / part_rows).alias("parts")
                )
            )
            return cls(
                projection,
                top_tree,
                cells,
                materialize(_assign_partitions(with_cell, cells, top_tree)),
            )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = 0.97,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return each query's `k` approximate nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

        The score is the Euclidean distance between the original vectors, with ties broken by the smaller id. Each true
        neighbour is found with probability at least `confidence`. A query never matches the row with its own id.
        Queries that are invalid or have the wrong dimension return no rows. If there are fewer than `k` candidates,
        all are returned. Other columns are ignored, and an empty index or query table returns no rows.

        Each query first probes one partition of its own cell, then uses the k-th best distance to prune other cells.
        """
        search = _Search(
            self.projection,
            k,
            chi_square.quantile(confidence, self.projection.shape[1]),
        )
        top_tree, dim = self.top, len(self.projection)
        find_cells = F.arrow_udf(
            lambda vectors, bounds: search.reachable(top_tree, vectors, bounds),
            "array<long>",
        )
        with Scratch(queries.sparkSession) as scratch:
            valid_queries = select_valid_vectors(queries, id_col, vector_col).filter(
                F.size("vector") == dim
            )
            with_cell = valid_queries.withColumn(
                "cell", _assign_cell(self.projection, top_tree)
            )
            valid_queries = scratch.keep(
                _assign_partitions(with_cell, self.cells, top_tree)
            )
            initial_hits = scratch.keep(
                self._visit(valid_queries.withColumn("bound", F.lit(math.inf)), search)
            )

            kth_dist = F.when(F.count("*") == k, F.max("score")).alias("bound")
            bounded = valid_queries.join(
                initial_hits.groupBy(F.col("query_id").alias("id")).agg(kth_dist),
                "id",
                "left",
            )
            bounded = bounded.select(
                "id",
                "vector",
                "part",
                F.coalesce("bound", F.lit(math.inf)).alias("bound"),
            )
            cells = bounded.withColumn("cell", F.explode(find_cells("vector", "bound")))
            salts = F.sequence(F.lit(0), F.col("parts") - 1)
            partition_id = _salted_partition_id(F.col("salt"), top_tree)
            probes = cells.join(F.broadcast(self.cells), "cell").withColumn(
                "salt", F.explode(salts)
            )
            remaining_probes = probes.filter(F.col("part") != partition_id).withColumn(
                "part", partition_id
            )

            rank = (
                F.row_number()
                .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
                .alias("rank")
            )
            hits = initial_hits.unionByName(self._visit(remaining_probes, search))
            return materialize(
                hits.select("query_id", rank, "vec_id", "score").filter(
                    F.col("rank") <= k
                )
            )

    def _visit(self, probes: DataFrame, search: "_Search") -> DataFrame:
        """Run queries against their target partitions, holding one partition and one query block in memory per task."""
        index_rows = self.rows.select(
            (2 * F.col("part")).alias("turn"), "id", "vector", F.lit(0.0).alias("bound")
        )
        query_rows = probes.select(2 * F.col("part") + 1, "id", "vector", "bound")
        ordered = (
            index_rows.union(query_rows)
            .repartition(F.shiftright("turn", 1))
            .sortWithinPartitions("turn", "id")
        )
        return ordered.mapInArrow(
            search.in_parts, "query_id long, vec_id long, score double"
        )


def _tree_depth(n_leaves: float) -> int:
    return int(math.log2(max(n_leaves, 1)))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _assign_cell(projection: np.ndarray, top_tree: KdTree) -> Column:
    return F.arrow_udf(
        lambda vectors: pa.array(top_tree.leaf_of(_to_matrix(vectors) @ projection)),
        "long",
    )("vector")


def _salted_partition_id(salt: Column, top_tree: KdTree) -> Column:
    return salt * len(top_tree.leaves) + F.col("cell")


def _assign_partitions(df: DataFrame, cells: DataFrame, top_tree: KdTree) -> DataFrame:
    salt = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    return df.join(F.broadcast(cells), "cell", "left").select(
        "id", "vector", _salted_partition_id(salt, top_tree).alias("part")
    )


@dataclass(frozen=True)
class _Search:
    """Executor-side search logic. `stretch` is the chi-square quantile used in the stopping condition."""

    projection: np.ndarray
    k: int
    stretch: float

    def reach(self, points: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return the squared search radius in projected space. The second term allows for floating-point error."""
        return self.stretch * distances**2 + 1e-20 * (points**2).sum(axis=1)

    def reachable(
        self, top_tree: KdTree, vectors: pa.Array, bounds: pa.Array
    ) -> pa.Array:
        points = _to_matrix(vectors) @ self.projection
        cells = []
        sq_radius = self.reach(points, bounds.to_numpy())
        for start in range(0, len(points), _QUERY_BLOCK):
            block = slice(start, start + _QUERY_BLOCK)
            cells += map(
                np.flatnonzero, top_tree.gaps(points[block]) <= sq_radius[block, None]
            )
        return pa.array(cells, pa.list_(pa.int64()))

    def in_parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, index_key = None, None
        for key, blocks in groupby(_iter_query_blocks(batches), key=itemgetter(0)):
            if key % 2 == 0:
                index, index_key = (
                    _PartitionIndex(
                        pa.concat_batches([block for _, block in blocks]), self
                    ),
                    key,
                )
            elif key - 1 == index_key:
                yield from (index.nearest(block) for _, block in blocks)


def _iter_query_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        keys = batch["turn"].to_numpy()
        starts = np.flatnonzero(
            run_start_mask(keys) | (np.arange(len(keys)) % _QUERY_BLOCK == 0)
        ).tolist()
        yield from (
            (keys[start], batch[start:end])
            for start, end in zip(starts, [*starts[1:], len(keys)])
        )


class _PartitionIndex:
    """An in-memory index of one partition's rows, forming the lower levels of the kd-tree."""

    def __init__(self, rows: pa.RecordBatch, search: _Search):
        self._search = search
        self._ids = rows["id"].to_numpy()
        self._vectors = _to_matrix(rows["vector"])
        self._points = self._vectors @ search.projection
        self._tree = KdTree(self._points, _tree_depth(len(rows) / _LEAF_ROWS))
        self._leaves = np.full(
            (len(self._tree.leaves), max(map(len, self._tree.leaves))), -1
        )
        for slots, leaf in zip(self._leaves, self._tree.leaves):
            slots[: len(leaf)] = leaf

    def nearest(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return up to k nearest neighbours in this partition for each query.

        Leaves are scanned nearest first, vectorised across queries. Exact distances are computed only for candidates
        within a query's search radius, which shrinks as closer neighbours are found.
        """
        ids = queries["id"].to_numpy()
        vectors = _to_matrix(queries["vector"])
        bounds = queries["bound"].to_numpy()
        points = vectors @ self._search.projection
        k = self._search.k
        leaf_sq_dists = self._tree.gaps(points)
        scores = np.full((len(ids), k), np.inf)
        top_ids = np.zeros((len(ids), k), np.int64)
        for leaves in np.argsort(leaf_sq_dists, axis=1, kind="stable").T:
            sq_radius = self._search.reach(points, np.minimum(scores[:, -1], bounds))
            active = np.flatnonzero(
                leaf_sq_dists[np.arange(len(ids)), leaves] <= sq_radius
            )
            if not len(active):
                break
            rows = self._leaves[leaves[active]]
            in_radius = (
                _squared_norms(self._points[rows] - points[active, None])
                <= sq_radius[active, None]
            )
            query, slot = np.nonzero(
                in_radius & (rows >= 0) & (self._ids[rows] != ids[active, None])
            )
            distances = np.full(rows.shape, np.inf)
            distances[query, slot] = np.sqrt(
                _squared_norms(
                    self._vectors[rows[query, slot]] - vectors[active[query]]
                )
            )

            all_scores = np.hstack([scores[active], distances])
            all_ids = np.hstack([top_ids[active], self._ids[rows]])
            top_k = np.lexsort((all_ids, all_scores))[:, :k]
            scores[active], top_ids[active] = np.take_along_axis(
                all_scores, top_k, 1
            ), np.take_along_axis(all_ids, top_k, 1)
        query, rank = np.nonzero(scores < np.inf)
        return pa.record_batch(
            [ids[query], top_ids[query, rank], scores[query, rank]],
            ["query_id", "vec_id", "score"],
        )


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i", differences, differences)
