"""Rescale search-interest responses, each normalized to its own peak, to common scales."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillpulse.operators.readings import keyword_at, tag_readings
from skillpulse.operators.registry import Registry
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.warehouse import Warehouse

STITCHED = "interest_hourly_stitched"
SEARCH_SHARES = "interest_search_shares"


def build_series_segments(responses: DataFrame, registry: Registry) -> DataFrame:
    """Return the mean `value` per tag, segment (`piece`) and timestamp. Responses are segmented by start time."""
    readings = tag_readings(
        responses.withColumn("piece", F.array_min("points.ts")), registry, "piece"
    )
    return readings.groupBy("tag", "piece", "ts").agg(F.avg("score").alias("value"))


def compute_segment_scales(segments: DataFrame) -> DataFrame:
    """Return each segment's `chain_no` and the `log_factor` that rescales it to the first segment of its chain.

    Factors are accumulated in log space to avoid overflow and underflow in long chains.
    """
    tag_window = Window.partitionBy("tag").orderBy("piece")
    segment_pairs = (
        segments.select("tag", "piece")
        .distinct()
        .withColumn("previous", F.lag("piece").over(tag_window))
    )
    ts_window = Window.partitionBy("tag", "ts").orderBy("piece")
    lag_cols = {
        "previous": F.lag("piece").over(ts_window),
        "previous_value": F.lag("value").over(ts_window),
    }
    log_ratio = (F.log(F.sum("previous_value")) - F.log(F.sum("value"))).alias("step")
    overlaps = (
        segments.withColumns(lag_cols)
        .groupBy("tag", "piece", "previous")
        .agg(log_ratio)
    )

    linked = segment_pairs.join(overlaps, ["tag", "piece", "previous"], "left")
    chained = linked.withColumn(
        "chain_no", F.count_if(F.col("step").isNull()).over(tag_window).cast("int")
    )
    log_factor = F.sum("step").over(
        Window.partitionBy("tag", "chain_no").orderBy("piece")
    )
    return chained.select(
        "tag",
        "piece",
        "chain_no",
        F.coalesce(log_factor, F.lit(0.0)).alias("log_factor"),
    )


def stitch_segments(segments: DataFrame) -> DataFrame:
    """Return the latest segment's value per tag and timestamp, normalized so that each chain peaks at 100."""
    latest = segments.groupBy("tag", "ts").agg(
        F.max("piece").alias("piece"), F.max_by("value", "piece").alias("value")
    )
    value = F.col("value")
    log_factor = F.col("log_factor")
    log_peak = F.max(F.log(value) + log_factor).over(
        Window.partitionBy("tag", "chain_no")
    )
    magnitude = F.exp(
        F.coalesce(F.log(F.abs(value)) + log_factor, F.lit(-np.inf)) - log_peak
    )
    with_scales = latest.join(compute_segment_scales(segments), ["tag", "piece"])
    return with_scales.select(
        "tag", "ts", "chain_no", (100 * F.signum(value) * magnitude).alias("interest")
    )


def pair_ratios(responses: DataFrame, registry: Registry) -> DataFrame:
    """Return the `log_ratio` of total scores per timestamp and tag pair `a < b`, where both totals are positive."""
    tags = [F.lower(keyword_at(index)) for index in (0, 1)]
    is_comparison = (F.size("keywords") == 2) & (tags[0] != tags[1])
    comparisons = responses.where(
        is_comparison & registry.is_keyword(tags[0]) & registry.is_keyword(tags[1])
    )
    a_index = (tags[1] < tags[0]).cast("int").alias("place")
    points = comparisons.select(
        F.least(*tags).alias("a"),
        F.greatest(*tags).alias("b"),
        a_index,
        F.inline("points"),
    )
    scores = [
        F.get("scores", index).cast("double")
        for index in (F.col("place"), 1 - F.col("place"))
    ]
    valid_points = points.where(
        F.col("ts").isNotNull() & scores[0].isNotNull() & scores[1].isNotNull()
    )
    log_ratio = (F.log(F.sum(scores[0])) - F.log(F.sum(scores[1]))).alias("log_ratio")
    return (
        valid_points.groupBy("ts", "a", "b").agg(log_ratio).dropna(subset="log_ratio")
    )


def fit_shares(ratios: DataFrame) -> DataFrame:
    """Estimate shares per timestamp with a least-squares fit to the `pair_ratios` in log space.

    Each timestamp has at most one row per pair of tracked tags, regardless of the number of responses. The normal
    equations are solved with the conjugate gradient method, so memory use is linear in those rows.
    """

    def fit_group(pairs: pd.DataFrame) -> pd.DataFrame:
        tags, endpoints = np.unique(
            np.concatenate([pairs.a, pairs.b]), return_inverse=True
        )
        a, b = endpoints.reshape(2, -1)

        def sum_signed_edges(edge_values: np.ndarray) -> np.ndarray:
            return np.bincount(a, edge_values, len(tags)) - np.bincount(
                b, edge_values, len(tags)
            )

        log_weights = np.zeros(len(tags))
        residual = direction = sum_signed_edges(pairs.log_ratio.to_numpy())
        while (residual_norm_sq := residual @ residual) > 1e-20 * len(pairs):
            laplacian_product = sum_signed_edges(direction[a] - direction[b])
            step_size = residual_norm_sq / (direction @ laplacian_product)
            log_weights = log_weights + step_size * direction
            residual = residual - step_size * laplacian_product
            direction = residual + residual @ residual / residual_norm_sq * direction

        components = np.arange(len(tags))
        while (components[a] != components[b]).any():
            np.minimum.at(
                components,
                endpoints,
                np.tile(np.minimum(components[a], components[b]), 2),
            )
            components = components[components]
        weights = np.exp(
            log_weights
            - pd.Series(log_weights).groupby(components).transform("max").to_numpy()
        )
        metrics = {
            "comparisons": np.bincount(endpoints),
            "share": weights / np.bincount(components, weights)[components],
        }
        return pd.DataFrame(
            {
                "ts": pairs.ts.iloc[0],
                "tag": tags,
                "group_name": tags[components],
                **metrics,
            }
        )

    schema = (
        "ts timestamp_ntz, tag string, group_name string, comparisons int, share double"
    )
    return ratios.groupBy("ts").applyInPandas(fit_group, schema)


def interest_stitching(
    spark: SparkSession, data_dir: InputDirs, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stitch each keyword's weekly responses into continuous hourly series that are comparable across weeks.

    Each week is rescaled to match the previous one on their overlapping hours. A new chain starts when there is
    no overlap, or when either week has zero interest in the overlap.
    """
    inputs = Inputs(spark, data_dir)
    with Warehouse(spark, warehouse_dir).transaction() as transaction:
        segments = transaction.stage(
            build_series_segments(inputs["interest_hourly"], inputs.registry)
        )
        return transaction.replace(STITCHED, stitch_segments(segments)).read()


def interest_search_share(
    spark: SparkSession, data_dir: InputDirs, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each tracked technology's search share over time from all long-range pairwise comparisons.

    Shares sum to 1 within each connected component of the comparison graph.
    """
    inputs = Inputs(spark, data_dir)
    shares = fit_shares(pair_ratios(inputs["interest_alltime"], inputs.registry))
    return Warehouse(spark, warehouse_dir).publish(SEARCH_SHARES, shares)
