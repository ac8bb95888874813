"""Deduplication and change detection for repeatedly fetched records, keeping only the latest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.operators.records import column


def get_latest_versions(
    log: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to `order_cols`, treating null as the smallest value.

    Each expression in `aggregates` is computed over all versions and replaces any column of the same name.

    Uses an aggregation instead of a window to benefit from map-side partial aggregation: a key with millions of
    duplicates shuffles only one row per task.
    """
    value_cols = [
        column(name)
        for name in log.columns
        if name not in keys and name not in aggregates
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    grouped = log.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "_latest.*", *aggregates)


def compare_versions(
    existing: DataFrame, incoming: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Compare incoming and existing rows by key. Both inputs must have the same columns and one row per key.

    Returns the key, the two rows as the structs `arrived` and `stored`, and the upsert `action`:
    'inserted' for a new key, 'updated' if the incoming version is strictly newer, or 'stale' otherwise.
    """

    def pack_rows(df: DataFrame, struct_col: str) -> DataFrame:
        return df.select(
            key, F.struct(*map(column, incoming.columns)).alias(struct_col)
        )

    def get_version(struct_col: str) -> Column:
        return F.struct(*(F.col(struct_col)[name].alias(name) for name in order_cols))

    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(get_version("arrived") > get_version("stored"), "updated")
        .otherwise("stale")
    )
    return (
        pack_rows(incoming, "arrived")
        .join(pack_rows(existing, "stored"), key, "left")
        .withColumn("action", action)
    )


def signed_changes(compared: DataFrame) -> DataFrame:
    """Return the versions that an upsert adds, with `sign` 1, and the versions they replace, with `sign` -1."""
    signed_versions = F.array(
        F.struct(F.col("arrived").alias("version"), F.lit(1).alias("sign")),
        F.struct(F.col("stored").alias("version"), F.lit(-1).alias("sign")),
    )
    changes = compared.filter(F.col("action") != "stale").select(
        F.inline(signed_versions)
    )
    return changes.filter(F.col("version").isNotNull()).select("version.*", "sign")
