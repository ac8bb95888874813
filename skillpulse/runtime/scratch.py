"""Materialization of intermediate DataFrames to the cluster's shared storage.

Materializing a result truncates its lineage and is resilient to executor loss. It also gives Spark accurate
size statistics, so later joins broadcast it only when it is small and can split it when it is skewed.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skillpulse.runtime.files import Location, ManagedDirectory


def get_scratch_dir(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a session on one machine falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skillpulse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


class Scratch:
    """A private directory for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedDirectory(get_scratch_dir(spark), "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads the written files."""
        path = str(self._folder / uuid4().hex)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to scratch storage. The files are not cleaned up, so the result can be read later."""
    return Scratch(df.sparkSession).keep(df)
