"""Locate and read a job's input tables."""

import os
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skillpulse.operators.registry import Registry
from skillpulse.runtime.files import Location
from skillpulse.sources.landing import LANDED_READERS
from skillpulse.sources.schemas import INPUT_SCHEMAS
from skillpulse.sources.warehouse import Snapshot

InputDirs = str | Sequence[str]

# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


class Inputs:
    """Resolves input tables from one or more directories, using the first match.

    A directory matches if it contains `<name>.parquet` (a file or a directory of files), if it is a warehouse that
    has committed the table, or if it contains the table's landed files in `<name>/`.
    """

    def __init__(self, spark: SparkSession, data_dir: InputDirs):
        self.spark = spark
        directories = (
            [data_dir] if isinstance(data_dir, (str, os.PathLike)) else data_dir
        )
        self.folders = [Location(spark, directory) for directory in directories]

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self._require(name, self.find(name))

    def with_all_columns(self, name: str) -> DataFrame:
        """Read a table, including any columns added beyond its declared schema."""
        return self._require(name, self.find(name, all_columns=True))

    def payloads(self, name: str) -> DataFrame:
        """Read a table that is expensive to parse, repartitioning it if it has too few splits to use every core."""
        df = self[name]
        parallelism = self.spark.sparkContext.defaultParallelism
        if parquet_path := self.locate(f"{name}.parquet"):
            num_files, size_bytes = parquet_path.usage()
            if max(num_files, size_bytes / _MIN_SPLIT_BYTES) < parallelism:
                return df.repartition(parallelism)
        return df

    @cached_property
    def registry(self) -> Registry:
        """The registry of tracked technologies."""
        return Registry(self["tech_registry"])

    def locate(self, entry: str) -> Location | None:
        """Return the path of `entry` in the first input directory that contains it, or None."""
        return next(
            (
                directory / entry
                for directory in self.folders
                if (directory / entry).exists()
            ),
            None,
        )

    def find(self, name: str, all_columns: bool = False) -> DataFrame | None:
        """Read a table, or return None if no input directory contains it."""
        for directory in self.folders:
            parquet_path = directory / f"{name}.parquet"
            if parquet_path.exists():
                if all_columns:
                    return self.spark.read.parquet(str(parquet_path), mergeSchema=True)
                return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                    str(parquet_path)
                )
            snapshot = Snapshot(self.spark, directory)
            if snapshot.has(name):
                return snapshot.read(name)
            if name in LANDED_READERS and (directory / name).exists():
                return LANDED_READERS[name](self.spark.read, str(directory / name))
        return None

    def _require(self, name: str, df: DataFrame | None) -> DataFrame:
        if df is None:
            raise FileNotFoundError(
                f"No table {name} in {', '.join(map(str, self.folders))}."
            )
        return df
