"""Read input tables as streams and apply each micro-batch to the warehouse exactly once."""

import math
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from skillpulse.operators.records import empty_frame
from skillpulse.runtime.files import Location
from skillpulse.sources.inputs import InputDirs, Inputs
from skillpulse.sources.landing import LANDED_READERS
from skillpulse.sources.schemas import INPUT_SCHEMAS
from skillpulse.sources.warehouse import Snapshot, Transaction, Warehouse

# Target number of micro-batches for the files available to a run.
DEFAULT_NUM_BATCHES = 3
# Cap the batch size regardless of the backlog, so that a failure loses little work.
_MAX_FILES_PER_CORE = 16


class StreamRunner:
    """Processes the available files and stops, or keeps running given a trigger interval `every`, e.g. '5 minutes'."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: InputDirs,
        warehouse_dir: str | None,
        batches: int,
        every: str | None,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.warehouse = Warehouse(spark, warehouse_dir)
        self._batches = batches
        self._every = every

    def follow(self, name: str) -> DataFrame:
        """Read an input table as a stream with its declared schema.

        A directory of Parquet or landed files is monitored for new files. A single-file table cannot grow or be
        read incrementally, so it is split once into several files, which are streamed instead.
        """
        if parquet_path := self.inputs.locate(f"{name}.parquet"):
            source_dir = (
                self._cut_into_files(name, parquet_path)
                if parquet_path.is_file()
                else parquet_path
            )
            return (
                self._reader(source_dir)
                .schema(INPUT_SCHEMAS[name])
                .parquet(str(source_dir))
            )
        if name in LANDED_READERS and (source_dir := self.inputs.locate(name)):
            return LANDED_READERS[name](self._reader(source_dir), str(source_dir))
        raise FileNotFoundError(
            f"No files of {name} to follow in {', '.join(map(str, self.inputs.folders))}."
        )

    def run(
        self,
        name: str,
        stream: DataFrame,
        apply_batch: Callable[[Transaction, DataFrame], None],
    ) -> Snapshot:
        """Apply the stream's micro-batches to the warehouse and return the resulting snapshot.

        Spark's checkpoint records which files belong to each batch. The batch id is committed atomically with the
        tables, so a batch replayed after a restart is applied only if it was not already committed.
        """
        note_key = f"stream/{name}"

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.warehouse.transaction() as transaction:
                last_committed_id = transaction.notes.get(note_key, {}).get(
                    "batch_id", -1
                )
                if batch_id > last_committed_id:
                    apply_batch(transaction, batch_df)
                    transaction.record(note_key, batch_id=batch_id)
                elif batch_id == last_committed_id:
                    # Already committed, but the streaming state only advances when the batch is evaluated.
                    batch_df.write.format("noop").mode("append").save()
                else:
                    raise RuntimeError(
                        f"The checkpoint of {name} is older than the warehouse's tables."
                    )

        checkpoint = self.warehouse.root / "_streams" / name
        if note_key in self.warehouse.snapshot().notes and not checkpoint.exists():
            raise FileNotFoundError(
                f"The stream {name} has written tables, but its checkpoint {checkpoint} is gone."
            )
        trigger = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(commit_batch)
            .outputMode("update")
            .trigger(**trigger)
        )
        query = writer.option("checkpointLocation", str(checkpoint)).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

        # If no file has landed yet, apply an empty batch to create the tables.
        with self.warehouse.transaction() as transaction:
            if note_key not in transaction.notes:
                apply_batch(transaction, empty_frame(self.spark, stream.schema))
        return self.warehouse.snapshot()

    def _reader(self, source_dir: Location) -> DataStreamReader:
        files_per_batch = (
            _MAX_FILES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        if not self._every:
            num_files, _ = source_dir.usage()
            files_per_batch = min(
                files_per_batch, math.ceil(max(num_files, 1) / self._batches)
            )
        # By default Spark ignores files more than a week older than the newest one.
        return self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )

    def _cut_into_files(self, name: str, file: Location) -> Location:
        note_key, (_, size_bytes) = f"landed/{name}", file.usage()
        with self.warehouse.transaction() as transaction:
            if note_key not in transaction.notes:
                df = self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(str(file))
                output_dir = f"_landed/{name}-{uuid4().hex}"
                rows_per_file = (
                    df.count()
                    // (self._batches * self.spark.sparkContext.defaultParallelism)
                    + 1
                )
                df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    str(self.warehouse.root / output_dir)
                )
                transaction.record(note_key, folder=output_dir, size=size_bytes)
        if transaction.notes[note_key]["size"] != size_bytes:
            raise ValueError(
                f"{file} has changed since it was streamed. New rows must land as files in a folder."
            )
        return self.warehouse.root / transaction.notes[note_key]["folder"]
