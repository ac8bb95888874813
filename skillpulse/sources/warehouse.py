"""A warehouse of Parquet tables with atomic commits.

Overwriting Parquet in place loses the table if the job fails midway. Instead, each write goes to the next
numbered directory, and a small manifest, replaced last, records which range of write ids is current::

    <root>/_current.json
    <root>/job_postings/write=7/day=2022-07-02/part-....parquet

Readers therefore see all of a job's writes or none, and a failed job can simply be rerun. The manifest stores two
write ids per partition however often a table was written. A warehouse supports one writing application at a time.
"""

import json
import logging
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cache
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skillpulse.operators.records import conform_to_schema, empty_frame, merge_schemas
from skillpulse.runtime.files import Location, ManagedDirectory
from skillpulse.runtime.scratch import Scratch, get_scratch_dir

log = logging.getLogger(__name__)

MANIFEST_FILE = "_current.json"

_COMMIT_LOCK = threading.Lock()
# Spark's placeholder for a null partition value in a directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteConflict(RuntimeError):
    """Raised when another job has concurrently committed to a table that this transaction changed."""


@dataclass(frozen=True)
class _TableMetadata:
    """A table's manifest entry.

    `spans` holds the first and last write id of each partition, and `version` is the last write that changed a span.
    `abandoned` lists the writes of jobs that failed before committing.
    """

    schema: dict
    partition_by: str | None
    spans: dict[str, list[int]] = field(default_factory=dict)
    version: int = -1
    next_write: int = 0
    abandoned: list[int] = field(default_factory=list)

    def scan(
        self, spark: SparkSession, table_dir: Location, after: int = -1
    ) -> DataFrame:
        list_partitions = cache(
            lambda write_id: self.partitions_in(table_dir / f"write={write_id}")
        )
        paths = [
            (
                f"{table_dir}/write={write_id}/{self.partition_by}={partition}"
                if self.partition_by
                else f"{table_dir}/write={write_id}"
            )
            for partition, (first, last) in self.spans.items()
            for write_id in range(max(first, after + 1), last + 1)
            if write_id not in self.abandoned
            and (write_id in (first, last) or partition in list_partitions(write_id))
        ]
        schema = StructType.fromJson(self.schema)
        if not paths:
            return empty_frame(spark, schema)
        if not self.partition_by:
            return spark.read.schema(schema).parquet(*paths)
        return conform_to_schema(
            spark.read.schema(schema)
            .option("basePath", str(table_dir))
            .parquet(*paths),
            schema,
        )

    def partitions_in(self, write_dir: Location) -> list[str]:
        return (
            [name.partition("=")[2] for name in write_dir.names("*=*")]
            if self.partition_by
            else [""]
        )


def _partition_dir_names(partitions: Iterable) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in partitions}


@dataclass(frozen=True)
class WriteResult:
    """The result of one write: `rows` is the number of rows written, and `read` returns only those rows."""

    rows: int
    read: Callable[[], DataFrame]


class Snapshot:
    """A point-in-time view of a warehouse's tables and metadata notes."""

    def __init__(self, spark: SparkSession, root: Location):
        self.spark = spark
        self.root = root
        manifest = (
            json.loads((root / MANIFEST_FILE).read_text())
            if (root / MANIFEST_FILE).exists()
            else {}
        )
        self._tables = {
            name: _TableMetadata(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self.notes: dict[str, dict] = manifest.get("notes", {})

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name).schema)

    def version(self, name: str) -> int:
        """Return the table version, which increases whenever its rows change, or -1 before the first write."""
        return self._tables[name].version if self.has(name) else -1

    def partitions(self, name: str) -> dict[str, list[int]]:
        """Return the first and last write id of each non-empty partition. Unchanged ids imply unchanged rows."""
        return self._table(name).spans

    def read(
        self, name: str, partitions: Iterable | None = None, after: int = -1
    ) -> DataFrame:
        """Read a table, optionally limited to some partitions or to the rows written `after` a version.

        Later writes do not affect the returned DataFrame.
        """
        table = self._table(name)
        if partitions is not None:
            selected = _partition_dir_names(partitions)
            table = replace(
                table,
                spans={
                    value: span
                    for value, span in table.spans.items()
                    if value in selected
                },
            )
        return table.scan(self.spark, self.root / name, after)

    def read_or_empty(
        self, name: str, schema: StructType, partitions: Iterable | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame with the given schema if the table does not exist yet."""
        return (
            self.read(name, partitions)
            if self.has(name)
            else empty_frame(self.spark, schema)
        )

    def _table(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise FileNotFoundError(f"The warehouse {self.root} has no table {name}.")
        return self._tables[name]


class Transaction(Snapshot):
    """A set of writes that are committed atomically.

    A transaction reads its own writes, and different tables may be written by different threads.
    """

    def __init__(self, spark: SparkSession, root: Location, scratch: Scratch):
        super().__init__(spark, root)
        self.rows_written: dict[str, int] = {}
        self._scratch = scratch
        self._tables_at_start = dict(self._tables)
        self._new_notes: dict[str, dict] = {}

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize `df` for reuse. The result can be read until the transaction ends."""
        return self._scratch.keep(df)

    def record(self, key: str, /, **metadata) -> None:
        """Record a metadata note to commit with the tables, replacing any existing note with the same key."""
        self.notes[key] = self._new_notes[key] = metadata

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> WriteResult:
        """Overwrite a table with `df`, which may itself read from that table."""
        return self._write(name, df, partition_by, kept={})

    def create_if_absent(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write `df` as a new table. If the table exists, `df` is not evaluated."""
        if not self.has(name):
            self.replace(name, df, partition_by)

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> WriteResult:
        """Append rows, creating the table on first use.

        New columns are merged into the schema and are null in older rows. Existing columns are never dropped and
        keep their types.
        """
        return self.replace_partitions(name, df, partition_by, partitions=())

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str | None, partitions: Iterable
    ) -> WriteResult:
        """Drop the listed partitions, then append `df`. All other partitions keep their files."""
        if not self.has(name):
            return self.replace(name, df, partition_by)
        table = self._tables[name]
        dropped = _partition_dir_names(partitions)
        if partition_by != table.partition_by:
            raise ValueError(
                f"Table {name} is partitioned by {table.partition_by}, not by {partition_by}."
            )
        retained_spans = {
            value: span for value, span in table.spans.items() if value not in dropped
        }
        return self._write(
            name,
            conform_to_schema(df, merge_schemas(self.schema(name), df.schema)),
            partition_by,
            retained_spans,
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        kept: dict[str, list[int]],
    ) -> WriteResult:
        table_dir = self.root / name
        layout = {"schema": df.schema.jsonValue(), "partition_by": partition_by}
        table = (
            replace(self._tables[name], **layout)
            if self.has(name)
            else _TableMetadata(**layout)
        )
        write_id = next(
            i
            for i in count(table.next_write)
            if not (table_dir / f"write={i}").exists()
        )
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        output_df = df.hint("rebalance", partition_by) if partition_by else df
        observation = Observation()
        write_dir = table_dir / f"write={write_id}"
        output_df.observe(observation, F.count("*").alias("rows")).write.parquet(
            str(write_dir), partitionBy=partition_by
        )
        row_count = observation.get["rows"]

        spans = kept | {
            value: [kept.get(value, [write_id])[0], write_id]
            for value in table.partitions_in(write_dir)
            if row_count
        }
        table = self._tables[name] = replace(
            table,
            spans=spans,
            version=table.version if spans == table.spans else write_id,
            next_write=write_id + 1,
            abandoned=(
                [*table.abandoned, *range(table.next_write, write_id)] if kept else []
            ),
        )
        self.rows_written[name] = self.rows_written.get(name, 0) + row_count
        return WriteResult(
            row_count, lambda: table.scan(self.spark, table_dir, after=write_id - 1)
        )

    def _publish(self) -> None:
        changed = {
            name: table
            for name, table in self._tables.items()
            if table != self._tables_at_start.get(name)
        }
        if not changed and not self._new_notes:
            return
        with _COMMIT_LOCK:
            current = Snapshot(self.spark, self.root)
            if any(
                current._tables.get(name) != self._tables_at_start.get(name)
                for name in changed
            ):
                raise WriteConflict(
                    f"One of the tables {sorted(changed)} changed meanwhile. Run the job again."
                )
            tables = {
                name: asdict(table)
                for name, table in (current._tables | changed).items()
            }
            (self.root / MANIFEST_FILE).replace_text(
                json.dumps({"tables": tables, "notes": current.notes | self._new_notes})
            )
        log.info("Published %s. Rows written: %s", self.root, self.rows_written)


class Warehouse:
    """The tables stored under `root`, which defaults to a new subdirectory of the cluster's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(
            spark, root or str(ManagedDirectory(get_scratch_dir(spark), "warehouse"))
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the currently committed tables."""
        return Snapshot(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the `with` block exits. Nothing is committed if the block raises."""
        with Scratch(self.spark) as scratch:
            transaction = Transaction(self.spark, self.root, scratch)
            yield transaction
            transaction._publish()

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite one table in its own transaction and return a DataFrame that reads it."""
        with self.transaction() as transaction:
            return transaction.replace(name, df, partition_by).read()
