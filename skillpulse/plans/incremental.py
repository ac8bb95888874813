"""Incremental table updates whose cost scales with the size of the change rather than the size of the table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpulse.functions.dates import month_start
from skillpulse.operators.lookup import Lookup
from skillpulse.operators.postings import with_day
from skillpulse.operators.posts import VERSION_COLS, get_latest_posts
from skillpulse.operators.records import conform_to_schema, empty_frame, union_by_name
from skillpulse.operators.versions import (
    compare_versions,
    get_latest_versions,
    signed_changes,
)
from skillpulse.sources.inputs import Inputs
from skillpulse.sources.warehouse import Snapshot, Transaction

# Number of writes to a keyed table's change log before it is compacted.
MAX_APPENDS = 16
# Merge the change log into the base table only once it exceeds this fraction of its rows, to limit write amplification.
MERGE_THRESHOLD_RATIO = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Updates write only the changed rows.

    Changes are sorted by key, appended to the change log `<name>_changes`, and applied at read time.
    """

    name: str
    keys: tuple[str, ...]

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def read(self, tables: Snapshot, lookup: Lookup | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by `lookup`."""
        apply_lookup = lookup.among if lookup else lambda rows: rows
        base_df = apply_lookup(tables.read(self.name))
        if not tables.notes[self._changes]["changed_rows"]:
            return base_df
        changes = tables.read(self._changes)
        upserts = apply_lookup(
            get_latest_versions(changes, self.keys, ["_turn"])
        ).filter(~F.col("_is_removal"))
        return union_by_name(
            base_df.join(changes, list(self.keys), "left_anti"),
            upserts.drop("_turn", "_is_removal"),
        )

    def find(self, tables: Snapshot, lookup_df: DataFrame) -> DataFrame:
        """Return any current rows matching the keys of the stored table `lookup_df`, conformed to its schema."""
        if not tables.has(self.name):
            return empty_frame(tables.spark, lookup_df.schema)
        return conform_to_schema(
            self.read(tables, Lookup(lookup_df, *self.keys)), lookup_df.schema
        )

    def replace(self, transaction: Transaction, rows: DataFrame) -> None:
        written = transaction.replace(self.name, rows.sortWithinPartitions(*self.keys))
        transaction.record(
            self._changes,
            keys=self.keys,
            merged_rows=written.rows,
            changed_rows=0,
            turns=0,
        )

    def update(
        self,
        transaction: Transaction,
        rows: DataFrame,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert `rows` and delete the keys in `removed`. The two must have no keys in common."""
        if not transaction.has(self.name):
            return self.replace(transaction, rows)
        state = transaction.notes[self._changes]
        changes = rows.withColumn("_is_removal", F.lit(False))
        if removed is not None:
            changes = union_by_name(
                changes, removed.select(*self.keys, F.lit(True).alias("_is_removal"))
            )
        changes = changes.withColumn("_turn", F.lit(state["turns"]))

        if state["turns"] % MAX_APPENDS:
            existing_rows = state["changed_rows"]
            write = transaction.append
        else:
            existing_rows, write = 0, transaction.replace
            if state["changed_rows"]:
                changes = get_latest_versions(
                    union_by_name(transaction.read(self._changes), changes),
                    self.keys,
                    ["_turn"],
                )
        changed_rows = (
            existing_rows
            + write(self._changes, changes.sortWithinPartitions(*self.keys)).rows
        )
        transaction.record(
            self._changes,
            **state | {"changed_rows": changed_rows, "turns": state["turns"] + 1},
        )
        if changed_rows > MERGE_THRESHOLD_RATIO * state["merged_rows"]:
            self.replace(transaction, self.read(transaction))


def read_current(tables: Snapshot, name: str) -> DataFrame:
    """Read a warehouse table, applying pending changes if it is a keyed table."""
    state = tables.notes.get(f"{name}_changes")
    return (
        KeyedTable(name, tuple(state["keys"])).read(tables)
        if state
        else tables.read(name)
    )


def partition_values(df: DataFrame, partition_by: str) -> list:
    """Collect the distinct partition values. The result size is bounded by the table's partition count."""
    return [row[0] for row in df.select(partition_by).distinct().collect()]


def bootstrap_table(transaction: Transaction, inputs: Inputs, name: str) -> None:
    """Copy a table's history from the inputs into the warehouse, once. Jobs modify only the copy."""
    metadata_key = f"taken_over/{name}"
    if metadata_key in transaction.notes:
        return
    external_dirs = [
        str(folder) for folder in inputs.folders if not folder.is_same(transaction.root)
    ]
    history = Inputs(inputs.spark, external_dirs).find(name, all_columns=True)
    if history is None:
        return
    if name == "job_postings":
        written = transaction.append(name, with_day(history), "day")
    else:
        written = transaction.append(name, history)
    transaction.record(metadata_key, rows=written.rows)


def filter_unloaded_payloads(
    transaction: Transaction, ledger: str, payloads: DataFrame, key: str
) -> DataFrame:
    """Return payloads whose ID is not in the ledger table. Only IDs are compared; only new bodies are read."""
    if not transaction.has(ledger):
        return payloads
    incoming_ids = transaction.stage(payloads.select(key).distinct())
    loaded_ids = Lookup(incoming_ids, key).in_range(transaction.read(ledger))
    return Lookup(
        transaction.stage(incoming_ids.join(loaded_ids, key, "left_anti")), key
    ).among(payloads)


def refresh_daily_summary(
    transaction: Transaction,
    name: str,
    source: str,
    summarise: Callable[[DataFrame], DataFrame],
    depends_on: Sequence[str] = (),
) -> DataFrame:
    """Incrementally refresh and return the daily summary of a table partitioned by `day`.

    Only partitions changed since the last refresh are read, whether by a late load, an import or a purge.
    A change to any table in `depends_on` triggers a full refresh.
    """
    metadata_key = f"summarised/{name}"
    partitions = transaction.partitions(source)
    dependencies = {table: transaction.partitions(table) for table in depends_on}
    previous_state = transaction.notes.get(metadata_key, {})
    previous_partitions = (
        previous_state["days"] if previous_state.get("context") == dependencies else {}
    )
    unchanged_days = {
        day
        for day, folders in partitions.items()
        if previous_partitions.get(day) == folders
    }

    refreshed = summarise(transaction.read(source, partitions.keys() - unchanged_days))
    unchanged = transaction.read_or_empty(name, refreshed.schema).filter(
        F.col("day").cast("string").isin(unchanged_days)
    )
    transaction.record(metadata_key, days=partitions, context=dependencies)
    return transaction.replace(name, union_by_name(unchanged, refreshed)).read()


def insert_new_rows(transaction: Transaction, name: str, rows: DataFrame) -> DataFrame:
    """Insert and return the distinct rows not yet in the table. Comparison is null-safe; `day` must not be null.

    This deduplicates across batches without a watermark, so late rows are never dropped. Deduplication state is
    stored in Parquet instead of on the executors, and only the days in the batch are read back.
    """
    rows = rows.withColumn("month", month_start("day"))
    new_rows = rows.distinct()
    if transaction.has(name):
        days = partition_values(rows, "day")
        existing = transaction.read(name, {day.replace(day=1) for day in days}).filter(
            F.col("day").isin(days)
        )
        new_rows = new_rows.join(
            existing,
            [new_rows[column].eqNullSafe(existing[column]) for column in rows.columns],
            "left_anti",
        )
    return transaction.append(name, new_rows, "month").read().drop("month")


def version_changes(
    transaction: Transaction, table: KeyedTable, incoming: DataFrame
) -> DataFrame:
    """Return incoming post versions newer than the stored ones (`sign` 1) and those they supersede (`sign` -1)."""
    [key] = table.keys
    latest = transaction.stage(get_latest_posts(incoming, key))
    return transaction.stage(
        signed_changes(
            compare_versions(table.find(transaction, latest), latest, key, VERSION_COLS)
        )
    )


def upsert_versions(
    transaction: Transaction, name: str, incoming: DataFrame, key: str
) -> DataFrame:
    """Upsert the latest version of each post into a keyed table and return the resulting `version_changes`."""
    table = KeyedTable(name, (key,))
    changes = version_changes(transaction, table, incoming)
    table.update(transaction, changes.filter(F.col("sign") > 0).drop("sign"))
    return changes


def sum_counts(rows: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Sum `count_cols`, grouping by all other columns."""
    group_cols = [column for column in rows.columns if column not in count_cols]
    return rows.groupBy(*group_cols).agg(
        *(F.sum(column).alias(column) for column in count_cols)
    )


def net_changes(changes: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Aggregate signed deltas with `sum_counts` and drop rows whose counts all net to zero."""
    return sum_counts(changes, count_cols).filter(
        F.exists(F.array(*count_cols), lambda count: count != 0)
    )


def add_to_counts(
    transaction: Transaction,
    name: str,
    changes: DataFrame,
    count_cols: Sequence[str],
    partition_by: str,
) -> list:
    """Apply the deltas in `count_cols` to a table keyed by its other columns and return the rewritten partitions.

    Rows whose first count column drops to zero are deleted.
    """
    deltas = transaction.stage(net_changes(changes, count_cols))
    affected_partitions = partition_values(deltas, partition_by)
    updated = sum_counts(
        union_by_name(
            transaction.read_or_empty(name, deltas.schema, affected_partitions), deltas
        ),
        count_cols,
    )
    transaction.replace_partitions(
        name,
        updated.filter(F.col(count_cols[0]) != 0),
        partition_by,
        affected_partitions,
    )
    return affected_partitions
