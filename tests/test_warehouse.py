"""Tests for table publishing, input resolution and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from skillpulse.plans.incremental import refresh_daily_summary, bootstrap_table
from skillpulse.runtime.scratch import Scratch, get_scratch_dir
from skillpulse.sources.inputs import Inputs
from skillpulse.sources.warehouse import MANIFEST_FILE, Warehouse, WriteConflict
from tests.samples import make_registry_rows
from tests.support import InjectedFailure, assert_rows_equal, make_df, write_lake

MONDAY, TUESDAY, WEDNESDAY = (date(2022, 4, day) for day in (25, 26, 27))


def test_table_can_be_overwritten_by_query_on_itself(spark, warehouse):
    original = warehouse.publish("numbers", spark.range(3))
    warehouse.publish("numbers", original.filter("id > 1"))
    assert_rows_equal(warehouse.read("numbers"), [(2,)])
    assert original.count() == 3


def test_transaction_is_isolated_and_rolls_back_on_failure(spark, warehouse):
    warehouse.publish("numbers", spark.range(1))
    with pytest.raises(InjectedFailure), warehouse.transaction() as transaction:
        transaction.append("numbers", spark.range(5))
        transaction.replace("others", spark.range(5))
        transaction.record("step", done=True)
        assert (
            transaction.read("numbers").count(),
            warehouse.read("numbers").count(),
        ) == (6, 1)
        raise InjectedFailure
    snapshot = warehouse.snapshot()
    assert (
        snapshot.table_names(),
        snapshot.notes,
        snapshot.read("numbers").count(),
    ) == (["numbers"], {}, 1)


def test_failed_spark_job_preserves_existing_table(spark, warehouse):
    warehouse.publish("numbers", spark.range(1))
    with pytest.raises(Exception, match="lost"):
        warehouse.publish(
            "numbers",
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "lost").isNull()),
        )
    assert_rows_equal(warehouse.read("numbers"), [(0,)])


def test_task_retry_does_not_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    numbers = spark.range(30_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    with warehouse.transaction() as transaction:
        assert transaction.append("numbers", numbers).rows == 30_000
    assert warehouse.read("numbers").count() == 30_000


def test_append_evolves_schema_without_dropping_or_retyping_columns(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(
            "posts", make_df(spark, [(1, 7)], "id long, `owner.id` long")
        )
        transaction.append(
            "posts", make_df(spark, [(True, "2")], "closed boolean, ID string")
        )
    posts = warehouse.read("posts")
    assert posts.dtypes == [
        ("id", "bigint"),
        ("owner.id", "bigint"),
        ("closed", "boolean"),
    ]
    assert_rows_equal(posts, [(1, 7, None), (2, None, True)])


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    schema = "day date, n int"
    before = warehouse.publish(
        "days",
        make_df(spark, [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)], schema),
        "day",
    )
    with warehouse.transaction() as transaction:
        transaction.replace_partitions(
            "days", make_df(spark, [(TUESDAY, 9)], schema), "day", [TUESDAY, WEDNESDAY]
        )
        with pytest.raises(ValueError):
            transaction.append("days", before)
    after = warehouse.read("days")
    assert_rows_equal(after, [(MONDAY, 1), (TUESDAY, 9)])
    [unchanged_file] = set(before.inputFiles()) & set(after.inputFiles())
    assert f"day={MONDAY}" in unchanged_file


def test_replace_partitions_supports_null_partition(spark, warehouse):
    warehouse.publish(
        "days", make_df(spark, [(MONDAY, 1), (None, 2)], "day date, n int"), "day"
    )
    with warehouse.transaction() as transaction:
        transaction.replace_partitions(
            "days", make_df(spark, [(None, 3)], "day date, n int"), "day", [None]
        )
    assert_rows_equal(warehouse.read("days"), [(MONDAY, 1), (None, 3)])


def test_manifest_stays_constant_size_and_excludes_aborted_writes(
    spark, warehouse, warehouse_dir, stopping_at
):
    def append(day, number):
        with warehouse.transaction() as transaction:
            transaction.append(
                "days", make_df(spark, [(day, number)], "day date, n int"), "day"
            )
        return Path(warehouse_dir, MANIFEST_FILE).stat().st_size

    append(MONDAY, 0)
    with stopping_at("days"):
        append(MONDAY, -1)
    rows = [(TUESDAY, 1), (MONDAY, 2), (TUESDAY, 3), (TUESDAY, 4), (MONDAY, 5)]
    assert len({append(*row) for row in rows}) == 1
    assert_rows_equal(warehouse.read("days"), [(MONDAY, 0), *rows])
    assert_rows_equal(warehouse.snapshot().read("days", after=0), rows)


def test_manifest_is_replaced_on_non_local_filesystem(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./data", tmp_path.as_uri()
    )
    warehouse = Warehouse(spark, "viewfs://lake/data/warehouse")
    for size in (1, 2):
        warehouse.publish("numbers", spark.range(size))
    assert warehouse.read("numbers").count() == 2


def test_daily_summary_reads_only_changed_partitions(spark, warehouse):
    schema = "day date, n int"

    def refresh(rows, replaced=()):
        days_read = set()

        def summarise(changed_df):
            days_read.update(row.day for row in changed_df.collect())
            return changed_df.groupBy("day").agg(F.sum("n").alias("total"))

        with warehouse.transaction() as transaction:
            transaction.replace_partitions(
                "days", make_df(spark, rows, schema), "day", replaced
            )
            totals = refresh_daily_summary(
                transaction, "totals", "days", summarise, depends_on=["rules"]
            )
        return dict(totals.collect()), days_read

    warehouse.publish("rules", spark.range(1))
    refresh([(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)])
    assert refresh([(TUESDAY, 5)], replaced=[WEDNESDAY]) == (
        {MONDAY: 1, TUESDAY: 7},
        {TUESDAY},
    )
    warehouse.publish("rules", spark.range(2))
    assert refresh([]) == ({MONDAY: 1, TUESDAY: 7}, {MONDAY, TUESDAY})


def test_bootstrap_from_same_warehouse_is_noop(spark, warehouse, warehouse_dir):
    warehouse.publish("answers", spark.range(1))
    with warehouse.transaction() as transaction:
        bootstrap_table(
            transaction,
            Inputs(spark, f"file://{warehouse_dir}/../warehouse/"),
            "answers",
        )
    assert warehouse.read("answers").count() == 1


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("mine", spark.range(1))
        warehouse.publish("theirs", spark.range(2))
    with pytest.raises(WriteConflict), warehouse.transaction() as transaction:
        transaction.append("theirs", spark.range(1))
        warehouse.publish("theirs", spark.range(5))
    assert (warehouse.read("mine").count(), warehouse.read("theirs").count()) == (1, 5)


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert str(checkpoint_dir) in scratch.keep(spark.range(1)).inputFiles()[0]
    assert set(checkpoint_dir.iterdir()) == before


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)


def test_inputs_resolve_to_first_directory_containing_table(
    spark, tmp_path, warehouse, warehouse_dir
):
    lake = write_lake(
        tmp_path / "lake", tech_registry=make_registry_rows("Java", "SQL")
    )
    warehouse.publish(
        "tech_registry",
        Inputs(spark, lake)["tech_registry"].filter("technology = 'SQL'"),
    )
    inputs = Inputs(spark, [warehouse_dir, lake])
    assert (inputs["tech_registry"].count(), inputs["answers"].count()) == (1, 0)
    with pytest.raises(FileNotFoundError, match="answers"):
        Inputs(spark, warehouse_dir)["answers"]
