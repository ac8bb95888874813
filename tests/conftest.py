import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from skillpulse.operators import skew
from skillpulse.runtime.session import build_session
from skillpulse.sources.warehouse import Transaction, Warehouse
from tests.odd_lake import make_edge_case_tables
from tests.support import InjectedFailure, write_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "3",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # The session and JVM time zones are both far from UTC to expose any dependence on them.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.extraJavaOptions": "-Duser.timezone=Asia/Kolkata -XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
    }
    # Retry failed tasks once, since they would also be retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_lake_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample lake {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_lake() -> str:
    return sample_lake_path("sf0.001")


@pytest.fixture(scope="session")
def medium_lake() -> str:
    return sample_lake_path("sf0.01")


@pytest.fixture(scope="session")
def odd_lake(tmp_path_factory) -> str:
    return write_lake(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory) -> str:
    return write_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture
def small_hot_keys(monkeypatch):
    """Lower the hot-key threshold so that small tables exercise the salted code path."""
    monkeypatch.setattr(skew, "HOT_ROWS", 8)


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that injects and expects a failure right after a table is written, before commit."""

    @contextmanager
    def fail_after_write(table: str):
        original_write = Transaction._write

        def write_and_fail(transaction, name, *args, **kwargs):
            result = original_write(transaction, name, *args, **kwargs)
            if name == table:
                raise InjectedFailure(f"stopped at {table}")
            return result

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match=f"stopped at {table}"
        ):
            patch.setattr(Transaction, "_write", write_and_fail)
            yield

    return fail_after_write


@pytest.fixture
def warehouse(spark, warehouse_dir) -> Warehouse:
    return Warehouse(spark, warehouse_dir)


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")
