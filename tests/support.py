"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import Phase, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skillpulse.definitions import render_definition
from skillpulse.sources.schemas import INPUT_SCHEMAS

# Each Hypothesis example runs a Spark job, so limit the number of examples and disable shrinking.
few_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


class InjectedFailure(Exception):
    """Raised deliberately by a test to interrupt a job."""


def make_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable, schema: str | StructType) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_lake(folder: Path, **tables: Iterable) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def append_input_file(folder: Path, table_name: str, rows: Iterable) -> None:
    """Atomically add a file to an input table's directory, so a running stream never reads a partial file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, INPUT_SCHEMAS[table_name]), table_dir / "_arriving"
    )
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def run_sql(
    lake: str | Path, sql: str, **replacements: str
) -> tuple[list[str], list[tuple]]:
    """Query a lake with DuckDB and return the columns and rows. The SQL may reference definitions as `$name`."""
    with duckdb.connect() as connection:
        for path in Path(lake).glob("*.parquet"):
            if path.stem in INPUT_SCHEMAS:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.sql(render_definition("query", query=sql, **replacements))
        return result.columns, result.fetchall()


def sql_rows(lake: str | Path, sql: str, **replacements: str) -> list[tuple]:
    return run_sql(lake, sql, **replacements)[1]


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order.

    Floats are compared with a tolerance of 1e-9 and never match integers.
    """
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) != isinstance(wanted, float):
        return False
    if isinstance(found, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
