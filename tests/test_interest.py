"""Tests for loading and pivoting search interest."""

from datetime import date

import pytest
from skillpulse.reports.interest import interest_matrix_alltime
from tests.samples import at, interest, make_registry_rows
from tests.support import assert_rows_equal, write_lake

REGISTRY_ROWS = make_registry_rows("Java", "SQL", "Go")


def test_matrix_is_split_into_two_panels(spark, odd_lake, warehouse, warehouse_dir):
    matrix = interest_matrix_alltime(spark, odd_lake, warehouse_dir=warehouse_dir)
    panel_1, panel_2 = (
        warehouse.read(f"interest_matrix_alltime_panel_{n}") for n in (1, 2)
    )
    assert panel_1.columns == [
        "ts",
        "kw_dotnet",
        "kw_angular",
        "kw_csharp",
        "kw_cpp",
        "kw_docker",
    ]
    assert_rows_equal(panel_1.join(panel_2, "ts"), matrix)
    with pytest.raises(ValueError):
        interest_matrix_alltime(spark, odd_lake, keywords=["node.js", "nodejs"])


def test_matrix_uses_registry_when_keywords_are_empty(spark, tmp_path):
    lake = write_lake(
        tmp_path,
        tech_registry=REGISTRY_ROWS,
        interest_alltime=[interest("a", ["SQL"], {"01-01": [7]})],
    )
    matrix = interest_matrix_alltime(spark, lake, keywords=())
    assert matrix.columns == ["ts", "kw_go", "kw_java", "kw_sql"]
    assert_rows_equal(matrix, [(at("01-01"), None, None, 7.0)])
