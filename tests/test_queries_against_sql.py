"""Compare each query with its reference SQL, where one exists, on data that includes edge cases."""

import importlib
import importlib.util

import pytest

from graftline.catalog import QUERIES
from tests.compare import assert_same_table, run_sql


def statement(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if statement(name)])
def test_query_matches_reference_sql(spark, data_dir, many_partitions, name):
    is_sorted_report = QUERIES[name].__module__.endswith("reports") and name not in (
        "latest_labs",
        "query_tables",
    )
    expected = run_sql(statement(name), data_dir)
    assert expected.num_rows > 0
    assert_same_table(
        QUERIES[name](spark, data_dir).toArrow(), expected, ordered=is_sorted_report
    )
