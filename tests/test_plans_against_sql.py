"""Compare each query that has reference SQL against the result of running that SQL in DuckDB."""

import importlib
import importlib.util

import pytest

from dateline.plans.catalogue import all_queries
from tests.support.ahead import running_ahead
from tests.support.compare import assert_same_rows, run_sql


def sql_of(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    sql_module = importlib.util.find_spec(module_name) and importlib.import_module(
        module_name
    )
    return getattr(sql_module, query.__name__.upper(), None)


QUERIES = list(filter(sql_of, all_queries().values()))


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    with running_ahead(spark, data_dir, QUERIES) as get_query_rows:
        yield get_query_rows


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(rows, data_dir, query):
    expected = run_sql(data_dir, sql_of(query))
    assert expected, "an empty result would prove nothing"
    assert_same_rows(rows(query), expected)
