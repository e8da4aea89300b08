"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartcast import queries
from tests.support import SKEW_JOIN_CONF, assert_same_rows, configured, run_sql

DATASET_SCENARIOS = {
    "ordinary": ("shop_dir", {}),
    "odd rows": ("odd_dir", {}),
    "odd rows with hot keys": ("odd_dir", SKEW_JOIN_CONF),
    "empty": ("empty_dir", {}),
}


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, query in vars(module).items():
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and callable(query) and query.__module__ == module.__name__:
                yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module", params=DATASET_SCENARIOS)
def shop(request, spark):
    """Submit all selected queries to a thread pool and yield the data directory and their futures."""
    fixture_name, conf = DATASET_SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected = [case["query"] for case in cases if case["shop"] == request.param]
    with configured(spark, conf), ThreadPoolExecutor(5) as pool:
        yield data_dir, {
            query: pool.submit(lambda run=query: run(spark, data_dir).toArrow())
            for query in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(shop, empty_dir, query, sql):
    data_dir, futures = shop
    expected = run_sql(data_dir, sql)
    actual = futures.pop(query).result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert expected.num_rows > 0 or data_dir == empty_dir
