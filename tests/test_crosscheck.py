"""Cross-check queries that have reference SQL against DuckDB, and run every query on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.crosscheck import get_crosscheck_sql
from playmart.registry import QUERIES
from tests.builders import LARGE_DATA_CONF
from tests.compare import assert_rows, run_sql

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_crosscheck_sql(query)
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected test case to a future of (columns, rows). Small queries mostly wait, so they run concurrently.

    The edge-case tables use the large-data config so that the salted and sliced plans are covered too.
    """
    large_data_session = spark.newSession()
    for setting in LARGE_DATA_CONF.items():
        large_data_session.conf.set(*setting)

    def run(name, folder, data_dir):
        result = QUERIES[name](
            large_data_session if folder == "awkward_dir" else spark, data_dir
        )
        return result.columns, result.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(case["name"], case["folder"]) for case in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, folder): pool.submit(run, name, folder, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(results, request, name, folder):
    columns, rows = results[name, folder].result()
    expected = run_sql(
        request.getfixturevalue(folder), get_crosscheck_sql(QUERIES[name])
    )
    assert columns == expected.columns
    assert_rows(rows, expected.fetchall())


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_queries_without_sql_accept_empty_tables(results, name, folder):
    _, rows = results[name, folder].result()
    assert len(rows) == (168 if name == "forecast_hourly_plays" else 0)
