"""Compare named queries with their reference SQL, and run every query on empty tables."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import collect_rows, run_sql
from tillroll.cli import QUERY_MODULES, get_named_queries

QUERIES = get_named_queries()

SQL_STATEMENTS = {
    name.lower(): statement
    for module in QUERY_MODULES
    if importlib.util.find_spec(f"{module.__name__}_sql")
    for name, statement in vars(
        importlib.import_module(f"{module.__name__}_sql")
    ).items()
    if name.lower() in QUERIES
}

# Expected row counts on empty input for queries without reference SQL. Unlisted queries return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "publish_all_results": 7,
    "recommender_rmse": 3,
    "recommender_lead_interval": 1,
    "recommender_tuning": 6,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name, data_dir):
        df = QUERIES[name](spark, data_dir)
        return df.columns, collect_rows(df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, name, tables):
    columns, rows = results[name, tables].result()
    assert rows == run_sql(
        SQL_STATEMENTS[name], request.getfixturevalue(tables), columns
    )
    assert rows or tables != "odd_dir", "the odd tables should exercise every query"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_without_reference_sql_handles_empty_tables(results, name, tables):
    _, rows = results[name, tables].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
