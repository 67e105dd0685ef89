"""Check that each query with a reference SQL statement matches the DuckDB result."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from clipmood.queries import catalog
from tests.comparing import assert_matches_sql

QUERIES = catalog()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def _assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


def _run_comparisons(request, spark, test_func, data_dir: str):
    """Submit a comparison for each selected test case and yield the futures by query name.

    Comparisons run concurrently because a single one leaves most cores idle.
    """
    selected_items = [
        item for item in request.session.items if item.function is test_func
    ]
    names = [item.callspec.params["name"] for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(_assert_query_matches_sql, spark, name, data_dir)
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_made_up_tables(request, spark, made_up_dir):
    yield from _run_comparisons(
        request, spark, test_query_matches_its_sql_on_odd_rows, made_up_dir
    )


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, data_root):
    sample_dir = str(data_root / "sf0.001")
    yield from _run_comparisons(
        request, spark, test_query_matches_its_sql_on_samples, sample_dir
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_its_sql_on_odd_rows(on_made_up_tables, name):
    on_made_up_tables[name].result()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_its_sql_on_samples(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", ["score_videos", "object_word_pairs"])
def test_query_matches_its_sql_without_dictionary_broadcast(joining_inputs, name):
    _assert_query_matches_sql(joining_inputs.spark, name, joining_inputs.folder)
