"""Check built-in queries against their reference SQL."""

import importlib.util
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cellferry.queries.catalog import get_builtin_queries
from cellferry.settings import session_settings
from tests.helpers import LARGE_TABLE_PLANS, run_sql

QUERIES = get_builtin_queries()


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def normalise_rows(rows: Iterable[tuple]) -> Counter[tuple]:
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.fixture(scope="module", params=["generated", "awkward"])
def answers(request, spark, data_dir, awkward_dir) -> Iterator[dict[str, Future]]:
    """Yield futures of the Spark and DuckDB results per selected query. The queries are small, so run concurrently."""
    input_dir, settings = (
        (data_dir, {})
        if request.param == "generated"
        else (awkward_dir, LARGE_TABLE_PLANS)
    )
    selected_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    )

    def run_on_both_engines(name: str) -> tuple:
        result_df = QUERIES[name](spark, input_dir)
        return (result_df.columns, result_df.collect()), run_sql(
            input_dir, get_reference_sql(name)
        )

    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_on_both_engines, name)
            for name in dict.fromkeys(selected_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(answers, name):
    (columns, rows), (expected_columns, expected_rows) = answers[name].result()
    assert columns == expected_columns
    assert normalise_rows(rows) == normalise_rows(expected_rows)
