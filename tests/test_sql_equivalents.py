"""Tests that every query with an exact result matches its SQL equivalent, including data types."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from orderlens.cli import get_query_registry
from orderlens.sql_equivalents import has_sql_equivalent, sql_equivalent
from tests.support import assert_matches_sql

QUERIES = {
    name: query
    for name, query in get_query_registry().items()
    if has_sql_equivalent(name)
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since a single one on tables this small leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]),
            sql_equivalent(name),
            data_dirs[tables],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_equivalent(comparisons, name, tables):
    comparisons[name, tables].result()
