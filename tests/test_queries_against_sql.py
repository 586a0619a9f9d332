"""Check that each query with a SQL equivalent returns the same schema and rows as that SQL in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from hearthline.queries.catalog import all_queries, has_sql, get_sql
from tests.support.frames import assert_same_rows, run_sql

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def running(request, spark) -> Iterator[tuple[str, dict[str, Future]]]:
    """Yield the data directory and a future for each selected query.

    The queries run concurrently because they spend most of their time waiting at this data size.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    names = [case["name"] for case in cases if case["running"] == request.param]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield data_dir, {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


def columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(running, name):
    data_dir, futures = running
    expected = run_sql(data_dir, get_sql(name))
    actual = futures[name].result()
    assert columns(actual) == columns(expected)
    assert_same_rows(actual, expected)
