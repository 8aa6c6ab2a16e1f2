"""Compare queries with their reference SQL on typical, edge-case and empty datasets."""

from pathlib import Path

import pytest

from clickledger import definitions
from clickledger.catalog import discover_queries
from tests.compare import assert_same_rows, run_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = sorted(set(QUERIES) & definitions.names())
ORDERED_QUERIES = {"daily_trend", "channel_ranking", "recent_events", "top_campaigns"}


@pytest.mark.parametrize("dataset", ["shop_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(request, query_results, name, dataset):
    expected = run_reference_sql(name, request.getfixturevalue(dataset))
    assert_same_rows(
        query_results[name, dataset].result(), expected, ordered=name in ORDERED_QUERIES
    )


@pytest.mark.parametrize("dataset", ["empty_data"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_REFERENCE_SQL)))
def test_queries_without_reference_sql_handle_empty_tables(
    query_results, name, dataset
):
    fixed_row_counts = {"regression_attribution": 6, "release_promotion": 3}
    assert query_results[name, dataset].result().num_rows == fixed_row_counts.get(
        name, 0
    )


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in docs
