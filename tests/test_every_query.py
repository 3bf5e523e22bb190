"""Tests for invariants shared by all queries."""

import pytest

from seriesmill.queries.listing import all_queries
from tests.support import write_tables


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return side_by_side(lambda name: all_queries()[name](spark, empty_dir).collect())


@pytest.mark.parametrize("name", all_queries())
def test_empty_input_returns_empty_result(request, results, name):
    assert results[request.node.nodeid].result() == []
