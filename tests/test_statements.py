"""Test that every query with a SQL equivalent returns the same result as that SQL."""

import pytest

from seriesmill.queries.listing import all_queries
from seriesmill.queries.statements import load_statements
from tests.support import LARGE_SCALE_CONF, assert_same_rows, run_sql

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def results(spark, sample_dir, awkward_dir, side_by_side):
    large_scale_session = spark.newSession()
    for name, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(name, value)

    def run_query_and_sql(tables: str, name: str):
        session, data_dir = (
            (spark, sample_dir)
            if tables == "sample"
            else (large_scale_session, awkward_dir)
        )
        return all_queries()[name](session, data_dir).toArrow(), run_sql(
            data_dir, STATEMENTS[name]
        )

    return side_by_side(run_query_and_sql)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, results, name, tables):
    actual, expected = results[request.node.nodeid].result()

    assert expected.num_rows > 0
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
