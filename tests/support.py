"""Helpers for building small tables and comparing results."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesmill.models.base import TextModel
from seriesmill.queries.statements import prepend_shared_ctes
from seriesmill.schemas import TABLE_SCHEMAS
from seriesmill.skew.hot_keys import HOT_KEY_ROWS, HOT_KEY_SHARE

# Spark config that forces small test tables through the large-scale code paths.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS: "3",
    HOT_KEY_SHARE: "0.04",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2025-06-01 00:00:00."""
    return datetime(2025, 6, 1) + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to ``folder`` as Parquet. Any missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str, uses: str = "") -> list[dict]:
    """Run a query with the shared CTEs named in ``uses`` and return its rows as dicts."""
    return run_sql(data_dir, prepend_shared_ctes(f"-- uses: {uses}\n{sql}")).to_pylist()


def points_by_series(data_dir: str) -> dict[str, list[tuple]]:
    """Return the ``(date, value)`` points of each series, sorted by date."""
    series = defaultdict(list)
    for point in sql_rows(data_dir, "FROM points", uses="points"):
        series[point["series_id"]].append((point["obs_date"], point["value"]))
    return {series_id: sorted(points) for series_id, points in series.items()}


def collect_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def index_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the ``key`` column, asserting that its values are unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is repeated"
    return rows_by_key


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats within ``tolerance``."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(
                left, right, rel_tol=tolerance, abs_tol=100 * tolerance
            ) or repr(left) == repr(right)
        return left == right and type(left) is type(right)

    actual = sorted(collect_tuples(actual), key=sort_key)
    expected = sorted(collect_tuples(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}\nnot {expected_row}"
    assert len(actual) == len(expected)


class CallLog:
    """Records calls made on the executors by appending them to a shared file."""

    def __init__(self, path: Path):
        self.path = path
        path.touch()

    def recorder(self) -> Callable[[object], None]:
        path = self.path

        def record(call: object) -> None:
            with path.open("a") as log:
                log.write(json.dumps(call) + "\n")

        return record

    def calls(self) -> list:
        return [json.loads(line) for line in self.path.read_text().splitlines()]

    def model(
        self, response_fn: Callable[[str], object] = str.upper, **settings
    ) -> TextModel:
        """Return a stub model that logs each prompt before passing it to ``response_fn``."""
        record = self.recorder()

        def complete(prompt: str):
            record(prompt)
            return response_fn(prompt)

        return TextModel("logged", lambda: complete, **settings)
