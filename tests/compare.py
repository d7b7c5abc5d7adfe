"""Helpers for comparing job output with a DuckDB query or a brute-force reference."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.sources.inputs import SCHEMAS

TOLERANCE = 1e-9


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def query(data_dir, sql: str) -> pa.Table:
    return pa.table(connect(data_dir).sql(sql))


def tuples(rows: DataFrame) -> Counter:
    """Collect the rows into a multiset of plain tuples."""
    return Counter(map(tuple, rows.collect()))


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(rows: DataFrame) -> list[list[str]]:
    """Return the columns of each shuffle in the plan, excluding those upstream of cached data."""
    plan = rows._jdf.queryExecution().executedPlan()
    stack = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    shuffle_columns = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffle_columns.append(list(node.schema().fieldNames()))
        children = node.children()
        stack += map(children.apply, range(children.size()))
    return shuffle_columns


def max_partition_fraction(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with floats within tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                0,
                TOLERANCE,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding errors cannot reorder rows."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
