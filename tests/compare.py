"""Compare Spark's results with DuckDB's."""

import math
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from wardline.catalog import with_shared_ctes
from wardline.sources.tables import SCHEMAS


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with the raw tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(query)


def select(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a query over the shared CTEs (`facts`, `facilities`, `history`, etc.)."""
    return run_sql(data_dir, with_shared_ctes(query)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows in deterministic order, with timestamps as naive UTC datetimes."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    rows = (tuple(map(_normalize_value, row)) for row in zip(*columns, strict=True))
    return sorted(rows, key=_sort_key)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `df` matches the query's column names, order, types and rows. Only doubles have a tolerance."""
    relation = run_sql(data_dir, query)
    assert df.dtypes == list(
        zip(
            relation.columns, map(_to_spark_type, map(str, relation.types)), strict=True
        )
    )
    expected = sorted(relation.fetchall(), key=_sort_key)
    actual = collect_sorted_rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{df.columns}\n{actual_row}\n{expected_row}"


def _to_spark_type(kind: str) -> str:
    if kind.endswith("[]"):
        return f"array<{_to_spark_type(kind[:-2])}>"
    return {"VARCHAR": "string", "INTEGER": "int"}.get(kind, kind.lower())


def _normalize_value(value: object) -> object:
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, 0 if value is None else value) for value in floats_last
    ]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return type(ours) is type(theirs) and ours == theirs
