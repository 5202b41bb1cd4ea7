"""Helpers for comparing Spark results with SQL definitions run by DuckDB on the same files."""

import math
from datetime import date

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.definitions import definition, expand_query
from tillhouse.sources.schemas import INPUT_SCHEMAS, RAW_TABLES


def connect(data_dir: str, end_date: date | None = None) -> duckdb.DuckDBPyConnection:
    """Open DuckDB with a view per input table, excluding raw rows ingested after ``end_date``."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for table in INPUT_SCHEMAS:
        date_filter = (
            f"WHERE ingest_date <= DATE '{end_date}'"
            if end_date and table in RAW_TABLES
            else ""
        )
        conn.sql(
            f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet' {date_filter}"
        )
    return conn


def select(data_dir: str, query: str, end_date: date | None = None) -> list[dict]:
    """Run a query that may reference any SQL definition by name, and return its rows."""
    return (
        connect(data_dir, end_date)
        .sql(expand_query(query))
        .to_arrow_table()
        .to_pylist()
    )


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan if the DataFrame has run, otherwise the initial plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_rows(table: pa.Table) -> list[tuple]:
    sort_key_mask = [not pa.types.is_floating(column.type) for column in table.columns]
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows,
        key=lambda row: [
            (v is None, v) for v, is_key in zip(row, sort_key_mask) if is_key
        ],
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats use a tolerance."""
    assert found.column_names == expected.column_names, (
        found.column_names,
        expected.column_names,
    )
    for found_row, expected_row in zip(_sort_rows(found), _sort_rows(expected)):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"\nfound    {found_row}\nexpected {expected_row}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows, not {expected.num_rows}"


def assert_matches_sql_definition(
    df: DataFrame, name: str, data_dir: str, end_date: date | None = None
) -> None:
    """Assert that ``df`` matches SQL definition ``name`` on data ingested through ``end_date``."""
    expected = connect(data_dir, end_date).sql(definition(name)).to_arrow_table()
    assert_same_rows(df.toArrow(), expected)
