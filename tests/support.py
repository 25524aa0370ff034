"""Helpers for building small source tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from dialtide.plain_sql import render_sql
from dialtide.settings import UTC_OFFSET
from dialtide.sources.schemas import SCHEMAS
from dialtide.sources.tables import table_path

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def local_to_utc(local_timestamp: str) -> datetime:
    """Convert a local ISO timestamp to the UTC datetime stored in the source tables."""
    return datetime.fromisoformat(local_timestamp) - UTC_OFFSET


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow source table, filling in sequential IDs and required columns if omitted."""
    defaults = {"created_at": local_to_utc("2023-03-15 12:00"), "on_test_list": False}
    records = [{"id": row_id, **defaults, **row} for row_id, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def write_tables(output_dir: Path, **rows: Iterable[Mapping]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), table_path(output_dir, name)
        )
    return str(output_dir)


def run_sql(source: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted((tuple(row) for row in rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB's result on the same source tables."""
    expected = run_sql(source, sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{df.dtypes} != {expected_types}"
    assert_rows(df, expected.fetchall())


def assert_matches_statement(df: DataFrame, source: str, query_name: str) -> None:
    assert_matches_sql(df, source, render_sql(query_name))
