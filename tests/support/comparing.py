"""Helpers for comparing query results."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ciranda.expected_sql import expected_sql
from tests.support.extracts import REQUIRED_EXTRACTS


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, so comparisons ignore order but count duplicates."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column's values, or tuples for multiple columns, preserving row order."""
    rows = [tuple(row[column] for column in columns) for row in df.collect()]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to one column's value, or a tuple for multiple columns. The key must be unique."""
    rows = values(df, key, *columns)
    by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def collect_tables(
    tables: Mapping[str, DataFrame], names: Iterable[str] | None = None
) -> dict[str, Counter]:
    """Collect the named tables (all by default) as multisets of rows."""
    return {name: to_multiset(tables[name]) for name in names or tables}


def run_sql(sql: str, source_dir: str) -> tuple[list[str], Counter]:
    """Run a DuckDB query over a directory of extracts and return its column names and rows."""
    with duckdb.connect() as connection:
        for extract in REQUIRED_EXTRACTS:
            path = Path(source_dir) / f"{extract}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(extract)
        result = connection.execute(sql)
        return [column[0] for column in result.description], to_multiset(
            result.fetchall()
        )


def assert_matches_sql(result_df: DataFrame, job: Callable, source_dir: str) -> None:
    """Assert that the result has exactly the columns and rows returned by the job's reference SQL."""
    columns, expected = run_sql(expected_sql(job), source_dir)
    assert result_df.columns == columns
    actual = to_multiset(result_df)
    assert (
        actual == expected
    ), f"missing {list(expected - actual)[:5]}, unexpected {list(actual - expected)[:5]}"
