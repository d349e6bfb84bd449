"""Helpers for collecting and comparing query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from kerbflow.sources.schemas import INPUT_SCHEMAS
from kerbflow.sources.tables import Table


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that orders nulls first and uses floats only as tiebreakers."""
    exact_key = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, in the order Spark returns them."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(collect_rows(df.select(*columns) if columns else df), key=_sort_key)


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match regardless of order, comparing floats with a 1e-9 tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    columns: Sequence[str], rows: Iterable[tuple], data_dir: str, query: str
) -> None:
    """Assert that ``rows`` match DuckDB's result for ``query``, including column names and order."""
    expected = run_sql(data_dir, query)
    assert not expected or list(expected[0]) == list(
        columns
    ), f"expected {list(expected[0])}"
    assert_same_rows(rows, [tuple(row.values()) for row in expected])


def data_files(table: Table) -> set[Path]:
    """Return the data files in the table's partition directories."""
    return set(Path(table.path).glob("*=*/**/part-*"))


def delete_last_commit(table: Table) -> None:
    """Delete the last checkpoint commit to simulate a post-write crash and force a batch replay."""
    commits_dir = Path(table.progress_path) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
