"""Test helpers for writing small tables and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from newsieve.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<int>": pa.list_(pa.int32()),
}


def write_rows(path, table, rows):
    """Write tuples to Parquet with the table's schema, filling missing trailing values with null."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder, **tables):
    for table, rows in tables.items():
        write_rows(f"{folder}/{table}.parquet", table, rows)


def read_rows(folder, table):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def run_sql(query, folder):
    """Run a DuckDB query over the Parquet tables in a folder and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that `df` has exactly the expected rows in any order, with floats within tolerance."""
    actual = sorted(collect_rows(df), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r} is not {expected_row!r}"


def assert_matches_sql(df, query, folder):
    columns, expected = run_sql(query, folder)
    assert df.columns == columns
    assert_rows(df, expected)


def held_out_accuracy(scores_df):
    """Return the prediction accuracy over the dev and test splits."""
    return (
        scores_df.where("split != 'train'")
        .selectExpr("avg(int(predicted = label))")
        .first()[0]
    )


def _row_sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
