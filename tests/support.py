"""Test helpers for writing small input tables, querying them with SQL and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from candor import definitions
from candor.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array": pa.list_(pa.struct({"slot": pa.int64(), "weight": pa.float64()})),
}


def at(hours: float) -> datetime:
    return datetime(2016, 10, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with null."""
    columns = (
        column.split() for column in TABLE_SCHEMAS[name].split("<")[0].split(", ")
    )
    return pa.Table.from_pylist(
        rows, pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns})
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def query(data_dir: str, statement: str) -> list[dict]:
    """Run a query against the input tables and shared views and return its rows."""
    return run_sql(data_dir, definitions.with_views(statement)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(value):
    if isinstance(value, list):
        return 3, [_sort_key(item) for item in value]
    if value is None or value != value:
        return int(value is None), 0
    return 2, float(f"{value:.7g}") if isinstance(value, float) else value


def _values_match(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, allowing for floating-point summation error."""
    assert len(actual) == len(expected)
    values = (
        [[row[name] for name in sorted(row)] for row in rows]
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(
        *(sorted(rows, key=_sort_key) for rows in values)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{sorted(actual[0])}: {actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, job: str, data_dir: str) -> None:
    """Assert that the result's columns, types and rows match the job's SQL definition."""

    def get_column_types(table: pa.Table) -> dict:
        return {
            field.name: getattr(field.type, "value_type", field.type).id
            for field in table.schema
        }

    actual = result_df.toArrow()
    expected = run_sql(data_dir, definitions.sql(job))
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def read_text_lines(folder: Path) -> list[str]:
    """Read all lines from the text part files in a Spark output directory."""
    return [
        line
        for path in sorted(folder.glob("part-*"))
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows read by its Parquet scans. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
