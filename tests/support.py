"""Helpers for building small inputs and comparing results."""

import inspect
import json
import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from importlib import import_module
from io import StringIO
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from squadbook import definitions
from squadbook.sources.schemas import IMPORTED_TABLES, LANDING_TABLES, SCHEMAS

INPUT_TABLES = [*LANDING_TABLES, *IMPORTED_TABLES]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for package in (
        "sources",
        "jobs",
        "plans",
        "audits",
        "streaming",
        "mining",
        "models",
    )
    for name, function in vars(import_module(f"squadbook.{package}.queries")).items()
    if inspect.isfunction(function)
    and "data_dir" in inspect.signature(function).parameters
}


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample directory under ``$TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def timestamp_at(minutes: float) -> datetime:
    """Return the UTC timestamp ``minutes`` after the start of the test season."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_squad_body(
    picks: Iterable[tuple], cost: int | None = 0, chip: str | None = None
) -> str:
    """Build a squad JSON response body from (player ID, multiplier) pairs."""
    items = [
        {"element": player_id, "multiplier": multiplier}
        for player_id, multiplier in picks
    ]
    history = {"event_transfers_cost": cost}
    return json.dumps({"active_chip": chip, "entry_history": history, "picks": items})


def make_league_body(members: Iterable[tuple]) -> str:
    """Build a league JSON response body from (manager ID, club, first name, last name) tuples."""
    fields = ("entry", "entry_name", "player_first_name", "player_last_name")
    return json.dumps(
        {"new_entries": {"results": [dict(zip(fields, row)) for row in members]}}
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or a feed or table name."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_data_dir(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input feed and table as Parquet, leaving those not in ``tables`` empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_local_path(location: str) -> Path:
    """Convert a path string or ``file:`` URI to a local path."""
    return Path(urlparse(location).path)


def list_parquet_files(location: str) -> set[Path]:
    """Recursively list the Parquet files under a directory."""
    return set(to_local_path(location).rglob("*.parquet"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(file).num_rows for file in files)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def get_executed_plan(df: DataFrame) -> str:
    """Run a small query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each feed and table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a SQL statement or a named SQL definition in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            definitions.sql(sql) if sql.isidentifier() else sql
        ).fetchall()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match ``sql`` run in DuckDB, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match as multisets, tolerating float differences from summation order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(expected)


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    ddl = SCHEMAS[schema].ddl if schema in SCHEMAS else schema
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], schema=arrow_schema
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _row_sort_key(row: Sequence) -> tuple:
    """Return a key that sorts by null positions, then non-float values, then floats."""
    non_null = [value for value in row if value is not None]
    return [value is None for value in row], sorted(
        non_null, key=lambda v: isinstance(v, float)
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
