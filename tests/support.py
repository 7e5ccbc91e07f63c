"""Helpers for building small test inputs and comparing results with their SQL definitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyloom.definitions import load_sql_definition
from tallyloom.plans.landing import order_decode
from tallyloom.schemas import INPUT_SCHEMAS

MONDAY = datetime(2025, 2, 3)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    return MONDAY + timedelta(seconds=seconds)


def line(
    sock=1, price="1.00", quantity=1, sock_type="crew", supplier=1, name="Mill"
) -> str:
    return f"{sock};{supplier};{name};{sock_type};{price};{quantity}"


def topic(
    records: Iterable[tuple[float, str | None]], first_id: int = 1
) -> list[tuple]:
    """Build rows for an order or sink topic from (seconds, text) pairs listed in arrival order."""
    return [
        (record_id, at(seconds), None, text)
        for record_id, (seconds, text) in enumerate(records, first_id)
    ]


def _to_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    columns = [column.split() for column in INPUT_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def add_files(folder: Path, **tables: Sequence[tuple]) -> str:
    """Append a Parquet file to each named table in `folder`. Other input tables are created empty if missing."""
    for name in INPUT_SCHEMAS:
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            # Streams ignore hidden files, so writing to one and renaming it prevents partial reads.
            temp_file = path / ".next"
            n_files = len(list(path.glob("*.parquet")))
            pq.write_table(_to_arrow_table(name, tables.get(name, [])), temp_file)
            temp_file.rename(path / f"{n_files:04d}.parquet")
    return str(folder)


def run_sql(folder: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def valid_orders(folder: str | Path, lane: str) -> list[dict]:
    """Decode the orders for `lane` without Spark and add their `amount`."""
    orders = run_sql(
        folder,
        f"SELECT * FROM ({load_sql_definition(order_decode)}) WHERE lane = '{lane}'",
    ).to_pylist()
    # Unary plus normalizes a negative zero Decimal to zero.
    return [
        order | {"amount": +(order["price"] * order["quantity"])} for order in orders
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order. Floats are compared with a tolerance, other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql_definition(
    result: DataFrame, job: Callable, folder: str | Path
) -> None:
    """Assert that the result has the same columns, types and rows as the job's SQL definition."""
    actual = result.toArrow()
    expected = run_sql(folder, load_sql_definition(job))
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
