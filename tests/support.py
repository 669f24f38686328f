"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from fundlens.cleaning.transactions import clean_transactions
from fundlens.queries.sql import build_statement
from fundlens.sources.schemas import (
    ADDRESS_DATASETS,
    ALL_DATASETS,
    INVESTOR_TRANSACTIONS,
    Layout,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=offset)


def timestamp_at(hours: float) -> datetime:
    """Return the UTC timestamp ``hours`` after the start of :func:`day` 0."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from dicts or positional rows, filling omitted columns with null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, layout: Layout | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from a ``Layout`` or a schema string like ``"name type, name type"``."""
    if isinstance(layout, str):
        layout = Layout("", dict(column.split() for column in layout.split(",")))
    return spark.createDataFrame(make_arrow_table(layout.columns, rows))


def make_prices_df(
    spark: SparkSession, navs_by_fund: Mapping[int, Sequence]
) -> DataFrame:
    """Build published prices for consecutive days from :func:`day` 0, skipping None values."""
    rows = [
        (fund, day(offset), float(nav))
        for fund, navs in navs_by_fund.items()
        for offset, nav in enumerate(navs)
        if nav is not None
    ]
    return make_df(spark, "amfi_code bigint, date date, nav double", rows)


def raw_transaction(transaction_id: int, **changes) -> dict:
    """Build a valid raw SIP payment with overrides. ``transaction_date`` also accepts a date."""
    row = {
        "transaction_id": transaction_id,
        "investor_id": 1,
        "amfi_code": 1,
        "transaction_date": day(0),
        "transaction_type": "SIP",
        "amount_inr": 100.0,
        "units": 1.0,
        "kyc_status": "Verified",
        "received_at": timestamp_at(0),
    } | changes
    if isinstance(row["transaction_date"], date):
        row["transaction_date"] = row["transaction_date"].isoformat()
    return row


def transactions(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build one :func:`raw_transaction` per set of overrides, with IDs from 1, and clean them."""
    rows = [
        raw_transaction(txn_id, **overrides)
        for txn_id, overrides in enumerate(changes, start=1)
    ]
    return clean_transactions(make_df(spark, INVESTOR_TRANSACTIONS, rows))


def evaluate(
    spark: SparkSession, function: Callable, data_type: str, values: Iterable
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result for _, result in collect_tuples(df.select("place", function("value")))
    ]


def write_dataset(
    directory: Path, layout: Layout, rows: Iterable[Mapping | Sequence]
) -> str:
    """Write a Parquet dataset to a directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(layout.columns, rows), directory / f"{layout.name}.parquet"
    )
    return str(directory)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def approx_rows(rows: Iterable[Sequence], tolerance: float = 1e-9) -> list:
    """Wrap expected floats in ``pytest.approx`` for comparison with :func:`collect_tuples`."""

    def approx_if_float(value: object) -> object:
        return (
            pytest.approx(value, tolerance, tolerance)
            if isinstance(value, float)
            else value
        )

    return [tuple(map(approx_if_float, row)) for row in rows]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    for layout in ALL_DATASETS + ADDRESS_DATASETS:
        path = Path(data_dir, f"{layout.name}.parquet")
        if path.exists():
            connection.read_parquet(str(path)).create_view(layout.name)
    return connection


def run_sql_file(data_dir: str, name: str) -> pd.DataFrame:
    """Run one of the package's SQL files in DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(build_statement(name)).df()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order."""
    assert_same_table(
        result_df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match within float tolerance, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for found, wanted in zip(_comparable_rows(actual), _comparable_rows(expected)):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _comparable_rows(table: pa.Table) -> Iterable[tuple]:
    """Sort rows by non-float columns first so floating-point error cannot change the order."""
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in fields])
    return zip(*[column.to_pylist() for column in sorted_table.columns])


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
