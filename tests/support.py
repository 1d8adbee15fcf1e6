"""Helpers for building small test tables and comparing results."""

import io
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from stockloom.schemas import MONEY, SCHEMAS
from stockloom.sources.scratch import create_local_df
from stockloom.sources.warehouse import open_tables

SOURCE_TABLES = (
    "catalog_feed",
    "raw_catalog",
    "dim_brand",
    "dim_category",
    "dim_color",
    "dim_size",
    "dim_product",
    "bridge_product_size",
    "dim_store",
    "dim_customer",
    "fact_sales",
    "fact_inventory",
)

# Maps each Spark SQL type to its Arrow type and a parser for shorthand test values.
_TYPES = {
    "bigint": (pa.int64(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    MONEY: (pa.decimal128(18, 2), lambda value: Decimal(str(value))),
}


def arrow_table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with the declared schema from dicts or tuples in column order. Omitted columns are null."""
    column_types = dict(
        field.split() for field in " ".join(SCHEMAS[name].split()).split(", ")
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row))
        for row in rows
    ]
    arrays = {}
    for column, spark_type in column_types.items():
        arrow_type, parse = _TYPES[spark_type]
        values = [record.get(column) for record in records]
        arrays[column] = pa.array(
            [None if value is None else parse(value) for value in values], arrow_type
        )
    return pa.table(arrays)


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all source tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def create_table_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Evaluate a column expression for each value and return the results in input order."""
    input_df = create_local_df(
        spark, list(enumerate(values)), f"number int, value {data_type}"
    ).repartition(1)
    return [
        row[1]
        for row in sorted(input_df.select("number", function(col("value"))).collect())
    ]


def plan_of(result: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def get_shuffle_partitionings(result: DataFrame, column: str) -> list[str]:
    """Return the partitioning of each shuffle in the physical plan whose input includes ``column``."""
    shuffles = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plan_of(result))
    return [
        partitioning
        for columns, partitioning in shuffles
        if re.search(rf"\b{column}#", columns)
    ]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the source tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return _in_order(result.select(*columns or result.columns).collect())


def collect_tables(spark: SparkSession, folder: str) -> dict[str, list[tuple]]:
    tables = open_tables(spark, folder)
    return {name: rows_of(tables.read(name)) for name in tables.names()}


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the result has exactly the expected rows, ignoring row order and floating-point rounding error."""
    actual_rows = _in_order(result.collect())
    expected_rows = _in_order(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_is_same, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert result.columns == columns
    assert_rows(result, rows)


def _in_order(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is None,
                float(f"{value:.8g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    normalized_rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]
    return sorted(normalized_rows, key=sort_key)


def _is_same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
