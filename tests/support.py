"""Helpers for building small tables and comparing results."""

import os
import time
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.schemas import TABLE_SCHEMAS
from tallyline.statements import expand_subqueries


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def add_file(data_dir: str | Path, table: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a table in the data directory, filling missing columns with nulls."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".unfinished"
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
        ),
        temp_path,
    )
    # File stream sources process files in modification-time order.
    os.utime(temp_path, (time.time(), time.time() - 3600 + part_number))
    temp_path.rename(table_dir / f"part-{part_number:03d}.parquet")


def make_data(data_dir: str | Path, **tables: Iterable[dict]) -> str:
    """Create a data directory with the given table rows; all other tables are empty."""
    for table in TABLE_SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in the data directory."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(expand_subqueries(sql)).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def index_by_key(
    result: DataFrame | pa.Table | Iterable[dict], key: str, *columns: str
) -> dict:
    """Map each row's key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = collect_rows(result)
    values_by_key = {row[key]: itemgetter(*columns)(row) for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_same_rows(actual, expected, columns: Sequence[str] | None = None) -> None:
    """Assert that rows match in any order, including duplicates; doubles are compared to 11 significant digits."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    columns = columns or (list(actual[0]) if actual else [])

    def count_rows(rows: list[dict]) -> Counter:
        return Counter(
            tuple(
                f"{row[name]:.10e}" if isinstance(row[name], float) else row[name]
                for name in columns
            )
            for row in rows
        )

    unexpected = count_rows(actual) - count_rows(expected)
    missing = count_rows(expected) - count_rows(actual)
    assert not unexpected and not missing, (
        f"{columns}\n{unexpected.total()} unexpected, such as {sorted(unexpected, key=repr)[:3]}"
        f"\n{missing.total()} missing, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_statement(
    result_df: DataFrame, data_dir: str | Path, statement_name: str
) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the output of the named SQL statement."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, "FROM {{" + statement_name + "}}")
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)
