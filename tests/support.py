"""Helpers for building small DataFrames and comparing results."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.schemas import SCHEMAS
from tillbook.sql_twins import build_reference_sql


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder, tables):
    """Write each source table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df, *columns):
    """Collect a DataFrame's rows as tuples, or as scalars if exactly one column is given."""
    table = (df.select(*columns) if columns else df).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))


def row_multiset(df, *columns):
    return Counter(values(df, *columns))


def connect_duckdb(folder):
    """Open a DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def assert_matches_reference_sql(df, query_name, folder):
    """Assert that ``df`` matches the reference SQL result and return its row count.

    Compares columns and rows, including duplicate counts. Doubles are rounded to nine decimals.
    """

    def to_rounded_multiset(rows):
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    connection = connect_duckdb(folder)
    reference = connection.sql(build_reference_sql(query_name))
    assert df.columns == reference.columns, (df.columns, reference.columns)
    actual = to_rounded_multiset(values(df))
    expected = to_rounded_multiset(reference.fetchall())
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"
    return actual.total()


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class InjectedFailure(Exception):
    """Simulates a failure partway through a job."""


def inject_failure_at_call(monkeypatch, target, method_name, call_number=1):
    """Patch a method to raise ``InjectedFailure`` on call ``call_number`` (1-based) only."""
    original, calls = getattr(target, method_name), []

    def wrapper(*args, **kwargs):
        calls.append(method_name)
        if len(calls) == call_number:
            raise InjectedFailure
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)
