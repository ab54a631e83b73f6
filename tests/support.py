"""Test helpers for building small tables and comparing results."""

import math
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from jobloom import schemas
from jobloom.queries import sql


def create_arrow_table(schema, rows):
    """Create an Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def evaluate_expression(spark, expression, texts):
    """Apply a Column-to-Column function to each text and return a dict mapping text to result."""
    df = create_df(
        spark, schemas.table(text=schemas.TEXT), ({"text": text} for text in texts)
    )
    return {
        row["text"]: row["result"]
        for row in to_dicts(df.withColumn("result", expression(df["text"])))
    }


def raw_jobs(spark, rows):
    """Create a raw jobs DataFrame, defaulting `ingest_seq` to the input order and `run_date` to 2026-03-15."""
    rows_with_defaults = (
        {"ingest_seq": seq, "run_date": date(2026, 3, 15)} | row
        for seq, row in enumerate(rows, start=1)
    )
    return create_df(spark, schemas.RAW_JOBS, rows_with_defaults)


def read_input_rows(data_dir, name):
    """Read an input Parquet table as a list of dicts."""
    return to_dicts(pq.read_table(f"{data_dir}/{name}.parquet"))


def to_dicts(table):
    """Convert a DataFrame or Arrow table to a list of dicts, normalizing timestamps to UTC."""
    if isinstance(table, list):
        return table
    rows = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    return [{name: _to_utc(value) for name, value in row.items()} for row in rows]


def to_sorted_tuples(table, *columns):
    """Return the given columns (all by default) as a sorted list of tuples."""
    rows = [tuple(row[name] for name in columns or row) for row in to_dicts(table)]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(name, data_dir=None, **tables):
    """Run a named library SQL statement in DuckDB against a data directory and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            if path.stem not in tables:
                connection.read_parquet(str(path)).create_view(path.stem)
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return pa.table(connection.sql(sql.get_statement(name)))


def assert_same_rows(actual, expected):
    """Assert that columns match in order and rows match in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(to_dicts(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _close(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"(found, wanted) differ in {mismatches} for {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
