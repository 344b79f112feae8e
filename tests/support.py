"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import datetime
import math
import os
import re
from collections.abc import Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.plans.cross_checks import expand_sql_fragments
from shiftledger.schema import EXPORTS, RECORDS, SELECTIONS, SIGNALS, STAR_TABLES, Table

INPUT_TABLES = (*STAR_TABLES, RECORDS, EXPORTS, SIGNALS, SELECTIONS)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_ARROW_TYPES = {
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    SIGNALS.columns["sensors"]: pa.struct(
        {"temperature_c": pa.float64(), "vibration_mm_s": pa.float64()}
    ),
}

_VALID_RECORD = {
    "received_at": datetime.datetime(2024, 1, 1, 14, 5),
    "prod_date": "2024-01-01",
    "machine_id": "M1",
    "machine_name": "Lathe",
    "machine_type": "CNC Lathe",
    "theoretical_max_output": 400,
    "shift_name": "Morning",
    "planned_time_min": 480,
    "run_time_min": 420,
    "downtime_min": 60,
    "downtime_reason": "Tool Change",
    "actual_output_units": 320,
    "good_units": 300,
    "defective_units": 20,
}


def get_fixture_dir(size: str) -> str:
    """Return the directory of generated test tables for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def records(*overrides: dict, first_id: int = 1) -> list[dict]:
    """Build shift records with sequential IDs, applying each override dict to valid defaults."""
    return [
        {"record_id": record_id, **_VALID_RECORD, **fields}
        for record_id, fields in enumerate(overrides, start=first_id)
    ]


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given table's schema. Missing fields are null."""
    types = {
        name: _ARROW_TYPES.get(sql_type, pa.string())
        for name, sql_type in table.columns.items()
    }
    return pa.Table.from_pylist(rows, pa.schema(types))


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the given table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.read_schema)


def write_tables(
    data_dir: Path, tables: Mapping[Table, list[dict]], part: int = 0
) -> str:
    """Write one Parquet part file per table under `data_dir` and return that directory."""
    for table, rows in tables.items():
        table_dir = data_dir / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), table_dir / f"part-{part}.parquet"
        )
    return str(data_dir)


def list_data_files(table_path: str) -> set[Path]:
    """Return a table's Parquet file paths. Every write generates new file names."""
    return set(Path(table_path.removeprefix("file:")).rglob("*.parquet"))


def values(df: DataFrame, *expressions: str | Column) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, rounding floats to four decimals."""
    columns = [F.expr(expr) if isinstance(expr, str) else expr for expr in expressions]
    rows = df.select(columns or "*").collect()
    rounded_rows = [
        tuple(round(v, 4) if isinstance(v, float) else v for v in row) for row in rows
    ]
    return sorted(
        rounded_rows, key=lambda row: [(value is None, value) for value in row]
    )


def measure_shuffle_rows(df: DataFrame) -> list[float]:
    """Execute the query and return the approximate row count of each shuffle stage."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    final_plan = explain(df._jdf.queryExecution(), "formatted").partition(
        "Initial Plan"
    )[0]
    return list(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", final_plan))
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(expand_sql_fragments(sql))
        types = [
            _SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
            for sql_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query on the tables in `data_dir` and return its rows."""
    return run_sql(sql, data_dir)[1]


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, rows: list | None = None
) -> None:
    """Assert that a DataFrame's schema and rows match the SQL query's result."""
    types, expected = run_sql(sql, data_dir)
    assert result_df.dtypes == types, f"{result_df.dtypes} != {types}"
    assert_same_rows(result_df.collect() if rows is None else rows, expected)


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that two lists contain the same rows in any order, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
