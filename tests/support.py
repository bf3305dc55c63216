"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from isoclime.session import create_small_dataframe
from isoclime.sources.tables import TABLES


def write_tables(folder: Path, **tables) -> str:
    """Write one Parquet file per table. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.pop(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    assert not tables
    return str(folder)


def run_sql(sql: str, tables: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def make_lines_df(spark, lines, kind=None):
    """Build a (line_id, file_name, line) DataFrame. If `kind` is given, a `kind` column replaces `file_name`."""
    source_column = "file_name" if kind is None else "kind"
    rows = [(line_id, kind or "test.csv", line) for line_id, line in enumerate(lines)]
    return create_small_dataframe(
        spark, rows, f"line_id long, {source_column} string, line string"
    )


def station_names(count: int) -> list[str]:
    return [f"S{index:05d}" for index in range(count)]


def make_points_df(spark, vectors, names=None):
    rows = zip(names or station_names(len(vectors)), np.asarray(vectors, dtype=float))
    return create_small_dataframe(spark, rows, "station string, features array<double>")


def read_text_lines(folder) -> list[str]:
    """Read the lines of all part files in a text output folder, in file name order."""
    files = sorted(Path(getattr(folder, "path", folder)).glob("part-*"))
    return [line for file in files for line in file.read_text().split("\n")[:-1]]


def corrupt_parquet_files(folder, subfolder_pattern: str) -> int:
    """Corrupt the Parquet files in matching subfolders so that a job fails if it reads them."""
    files = list(Path(folder.path).glob(f"**/{subfolder_pattern}/*.parquet"))
    for file in files:
        file.write_text("spoiled on purpose")
    return len(files)


@contextmanager
def spark_setting(spark, name: str, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def fail_once(monkeypatch, target, method_name: str) -> None:
    """Make the next call to a method raise InterruptedError to simulate a process crash."""
    original = getattr(target, method_name)

    def fail(*_):
        monkeypatch.setattr(target, method_name, original)
        raise InterruptedError

    monkeypatch.setattr(target, method_name, fail)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def as_tuples(rows) -> list[tuple]:
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that DataFrames, Arrow tables or row lists match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(as_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
