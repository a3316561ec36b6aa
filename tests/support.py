"""Test helpers for order-independent table comparison with floating-point tolerance."""

import io
import math
import uuid
from collections.abc import Iterable, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-8,
) -> None:
    actual, expected = (
        collect_rows(data) if isinstance(data, DataFrame) else list(map(tuple, data))
        for data in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    float_mask = [
        any(isinstance(value, float) for value in values) for values in zip(*actual)
    ]

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        rounded_key = [
            f"{value:.6e}" if value else repr(value)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact_key, rounded_key

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        rows_match = actual_row == expected_row or all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} should be {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    actual = _as_arrow(result)
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows > 0
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def month_from_offset(offset: int) -> date:
    """Return the first day of the month that is `offset` months after January 2020."""
    return date(2020 + offset // 12, offset % 12 + 1, 1)


@contextmanager
def tasks_by_stage(spark: SparkSession):
    """Yield a list that is filled on exit with per-stage task counts for jobs run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group_id):
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        task_counts += [stage.numTasks for stage in stages if stage is not None]
