"""Helpers for comparing Spark results with each other and with DuckDB results."""

from __future__ import annotations

import contextlib
import io
import math
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet dataset in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order, nulls first. Timestamps keep their time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    # Floats may differ by rounding error, so use them only as the final tiebreakers.
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns match in order, and that rows match in any order, counting duplicates."""
    column_names = [
        result.columns if isinstance(result, DataFrame) else result.column_names
        for result in (actual, expected)
    ]
    assert (
        column_names[0] == column_names[1]
    ), f"columns {column_names[0]} instead of {column_names[1]}"
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values if one column is named, otherwise tuples. Defaults to all columns."""
    rows = sorted_rows(df.select(*columns) if columns else df)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records written by its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle bytes written by its jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = set()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        # Long-running sessions evict skipped stages first. All completed stages must be retained.
        retained_ids = [
            stage_id for stage_id in job.stageIds if tracker.getStageInfo(stage_id)
        ]
        assert (
            len(retained_ids)
            >= jvm_sc.statusStore().job(job.jobId).numCompletedStages()
        )
        stage_ids.update(retained_ids)
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
