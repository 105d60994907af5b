"""Test helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

import csv
import json
import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlake.sources.schemas import COLUMN_TYPES


def run_sql(source_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables in a directory."""
    with duckdb.connect() as connection:
        for name in COLUMN_TYPES:
            path = Path(source_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def to_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as plain tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(values.to_pylist() for values in table.columns)))


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a result as a list of dicts."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so rounding errors don't affect the order."""

    def sort_key(row: tuple) -> tuple[str, list[str]]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [
            f"{value + 0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows(actual: DataFrame, expected) -> None:
    """Assert that the result has exactly the expected rows, ignoring order."""
    actual_rows = to_rows(actual)
    expected_rows = (
        to_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        is_equal = row == expected_row or (
            len(row) == len(expected_row) and all(map(_values_equal, row, expected_row))
        )
        assert (
            is_equal
        ), f"found {row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, source_dir: Path | str, query: str) -> None:
    """Assert that the result has the same columns and rows as the DuckDB query."""
    expected = run_sql(source_dir, query)
    assert actual.columns == expected.column_names, (
        actual.columns,
        expected.column_names,
    )
    assert_rows(actual, expected)


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a block's ``rows_read``, ``rows_shuffled`` and ``jobs`` metrics, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    metrics["jobs"] = len(job_ids)
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages from the status store first, so their info may be missing.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
            )


def read_csv_parts(output_dir: Path | str) -> list[dict]:
    """Read the records from a directory of CSV part files using the standard library parser."""
    records = []
    for part_file in sorted(Path(output_dir).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as f:
            records += csv.DictReader(f)
    return records


def read_json_parts(output_dir: Path | str) -> list[dict]:
    """Read the records from a directory of JSON Lines part files."""
    parts = sorted(Path(output_dir).glob("*.json"))
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]
