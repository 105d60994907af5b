"""Tests that streams match their reference SQL regardless of row order, batching and restarts."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cohortlake.genomics.sql import FILTERED_VARIANTS
from cohortlake.sources.catalog import default_locations
from cohortlake.sources.incremental import AppendTable
from cohortlake.streaming import jobs, sql
from cohortlake.streaming.runner import TriggerConfig
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import write_sources

STREAMED_SOURCES = {
    "stream_critical_lab_alerts": ["lab_results"],
    "stream_lab_daily_series": ["lab_results"],
    "stream_lab_feed_quality": ["lab_results"],
    "stream_lab_trends": ["lab_results"],
    "stream_high_risk_patients": ["lab_results", "variants"],
    "stream_variant_filter": ["variants"],
    "stream_patient_upsert": ["patient_csv_files"],
    "stream_medication_ingest": ["medication_files"],
}
NUM_BATCHES = 3


def write_source_batch(source_path: Path, input_dir: Path, batch_id: int) -> None:
    """Write one random split of the source to `input_dir`; together the splits cover all rows."""
    rows = pq.read_table(source_path)
    indices = random.Random(0).sample(range(rows.num_rows), rows.num_rows)
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        rows.take(indices[batch_id::NUM_BATCHES]),
        input_dir / f"part-{batch_id}.parquet",
    )


def crash_and_resume(spark, name: str, sources: Path, folder: Path) -> DataFrame:
    """Run a job on two input batches until it crashes, then write the last batch and restart it."""
    locations = default_locations(sources)
    input_dirs = {source: folder / source for source in STREAMED_SOURCES[name]}

    def run_batches(*batch_ids):
        for source, input_dir in input_dirs.items():
            for batch_id in batch_ids:
                write_source_batch(locations[source], input_dir, batch_id)
        one_file_per_batch = TriggerConfig(max_bytes_per_batch=1)
        return getattr(jobs, name)(
            spark, locations | input_dirs, folder / "lake", one_file_per_batch
        )

    with pytest.raises(StreamingQueryException, match="crashed"):
        run_batches(0, 1)
    return run_batches(2)


@pytest.fixture(scope="module")
def resumed(spark, awkward_dir, tmp_path_factory):
    """Return a future per stream, resumed after a crash between writing and committing batch 1."""
    original_write = AppendTable.write
    crashed_lakes = set()

    def write_then_crash_once(self, rows, batch_id):
        stored_df = original_write(self, rows, batch_id)
        lake_root = Path(self.path).parents[1]
        if batch_id == 1 and lake_root not in crashed_lakes:
            crashed_lakes.add(lake_root)
            raise RuntimeError("crashed")
        return stored_df

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(AppendTable, "write", write_then_crash_once)
        folders = {name: tmp_path_factory.mktemp(name) for name in STREAMED_SOURCES}
        return {
            name: pool.submit(
                crash_and_resume, spark.newSession(), name, awkward_dir, folder
            )
            for name, folder in folders.items()
        }


@pytest.mark.parametrize("name", STREAMED_SOURCES)
def test_stream_matches_sql_after_out_of_order_input_and_crash(
    resumed, awkward_dir, name
):
    assert_matches_sql(resumed[name].result(), awkward_dir, getattr(sql, name.upper()))


def test_redelivered_variant_calls_are_deduplicated(spark, awkward_dir, tmp_path):
    for name in ("first", "again"):
        shutil.copyfile(awkward_dir / "variants.parquet", tmp_path / f"{name}.parquet")
        jobs.stream_variant_filter(
            spark, {"variants": tmp_path / "*.parquet"}, tmp_path / "lake"
        )
    accepted_df = spark.read.parquet(f"{tmp_path}/lake/refined/accepted_variants").drop(
        "batch"
    )
    assert_matches_sql(accepted_df, awkward_dir, FILTERED_VARIANTS)


def test_invalid_supplies_and_files_are_quarantined(spark, tmp_path):
    # Synthetic log files: a record with no date, truncated JSON and an empty array.
    contents = [
        '[{"medication_id": "1", "patient_id": "P", "medication_name": "x"}]',
        "[{",
        "[]",
    ]
    folder = write_sources(
        tmp_path / "in", medication_files=[{"content": c} for c in contents]
    )
    assert_rows(jobs.stream_medication_ingest(spark, folder, tmp_path), [])
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/medication_supplies")
    assert_rows(
        rejected_df.select("file_no", "reason"),
        [(1, "no_start_date"), (2, "invalid_json")],
    )


def test_patients_without_an_id_are_quarantined(spark, tmp_path):
    files = [{"content": b"patient_id,sex\nNULL,F\nP1,\n"}]
    folder = write_sources(tmp_path / "in", patient_csv_files=files)
    current_df = jobs.stream_patient_upsert(spark, folder, tmp_path)
    assert_rows(
        current_df.select("patient_id", "sex", "site"), [("P1", "unknown", None)]
    )
    rejected_df = spark.read.parquet(
        f"{tmp_path}/quarantine/streamed_patients_without_id"
    )
    assert_rows(rejected_df.select("record_no", "cells"), [(1, [None, "F"])])
