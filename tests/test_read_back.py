"""Tests for how a build reads back the tables it just wrote. All patient data is synthetic."""

from pathlib import Path

import pytest

from cohortlake.plans.build import lake_build, lake_reconciliation
from cohortlake.plans.read_back import with_schema_cache
from cohortlake.plans.sql import LAKE_RECONCILIATION, LAKE_TABLE_SIZES
from cohortlake.sources import Lake, Zone
from tests.compare import assert_matches_sql, to_rows, work_done
from tests.tables import write_sources


@pytest.fixture(scope="module")
def multiplying_dir(tmp_path_factory):
    """Write duplicate, null and unregistered IDs that fan out to 54,002 unified rows."""
    ids = ["A"] * 30 + ["X", None]
    return write_sources(
        tmp_path_factory.mktemp("multiplying"),
        patients=[{"patient_id": patient_id} for patient_id in ["A", "A", "B", None]],
        diagnoses=[{"patient_id": patient_id} for patient_id in ids],
        variants=[{"patient_ref": patient_id} for patient_id in ids],
        lab_results=[{"patient_ref": patient_id} for patient_id in ids],
    )


def test_build_reports_sizes_without_scans_or_schema_lookups(
    spark, multiplying_dir, monkeypatch
):
    read_calls = []
    read = Zone.read
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        Zone, "read", lambda zone, name: read_calls.append(name) or read(zone, name)
    )
    with work_done(spark) as metrics:
        sizes = lake_build(spark, multiplying_dir)
        row_counts = {name: count for _, name, count in to_rows(sizes)}
    assert (row_counts["final_unified_output"], row_counts["genomics_filtered"]) == (
        54_002,
        0,
    )
    assert_matches_sql(sizes, multiplying_dir, LAKE_TABLE_SIZES)
    assert 0 < metrics["rows_read"] < 1000
    assert read_calls == []
    assert spark.conf.getAll == original_conf


def test_reconciles_duplicate_null_and_unregistered_ids_without_recounting(
    spark, multiplying_dir, monkeypatch
):
    read_calls, read = [], Zone.read
    monkeypatch.setattr(
        Zone, "read", lambda zone, name: read_calls.append(name) or read(zone, name)
    )
    reconciliation_df = lake_reconciliation(spark, multiplying_dir)
    assert_matches_sql(reconciliation_df, multiplying_dir, LAKE_RECONCILIATION)
    assert read_calls == ["patient_row_counts"]


def test_schema_cache_reads_existing_tables_and_rejects_incomplete_writes(
    spark, tmp_path
):
    lake = Lake(spark, tmp_path)
    zone = with_schema_cache(lake).refined
    lake.refined.write("numbers", spark.range(2))
    assert to_rows(zone.read("numbers")) == [(0,), (1,)]
    zone.write("numbers", spark.range(1).toDF("renamed"))
    assert zone.read("numbers").schema == lake.refined.read("numbers").schema
    Path(zone.table_path("numbers"), "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="incomplete"):
        zone.read("numbers")
