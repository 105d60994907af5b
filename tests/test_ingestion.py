"""Tests for the tables that ingestion and upsert jobs write as side effects. All data is synthetic."""

import json

import pytest
from cohortlake.cohorts.jobs import unified_patient_records
from cohortlake.cohorts.sql import UNIFIED_PATIENT_RECORDS
from cohortlake.labs.jobs import lab_corrections_upsert, lab_quarantine
from cohortlake.labs.sql import LAB_CORRECTIONS_UPSERT
from cohortlake.patients.jobs import patient_master_upsert
from cohortlake.patients.sql import PATIENT_MASTER_UPSERT
from cohortlake.sources import Lake, Sources
from cohortlake.sources.incremental import UpsertTable
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import write_sources


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


def files(*contents):
    return [{"content": content} for content in contents]


def test_every_lab_row_is_accepted_or_quarantined(spark, awkward_dir, lake):
    lab_quarantine(spark, awkward_dir, lake)
    quarantined_df = lake.quarantine.read("lab_results").drop("reasons")
    combined_df = lake.refined.read("lab_results").union(quarantined_df)
    assert_rows(combined_df, Sources.of(spark, awkward_dir)["lab_results"])


def test_lab_corrections_upsert_is_idempotent_across_batch_counts(
    spark, awkward_dir, lake
):
    lab_corrections_upsert(spark, awkward_dir, lake, batches=1)
    rerun_df = lab_corrections_upsert(spark, awkward_dir, lake, batches=3)
    assert_matches_sql(rerun_df, awkward_dir, LAB_CORRECTIONS_UPSERT)
    quarantined_df = UpsertTable(
        lake.quarantine, "labs_without_id", rerun_df.schema, ["row_seq"]
    ).read()
    assert_matches_sql(
        quarantined_df, awkward_dir, "FROM lab_results WHERE lab_id IS NULL"
    )


def test_patient_master_upsert_is_idempotent(spark, awkward_dir, lake):
    patient_master_upsert(spark, awkward_dir, lake)
    rerun_df = patient_master_upsert(spark, awkward_dir, lake)
    assert_matches_sql(rerun_df, awkward_dir, PATIENT_MASTER_UPSERT)


def test_records_without_patient_id_are_quarantined(spark, tmp_path, lake):
    source_dir = write_sources(
        tmp_path,
        patient_csv_files=files(b"patient_id,sex\nN/A,F\nP1,M\n"),
        patient_json_files=files('{"gender": "m"}'),
    )
    registry_df = patient_master_upsert(spark, source_dir, lake)
    assert_rows(registry_df.select("patient_id", "change"), [("P1", "inserted")])
    quarantined_df = spark.read.parquet(lake.quarantine.path("patients_without_id"))
    assert_rows(quarantined_df.select("source", "sex"), [("csv", "F"), ("json", "m")])


def test_unknown_json_keys_do_not_collide_with_declared_columns(spark, tmp_path, lake):
    keys = ["gene", "received_at", "test_name", "notes_med", "GENE", "_cell"]
    source_dir = write_sources(
        tmp_path,
        patients=[{"patient_id": "P"}],
        variants=[{"patient_ref": "P", "gene": "G"}],
        medication_files=files(
            json.dumps({"patient_id": "P"} | {key: key for key in keys})
        ),
    )
    unified_df = unified_patient_records(spark, source_dir, lake)
    assert_matches_sql(unified_df, source_dir, UNIFIED_PATIENT_RECORDS)
    extra_columns = [
        "gene_2",
        "received_at_med",
        "test_name_med",
        "notes_med_med",
        "GENE_med",
        "_cell",
    ]
    assert_rows(
        lake.refined.read("final_unified_output").select(*extra_columns), [keys]
    )
