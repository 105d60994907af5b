"""Tests for building the lake from raw files and for its persisted outputs. All patients are synthetic."""

import hashlib
import json
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlake.charts.tables import lab_series
from cohortlake.cli import main
from cohortlake.ingestion.archive import archive_files, read_archive
from cohortlake.patients.master import read_cleaned_dataset
from cohortlake.plans.build import lake_build, lake_charts
from cohortlake.plans.reconciliation import ReconciliationError, reconcile
from cohortlake.quality.lineage import read_manifests
from cohortlake.sources import Lake
from cohortlake.sources.catalog import MissingColumnsError
from tests.compare import (
    assert_rows,
    plan_of,
    read_csv_parts,
    read_json_parts,
    to_rows,
    work_done,
)

LAB_THRESHOLDS = {
    "normal_low": 4,
    "normal_high": 5.6,
    "critical_low": 3,
    "critical_high": 14,
}
SOURCE_FILES = {
    "patient_csv_files": (
        "alpha.csv",
        "patient_id,first_name,sex,site,ward\nP1,José,m,NULL,3\nP1,José,m,,3\nP2,Bo,F,North,4\n",
    ),
    "patient_json_files": (
        "beta.json",
        '[{"patientID": "P1", "birthDate": "2000-01-01"}]',
    ),
    "medication_files": (
        "log.json",
        '[{"patient_id": "P1", "lot": 1}, {"patient_id": "P1"}]',
    ),
    "patients": ("registry.csv", "patient_id,sex,site\nP1,M,North\nP2,F,\n"),
    "lab_results": (
        "labs.csv",
        "patient_ref,test_name,test_value,collection_date\n"
        "P1,hba1c,7.1,2024-01-01\nP1,hba1c,5,2024-01-01\nP2,hba1c,7.0,2024-01-02\n",
    ),
    "diagnoses": (
        "diagnoses.csv",
        "diagnosis_id,patient_id,icd10_code\nD1,P1,E11.9\nD2,P9,E11\n",
    ),
    "lab_ranges": ("ranges.json", json.dumps({"hba1c": LAB_THRESHOLDS}, indent=2)),
    "icd_chapters": (
        "chapters.csv",
        'code_range,chapter_name\nE00-E89,"Glands, diet"\nA-Z,Rest\n',
    ),
}
VARIANTS = {
    "patient_ref": ["P1", "P2"],
    "gene": ["G1", "G2"],
    "clinical_significance": ["Pathogenic", "Pathogenic"],
    "allele_frequency": [0.1, 0.9],
    "read_depth": [200, 200],
}
EXPECTED_ROW_COUNTS = [
    ("refined", "patients", 3),
    ("refined", "genomics_filtered", 1),
    ("refined", "final_unified_output", 5),
    ("consumption", "patient_summary", 10),
    ("consumption", "lab_statistics", 1),
    ("consumption", "lab_flagged_data", 3),
    ("consumption", "lab_trends", 2),
    ("consumption", "diagnosis_frequency", 1),
    ("consumption", "variant_hotspots", 1),
    ("consumption", "high_risk_patients", 1),
]


@pytest.fixture(scope="module")
def locations(tmp_path_factory):
    folder = tmp_path_factory.mktemp("plain")
    for name, text in SOURCE_FILES.values():
        (folder / name).write_text(text, encoding="latin-1")
    pq.write_table(pa.table(VARIANTS), folder / "variants.parquet")
    paths = {source: folder / name for source, (name, _) in SOURCE_FILES.items()}
    return paths | {"variants": folder / "variants.parquet"}


@pytest.fixture(scope="module")
def lake(spark, locations, tmp_path_factory):
    """Return a lake built twice: first through the Python API, then through the CLI."""
    root = tmp_path_factory.mktemp("lake")
    output = tmp_path_factory.mktemp("result") / "sizes"
    assert_rows(lake_build(spark, locations, root), EXPECTED_ROW_COUNTS)
    table_args = [f"--table={name}={path}" for name, path in locations.items()]
    main(
        [
            "lake_build",
            *table_args,
            f"--lake={root}",
            "--as-of=2040-01-01",
            f"--output={output}",
        ]
    )
    assert_rows(spark.read.parquet(str(output)), EXPECTED_ROW_COUNTS)
    return Lake(spark, root)


def test_patient_master_keeps_extra_columns_and_leaves_missing_columns_null(lake):
    master = lake.refined.read("patients")
    expected = [
        ("alpha", "José", "unknown", "3", None),
        ("alpha", "Bo", "North", "4", None),
        ("beta", "unknown", "unknown", None, "unknown"),
    ]
    assert_rows(
        master.select("dataset", "first_name", "site", "ward", "blood_group"), expected
    )


def test_cleaned_dataset_can_be_read_individually(lake):
    beta = read_cleaned_dataset(lake.refined, "beta")
    assert beta.count() == 1 and "ward" not in beta.columns


def test_quality_report_nests_issue_counts(lake):
    report = read_json_parts(lake.refined.path("data_quality_report.json"))
    alpha = next(entry for entry in report if entry["dataset"] == "alpha")
    assert (len(report), alpha["rows_in"], alpha["rows_out"]) == (2, 3, 2)
    issues = {"duplicates_removed": 1, "nulls_handled": 1, "encoding_fixed": 1}
    assert alpha["issues_found"] == issues


def test_manifest_appends_file_metadata_for_each_build(lake):
    entries = read_manifests(lake.refined).orderBy("entry_no").collect()
    assert [entry.entry_no for entry in entries] == [1, 2, 3, 4]
    assert [e.file_name for e in entries] == [
        "patients.parquet",
        "genomics_filtered.parquet",
    ] * 2
    latest = entries[-1]
    assert (latest.rows, latest.columns, latest.schema["read_depth"]) == (
        1,
        5,
        "bigint",
    )
    for entry in entries[2:]:
        parts = Path(entry.path).glob("*.parquet")
        digests = sorted(hashlib.md5(part.read_bytes()).hexdigest() for part in parts)
        combined = hashlib.md5("".join(digests).encode()).hexdigest()
        assert entry.checksum == (digests[0] if len(digests) == 1 else combined)


def test_csv_exports_are_written(lake):
    row_counts = {"json_patients": 1, "medications": 2, "lab_results": 3, "variants": 2}
    assert {
        name: len(read_csv_parts(lake.exports.path(f"{name}.csv")))
        for name in row_counts
    } == row_counts


def test_unknown_columns_pass_through_to_the_unified_table(lake):
    unified = lake.refined.read("final_unified_output")
    assert_rows(unified.groupBy("lot").count(), [("1", 2), (None, 3)])


def test_source_files_are_archived_once_and_filter_funnel_is_saved(lake):
    archived = read_archive(lake.raw).select("source", "content")
    source_files = [
        (name, text.encode("latin-1")) for name, (_, text) in SOURCE_FILES.items()
    ]
    assert_rows(archived, source_files[:3])
    [funnel] = read_json_parts(lake.refined.path("variant_filter_funnel.json"))
    assert (
        funnel["rows_in"],
        funnel["low_confidence_removed"],
        funnel["rows_out"],
    ) == (2, 1, 1)


def test_reconcile_accounts_for_all_records_and_detects_data_loss(
    spark, lake, tmp_path
):
    unified = "final_unified_output"
    expected = [
        ("patient_csv_files", "patients", 1, 3, 1, 0, 0, 2),
        ("patient_json_files", "patients", 1, 1, 0, 0, 0, 1),
        ("variants", "genomics_filtered", None, 2, 0, 1, 0, 1),
        ("patients", unified, None, 2, 0, 0, 0, 2),
        ("diagnoses", unified, None, 2, 0, 0, 1, 1),
        ("medication_files", unified, 1, 2, 0, 0, 0, 2),
        ("variants", unified, None, 2, 0, 0, 0, 2),
        ("lab_results", unified, None, 3, 0, 0, 0, 3),
    ]
    assert_rows(reconcile(lake), expected)
    corrupted_lake = Lake(spark, shutil.copytree(lake.root, tmp_path / "lake"))
    corrupted_lake.refined.write("patients", lake.refined.read("patients").limit(2))
    with pytest.raises(ReconciliationError, match="patients has 2 rows, but 3"):
        reconcile(corrupted_lake)


def test_reconcile_validates_known_row_counts_without_rescanning_tables(spark, lake):
    row_counts = {"patients": 3, "genomics_filtered": 1}
    with work_done(spark) as metrics:
        report_df = reconcile(lake, row_counts)
    assert 0 < metrics["jobs"] <= 5
    with work_done(spark) as rescan_metrics:
        assert_rows(report_df, reconcile(lake))
    assert rescan_metrics["rows_read"] - metrics["rows_read"] == sum(
        row_counts.values()
    )
    with pytest.raises(
        ReconciliationError, match="genomics_filtered has 0 rows, but 1"
    ):
        reconcile(lake, row_counts | {"genomics_filtered": 0})


def test_reconcile_ignores_archived_files_from_other_datasets(spark, lake, tmp_path):
    shared_lake = Lake(spark, shutil.copytree(lake.root, tmp_path / "lake"))
    files = read_archive(lake.raw).drop("source")
    archive_files(
        files.selectExpr("explode(array('variants', 'x', NULL)) source", "*"),
        shared_lake.raw,
    )
    assert_rows(reconcile(shared_lake), reconcile(lake))


def test_chart_tables(lake):
    def read_chart(name):
        return to_rows(lake.charts.read(name))

    assert ("31-45", 1) in read_chart("age_distribution") and len(
        read_chart("age_distribution")
    ) == 5
    assert read_chart("gender_distribution") == [("F", 1), ("M", 2)]
    assert read_chart("diagnosis_frequency") == [(1, "Glands, diet", 1)]
    assert [row[2] for row in read_chart("lab_series")] == [6.05, 7.0]
    assert read_chart("variant_points") == [("Pathogenic", 200, 0.9)]
    assert ("total", "all", 4, 1) in read_chart("high_risk_summary")
    assert ("csv", 1, "alpha", "Nulls Handled", 1, 1) in read_chart("data_quality")


def test_lab_series_does_not_reparse_stored_timestamps(lake):
    flagged = lake.consumption.read("lab_flagged_data")
    assert "RLIKE" in plan_of(lab_series(flagged))
    assert "RLIKE" not in plan_of(lab_series(flagged, parsed=True))
    assert_rows(lake.charts.read("lab_series"), lab_series(flagged))


def test_invalid_sources_fail_before_anything_is_written(spark, locations, tmp_path):
    with pytest.raises(FileNotFoundError, match="icd_chapters"):
        lake_build(
            spark, locations | {"icd_chapters": tmp_path / "absent.csv"}, tmp_path
        )
    with pytest.raises(MissingColumnsError, match="icd10_code"):
        lake_build(spark, locations | {"diagnoses": locations["patients"]}, tmp_path)
    with pytest.raises(ValueError, match="Unknown tables"):
        lake_build(spark, locations, tmp_path, sizes_of=["absent"])
    assert not list(tmp_path.iterdir())


def test_stage_fails_when_upstream_output_is_missing(spark, locations, tmp_path):
    with pytest.raises(FileNotFoundError, match="patient_summary"):
        lake_charts(spark, locations, tmp_path)
