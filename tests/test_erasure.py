"""Tests for patient erasure on a small data lake of synthetic records."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from cohortlake.patients.jobs import patient_master
from cohortlake.plans.erasure import erase_patients
from cohortlake.quality.lineage import read_manifests
from cohortlake.sources import Lake
from cohortlake.sources.incremental import UpsertTable
from cohortlake.sources.lake import overwrite_parquet
from tests.compare import assert_rows
from tests.tables import table

RETAINED_ROWS = [("STAY", 1), ("STAY", 1), (None, 2), ("GONE2", 3), ("", 4)]
LABS = RETAINED_ROWS + [("GONE", 5)] * 30 + [(" gone\t", 6), ("LEFT", 7)]


@pytest.fixture
def lake(any_session, tmp_path):
    lake = Lake(any_session, tmp_path / "lake")
    lake.refined.write("labs", table(any_session, "patient_ref string, id int", LABS))
    return lake


def make_requests(lake, *patient_ids):
    return table(lake.raw.spark, "patient_id string", patient_ids)


def read_part_contents(lake):
    """Return the rows of each Parquet part file outside the raw zone as a string, keyed by path."""
    parts = [
        part
        for part in Path(lake.root).rglob("part-*.parquet")
        if "raw" not in part.parts
    ]
    return {part: repr(pq.ParquetFile(part).read().to_pylist()) for part in parts}


def test_erases_rows_from_current_and_superseded_files(lake):
    spark = lake.raw.spark
    lake.consumption.write("cohort", make_requests(lake, "STAY"))
    lake.charts.write("bars", table(spark, "site string", ["North"]))
    versions = [
        make_requests(lake, "GONE", "STAY").selectExpr("*", f"{n} AS n")
        for n in range(3)
    ]
    registry = UpsertTable(
        lake.refined, "registry", versions[0].schema, ["patient_id"], 2
    )
    for df in versions:
        registry.write(df)

    report = erase_patients(
        lake, make_requests(lake, " Gone", "GONE", "left", None, "unknown")
    )
    counts = [("refined", "labs", 37, 32, 5, 2), ("refined", "registry", 8, 4, 4, 1)]
    assert_rows(report, [*counts, ("consumption", "cohort", 1, 0, 1, 0)])
    assert_rows(lake.refined.read("labs"), RETAINED_ROWS)
    assert_rows(registry.read(), [("STAY", 2)])
    contents = read_part_contents(lake)
    assert not any(
        erased_id in "".join(contents.values())
        for erased_id in ("'GONE'", "gone", "LEFT")
    )
    manifest_files = read_manifests(lake.refined).select("file_name")
    assert_rows(manifest_files, [("labs.parquet",), ("registry",)])
    assert_rows(read_manifests(lake.consumption), [])

    rerun_report = erase_patients(lake, make_requests(lake, "GONE", "LEFT"))
    assert_rows(rerun_report.select("rows_erased", "patients_erased"), [(0, 0)] * 3)
    assert (
        read_part_contents(lake) == contents
        and read_manifests(lake.refined).count() == 2
    )


@pytest.mark.parametrize("any_session", ["spark"], indirect=True)
@pytest.mark.parametrize(
    "where", ["erasure/copies", "refined/labs", "erasure/journal/.*1$"]
)
def test_retry_after_failed_write_does_not_lose_or_duplicate_rows(
    lake, monkeypatch, where
):
    def failing_overwrite(df, path):
        if re.match(where, path.removeprefix(f"{lake.root}/")):
            df = lake.raw.spark.range(1).selectExpr("int(raise_error('stopped')) AS n")
        overwrite_parquet(df, path)

    for module in ("lake", "incremental"):
        monkeypatch.setattr(
            f"cohortlake.sources.{module}.overwrite_parquet", failing_overwrite
        )
    with pytest.raises(Exception, match="stopped"):
        erase_patients(lake, make_requests(lake, "GONE"))
    monkeypatch.undo()
    erase_patients(lake, make_requests(lake, "GONE", "LEFT"))
    assert_rows(lake.refined.read("labs"), RETAINED_ROWS)
    assert not any(
        erased_id in "".join(read_part_contents(lake).values())
        for erased_id in ("'GONE'", "LEFT")
    )


def test_empty_lake_is_noop_and_incomplete_table_raises(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    assert_rows(erase_patients(lake, make_requests(lake, "GONE")), [])
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    make_requests(lake, "GONE").write.options(**no_success_marker).parquet(
        lake.refined.table_path("half")
    )
    with pytest.raises(FileNotFoundError, match="half.parquet is incomplete"):
        erase_patients(lake, make_requests(lake, "GONE"))
