"""Tests that incrementally refreshed tables match a full build."""

import shutil

import pytest
from pyspark.sql import functions as F

from cohortlake.cohorts import jobs, refresh
from cohortlake.cohorts.high_risk import high_risk_ids
from cohortlake.cohorts.refresh import RefreshedLake
from cohortlake.cohorts.unified import PatientTables, join_sources
from cohortlake.operators import joins
from cohortlake.sources import Lake, Sources
from tests.compare import assert_rows, plan_of, work_done
from tests.tables import table, write_sources


def make_lab_result(patient, value):
    return {
        "patient_ref": patient,
        "test_name": "HbA1c",
        "test_value": value,
        "row_seq": 1,
    }


def variant(patient, gene):
    return {"patient_ref": patient, "gene": gene, "clinical_significance": "Pathogenic"}


def spy_on_calls(monkeypatch, module, name, capture=lambda args, result: result):
    """Patch a module function and return a list that records `capture(args, result)` per call."""
    calls, original = [], getattr(module, name)

    def spy(*args):
        result = original(*args)
        calls.append(capture(args, result))
        return result

    monkeypatch.setattr(module, name, spy)
    return calls


@pytest.fixture
def small_lake(spark, tmp_path):
    """Build a lake where patient A has no results, B only a lab, C only a variant and D both."""
    folder = write_sources(
        tmp_path / "start",
        patients=[{"patient_id": patient} for patient in [*"ABCD", None]],
        lab_results=[make_lab_result("B", 8.0), make_lab_result("D", 9.0)],
        variants=[variant("C", "g1"), variant("D", "g2")],
    )
    jobs.refresh_start(spark, folder, tmp_path / "lake")
    return Lake(spark, tmp_path / "lake")


def test_out_of_order_batches_match_full_build(cramped, awkward_dir, tmp_path):
    tables = PatientTables.read(Sources.of(cramped, awkward_dir))

    def get_batch(bucket):
        in_bucket = F.pmod(F.hash("*"), 3) == bucket
        return tables.labs.filter(in_bucket), tables.variants.filter(in_bucket)

    refreshed, (labs, variants) = RefreshedLake(Lake(cramped, tmp_path)), get_batch(1)
    refreshed.start(tables._replace(labs=labs, variants=variants))
    assert [refreshed.apply(f"part {n}", *get_batch(n)) for n in (2, 0, 2)] == [
        True,
        True,
        False,
    ]
    assert refreshed.unified().dtypes == join_sources(tables).dtypes
    assert_rows(refreshed.unified(), join_sources(tables))
    assert_rows(
        refreshed.cohort(), high_risk_ids(tables.patients, tables.labs, tables.variants)
    )


def test_batch_writes_only_new_rows_and_expires_placeholders(
    spark, small_lake, tmp_path
):
    labs = [
        make_lab_result("A", 5.0),
        make_lab_result("A", 5.0),
        make_lab_result("C", 7.5),
        make_lab_result("D", 1.0),
    ]
    labs += [make_lab_result("X", 9.0), make_lab_result(None, 9.0)]
    variants = [
        variant("A", "g3"),
        variant("B", "g4"),
        variant("D", "g5"),
        variant("X", "g6"),
    ]
    batch_dir = write_sources(tmp_path / "monday", lab_results=labs, variants=variants)
    report = jobs.refresh_batch(spark, batch_dir, small_lake, batch="monday")
    expected = [
        ("A", 2, 1, 1, 2, "no"),
        ("B", 0, 1, 1, 1, "new"),
        ("C", 1, 0, 1, 1, "new"),
    ]
    assert_rows(report, [*expected, ("D", 1, 1, 1, 4, "already")])

    new_rows = [("A", "g3", 5.0)] * 2 + [("B", "g4", 8.0), ("C", "g1", 7.5)]
    new_rows += [("D", "g2", 1.0), ("D", "g5", 1.0), ("D", "g5", 9.0)]
    columns = ["patient_id", "gene", "test_value"]
    stored_df = spark.read.parquet(small_lake.refined.path("refreshed/unified"))
    assert_rows(stored_df.filter("batch = 1").select(*columns), new_rows)
    current_df = RefreshedLake(small_lake).unified().select(*columns)
    assert_rows(current_df, [*new_rows, ("D", "g2", 9.0), (None, None, None)])


def test_changes_are_counted_in_one_scan_of_unified_table(spark, tmp_path, monkeypatch):
    def make_batch(name, **records):
        folder = write_sources(tmp_path / name, **records)
        return Sources.of(spark, folder).tables("lab_results", "variants")

    patients = [{"patient_id": patient} for patient in [*"AABC", None, None]]
    folder = write_sources(
        tmp_path / "start", patients=patients, lab_results=[make_lab_result("B", 8.0)]
    )
    tables = PatientTables.read(Sources.of(spark, folder))
    refreshed = RefreshedLake(Lake(spark, tmp_path / "lake"))
    # A source column named "batch" must not be mistaken for the batch number.
    refreshed.start(
        tables._replace(patients=tables.patients.withColumn("batch", F.lit("lot 7")))
    )
    refreshed.apply(
        "labs",
        *make_batch(
            "labs",
            lab_results=[make_lab_result("A", 9.0)] * 2 + [make_lab_result(None, 9.0)],
        ),
    )
    refreshed.apply("nothing")
    variants = [variant(patient, "g1") for patient in [*"AABX", None]]
    refreshed.apply("calls", *make_batch("calls", variants=variants))

    staged = spy_on_calls(monkeypatch, refresh, "materialize", lambda args, _: args[0])
    report = refreshed.changes_since(0)
    others = [("B", 0, 1, 1, 1, "new"), ("C", 0, 0, 1, 1, "no")]
    readers = [
        df
        for df in [*staged, report]
        if any("/unified/" in uri for uri in df.inputFiles())
    ]
    assert [plan_of(df).count("FileScan") for df in readers] == [1]
    assert_rows(report, [("A", 2, 2, 2, 8, "new"), *others])
    assert_rows(refreshed.changes_since(2), [("A", 0, 2, 4, 8, "new"), *others])
    unchanged = [("A", 0, 0, 8, 8, "already"), ("B", 0, 0, 1, 1, "already"), others[1]]
    assert_rows(refreshed.changes_since(3), unchanged)


def test_batch_counts_rows_once_and_salts_skewed_keys(cramped, small_lake, monkeypatch):
    refreshed = RefreshedLake(Lake(cramped, small_lake.root))
    count_calls = spy_on_calls(monkeypatch, joins, "_count_rows")
    salt_grids = spy_on_calls(monkeypatch, joins, "_plan_grids")
    cohort_calls = spy_on_calls(monkeypatch, refresh, "high_risk_ids")
    labs = (
        [("C", "HbA1c", 8.0)]
        + [("D", "HbA1c", 8.0)] * 6
        + [("unregistered", "HbA1c", 8.0)] * 6
    )
    schema = "patient_ref string, test_name string, test_value double"
    refreshed.apply("busy", table(cramped, schema, labs))
    assert (len(count_calls), len(cohort_calls)) == (0, 1)
    assert sorted(salt_grids[0]["patient_id"].to_pylist()) == ["D", "unregistered"]
    assert_rows(refreshed.cohort(), [("C",), ("D",)])


def test_initial_load_salts_skewed_unregistered_key(cramped, tmp_path, monkeypatch):
    salt_grids = spy_on_calls(monkeypatch, joins, "_plan_grids")
    labs = [make_lab_result("unregistered", 8.0), make_lab_result(None, 8.0)] * 6
    folder = write_sources(
        tmp_path / "start", patients=[{"patient_id": "A"}], lab_results=labs
    )
    jobs.refresh_start(cramped, folder, tmp_path / "lake")
    assert salt_grids[0]["patient_id"].to_pylist() == ["unregistered"]


def test_lab_history_is_fetched_only_for_patients_with_new_variants(spark, tmp_path):
    def measure_batch(name, **records):
        batch_sources = Sources.of(spark, write_sources(tmp_path / name, **records))
        with work_done(spark) as metrics:
            refreshed.apply(name, *batch_sources.tables("lab_results", "variants"))
        return metrics

    history = [make_lab_result("A", 5.0)] * 2000
    folder = write_sources(
        tmp_path / "start",
        patients=[{"patient_id": patient} for patient in [*"AABC", "", None]],
        lab_results=[*history, make_lab_result("B", 8.0), make_lab_result(None, 8.0)],
        variants=[variant("A", "g1"), variant("", "g1")],
    )
    refreshed = RefreshedLake(Lake(spark, tmp_path / "lake"))
    refreshed.start(PatientTables.read(Sources.of(spark, folder)))
    labs = [make_lab_result(patient, 9.0) for patient in ["A", "A", "", None]]
    assert 0 < measure_batch("labs", lab_results=labs)["rows_read"] < len(history)
    metrics = measure_batch(
        "both", lab_results=labs, variants=[variant("B", "g2"), variant(None, "g2")]
    )
    assert (
        metrics["rows_shuffled"]
        < len(history)
        < metrics["rows_read"]
        < 2 * len(history)
    )
    changed = [
        ("A", 4, 0, 4000, 4008, "new"),
        ("B", 0, 1, 1, 1, "new"),
        ("", 2, 0, 1, 2, "new"),
    ]
    assert_rows(refreshed.changes_since(0), [*changed, ("C", 0, 0, 1, 1, "no")])


def test_missing_batch_row_counts_are_recomputed(spark, small_lake, tmp_path):
    labs = table(
        spark, "patient_ref string, test_value double", [("A", 1.0), ("B", 1.0)]
    )
    RefreshedLake(small_lake).apply("first", labs)
    ignore_counts = shutil.ignore_patterns("patient_row_counts")
    copied_root = shutil.copytree(
        small_lake.root, tmp_path / "uncounted", ignore=ignore_counts
    )
    refreshed = RefreshedLake(Lake(spark, copied_root))
    refreshed.apply("second", labs)
    counts = (
        refreshed.unified()
        .filter("patient_id IN ('A', 'B')")
        .groupBy("patient_id")
        .count()
    )
    assert_rows(counts, [("A", 2), ("B", 3)])


def test_uncommitted_batch_is_ignored_and_next_succeeds(
    spark, small_lake, tmp_path, monkeypatch
):
    def make_labs(name, *rows):
        return Sources.of(spark, write_sources(tmp_path / name, lab_results=rows))[
            "lab_results"
        ]

    refreshed = RefreshedLake(small_lake)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh.RefreshedLake, "_commit", lambda *_: 1 / 0)
        refreshed.apply("stopped", make_labs("stopped", make_lab_result("C", 8.0)))
    assert_rows(refreshed.cohort(), [("D",)])
    assert refreshed.apply("next", make_labs("next", make_lab_result("C", 6.0)))
    assert_rows(
        refreshed.unified().filter("patient_id = 'C'").select("test_value"), [(6.0,)]
    )
    assert_rows(refreshed.cohort(), [("D",)])
    with pytest.raises(ValueError, match=r"lack the columns \['ward'\]"):
        refreshed.apply("wider", make_labs("wider").withColumn("ward", F.lit(1)))


def test_batch_requires_initial_load_and_name(spark, empty_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="start them first"):
        jobs.refresh_batch(spark, empty_dir, tmp_path, batch="monday")
    with pytest.raises(ValueError, match="name"):
        jobs.refresh_batch(spark, empty_dir, tmp_path)
