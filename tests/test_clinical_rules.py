"""Boundary tests for each clinical rule, with hand-calculated expected results."""

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from cohortlake.cohorts.jobs import high_risk_patients
from cohortlake.diagnoses.jobs import icd_chapter_lookup
from cohortlake.genomics.filtering import VariantFilter
from cohortlake.labs.jobs import lab_flagged_data, lab_trends
from cohortlake.medications.treatment import build_treatment_episodes
from cohortlake.patients.demographics import age, age_counts, age_group, reconcile_sex
from cohortlake.patients.jobs import data_quality_report
from cohortlake.quality.profiling import count_anomalies
from tests.compare import assert_rows
from tests.tables import table, write_sources

HBA1C_RANGE = {
    "test_name": "hba1c",
    "critical_low": 3.0,
    "normal_low": 4.0,
    "normal_high": 5.6,
    "critical_high": 14.0,
}


def test_age_uses_365_day_years_and_rounds_down(spark):
    cases = {date(2007, 5, 1): 19, date(2026, 4, 28): 0, date(2026, 4, 29): -1}
    assert_rows(
        table(spark, "born date", cases).select("born", age("born")), cases.items()
    )


def test_age_group_upper_bounds_are_inclusive(spark):
    cases = {
        0: None,
        1: "0-18",
        18: "0-18",
        19: "19-30",
        60: "46-60",
        100: "60+",
        101: None,
    }
    assert_rows(
        table(spark, "age int", cases).select("age", age_group("age")), cases.items()
    )


def test_age_counts_include_empty_groups(spark):
    counts = age_counts(table(spark, "date_of_birth string", ["2001-01-01"]))
    assert_rows(
        counts, [("0-18", 0), ("19-30", 1), ("31-45", 0), ("46-60", 0), ("60+", 0)]
    )


def test_first_valid_sex_is_applied_to_all_patient_rows(spark):
    rows = [(1, "P", "other"), (2, "P", "FEMALE"), (3, "P", "m"), (4, None, "m")]
    reconciled = reconcile_sex(
        table(spark, "row_seq int, patient_id string, sex string", rows)
    )
    assert_rows(
        reconciled.select("row_seq", "sex"), [(1, "F"), (2, "F"), (3, "F"), (4, None)]
    )


def test_nulls_are_counted_after_deduplication(spark, tmp_path):
    distinct = [f"P{n},{'NULL' if n < 31 else 'F'}" for n in range(358)]
    duplicates = [f"P{n}," for n in range(12)]
    content = "\n".join(["patient_id,sex", *distinct, *duplicates]).encode()
    folder = write_sources(tmp_path, patient_csv_files=[{"content": content}] * 2)
    report = data_quality_report(spark, folder)
    counts = report.select("rows_in", "rows_out", "duplicates_removed", "nulls_handled")
    assert_rows(counts, [(370, 358, 12, 31)] * 2)


def test_lab_range_bounds_are_inclusive(spark, tmp_path):
    flags = {
        2.9: "critical",
        3.0: "abnormal",
        4.0: "normal",
        5.6: "normal",
        14.0: "abnormal",
    }
    flags |= {14.1: "critical", None: "normal"}
    labs = [{"test_name": "hba1c", "test_value": value} for value in flags]
    labs.append({"test_name": "HbA1c", "test_value": 8.0})
    folder = write_sources(tmp_path, lab_results=labs, lab_ranges=[HBA1C_RANGE])
    flagged = lab_flagged_data(spark, folder).select("test_value", "flag")
    assert_rows(flagged, [*flags.items(), (8.0, "unknown")])
    null_results = lab_flagged_data(spark, folder, missing_flag="missing").filter(
        "test_value IS NULL"
    )
    assert_rows(null_results.select("flag"), [("missing",)])


def test_trend_compares_endpoints_and_sorts_null_dates_last(spark, tmp_path):
    series = {
        "insufficient_data": [[(1, 5)]],
        "stable": [
            [(1, 5), (2, 9), (3, 5)],
            [(1, None), (2, 6)],
            [(1, 5), (2, math.nan)],
        ],
        "worsening": [[(2, 6), (1, 5)], [(None, 9), (1, 5)]],
        "improving": [[(1, 6), (1, 5)]],
    }
    cases = [
        (str(points), points, trend)
        for trend, group in series.items()
        for points in group
    ]
    labs = [
        {
            "patient_ref": patient_id,
            "test_name": "hba1c",
            "collection_date": day and f"2024-01-0{day}",
            "test_value": value,
        }
        for patient_id, points, _ in cases
        for day, value in points
    ]
    trends = lab_trends(spark, write_sources(tmp_path, lab_results=labs))
    assert_rows(
        trends, [(patient_id, "hba1c", trend) for patient_id, _, trend in cases]
    )


def test_icd_chapter_lookup_matches_by_full_code_and_by_category(spark, tmp_path):
    cases = {
        "E11.9": ("Glands", "Glands"),
        "E89": ("Glands", "Glands"),
        "E89.1": ("Unknown", "Glands"),
        **dict.fromkeys(["e11", "U07.1", None], ("Unknown", "Unknown")),
    }
    folder = write_sources(
        tmp_path,
        diagnoses=[{"icd10_code": code} for code in cases],
        icd_chapters=[
            {"code_range": "E00-E89", "chapter_name": "Glands"},
            {"code_range": "E10-E14", "chapter_name": "Diabetes"},
        ],
    )
    result = icd_chapter_lookup(spark, folder).drop("diagnosis_id", "patient_id")
    assert_rows(result, [(code, *chapters) for code, chapters in cases.items()])


def test_variant_thresholds_are_exclusive_and_skipped_for_missing_columns(spark):
    rows = [(0.70, 101), (0.71, 100), (math.nan, 101), (0.71, 101), (0.71, 101)]
    variants = table(spark, "allele_frequency double, read_depth int", rows)
    variants = variants.withColumn("clinical_significance", F.lit(" PATHOGENIC"))
    assert_rows(VariantFilter().apply(variants), [(0.71, 101, " PATHOGENIC")])
    assert_rows(
        VariantFilter().funnel(variants), [("genomics_variants", 5, 1, 0, 2, 1, 1)]
    )
    assert (
        VariantFilter().apply(variants.drop("allele_frequency", "read_depth")).count()
        == 1
    )


def test_high_risk_requires_hba1c_above_threshold_and_ignores_variant_confidence(
    spark, tmp_path
):
    values = {"at_limit": 7.0, "above": 7.1, "unmeasured": math.nan, "stranger": 9.0}
    variant = {"clinical_significance": "Pathogenic", "allele_frequency": 0.1}
    folder = write_sources(
        tmp_path,
        patients=[
            {"patient_id": patient_id}
            for patient_id in values
            if patient_id != "stranger"
        ],
        lab_results=[
            {"patient_ref": patient_id, "test_name": "HbA1c", "test_value": value}
            for patient_id, value in values.items()
        ],
        variants=[{"patient_ref": patient_id, **variant} for patient_id in values],
    )
    assert_rows(high_risk_patients(spark, folder), [("above",)])


def test_gap_of_exactly_30_days_does_not_split_episode(spark):
    def day(n):
        return date(2024, 1, 1) + timedelta(n)

    intervals = [(0, 9), (0, 9), (2, 3), (40, 40), (72, 72)]
    rows = [("P", "d", day(start), day(end)) for start, end in intervals]
    supplies = table(
        spark, "patient_id string, drug string, start_date date, end_date date", rows
    )
    expected = [("P", "d", day(0), day(40), 3, 11), ("P", "d", day(72), day(72), 1, 1)]
    assert_rows(build_treatment_episodes(supplies), expected)


def test_anomaly_counts_skip_missing_columns(spark):
    counts = count_anomalies(table(spark, "age int", [-1, 0, 120, 121, None]))
    assert [row.asDict() for row in counts.collect()] == [{"invalid_age": 2}]
