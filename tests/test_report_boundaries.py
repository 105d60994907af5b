"""Boundary tests for the reports, using synthetic rows and hand-calculated expected results."""

import hashlib
import json
from datetime import date, datetime, timedelta

import pytest

from cohortlake.plans.catalog import all_jobs
from tests.compare import assert_rows, read_json_parts
from tests.tables import write_sources

LAB_THRESHOLDS = {
    "critical_low": 3.0,
    "normal_low": 4.0,
    "normal_high": 6.0,
    "critical_high": 14.0,
}
REFERENCE_RANGES = [{"test_name": "hba1c", "unit": "mg/dL", **LAB_THRESHOLDS}]
ICD_CHAPTERS = [
    {"code_range": "A00-A99", "chapter_name": "A"},
    {"code_range": "B00-B99", "chapter_name": "B"},
]


def date_at_offset(days):
    return date(2024, 1, 1) + timedelta(days)


def timestamp_at_offset(days):
    return datetime(2024, 1, 1) + timedelta(days)


def make_lab_result(day_offset, value, patient="P", **overrides):
    row = {
        "patient_ref": patient,
        "test_name": "hba1c",
        "test_unit": "mg/dL",
        "test_value": value,
    }
    return row | {"collection_date": str(date_at_offset(day_offset))} | overrides


def make_admission(patient, first, last, site="N", **overrides):
    dates = {
        "admission_dt": str(date_at_offset(first)),
        "discharge_dt": last and str(date_at_offset(last)),
    }
    return {"patient_id": patient, "site": site} | dates | overrides


def diagnosis(patient, code, day_offset=0):
    row = {"diagnosis_id": "D", "patient_id": patient, "icd10_code": code}
    return row | {"diagnosis_date": str(date_at_offset(day_offset))}


def make_supply_log(*supplies):
    keys = ("patient_id", "medication_name", "medication_date", "end_date")
    records = [
        dict(
            zip(
                keys,
                (patient, drug, str(date_at_offset(start)), str(date_at_offset(end))),
            )
        )
        for patient, drug, start, end in supplies
    ]
    return [{"content": json.dumps(records)}]


def make_variant_call(patient, significance="Pathogenic", gene="G"):
    return {"patient_ref": patient, "clinical_significance": significance, "gene": gene}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, options=None, **records):
        folder = write_sources(
            tmp_path, lab_ranges=REFERENCE_RANGES, icd_chapters=ICD_CHAPTERS, **records
        )
        return all_jobs()[job_name](spark, folder, **options or {})

    return run_job


def test_census_counts_open_stays_and_days_without_events(run):
    stays = [
        make_admission("A", 0, 2),
        make_admission("A", 0, None),
        make_admission("B", 0, None),
        make_admission("C", 3, 3),
    ]
    stays += [
        make_admission("D", 3, 9),
        make_admission("E", 2, 1),
        make_admission("F", 5, 6),
    ]
    census = run("site_daily_census", {"as_of": date_at_offset(4)}, patients=stays)
    counts = [(2, 0, 2), (0, 0, 2), (0, 1, 1), (2, 1, 2), (0, 0, 2)]
    assert_rows(
        census, [("N", date_at_offset(day), *row) for day, row in enumerate(counts)]
    )


@pytest.mark.parametrize(
    ("options", "rows"), [({}, [2, 3, 10]), ({"within_days": 30}, [2, 10])]
)
def test_delta_checks_span_long_gaps_and_ignore_corrections_and_unit_changes(
    run, options, rows
):
    labs = [
        make_lab_result(0, 5.0),
        make_lab_result(30, 7.1),
        make_lab_result(61, 5.0),
        make_lab_result(62, 7.0),
    ]
    labs += [
        make_lab_result(0, 5.0, "Q"),
        make_lab_result(1, 50.0, "Q", lab_id=1),
        make_lab_result(1, 5.5, "Q", lab_id=1),
    ]
    labs += [
        make_lab_result(0, 5.0, "R"),
        make_lab_result(1, 52.0, "R", test_unit="mg/L"),
        make_lab_result(2, 5, "R", test_unit="g/L"),
    ]
    result = run("lab_delta_checks", options, lab_results=labs)
    assert_rows(result.select("row_seq"), [(row_seq,) for row_seq in rows])


def test_normal_result_with_same_timestamp_ends_episode(run):
    labs = [
        make_lab_result(0, 7.0),
        make_lab_result(400, 3.5),
        make_lab_result(401, 6.0),
        make_lab_result(401, 6.1),
    ]
    expected = [
        (
            "P",
            "hba1c",
            1,
            timestamp_at_offset(0),
            timestamp_at_offset(400),
            2,
            3.5,
            7.0,
            timestamp_at_offset(401),
        ),
        (
            "P",
            "hba1c",
            2,
            timestamp_at_offset(401),
            timestamp_at_offset(401),
            1,
            6.1,
            6.1,
            None,
        ),
    ]
    assert_rows(run("abnormal_lab_episodes", lab_results=labs), expected)


def test_followup_is_strictly_later_and_ties_resolve_to_first_row(run):
    labs = [
        make_lab_result(0, 15.0),
        make_lab_result(0, 5.0),
        make_lab_result(500, 2.0),
        make_lab_result(500, 5.0),
        make_lab_result(501, 14.0),
        make_lab_result(502, 99.0),
    ]
    result = run("critical_lab_followup", lab_results=labs)
    expected = [(1, 2.0, "still_critical"), (3, 14.0, "cleared"), (6, None, "none")]
    assert_rows(result.select("row_seq", "followup_value", "outcome"), expected)


def test_unit_normalization_converts_values_or_reports_failure_reason(run):
    units = [" MG/DL", "g/dL", "g/L", "mg/L", "%", None]
    labs = [
        make_lab_result(0, 2.0, test_unit=unit, test_name=" HbA1c") for unit in units
    ]
    result = run(
        "lab_unit_normalization",
        lab_results=[*labs, make_lab_result(0, None), {"test_name": "x"}],
    )
    expected = [
        (2.0, "same"),
        (2000.0, "converted"),
        (200.0, "converted"),
        (0.2, "converted"),
    ]
    reasons = ["unconvertible", "no_unit", "no_value", "unknown_test"]
    assert_rows(
        result.select("value", "status"),
        expected + [(None, reason) for reason in reasons],
    )


def test_rollup_splits_at_month_boundary(run):
    labs = [
        make_lab_result(30, 6.0, site="N"),
        make_lab_result(31, 14.0, site="N"),
        make_lab_result(31, 14.1, site="N"),
        {},
    ]
    unknown = ("Unknown",) * 3
    expected = [
        ("total", None, None, None, 1, 1, 1, 1),
        ("site", "N", None, None, 1, 1, 1, 0),
        ("site_test", "N", "hba1c", None, 1, 1, 1, 0),
        ("site_test_month", "N", "hba1c", "2024-01", 1, 0, 0, 0),
        ("site_test_month", "N", "hba1c", "2024-02", 0, 1, 1, 0),
        ("site", *unknown[:1], None, None, 0, 0, 0, 1),
        ("site_test", *unknown[:2], None, 0, 0, 0, 1),
        ("site_test_month", *unknown, 0, 0, 0, 1),
    ]
    assert_rows(run("lab_flag_rollup", lab_results=labs), expected)


def test_value_on_iqr_fence_is_not_an_outlier(run):
    labs = [
        make_lab_result(0, value)
        for value in (-2.1, -2.0, 1.0, 1.5, 1.5, 1.5, 2.0, 5.0, 5.1)
    ]
    result = run("lab_outliers", lab_results=labs).select(
        "test_value", "p25", "p75", "side"
    )
    assert_rows(result, [(-2.1, 1.0, 2.0, "low"), (5.1, 1.0, 2.0, "high")])


def test_lab_response_counts_day_0_as_baseline_and_day_365_as_followup(run):
    labs = [
        make_lab_result(0, 7.0, "A"),
        make_lab_result(0, 9.0, "A"),
        make_lab_result(365, 6.0, "A"),
        make_lab_result(366, 1.0, "A"),
    ]
    labs += [
        make_lab_result(-365, 5.0, "B"),
        make_lab_result(1, 5.0, "B"),
        make_lab_result(-366, 9.0, "C"),
        make_lab_result(1, 1.0, "C"),
    ]
    log = make_supply_log(
        *[(patient, "X", 0, 0) for patient in "ABC"], ("A", "x", 9, 9)
    )
    result = run("medication_lab_response", lab_results=labs, medication_files=log)
    assert_rows(result, [("x", "hba1c", 2, 7.0, 5.5, 1)])


def test_encounter_includes_admission_and_discharge_dates(run):
    labs = [
        make_lab_result(0, 5.0),
        make_lab_result(1, 20.0),
        make_lab_result(1, 20.0),
        make_lab_result(3, 5.0, test_name=None),
        make_lab_result(4, 5.0),
    ]
    stays = [
        make_admission("P", 1, 3),
        make_admission("P", 2, 3),
        make_admission("P", 2, 2),
        make_admission("Q", 1, 3),
    ]
    expected = [("P", 1, 3, 3, 1, 2), ("P", 2, 3, 1, 0, 0), ("P", 2, 2, 0, 0, 0)]
    expected += [("Q", 1, 3, 0, 0, 0)]
    result = run("encounter_labs", patients=stays, lab_results=labs)
    assert_rows(
        result,
        [
            (patient, date_at_offset(start), date_at_offset(end), *counts)
            for patient, start, end, *counts in expected
        ],
    )


def test_readmission_window_is_1_to_30_days_after_discharge(run):
    stays = [
        make_admission(f"P{gap}", 0, nights)
        for gap, nights in ((0, 1), (1, 2), (30, 3), (31, 10))
    ]
    stays += [
        make_admission(f"P{gap}", day, day, "S")
        for gap, day in ((0, 1), (1, 3), (30, 33), (31, 41))
    ]
    result = run("site_stays_and_readmissions", patients=stays)
    assert_rows(result, [("N", 4, 4.0, 2.5, 2, 0.5), ("S", 4, 0.0, 0.0, 0, 0.0)])


def test_lift_counts_registered_patients_with_a_known_chapter(run):
    codes = {
        "1": "A10 A11 B10",
        "2": "A10",
        "3": "A10",
        "4": "B10",
        "5": "Z10",
        "9": "A10 B10",
    }
    rows = [
        diagnosis(patient, code)
        for patient, patient_codes in codes.items()
        for code in patient_codes.split()
    ]
    result = run(
        "comorbidity_pairs",
        diagnoses=rows,
        patients=[{"patient_id": n} for n in "12345"],
    )
    assert_rows(result, [("A", "B", 1, 3, 2, 4 / 6)])


def test_odds_ratio_compares_carriers_with_other_sequenced_patients(run):
    result = run(
        "gene_chapter_association",
        variants=[
            make_variant_call("1"),
            make_variant_call("1"),
            make_variant_call("2", "Benign"),
            make_variant_call("3", gene="H"),
        ],
        diagnoses=[diagnosis(patient, "A10") for patient in "129"],
        gene_reference=[{"gene": "G"}],
    )
    assert_rows(result, [("G", "A", 1, 0, 1, 1, 3.0), ("G", "B", 0, 1, 0, 2, 5 / 3)])


def test_timeline_orders_same_day_events_by_type_and_detail(run):
    labs = [
        make_lab_result(3, 1.0, test_name=None),
        make_lab_result(3, 1.0),
        make_lab_result(3, 1.0),
    ]
    result = run(
        "patient_timeline",
        patients=[make_admission("P", 3, 4)],
        lab_results=labs,
        diagnoses=[diagnosis("P", "A10") | {"diagnosis_date": "02/01/2024"}],
    )
    expected = [
        (1, "A10", None),
        (2, "N", 2),
        (3, "hba1c", 0),
        (4, "hba1c", 0),
        (5, None, 0),
    ]
    assert_rows(result.select("event_no", "detail", "days_since_previous"), expected)


def test_drugs_overlap_only_if_they_share_a_day(run):
    overlapping = [("A", "x", 0, 5), ("A", "X ", 3, 5), ("A", "y", 5, 9)]
    log = make_supply_log(*overlapping, ("B", "x", 0, 5), ("B", "y", 6, 9))
    result = run("concurrent_medications", medication_files=log)
    assert_rows(result.select(*result.columns[:2]), [("A", 2), ("B", 1)])


def test_kaplan_meier_curve_for_single_group(run):
    followups = {
        "1": (10, 8.0),
        "2": (10, 7.0),
        "3": (20, 8.0),
        "4": (30, 5.0),
        "5": (0, 8.0),
    }
    labs = [
        row
        for patient, followup in followups.items()
        for row in (
            make_lab_result(0, 5.0, patient),
            make_lab_result(*followup, patient),
        )
    ]
    result = run(
        "time_to_elevated_hba1c",
        lab_results=labs,
        variants=[make_variant_call(patient) for patient in followups],
    )
    assert_rows(result, [(True, 10, 4, 1, 0.75), (True, 20, 2, 1, 0.375)])


def test_signals_count_onsets_1_to_365_days_from_drug_start(run):
    onsets = {"1": 1, "2": 365, "3": 366, "4": 0, "5": -365, "6": -366, "untreated": 5}
    rows = [
        diagnosis(patient, " a10.1", day_offset)
        for patient, day_offset in onsets.items()
    ]
    log = make_supply_log(
        *[(patient, "x", 0, 0) for patient in "123456"], ("1", "x", 50, 50)
    )
    result = run("drug_diagnosis_signals", diagnoses=rows * 2, medication_files=log)
    assert_rows(
        result, [("x", "A10", 2, 1, 2.5 / 1.5, 18.5 / 6.5, 2.5 / 1.5 * 6.5 / 18.5)]
    )


def test_each_site_is_compared_with_other_sites_pooled(run):
    values_by_site = {"N": [1.0, 2.0, 3.0, 4.0], "S": [3.0, 5.0], None: [6.0]}
    labs = [
        make_lab_result(0, value, site=site)
        for site, values in values_by_site.items()
        for value in values
    ]
    expected = [("N", 4, 3, 2.5, 5.0, 2 / 3), ("S", 2, 5, 4.0, 3.0, 0.4)]
    expected += [("Unknown", 1, 6, 6.0, 3.0, 1.0)]
    assert_rows(
        run("site_lab_comparison", lab_results=labs).drop("test_name"), expected
    )


def test_extract_suppresses_sites_then_patients_below_min_group_size(run, tmp_path):
    patients = {
        "A": ("N", "F"),
        "B": ("N", "F"),
        "C": ("S", "F"),
        "D": ("W", "F"),
        "E": ("N", "M"),
    }
    dob = {"date_of_birth": "1920-01-01"}
    stays = [
        make_admission(patient, 5, 6, site, sex=sex, **dob)
        for patient, (site, sex) in patients.items()
    ]
    # Dummy secret for testing only.
    options = {"lake": tmp_path / "lake", "secret": "test", "min_group": 2}
    result = run(
        "research_extract",
        options,
        patients=stays,
        lab_results=[make_lab_result(2, 5.0, "A")],
    )

    def make_row(patient, site, *event):
        return (
            hashlib.sha256(f"test:{patient}".encode()).hexdigest(),
            90,
            "F",
            site,
            *event,
        )

    admissions = [("A", "N", 3), ("B", "N", 0), ("C", None, 0), ("D", None, 0)]
    expected = [
        make_row(*admission, "admission", None, None, None) for admission in admissions
    ]
    assert_rows(
        result, [*expected, make_row("A", "N", 0, "lab", "hba1c", 5.0, "mg/dL")]
    )
    report = read_json_parts(tmp_path / "lake/consumption/research_extract_report.json")
    assert report == [{"released": 4, "lost_site": 2, "withheld": 1}]


@pytest.mark.parametrize("options", [{}, {"secret": ""}])
def test_writing_extract_to_lake_requires_explicit_secret(run, tmp_path, options):
    with pytest.raises(ValueError, match="secret of its own"):
        run("research_extract", options | {"lake": tmp_path / "lake"})
    assert not (tmp_path / "lake").exists()


def test_cohort_characterization_counts_distinct_registered_patients(run):
    stays = [
        make_admission(patient, 5, 6, None, sex=sex)
        for patient, sex in zip("ABCD", ["F", "F", "m", "?"])
    ]
    call = {"patient_ref": "A", "gene": "G", "clinical_significance": "Pathogenic"}
    codes = [
        ("A", " e11.9"),
        ("A", "E11"),
        ("B", "E119"),
        ("C", " "),
        ("unregistered", "Z00"),
    ]
    result = run(
        "cohort_characterization",
        patients=stays,
        lab_results=[make_lab_result(0, 8.0, "A")],
        variants=[
            call,
            call,
            call | {"patient_ref": "B", "clinical_significance": "Benign"},
        ],
        diagnoses=[
            {"patient_id": patient, "icd10_code": code} for patient, code in codes
        ],
    )
    expected = [
        (*trait, 1, 1, 1.0, 1 / 3, 2.0)
        for trait in (("sex", "F"), ("diagnosis", "E11"))
    ]
    expected += [("sex", sex, 0, 1, 0.0, 1 / 3, -1.0) for sex in ("M", "Unknown")]
    expected += [
        (category, "Unknown", 1, 3, 1.0, 1.0, None)
        for category in ("site", "age_group")
    ]
    assert_rows(result, [*expected, ("gene", "G", 1, 0, 1.0, 0.0, None)])
