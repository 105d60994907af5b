"""Tests that check estimation and sampling jobs against exact results and their guarantees."""

from collections import Counter

import numpy as np
import pytest

from cohortlake import sql
from cohortlake.charts.tables import sample_variant_points
from cohortlake.cohorts.jobs import high_risk_matched_controls
from cohortlake.cohorts.sql import HIGH_RISK_PATIENTS
from cohortlake.diagnoses.jobs import approx_chapter_patients
from cohortlake.diagnoses.sql import EXACT_CHAPTER_PATIENTS
from cohortlake.labs.distributions import QUANTILE_LEVELS
from cohortlake.labs.jobs import approx_lab_quantiles, lab_reference_intervals
from tests.compare import assert_rows, to_records, to_rows, run_sql
from tests.tables import table, write_sources

VALUES_PER_TEST = """
SELECT test_name, list(test_value) FROM lab_results
WHERE test_name IS NOT NULL AND isfinite(test_value) GROUP BY test_name
"""


def expected_trimmed_stats(name, values):
    inliers, iterations = np.array(values), 0
    while (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    mean, std = inliers.mean(), inliers.std(ddof=1)
    counts = (iterations, len(inliers), len(values) - len(inliers))
    return (name, *counts, mean, std, mean - 1.96 * std, mean + 1.96 * std)


def test_trimmed_intervals_match_numpy_reference(spark, small_dir):
    known_tests = {
        name
        for name, in to_rows(run_sql(small_dir, "SELECT test_name FROM lab_ranges"))
    }
    rows = to_rows(run_sql(small_dir, VALUES_PER_TEST))
    expected = [
        expected_trimmed_stats(name, values)
        for name, values in rows
        if name in known_tests and len(values) > 1
    ]
    assert_rows(lab_reference_intervals(spark, small_dir), expected)


def test_trimming_is_numerically_stable_with_extreme_outliers(cramped, tmp_path):
    values = {
        "tight": [1e6 + n / 1000 for n in range(60)] + [1e15, -1e9],
        "constant": [0.1] * 7,
        "single": [1.0],
    }
    folder = write_sources(
        tmp_path,
        lab_results=[
            {"test_name": t, "test_value": v}
            for t in values
            for v in [*values[t], None]
        ],
        lab_ranges=[{"test_name": name} for name in values],
    )
    expected = [
        expected_trimmed_stats(name, values[name]) for name in ("tight", "constant")
    ]
    assert_rows(lab_reference_intervals(cramped, folder), expected)


def test_approx_quantiles_are_within_rank_error_bound(spark, medium_dir):
    values_by_test = dict(to_rows(run_sql(medium_dir, VALUES_PER_TEST)))
    estimates = to_records(approx_lab_quantiles(spark, medium_dir))
    assert {row["test_name"]: row["value_count"] for row in estimates} == {
        name: len(values) for name, values in values_by_test.items()
    }
    for row in estimates:
        values = np.array(values_by_test[row["test_name"]])
        for name, level in QUANTILE_LEVELS.items():
            assert (values < row[name]).sum() <= (level + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (level - 0.005) * len(values) - 1


def test_approx_patient_counts_are_within_five_percent(spark, data_dir):
    exact = to_rows(run_sql(data_dir / "sf0.1", EXACT_CHAPTER_PATIENTS))
    estimates = to_rows(approx_chapter_patients(spark, data_dir / "sf0.1"))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimates, exact):
        assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_sample_is_unbiased_with_duplicates_and_independent_of_partitioning(spark):
    point_schema = "variant_id int, read_depth int, allele_frequency double"
    rows = [("benign", 0, 0, 0.5)] * 2000 + [
        ("benign", n, n, 0.5) for n in range(1, 4001)
    ]
    rows += [("pathogenic", None, 1, 0.5)] * 3 + [("pathogenic", 1, 1, np.inf)]
    variants = table(spark, f"clinical_significance string, {point_schema}", rows)
    sample = to_rows(sample_variant_points(variants))
    assert Counter(row[:2] for row in sample) == {
        ("Benign", 6000): 500,
        ("Pathogenic", 3): 3,
    }
    depths = np.array([row[3] for row in sample if row[0] == "Benign"])
    fractions = [(depths <= threshold).mean() for threshold in (0, 2000)]
    assert fractions == pytest.approx([1 / 3, 2 / 3], abs=0.08)
    assert len(set(depths[depths > 0])) == (depths > 0).sum()
    assert_rows(sample_variant_points(variants.repartition(7)), sample)


def test_controls_are_matched_by_stratum_without_replacement(
    spark, cramped, medium_dir
):
    strata_query = f"SELECT patient_id, sex, year(born) FROM {sql.PATIENT_ATTRIBUTES}"
    strata = {
        patient_id: tuple(stratum)
        for patient_id, *stratum in to_rows(run_sql(medium_dir, strata_query))
    }
    cases = {
        patient_id for patient_id, in to_rows(run_sql(medium_dir, HIGH_RISK_PATIENTS))
    }
    matched = to_rows(high_risk_matched_controls(spark, medium_dir))
    assert sorted(row[:3] for row in matched) == sorted(
        (patient_id, *strata[patient_id]) for patient_id in cases
    )

    pairs = {case: control for case, _, _, control in matched if control}
    assert len(set(pairs.values()) - cases) == len(pairs)
    assert all(strata[case] == strata[control] for case, control in pairs.items())
    non_null_strata = {
        patient_id: stratum
        for patient_id, stratum in strata.items()
        if None not in stratum
    }
    case_counts = Counter(
        stratum
        for patient_id, stratum in non_null_strata.items()
        if patient_id in cases
    )
    control_counts = Counter(non_null_strata.values()) - case_counts
    assert Counter(strata[case] for case in pairs) == case_counts & control_counts
    assert_rows(high_risk_matched_controls(cramped, medium_dir), matched)
