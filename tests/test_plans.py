"""Tests for physical plan properties that query results alone can't verify."""

import re

import pytest

from cohortlake.cohorts.high_risk import high_risk_ids
from cohortlake.diagnoses.jobs import icd_chapter_lookup
from cohortlake.diagnoses.prevalence import get_top_chapters
from cohortlake.genomics.filtering import VariantFilter
from cohortlake.labs.jobs import abnormal_lab_episodes, lab_flagged_data, lab_trends
from cohortlake.medications.log import read_supplies
from cohortlake.operators.joins import fan_out_join
from cohortlake.operators.sampling import sample_per_group
from cohortlake.patients.master import clean_deliveries
from cohortlake.sources import Sources
from tests.compare import plan_of


@pytest.fixture
def sources(spark, small_dir):
    """Return the sources in a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Sources.of(session, small_dir)


def get_shuffle_input_operators(df, key):
    """Return the name of the child operator of each shuffle on the key."""
    return re.findall(rf"Exchange hashpartitioning\({key}#.*\n\W*(\w+)", plan_of(df))


def test_variant_thresholds_are_pushed_down(sources):
    filtered_df = VariantFilter().apply(sources["variants"])
    assert "GreaterThan(allele_frequency,0.7)" in plan_of(filtered_df)


def test_trends_push_down_test_filter_and_aggregate_before_single_shuffle(sources):
    trends = lab_trends(sources.spark, sources)
    assert "In(test_name, [creatinine,hba1c])" in plan_of(trends)
    assert get_shuffle_input_operators(trends, "patient_ref") == ["SortAggregate"]


def test_lookup_joins_avoid_shuffles(sources):
    assert "Exchange hashpartitioning" not in plan_of(
        lab_flagged_data(sources.spark, sources)
    )
    assert "SortMergeJoin" not in plan_of(icd_chapter_lookup(sources.spark, sources))


def test_patients_are_aggregated_before_joins(sources):
    cohort = high_risk_ids(*sources.tables("patients", "lab_results", "variants"))
    assert get_shuffle_input_operators(cohort, "patient_id") == ["HashAggregate"] * 3
    chapters = get_top_chapters(
        *sources.tables("diagnoses", "patients", "icd_chapters")
    )
    assert set(get_shuffle_input_operators(chapters, "patient_id")) == {"HashAggregate"}


def test_episodes_of_unskewed_series_need_one_shuffle(sources):
    episodes = abnormal_lab_episodes(sources.spark, sources)
    assert len(get_shuffle_input_operators(episodes, "patient_ref")) == 1


def test_fan_out_join_shuffles_each_table_once_even_with_salting(cramped, small_dir):
    patients, diagnoses = Sources.of(cramped, small_dir).tables("patients", "diagnoses")
    tables = [
        patients,
        *[diagnoses.select("patient_id", name) for name in ("notes", "severity")],
    ]
    assert (
        len(
            get_shuffle_input_operators(
                fan_out_join(tables, ["patient_id"]), "patient_id"
            )
        )
        == 3
    )


def test_filters_do_not_duplicate_json_parsing(sources):
    assert (
        plan_of(read_supplies(sources["medication_files"])).count(
            "from_json(StructField"
        )
        == 1
    )


def test_sampling_applies_group_limit_before_shuffle(sources):
    sample = sample_per_group(
        sources["variants"].select("variant_id", "gene"), "gene", 10
    )
    assert get_shuffle_input_operators(sample, "gene") == [
        "WindowGroupLimit",
        "HashAggregate",
    ]


def test_each_delivery_table_is_scanned_once(sources):
    cleaned_df = clean_deliveries(
        *sources.tables("patient_csv_files", "patient_json_files")
    )
    assert plan_of(cleaned_df).count("FileScan") == 2


def test_large_salted_sample_is_superset_of_smaller_sample(sources):
    df = sources.spark.range(5000).selectExpr("id", "'a' AS gene")
    small, large = (
        set(sample_per_group(df, "gene", n).collect()) for n in (1000, 1001)
    )
    assert small < large and len(large) == 1001
