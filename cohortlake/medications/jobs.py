"""Medication jobs."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.medications.log import read_supplies
from cohortlake.medications.signals import compute_sequence_ratios
from cohortlake.medications.treatment import (
    compute_lab_response,
    peak_drug_counts,
    build_treatment_episodes,
)
from cohortlake.sources import Sources, SourceSpec


def medication_episodes(
    spark: SparkSession, source: SourceSpec, max_gap_days: int = 30
) -> DataFrame:
    """Merge each patient's overlapping or closely spaced supplies into treatment episodes."""
    return build_treatment_episodes(
        read_supplies(Sources.of(spark, source)["medication_files"]), max_gap_days
    )


def concurrent_medications(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Compute each patient's peak concurrent drug count to select patients for a drug review."""
    return peak_drug_counts(
        read_supplies(Sources.of(spark, source)["medication_files"])
    )


def medication_lab_response(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Compare HbA1c and creatinine in the year before and the year after each drug is started."""
    files, labs = Sources.of(spark, source).tables("medication_files", "lab_results")
    return compute_lab_response(read_supplies(files), labs)


def drug_diagnosis_signals(
    spark: SparkSession, source: SourceSpec, days: int = 365
) -> DataFrame:
    """Screen for side effects by comparing diagnosis onsets before and after each drug start."""
    files, diagnoses = Sources.of(spark, source).tables("medication_files", "diagnoses")
    return compute_sequence_ratios(read_supplies(files), diagnoses, days)
