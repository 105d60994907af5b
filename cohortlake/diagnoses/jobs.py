"""Diagnosis jobs."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.diagnoses import prevalence
from cohortlake.diagnoses.chapters import category, with_chapter
from cohortlake.sources import Lake, LakeSpec, Sources, SourceSpec

CHAPTER_SOURCES = ("diagnoses", "patients", "icd_chapters")


def icd_chapter_lookup(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Look up each diagnosis's chapter by both its full code and its category."""
    diagnoses, chapters = Sources.of(spark, source).tables("diagnoses", "icd_chapters")
    by_code = with_chapter(
        diagnoses.select("diagnosis_id", "patient_id", "icd10_code"), chapters
    )
    return with_chapter(
        by_code, chapters, category("icd10_code"), "category_chapter_name"
    )


def diagnosis_frequency(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None
) -> DataFrame:
    """Publish the top 15 chapters by registered patient count."""
    top_chapters = prevalence.get_top_chapters(
        *Sources.of(spark, source).tables(*CHAPTER_SOURCES)
    )
    return Lake.of(spark, lake).consumption.write("diagnosis_frequency", top_chapters)


def chapter_monthly_incidence(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Count newly diagnosed patients per chapter and month, with a running total."""
    patient_chapters = prevalence.get_patient_chapters(
        *Sources.of(spark, source).tables(*CHAPTER_SOURCES)
    )
    return prevalence.compute_monthly_incidence(patient_chapters)


def comorbidity_pairs(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Find chapter pairs that co-occur in patients and compute their lift."""
    patient_chapters = prevalence.get_patient_chapters(
        *Sources.of(spark, source).tables(*CHAPTER_SOURCES)
    )
    return prevalence.compute_chapter_cooccurrence(patient_chapters)


def top_codes_per_site(
    spark: SparkSession, source: SourceSpec, k: int = 10
) -> DataFrame:
    """Rank the top ``k`` diagnosis categories at each site by patient count."""
    return prevalence.get_top_categories_per_site(
        Sources.of(spark, source)["diagnoses"], k
    )


def approx_chapter_patients(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None
) -> DataFrame:
    """Estimate distinct patients per chapter and year from stored, mergeable sketches."""
    diagnoses, chapters = Sources.of(spark, source).tables("diagnoses", "icd_chapters")
    sketches = prevalence.build_yearly_sketches(diagnoses, chapters)
    stored_sketches = Lake.of(spark, lake).consumption.write(
        "chapter_patient_sketches", sketches
    )
    return prevalence.estimate_distinct_patients(stored_sketches)
