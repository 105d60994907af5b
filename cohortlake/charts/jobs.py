"""Jobs that compute each chart's dataset directly from the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlake.charts import tables
from cohortlake.cohorts.unified import PatientTables, count_rows_per_id
from cohortlake.diagnoses.jobs import CHAPTER_SOURCES
from cohortlake.diagnoses.prevalence import get_top_chapters
from cohortlake.genomics.filtering import is_pathogenic
from cohortlake.labs.results import is_elevated_hba1c
from cohortlake.patients import jobs as patient_jobs
from cohortlake.patients.demographics import REPORTING_DATE, age_counts, sex_counts
from cohortlake.sources import LakeSpec, Sources, SourceSpec


def chart_age(
    spark: SparkSession, source: SourceSpec, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return patient counts for the age distribution chart."""
    return age_counts(Sources.of(spark, source)["patients"], as_of).dropna(
        subset="category"
    )


def chart_gender(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Return counts for the gender distribution chart, using one consistent sex per patient."""
    return sex_counts(Sources.of(spark, source)["patients"])


def chart_diagnoses(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Return patient counts for the top diagnosis chapters chart, in ascending order."""
    return tables.get_diagnosis_bars(
        get_top_chapters(*Sources.of(spark, source).tables(*CHAPTER_SOURCES))
    )


def chart_lab_series(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Return the mean HbA1c and creatinine at each collection time."""
    return tables.lab_series(Sources.of(spark, source)["lab_results"])


def chart_variant_points(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Return all points for the allele frequency vs. read depth scatter plot."""
    return tables.variant_points(Sources.of(spark, source)["variants"])


def chart_variant_sample(
    spark: SparkSession, source: SourceSpec, per_series: int = 500, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of the variant points, small enough to plot."""
    return tables.sample_variant_points(
        Sources.of(spark, source)["variants"], per_series, seed
    )


def chart_high_risk(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Return counts by sex, by top site and in total for the high-risk cohort chart."""
    patient_tables = PatientTables.read(Sources.of(spark, source))
    row_counts = count_rows_per_id(
        patient_tables, variants=is_pathogenic(), labs=is_elevated_hba1c()
    )
    return tables.build_high_risk_panels(patient_tables.patients, row_counts)


def chart_data_quality(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None
) -> DataFrame:
    """Write the quality report and return stacked bars of duplicates removed and nulls handled."""
    return tables.get_quality_bars(
        patient_jobs.data_quality_report(spark, source, lake)
    )
