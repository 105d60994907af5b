"""Data quality jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlake.functions.dates import parse_date
from cohortlake.ingestion.archive import union_source_files
from cohortlake.operators.relational import union_by_name
from cohortlake.patients.demographics import REPORTING_DATE, age
from cohortlake.quality import lineage, profiling
from cohortlake.sources import Lake, LakeSpec, Sources, SourceSpec
from cohortlake.sources.schemas import DELIVERY_SOURCES, ORDER_COLUMNS, TABULAR_SOURCES


def null_cell_profile(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Count the null cells and missing-value tokens in every column of the tabular sources."""
    sources = Sources.of(spark, source)
    return union_by_name(
        [profiling.count_missing_cells(sources[name], name) for name in TABULAR_SOURCES]
    )


def source_quality_report(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Count the duplicate rows and missing cells in each tabular source."""
    sources = Sources.of(spark, source)
    return union_by_name(
        [
            profiling.count_duplicates_and_missing(
                sources[name], name, ORDER_COLUMNS.get(name)
            )
            for name in TABULAR_SOURCES
        ]
    )


def anomaly_counts(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Count out-of-range ages and negative lab values, and save the counts as a JSON report."""
    patients, labs = Sources.of(spark, source).tables("patients", "lab_results")
    if "date_of_birth" in patients.columns:
        patients = patients.withColumn("age", age(parse_date("date_of_birth"), as_of))
    counts = profiling.count_anomalies(patients, labs)
    return Lake.of(spark, lake).consumption.write_report("anomalies", counts)


def file_checksums(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Compute a checksum for every delivered file and flag duplicate files."""
    return lineage.fingerprint_files(
        union_source_files(Sources.of(spark, source), *DELIVERY_SOURCES)
    )
