"""Clean the sites' patient files, union them into the master and report data quality metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import column, deduplicate_column_names
from cohortlake.functions.dates import format_audit_timestamp
from cohortlake.functions.text import dataset_name
from cohortlake.operators.cleaning import deduplicate_with_counts, tokens_to_nulls
from cohortlake.patients.deliveries import as_csv_records, flatten_json_patients
from cohortlake.sources import Zone
from cohortlake.sources.csv_files import csv_records, is_utf8, named_cell
from cohortlake.sources.discovery import discover_columns
from cohortlake.sources.schemas import PATIENT_COLUMNS

FILL_VALUE = "unknown"
# CSV files come before JSON files, which is also how their source names sort.
MASTER_ORDER = ("source", "file_no", "record_no")
ISSUES = ("duplicates_removed", "nulls_handled", "encoding_fixed")

_LINEAGE_COLUMNS = (*MASTER_ORDER, "dataset")
_CLEANED_TABLE = "patient_datasets"
_REPORT_NAME = "data_quality_report"
_REPORT_SCHEMA = """
    source string, file_no bigint, dataset string, rows_in bigint, rows_out bigint,
    issues_found struct<duplicates_removed bigint, nulls_handled bigint, encoding_fixed bigint>,
    processing_timestamp string
"""


def fill_null_cells(records: DataFrame) -> DataFrame:
    """Replace the null cells of every record with ``FILL_VALUE``."""
    filled = F.transform("cells", lambda cell: F.coalesce(cell, F.lit(FILL_VALUE)))
    return records.withColumn("cells", filled)


def clean_deliveries(csv_files: DataFrame, json_files: DataFrame) -> DataFrame:
    """Clean each file: decode, convert missing-value tokens to null, deduplicate and fill nulls.

    Each record carries ``copies`` and ``null_cells`` counts, and a file without records yields a
    row with a null ``record_no``, so a single pass feeds both the master and the quality report.
    """
    return clean_records(csv_files, flatten_json_patients(json_files))


def clean_records(csv_files: DataFrame, flat_json: DataFrame) -> DataFrame:
    """Like :func:`clean_deliveries`, but for JSON deliveries that are already flattened."""

    def with_file_metadata(
        df: DataFrame, source: str, encoding_fixed: Column, *payload_cols: str
    ) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            "file_no",
            dataset_name("path").alias("dataset"),
            encoding_fixed.cast("bigint").alias("encoding_fixed"),
            *payload_cols,
        )

    csv_df = with_file_metadata(csv_files, "csv", ~is_utf8("content"), "content")
    json_df = with_file_metadata(
        flat_json, "json", F.lit(False), "record_no", *PATIENT_COLUMNS
    )
    records = csv_records(csv_df, keep_empty=True).unionByName(as_csv_records(json_df))
    null_count = F.size(F.filter("cells", lambda cell: cell.isNull()))
    return fill_null_cells(
        deduplicate_with_counts(records, "record_no").withColumn(
            "null_cells", null_count
        )
    )


def clean_table(df: DataFrame, order: str | None = None) -> DataFrame:
    """Apply the delivery cleaning rules to a table. Deduplication ignores the ``order`` column."""
    deduplicated = deduplicate_with_counts(tokens_to_nulls(df), order)
    return deduplicated.select(*map(column, df.columns)).fillna(FILL_VALUE)


def store_cleaned(cleaned: DataFrame, zone: Zone) -> DataFrame:
    """Write cleaned records sorted by dataset within each partition to enable data skipping.

    Partitioning by dataset would also prune reads, but would create a small file per delivery.
    """
    return zone.write(
        _CLEANED_TABLE, cleaned.sortWithinPartitions("dataset", *MASTER_ORDER)
    )


def read_cleaned_dataset(zone: Zone, dataset: str) -> DataFrame:
    """Read one cleaned delivery from the refined zone by dataset name."""
    return build_master(zone.read(_CLEANED_TABLE).filter(F.col("dataset") == dataset))


def build_master(cleaned: DataFrame) -> DataFrame:
    """Build the master from cleaned records: lineage columns, standard columns, then any extras."""
    discovered_cols = discover_columns(
        cleaned.select("header").distinct(), F.col("header")
    )
    extra_cols = [name for name in discovered_cols if name not in PATIENT_COLUMNS]
    aliases = deduplicate_column_names(
        [*PATIENT_COLUMNS, *extra_cols], taken=_LINEAGE_COLUMNS
    )
    data_cols = [named_cell(raw_name).alias(name) for raw_name, name in aliases.items()]
    return cleaned.dropna(subset="record_no").select(*_LINEAGE_COLUMNS, *data_cols)


def select_standard_columns(master: DataFrame) -> DataFrame:
    """Select the lineage and standard patient columns, dropping site-specific ones."""
    return master.select(*_LINEAGE_COLUMNS, *PATIENT_COLUMNS)


def quality_counts(cleaned: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Count input and output rows, removed duplicates, filled nulls and encoding fixes per file."""

    def sum_over_records(col_name: str) -> Column:
        return F.sum(
            F.when(F.col("record_no").isNotNull(), F.col(col_name)).otherwise(0)
        )

    return cleaned.groupBy("source", "file_no", "dataset").agg(
        sum_over_records("copies").alias("rows_in"),
        F.count("record_no").alias("rows_out"),
        (sum_over_records("copies") - F.count("record_no")).alias("duplicates_removed"),
        sum_over_records("null_cells").alias("nulls_handled"),
        F.max("encoding_fixed").alias("encoding_fixed"),
        format_audit_timestamp(run_time).alias("processing_timestamp"),
    )


def save_quality_report(counts: DataFrame, zone: Zone) -> None:
    """Overwrite the JSON quality report, with the issue counts nested under ``issues_found``."""
    leading_cols = counts.drop(*ISSUES, "processing_timestamp").columns
    issues = F.struct(*ISSUES).alias("issues_found")
    zone.write_report(
        _REPORT_NAME, counts.select(*leading_cols, issues, "processing_timestamp")
    )


def read_quality_report(zone: Zone) -> DataFrame:
    """Read the quality report as a flat DataFrame, which is empty if no report was saved."""
    report = zone.read_report(_REPORT_NAME, _REPORT_SCHEMA)
    return report.select(
        *[f"{c}.*" if c == "issues_found" else c for c in report.columns]
    )
