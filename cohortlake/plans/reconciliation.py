"""Source-to-target row count reconciliation, based on a build's outputs in the lake."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.cohorts.jobs import ROW_COUNTS_TABLE, UNIFIED_TABLE
from cohortlake.functions.columns import explode_rows, literal_map
from cohortlake.genomics.jobs import FILTERED_TABLE
from cohortlake.ingestion.archive import read_archive
from cohortlake.operators.relational import union_by_name
from cohortlake.patients.master import read_quality_report
from cohortlake.scratch import cache_or_materialize
from cohortlake.sources import Lake
from cohortlake.sources.schemas import DELIVERY_SOURCES

FUNNEL_REPORT = "variant_filter_funnel"
CHECKED_TABLES = ("patients", FILTERED_TABLE)

_ROW_COUNT_COLUMNS = {
    "diagnoses": "diagnosis_rows",
    "medication_files": "medication_rows",
    "variants": "variant_rows",
    "lab_results": "lab_rows",
}
_SOURCE_TARGET_PAIRS = [
    ("patient_csv_files", "patients"),
    ("patient_json_files", "patients"),
    ("variants", FILTERED_TABLE),
    *((source, UNIFIED_TABLE) for source in ("patients", *_ROW_COUNT_COLUMNS)),
]
_METRIC_COLUMNS = (
    "rows_in",
    "duplicates_removed",
    "filtered_out",
    "orphaned",
    "rows_kept",
)


class ReconciliationError(RuntimeError):
    """Raised when a refined table's row count differs from its reported ``rows_kept``."""


def reconcile(lake: Lake, row_counts: Mapping[str, int] | None = None) -> DataFrame:
    """Return archived file counts and record counts by outcome, per source and target table.

    Sources are not reread. Raises :class:`ReconciliationError` on a row count mismatch in the
    patient master or filtered variants. Pass ``row_counts`` from a just-completed build to avoid
    recounting those tables.
    """
    spark = lake.refined.spark
    source_targets = spark.range(1).select(
        explode_rows({"source": s, "dataset": d} for s, d in _SOURCE_TARGET_PAIRS)
    )
    files_archived = F.when(F.col("source").isin(*DELIVERY_SOURCES), F.col("files"))
    report = cache_or_materialize(
        union_by_name(
            [
                source_targets,
                _archive_counts(lake),
                _patient_master_counts(lake),
                _variant_counts(lake),
                _unified_counts(lake),
            ]
        )
        .groupBy("source", "dataset")
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("files", *_METRIC_COLUMNS)
            ]
        )
        .select(
            "source",
            "dataset",
            files_archived.alias("files_archived"),
            *_METRIC_COLUMNS,
        )
    )
    report_rows = report.collect()
    for table in CHECKED_TABLES:
        actual = (
            lake.refined.read(table).count()
            if row_counts is None
            else row_counts[table]
        )
        if actual != (
            expected := sum(
                row.rows_kept for row in report_rows if row.dataset == table
            )
        ):
            raise ReconciliationError(
                f"{table} has {actual} rows, but {expected} were kept"
            )
    return report


def _archive_counts(lake: Lake) -> DataFrame:
    target_by_source = literal_map(
        {
            source: dataset
            for source, dataset in _SOURCE_TARGET_PAIRS
            if source in DELIVERY_SOURCES
        }
    )
    return (
        read_archive(lake.raw)
        .filter(F.col("source").isin(*DELIVERY_SOURCES))
        .select(
            "source",
            target_by_source[F.col("source")].alias("dataset"),
            F.lit(1).alias("files"),
        )
    )


def _patient_master_counts(lake: Lake) -> DataFrame:
    return read_quality_report(lake.refined).select(
        F.format_string("patient_%s_files", "source").alias("source"),
        F.lit("patients").alias("dataset"),
        "rows_in",
        "duplicates_removed",
        F.col("rows_out").alias("rows_kept"),
    )


def _variant_counts(lake: Lake) -> DataFrame:
    schema = "rows_in bigint, duplicates_removed bigint, rows_out bigint"
    return lake.refined.read_report(FUNNEL_REPORT, schema).select(
        F.lit("variants").alias("source"),
        F.lit(FILTERED_TABLE).alias("dataset"),
        "rows_in",
        "duplicates_removed",
        F.expr("rows_in - duplicates_removed - rows_out").alias("filtered_out"),
        F.col("rows_out").alias("rows_kept"),
    )


def _unified_counts(lake: Lake) -> DataFrame:
    is_orphan = F.col("patient_id").isNull() | (F.col("patient_rows") == 0)
    per_source = [
        {"source": "patients", "rows_in": F.col("patient_rows"), "is_orphan": False}
    ]
    for source, count_col in _ROW_COUNT_COLUMNS.items():
        per_source.append(
            {"source": source, "rows_in": F.col(count_col), "is_orphan": F.col("lost")}
        )
    return (
        lake.refined.read(ROW_COUNTS_TABLE)
        .groupBy(is_orphan.alias("lost"))
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("patient_rows", *_ROW_COUNT_COLUMNS.values())
            ]
        )
        .select(explode_rows(per_source))
        .select(
            "source",
            F.lit(UNIFIED_TABLE).alias("dataset"),
            "rows_in",
            F.when(F.col("is_orphan"), F.col("rows_in")).alias("orphaned"),
            F.when(~F.col("is_orphan"), F.col("rows_in")).alias("rows_kept"),
        )
    )
