"""The full lake build, from raw deliveries to chart tables.

Stages exchange data only through the lake, so each can run independently once the previous one has
completed. Every table is fully overwritten, and stages reject tables with uncommitted writes. To
recover from a failure, rerun the interrupted stage.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.charts import tables as charts
from cohortlake.cohorts.jobs import (
    ROW_COUNTS_TABLE,
    UNIFIED_TABLE,
    high_risk_patients,
    write_unified,
)
from cohortlake.diagnoses.jobs import diagnosis_frequency
from cohortlake.genomics.filtering import VariantFilter
from cohortlake.genomics.genes import find_hotspots
from cohortlake.genomics.jobs import FILTERED_TABLE
from cohortlake.ingestion.archive import archive_files, union_source_files
from cohortlake.ingestion.jobs import export_json_patients, parquet_csv_export
from cohortlake.labs.jobs import lab_report
from cohortlake.medications.log import export_log, read_log
from cohortlake.operators.relational import union_by_name
from cohortlake.patients.deliveries import flatten_json_patients
from cohortlake.patients.demographics import REPORTING_DATE
from cohortlake.patients.jobs import write_master, write_master_summary
from cohortlake.patients.master import clean_records, read_quality_report
from cohortlake.plans.erasure import erase_patients
from cohortlake.plans.read_back import with_schema_cache, count_from_footers
from cohortlake.plans.reconciliation import CHECKED_TABLES, FUNNEL_REPORT, reconcile
from cohortlake.quality.lineage import append_manifests
from cohortlake.scratch import materialize, releasing
from cohortlake.session import run_concurrently
from cohortlake.sources import Lake, LakeSpec, Sources, SourceSpec
from cohortlake.sources.csv_datasets import read_csv
from cohortlake.sources.lines import Locations, as_paths
from cohortlake.sources.schemas import (
    DELIVERY_SOURCES,
    REQUIRED_COLUMNS,
    TABULAR_SOURCES,
)

REFINED_TABLES = ("patients", FILTERED_TABLE, UNIFIED_TABLE)
CONSUMPTION_TABLES = (
    "patient_summary",
    "lab_statistics",
    "lab_flagged_data",
    "lab_trends",
    "diagnosis_frequency",
    "variant_hotspots",
    "high_risk_patients",
)


def _row_counts(lake: Lake, zone: str, table_names: Sequence[str]) -> DataFrame:
    def count_rows(name: str) -> DataFrame:
        labels = [F.lit(zone).alias("zone"), F.lit(name).alias("dataset")]
        return (
            getattr(lake, zone).read(name).agg(*labels, F.count("*").alias("row_count"))
        )

    return union_by_name([count_rows(name) for name in table_names])


def lake_preprocessing(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None
) -> DataFrame:
    """Stage 1: archive the deliveries and write the exports, refined tables and their reports."""
    sources, lake = Sources.of(spark, source), Lake.of(spark, lake)
    sources.require(*DELIVERY_SOURCES, *TABULAR_SOURCES)

    def process_medication_log() -> None:
        medication_log = read_log(sources["medication_files"])
        run_concurrently(
            spark,
            lambda: write_unified(sources, medication_log, lake),
            lambda: export_log(medication_log, lake),
        )

    def process_patient_deliveries() -> None:
        flattened = materialize(flatten_json_patients(sources["patient_json_files"]))
        cleaned = clean_records(sources["patient_csv_files"], flattened)
        run_concurrently(
            spark,
            lambda: write_master(cleaned, lake),
            lambda: export_json_patients(flattened, lake),
        )

    def write_tables_with_manifests() -> None:
        variants = sources["variants"]
        variant_filter = VariantFilter()
        run_concurrently(
            spark,
            process_patient_deliveries,
            lambda: lake.refined.write(FILTERED_TABLE, variant_filter.apply(variants)),
            lambda: lake.refined.write_report(
                FUNNEL_REPORT, variant_filter.funnel(variants)
            ),
        )
        append_manifests(lake.refined, "patients", FILTERED_TABLE)

    with releasing(spark, shuffles=False):
        run_concurrently(
            spark,
            process_medication_log,
            write_tables_with_manifests,
            lambda: archive_files(
                union_source_files(sources, *DELIVERY_SOURCES), lake.raw
            ),
            lambda: parquet_csv_export(spark, sources, lake),
        )
    return _row_counts(lake, "refined", REFINED_TABLES)


def lake_analytics(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Stage 2: write the consumption zone reports."""
    sources, lake = Sources.of(spark, source), Lake.of(spark, lake)
    filtered_variants = lake.refined.read(FILTERED_TABLE)
    run_concurrently(
        spark,
        lambda: write_master_summary(lake, as_of),
        lambda: lab_report(spark, sources, lake),
        lambda: diagnosis_frequency(spark, sources, lake),
        lambda: lake.consumption.write(
            "variant_hotspots", find_hotspots(filtered_variants)
        ),
        lambda: high_risk_patients(spark, sources, lake),
    )
    return _row_counts(lake, "consumption", CONSUMPTION_TABLES)


def lake_charts(spark: SparkSession, source: SourceSpec, lake: LakeSpec) -> DataFrame:
    """Stage 3: write the seven chart tables."""
    sources, lake = Sources.of(spark, source), Lake.of(spark, lake)
    read_table = lake.consumption.read
    builders = {
        "age_distribution": lambda: charts.get_summary_bars(
            read_table("patient_summary"), "age_group"
        ),
        "gender_distribution": lambda: charts.get_summary_bars(
            read_table("patient_summary"), "gender"
        ),
        "diagnosis_frequency": lambda: charts.get_diagnosis_bars(
            read_table("diagnosis_frequency")
        ),
        "lab_series": lambda: charts.lab_series(
            read_table("lab_flagged_data"), parsed=True
        ),
        "variant_points": lambda: charts.variant_points(
            lake.refined.read(FILTERED_TABLE)
        ),
        "high_risk_summary": lambda: charts.build_high_risk_panels(
            sources["patients"],
            read_table("high_risk_patients").join(
                lake.refined.read(ROW_COUNTS_TABLE), "patient_id"
            ),
        ),
        "data_quality": lambda: charts.get_quality_bars(
            read_quality_report(lake.refined)
        ),
    }

    def write_chart_table(name: str) -> None:
        lake.charts.write(name, builders[name]())

    run_concurrently(spark, *[partial(write_chart_table, name) for name in builders])
    return _row_counts(lake, "charts", list(builders))


def lake_build(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    as_of: date = REPORTING_DATE,
    sizes_of: Sequence[str] | None = None,
) -> DataFrame:
    """Run all three stages and report the row count of every refined and consumption table.

    ``sizes_of`` limits the report to the named tables; all tables are still written.
    """
    tables_by_zone = {"refined": REFINED_TABLES, "consumption": CONSUMPTION_TABLES}
    zone_by_table = {
        name: zone for zone, names in tables_by_zone.items() for name in names
    }
    names = sizes_of or list(zone_by_table)
    if unknown := [name for name in names if name not in zone_by_table]:
        raise ValueError(f"Unknown tables {unknown}; choose from {list(zone_by_table)}")
    sources, lake = Sources.of(spark, source), with_schema_cache(Lake.of(spark, lake))
    sources.require(*REQUIRED_COLUMNS)
    lake_preprocessing(spark, sources, lake)
    lake_analytics(spark, sources, lake, as_of)
    lake_charts(spark, sources, lake)
    return count_from_footers(
        spark,
        lambda: union_by_name(
            [_row_counts(lake, zone_by_table[n], [n]) for n in names]
        ),
    )


def lake_reconciliation(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build the lake and reconcile source record counts: kept, duplicate, filtered or orphaned."""
    lake = Lake.of(spark, lake)
    counts_df = lake_build(spark, source, lake, as_of, sizes_of=CHECKED_TABLES)
    row_counts = {row.dataset: row.row_count for row in counts_df.collect()}
    return lake.refined.write_report("reconciliation", reconcile(lake, row_counts))


def erase_requested(
    spark: SparkSession, source: Mapping[str, Locations], lake: LakeSpec
) -> DataFrame:
    """Erase the patients who withdrew consent from the lake's tables and report the row counts.

    ``source`` maps ``requests`` to the location of a Parquet or CSV table with a ``patient_id``
    column. Raw files and exports are not modified; deliveries containing these patients are listed
    in the raw zone. If interrupted, rerun this job before running any other.
    """
    if "requests" not in source:
        raise ValueError("Give the location of the table 'requests'")
    requests = [
        (
            spark.read.parquet(path)
            if path.endswith(".parquet")
            else read_csv(spark, path, None, ())
        )
        for path in as_paths(source["requests"])
    ]
    return erase_patients(
        Lake.of(spark, lake),
        union_by_name([df.select("patient_id") for df in requests]),
    )
