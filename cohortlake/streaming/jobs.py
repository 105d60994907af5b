"""Streaming jobs. Each resumes from its checkpoint when rerun against the same lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.genomics.filtering import VariantFilter
from cohortlake.labs.course import SERIES_KEY, compute_series_trends
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.relational import filter_to_matching_keys
from cohortlake.scratch import cached
from cohortlake.sources import Lake, LakeSpec, Sources, SourceSpec
from cohortlake.sources.csv_files import csv_records
from cohortlake.sources.incremental import AppendTable, UpsertTable
from cohortlake.sources.schemas import PATIENT_COLUMNS
from cohortlake.streaming import ingest, monitors
from cohortlake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    write_stream_to_table,
)


def stream_critical_lab_alerts(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert per critical lab result, deduplicating redelivered messages."""
    sources = Sources.of(spark, source)
    alerts = monitors.critical_alerts(
        pace.read(sources, "lab_results"), sources["lab_ranges"]
    )
    table = AppendTable(
        Lake.of(spark, lake).consumption, "critical_lab_alerts", alerts.schema
    )
    return write_stream_to_table(table, deduplicate_stream(alerts), pace)


def stream_lab_daily_series(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert daily statistics per test; late results update the row for their collection day."""
    daily_stats = monitors.daily_series(
        pace.read(Sources.of(spark, source), "lab_results")
    )
    zone = Lake.of(spark, lake).consumption
    keys = ["test_name", "collection_day"]
    table = UpsertTable(zone, "lab_daily_series", daily_stats.schema, keys)
    return write_stream_to_table(table, daily_stats, pace, large_state=False)


def stream_lab_feed_quality(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert weekly counts of invalid and late-arriving lab results per site."""
    weekly_metrics = monitors.weekly_feed_quality(
        pace.read(Sources.of(spark, source), "lab_results")
    )
    zone = Lake.of(spark, lake).consumption
    keys = ["site", "week_start"]
    table = UpsertTable(zone, "lab_feed_quality", weekly_metrics.schema, keys)
    return write_stream_to_table(table, weekly_metrics, pace, large_state=False)


def stream_lab_trends(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each patient's HbA1c and creatinine trends, handling out-of-order results."""
    trends = compute_series_trends(pace.read(Sources.of(spark, source), "lab_results"))
    zone = Lake.of(spark, lake).consumption
    return write_stream_to_table(
        UpsertTable(zone, "current_lab_trends", trends.schema, SERIES_KEY), trends, pace
    )


def stream_high_risk_patients(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert registered patients with elevated HbA1c and a pathogenic variant into the cohort."""
    sources = Sources.of(spark, source)
    zone = Lake.of(spark, lake).consumption
    registered_ids = sources["patients"].select("patient_id")
    evidence = monitors.high_risk_evidence(
        pace.read(sources, "lab_results"), pace.read(sources, "variants")
    )
    cohort_table = UpsertTable(
        zone, "high_risk_cohort", evidence.schema, ["patient_id"]
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Semi-join the registry to the batch's IDs so a small batch never shuffles the registry.
            matched_ids = lookup_join(
                registered_ids, batch.select("patient_id"), ["patient_id"], "left_semi"
            )
            cohort_table.write(
                filter_to_matching_keys(batch, matched_ids, "patient_id"), batch_id
            )

    return write_stream_to_table(cohort_table, evidence, pace, upsert_batch)


def stream_variant_filter(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append deduplicated high-confidence pathogenic variants and update per-gene aggregates."""
    variants = pace.read(Sources.of(spark, source), "variants")
    lake = Lake.of(spark, lake)
    accepted_table = AppendTable(lake.refined, "accepted_variants", variants.schema)
    schema = ingest.gene_totals(variants).schema
    totals_table = UpsertTable(lake.consumption, "gene_totals", schema, ["gene"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_variants = accepted_table.write(batch, batch_id)
        totals_table.merge(
            ingest.gene_totals(new_variants), ingest.merge_gene_totals, batch_id
        )

    confident_variants = deduplicate_stream(
        variants.filter(VariantFilter().passes(variants))
    )
    mean_frequency = (F.col("frequency_sum") / F.col("variant_count")).alias(
        "mean_allele_frequency"
    )
    current_totals = write_stream_to_table(
        totals_table, confident_variants, pace, write_batch
    )
    return current_totals.select(
        "gene", "variant_count", mean_frequency, "max_read_depth"
    )


def stream_patient_upsert(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each patient's latest cleaned CSV record and quarantine records without an ID."""
    records = csv_records(pace.read(Sources.of(spark, source), "patient_csv_files"))
    lake = Lake.of(spark, lake)
    schema = ingest.latest_patient_records(records).schema
    patients_table = UpsertTable(
        lake.refined, "current_patients", schema, ["patient_id"]
    )
    quarantine_table = AppendTable(
        lake.quarantine, "streamed_patients_without_id", records.schema
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            quarantine_table.write(batch.filter(~ingest.has_patient_id()), batch_id)
            latest_records = ingest.latest_patient_records(batch)
            patients_table.merge(latest_records, ingest.merge_patient_records, batch_id)

    current_patients = write_stream_to_table(
        patients_table, records, pace, upsert_batch
    )
    return current_patients.select(*PATIENT_COLUMNS, "file_no", "file_count")


def stream_medication_ingest(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid, deduplicated medication supplies and quarantine invalid records."""
    files, lake = pace.read(Sources.of(spark, source), "medication_files"), Lake.of(
        spark, lake
    )
    parsed = ingest.parse_supplies_and_rejects(files)
    tables = {
        kind: AppendTable(
            zone, "medication_supplies", parsed.select(f"{kind}.*").schema
        )
        for kind, zone in (("supply", lake.refined), ("reject", lake.quarantine))
    }

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            for kind, table in tables.items():
                table.write(batch.dropna(subset=kind).select(f"{kind}.*"), batch_id)

    return write_stream_to_table(
        tables["supply"], deduplicate_stream(parsed), pace, append_batch
    )
