"""Patient jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators.relational import union_by_name
from cohortlake.patients import demographics, identity, master, registry, stays
from cohortlake.patients.deliveries import (
    read_csv_patients,
    json_patients,
    union_patient_records,
)
from cohortlake.patients.demographics import REPORTING_DATE
from cohortlake.quality.lineage import append_manifests
from cohortlake.scratch import materialize
from cohortlake.session import run_concurrently
from cohortlake.sources import Lake, LakeSpec, Sources, SourceSpec
from cohortlake.sources.incremental import UpsertTable

_DELIVERIES = ("patient_csv_files", "patient_json_files")


def _load_cleaned_deliveries(sources: Sources) -> DataFrame:
    return master.clean_deliveries(*sources.tables(*_DELIVERIES))


def write_master(cleaned: DataFrame, lake: Lake) -> DataFrame:
    """Write the cleaned datasets, patient master and quality report, parsing the input once."""
    cleaned = master.store_cleaned(cleaned, lake.refined)
    master_df, _ = run_concurrently(
        cleaned.sparkSession,
        lambda: lake.refined.write("patients", master.build_master(cleaned)),
        lambda: master.save_quality_report(
            master.quality_counts(cleaned), lake.refined
        ),
    )
    return master_df


def write_master_summary(lake: Lake, as_of: date) -> DataFrame:
    """Publish the demographic summary of the lake's patient master."""
    summary = demographics.summarize(
        lake.refined.read("patients"), as_of, master.MASTER_ORDER
    )
    return lake.consumption.write("patient_summary", summary)


def patient_master(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None
) -> DataFrame:
    """Clean every site's patient file and union the results into the refined patient master.

    Records are deduplicated within a file but not across files. The stored master includes any
    extra columns that sites deliver; only the standard columns are returned.
    """
    lake = Lake.of(spark, lake)
    master_df = write_master(_load_cleaned_deliveries(Sources.of(spark, source)), lake)
    append_manifests(lake.refined, "patients")
    return master.select_standard_columns(master_df)


def data_quality_report(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None
) -> DataFrame:
    """Report input and output row counts and the issues fixed for each patient file."""
    zone = Lake.of(spark, lake).refined
    master.save_quality_report(
        master.quality_counts(_load_cleaned_deliveries(Sources.of(spark, source))), zone
    )
    return master.read_quality_report(zone)


def cleaned_registry(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None
) -> DataFrame:
    """Clean the source registry using the site file rules and write it to the refined zone."""
    cleaned = master.clean_table(Sources.of(spark, source)["patients"], "row_seq")
    return Lake.of(spark, lake).refined.write("cleaned_registry", cleaned)


def patient_summary(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Count the registry's rows by age group, reconciled sex and site."""
    summary = demographics.summarize(Sources.of(spark, source)["patients"], as_of)
    return Lake.of(spark, lake).consumption.write("patient_summary", summary)


def site_files_to_summary(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build the patient master from raw site deliveries, then publish its demographic summary."""
    lake = Lake.of(spark, lake)
    write_master(_load_cleaned_deliveries(Sources.of(spark, source)), lake)
    return write_master_summary(lake, as_of)


def reconcile_gender(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Standardize sex across each patient's rows, using the first recognised value."""
    patients = Sources.of(spark, source)["patients"].select(
        "row_seq", "patient_id", "sex"
    )
    return demographics.reconcile_sex(patients).select(
        "row_seq", "patient_id", "raw_sex", "sex"
    )


def patient_master_upsert(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None
) -> DataFrame:
    """Upsert the CSV and then the JSON deliveries into the stored one-row-per-patient registry.

    Records without a patient ID are written to the quarantine zone.
    """
    sources, lake = Sources.of(spark, source), Lake.of(spark, lake)
    patients, csv_files, json_files = sources.tables("patients", *_DELIVERIES)
    baseline = registry.get_latest_patient_records(patients)
    registry_table, *batches = run_concurrently(
        spark,
        lambda: registry.open_registry(lake.refined, baseline),
        lambda: materialize(
            read_csv_patients(csv_files).withColumn("source", F.lit("csv"))
        ),
        lambda: materialize(
            json_patients(json_files).withColumn("source", F.lit("json"))
        ),
    )
    without_id = union_by_name(batches).filter(F.col("patient_id").isNull())
    keys = ["source", "path", "record_no"]
    UpsertTable(lake.quarantine, "patients_without_id", without_id.schema, keys).write(
        without_id
    )
    for batch in batches:
        registry.upsert_records(registry_table, batch)
    return registry.changes_since(baseline, registry_table)


def patient_field_conflicts(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Find the patients whose birth date, sex or blood group differs between records."""
    records = union_patient_records(
        *Sources.of(spark, source).tables("patients", *_DELIVERIES)
    )
    return identity.find_field_conflicts(records)


def duplicate_patient_candidates(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Find likely duplicate patients: ID pairs with the same birth date and similar names."""
    return identity.find_duplicate_candidates(Sources.of(spark, source)["patients"])


def patient_identity_clusters(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Cluster patient IDs by shared phone or email to find duplicate registrations."""
    return identity.cluster_by_contact(Sources.of(spark, source)["patients"])


def site_stays_and_readmissions(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Compare sites by length of stay and 30-day readmission rate."""
    return stays.compute_site_outcomes(
        stays.closed_stays(Sources.of(spark, source)["patients"])
    )


def site_daily_census(
    spark: SparkSession, source: SourceSpec, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count daily admissions, discharges and occupied beds for each site."""
    return stays.compute_midnight_census(
        stays.all_stays(Sources.of(spark, source)["patients"]), as_of
    )


def encounter_labs(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Count the lab results collected during each hospital stay."""
    sources = Sources.of(spark, source)
    closed_stays = stays.closed_stays(sources["patients"])
    return stays.count_labs_per_stay(
        closed_stays, *sources.tables("lab_results", "lab_ranges")
    )
