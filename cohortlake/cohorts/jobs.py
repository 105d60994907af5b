"""Jobs that combine the sources per patient."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlake.cohorts import comparison, high_risk, history, release, unified
from cohortlake.cohorts.refresh import RefreshedLake
from cohortlake.cohorts.unified import PatientTables
from cohortlake.labs.results import HBA1C_LIMIT
from cohortlake.medications.log import (
    read_medication_records,
    medication_table,
    read_log,
)
from cohortlake.patients.demographics import REPORTING_DATE
from cohortlake.scratch import materialize, releasing
from cohortlake.sources import Lake, LakeSpec, Sources, SourceSpec
from cohortlake.sources.combinations import Combinations
from cohortlake.sources.free_form import FreeFormRecords

UNIFIED_TABLE = "final_unified_output"
ROW_COUNTS_TABLE = "patient_row_counts"
COHORT_SOURCES = ("patients", "lab_results", "variants")
# Placeholder for trial runs. Anyone who knows the secret can re-identify pseudonymized patients.
TRIAL_SECRET = "study-1"

_EVENT_SOURCES = ("patients", "diagnoses", "lab_results")
_EVENT_KEYS = ("patient_id", "medication_name", "medication_date")


def write_unified(
    sources: Sources, medications: FreeFormRecords, lake: Lake
) -> DataFrame:
    """Write the unified table with all source columns and return only the declared columns.

    Row counts per ID are computed once and stored alongside it for the join and later reports.
    """
    tables = PatientTables.read(sources, medication_table(medications))
    row_counts = lake.refined.write(ROW_COUNTS_TABLE, unified.count_rows_per_id(tables))
    joined = Combinations(
        unified.join_sources(tables, row_counts, nested=True), ["patient_id"]
    )
    unified_df = lake.refined.write(UNIFIED_TABLE, joined)
    return unified_df.select(*unified.get_declared_columns(tables))


def unified_patient_records(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None
) -> DataFrame:
    """Join every patient row to that patient's diagnoses, medications, variants and labs."""
    sources = Sources.of(spark, source)
    lake = Lake.of(spark, lake)
    with releasing(spark, shuffles=False):
        return write_unified(sources, read_log(sources["medication_files"]), lake)


def unified_fanout_audit(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Report the join fan-out per patient without building the unified table."""
    return unified.compute_fanout(
        unified.count_rows_per_id(PatientTables.read(Sources.of(spark, source)))
    )


def orphan_records(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Find the rows dropped from the unified table because their patient is not registered."""
    return unified.find_orphans(PatientTables.read(Sources.of(spark, source)))


def source_patient_overlap(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Count patient IDs in each combination of sources to size potential study populations."""
    return unified.count_source_overlap(PatientTables.read(Sources.of(spark, source)))


def patient_profile(
    spark: SparkSession, source: SourceSpec, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Aggregate all five sources into one row per patient."""
    sources = Sources.of(spark, source)
    medications = read_medication_records(
        sources["medication_files"], "patient_id", "medication_name"
    )
    return history.build_patient_profiles(
        PatientTables.read(sources, medications), as_of
    )


def patient_timeline(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Build a numbered timeline of each patient's admissions, diagnoses, labs and medications."""
    sources = Sources.of(spark, source)
    medications = read_medication_records(sources["medication_files"], *_EVENT_KEYS)
    return history.build_timelines(
        history.union_events(*sources.tables(*_EVENT_SOURCES), medications)
    )


def research_extract(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    secret: str = TRIAL_SECRET,
    min_group: int = 5,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Publish pseudonymized patient histories, suppressing patients who would violate k-anonymity.

    Names, contact details, notes and calendar dates are excluded. An accompanying report counts
    the patients who were released, had their site suppressed or were withheld. Use a separate
    secret per study: the default is public and is rejected unless writing to a trial lake.
    """
    if secret in ("", TRIAL_SECRET) and lake is not None:
        raise ValueError(
            "An extract in a lake needs a secret of its own; the default is public"
        )
    sources = Sources.of(spark, source)
    zone = Lake.of(spark, lake).consumption
    medications = read_medication_records(sources["medication_files"], *_EVENT_KEYS)
    with releasing(spark, shuffles=False):
        events = materialize(
            history.union_events(*sources.tables(*_EVENT_SOURCES), medications)
        )
        events = events.dropna(subset=["patient_id", "event_date"])
        subjects = materialize(
            release.apply_k_anonymity(sources["patients"], events, min_group, as_of)
        )
        extract = zone.write(
            "research_extract", release.pseudonymize(events, subjects, secret)
        )
        zone.write_report(
            "research_extract_report", release.count_release_outcomes(subjects)
        )
    return extract


def high_risk_patients(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    hba1c_limit: float = HBA1C_LIMIT,
) -> DataFrame:
    """Publish the registered patients with both an elevated HbA1c and a pathogenic variant."""
    patients, labs, variants = Sources.of(spark, source).tables(*COHORT_SOURCES)
    cohort = high_risk.high_risk_ids(patients, labs, variants, hba1c_limit)
    return Lake.of(spark, lake).consumption.write("high_risk_patients", cohort)


def cohort_characterization(
    spark: SparkSession, source: SourceSpec, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compare high-risk and other patients by demographics, diagnoses, drugs and genes."""
    sources = Sources.of(spark, source)
    medications = read_medication_records(
        sources["medication_files"], "patient_id", "medication_name"
    )
    cohort = high_risk.high_risk_ids(*sources.tables(*COHORT_SOURCES))
    return comparison.characterize_cohort(
        PatientTables.read(sources, medications), cohort, as_of
    )


def refresh_start(spark: SparkSession, source: SourceSpec, lake: LakeSpec) -> DataFrame:
    """Run the initial load of the unified table and high-risk cohort for incremental refresh.

    This is a no-op if they already exist in the lake. Returns the cohort.
    """
    sources = Sources.of(spark, source)
    refreshed_lake = RefreshedLake(Lake.of(spark, lake))
    with releasing(spark, shuffles=False):
        medications = medication_table(read_log(sources["medication_files"]))
        refreshed_lake.start(PatientTables.read(sources, medications))
    return refreshed_lake.cohort()


def refresh_batch(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec, batch: str = ""
) -> DataFrame:
    """Incrementally update the unified table and the cohort with new labs and variants.

    ``source`` specifies the new ``lab_results``, ``variants`` or both; a folder must contain
    both. A ``batch`` name that was already processed is skipped, so the job is idempotent.
    Returns the changes for each patient.
    """
    if not batch:
        raise ValueError(
            "Give the batch a name, by which a second delivery of it is recognised"
        )
    sources = Sources.of(spark, source)
    refreshed_lake = RefreshedLake(Lake.of(spark, lake))
    batch_dfs = [
        sources[name] if name in sources else None
        for name in ("lab_results", "variants")
    ]
    if all(df is None for df in batch_dfs):
        raise FileNotFoundError(f"Batch {batch} has neither lab_results nor variants")
    last_batch_id = refreshed_lake.batch_ids()[-1]
    refreshed_lake.apply(batch, *batch_dfs)
    return refreshed_lake.changes_since(last_batch_id)


def high_risk_attrition(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Count the patients remaining after each inclusion criterion of the high-risk cohort."""
    return high_risk.compute_attrition(
        *Sources.of(spark, source).tables(*COHORT_SOURCES)
    )


def high_risk_matched_controls(
    spark: SparkSession, source: SourceSpec, seed: int = 0
) -> DataFrame:
    """Match each high-risk patient to a distinct control of the same sex and birth year."""
    sources = Sources.of(spark, source)
    cases = high_risk.high_risk_ids(*sources.tables(*COHORT_SOURCES))
    return high_risk.match_controls(sources["patients"], cases, seed)


def time_to_elevated_hba1c(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Compare time to elevated HbA1c between pathogenic variant carriers and non-carriers."""
    return high_risk.compute_time_to_elevation(
        *Sources.of(spark, source).tables("lab_results", "variants")
    )
