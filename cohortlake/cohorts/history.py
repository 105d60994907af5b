"""Build per-patient profiles and event timelines from all sources."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.cohorts.unified import PatientTables, with_patient_id
from cohortlake.functions.dates import DAY_FIRST, MONTH_FIRST, parse_date
from cohortlake.functions.measures import nan_to_null
from cohortlake.genomics.filtering import is_pathogenic
from cohortlake.labs.course import get_latest_panel
from cohortlake.labs.results import HBA1C
from cohortlake.medications.log import normalized_drug_name
from cohortlake.operators.ordered import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from cohortlake.operators.relational import union_by_name
from cohortlake.patients.demographics import REPORTING_DATE, age, patient_attributes
from cohortlake.scratch import materialize


def build_patient_profiles(
    tables: PatientTables, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build one row per registered patient, aggregating each source by patient before the join."""
    hba1c = get_latest_panel(
        tables.labs.withColumnRenamed("patient_id", "patient_ref"), [HBA1C]
    )
    code_counts = tables.diagnoses.groupBy("patient_id").agg(
        F.count_distinct("icd10_code").alias("codes")
    )
    drug_counts = tables.medications.groupBy("patient_id").agg(
        F.count_distinct(normalized_drug_name()).alias("drugs")
    )
    pathogenic_genes = (
        tables.variants.filter(is_pathogenic())
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_set("gene")).alias("genes"))
    )
    joined = patient_attributes(tables.patients)
    for summary in (with_patient_id(hba1c), code_counts, drug_counts, pathogenic_genes):
        joined = joined.join(summary, "patient_id", "left")
    return joined.select(
        "patient_id",
        "site",
        age("born", as_of).alias("age"),
        "sex",
        F.col(HBA1C).alias("latest_hba1c"),
        F.coalesce("codes", F.lit(0)).alias("code_count"),
        F.coalesce("drugs", F.lit(0)).alias("drug_count"),
        F.coalesce("genes", F.array()).alias("pathogenic_genes"),
    )


def union_events(
    patients: DataFrame, diagnoses: DataFrame, labs: DataFrame, medications: DataFrame
) -> DataFrame:
    """Union the four sources as events, keeping rows with a null patient ID or unparseable date."""
    extra_cols = {"lab": [nan_to_null("test_value").alias("test_value"), "test_unit"]}
    if "test_unit" not in labs.columns:
        labs = labs.withColumn("test_unit", F.lit(None).cast("string"))
    event_sources = {
        "admission": (patients, "admission_dt", MONTH_FIRST, "site"),
        "diagnosis": (diagnoses, "diagnosis_date", DAY_FIRST, "icd10_code"),
        "lab": (with_patient_id(labs), "collection_date", MONTH_FIRST, "test_name"),
        "medication": (medications, "medication_date", DAY_FIRST, "medication_name"),
    }
    return union_by_name(
        [
            df.select(
                "patient_id",
                parse_date(date_col, date_formats).alias("event_date"),
                F.lit(event_type).alias("event_type"),
                F.col(detail_col).alias("detail"),
                *extra_cols.get(event_type, []),
            )
            for event_type, (
                df,
                date_col,
                date_formats,
                detail_col,
            ) in event_sources.items()
        ]
    )


def build_timelines(events: DataFrame) -> DataFrame:
    """Number each patient's dated events in order and add the days since the previous event."""
    events = events.drop("test_value", "test_unit")
    # A materialized row ID lets any number of identical events be split across blocks.
    events = materialize(events.withColumn("serial", F.monotonically_increasing_id()))
    ordered = with_running_aggregates(
        events.dropna(subset=["patient_id", "event_date"]),
        ["patient_id"],
        ["event_date", "event_type", F.asc_nulls_last("detail")],
        {"earlier": running_sum(F.lit(1)), "previous_date": running_max("event_date")},
    )
    return ordered.select(
        "patient_id",
        (F.coalesce("earlier", F.lit(0)) + 1).alias("event_no"),
        "event_date",
        "event_type",
        "detail",
        F.datediff("event_date", "previous_date").alias("days_since_previous"),
    )
