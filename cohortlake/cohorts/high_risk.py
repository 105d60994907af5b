"""The high-risk cohort: registered patients with an elevated HbA1c and a pathogenic variant."""

import operator
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.cohorts.unified import with_patient_id
from cohortlake.functions.columns import explode_rows
from cohortlake.genomics.filtering import VariantFilter, is_pathogenic
from cohortlake.labs.results import (
    HBA1C_LIMIT,
    get_dated_results,
    is_elevated_hba1c,
    is_hba1c,
)
from cohortlake.operators.ordered import with_row_number
from cohortlake.operators.relational import (
    distinct_keys,
    filter_to_matching_keys,
    union_by_name,
)
from cohortlake.patients.demographics import patient_attributes
from cohortlake.scratch import materialize


def high_risk_ids(
    patients: DataFrame,
    labs: DataFrame,
    variants: DataFrame,
    hba1c_limit: float = HBA1C_LIMIT,
) -> DataFrame:
    """Return the patient IDs in the high-risk cohort, ignoring allele frequency and read depth.

    Each source is deduplicated by ID map-side and shuffled once.
    """
    cohort = distinct_keys(patients, "patient_id")
    for qualifying_df in (
        labs.filter(is_elevated_hba1c(hba1c_limit)),
        variants.filter(is_pathogenic()),
    ):
        cohort = filter_to_matching_keys(
            cohort, with_patient_id(qualifying_df), "patient_id"
        )
    return cohort


def compute_attrition(
    patients: DataFrame, labs: DataFrame, variants: DataFrame
) -> DataFrame:
    """Count the patients retained and excluded by each successive inclusion criterion."""
    has_record = F.lit(True)
    source_criteria = [
        (patients, {"registered": has_record}),
        (
            labs.filter(is_hba1c()),
            {"hba1c_tested": has_record, "hba1c_elevated": is_elevated_hba1c()},
        ),
        (
            variants,
            {
                "sequenced": has_record,
                "pathogenic": is_pathogenic(),
                "confident": VariantFilter().passes(variants),
            },
        ),
    ]
    criteria = [name for _, conditions in source_criteria for name in conditions]
    flagged_dfs = [
        with_patient_id(df).withColumns(conditions).select("patient_id", *conditions)
        for df, conditions in source_criteria
    ]
    remaining_counts = [
        F.count_if(cond) for cond in accumulate(map(F.col, criteria), operator.and_)
    ]
    steps = explode_rows(
        {
            "step": index + 1,
            "criterion": name,
            "patient_count": remaining_counts[index],
            "removed_count": remaining_counts[max(index - 1, 0)]
            - remaining_counts[index],
        }
        for index, name in enumerate(criteria)
    )
    return (
        union_by_name(flagged_dfs)
        .filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(*[F.bool_or(name).alias(name) for name in criteria])
        .select(steps)
    )


def match_controls(patients: DataFrame, cases: DataFrame, seed: int = 0) -> DataFrame:
    """Match each case to a control of the same sex and birth year, without replacement.

    Within each stratum, cases and controls are ranked by a seeded hash of their IDs and matched
    by rank. This gives a random but reproducible matching without enumerating candidate pairs.
    """
    strata_cols = ["sex", "birth_year"]
    population = materialize(
        patient_attributes(patients)
        .join(cases.withColumn("is_case", F.lit(True)), "patient_id", "left")
        .select("patient_id", "sex", F.year("born").alias("birth_year"), "is_case")
        .fillna(False)
    )
    sort_keys = [F.xxhash64(F.lit(seed), "patient_id"), "patient_id"]
    ranked = with_row_number(
        population, [*strata_cols, "is_case"], sort_keys, "position"
    )
    is_case = F.col("is_case")
    patient_id = F.col("patient_id")
    is_control = ~is_case & F.col("sex").isNotNull() & F.col("birth_year").isNotNull()
    return (
        ranked.groupBy(*strata_cols, "position")
        .agg(
            F.max(F.when(is_case, patient_id)).alias("patient_id"),
            F.max(F.when(is_control, patient_id)).alias("control_id"),
        )
        .dropna(subset="patient_id")
        .select("patient_id", *strata_cols, "control_id")
    )


def compute_time_to_elevation(labs: DataFrame, variants: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of time to elevated HbA1c, by pathogenic variant carrier status.

    Only sequenced patients are included. Follow-up starts on the first day with HbA1c results,
    none of which may be elevated. It ends at the first elevated result or is censored at the last
    result. Returns one row per group and follow-up day with an elevation.
    """
    collection_date = F.col("collected_at").cast("date")
    carrier_status = variants.groupBy("patient_ref").agg(
        (F.count_if(is_pathogenic()) > 0).alias("is_carrier")
    )
    follow_up_days = F.datediff(F.coalesce("elevated_on", "last_day"), "first_day")
    group_window = Window.partitionBy("is_carrier")
    conditional_survival = 1 - F.col("elevated_count") / F.col("at_risk")
    return (
        get_dated_results(labs.filter(is_hba1c()))
        .groupBy("patient_ref")
        .agg(
            F.min(collection_date).alias("first_day"),
            F.max(collection_date).alias("last_day"),
            F.min(F.when(is_elevated_hba1c(), collection_date)).alias("elevated_on"),
        )
        .filter(follow_up_days > 0)
        .join(carrier_status, "patient_ref")
        .groupBy("is_carrier", follow_up_days.alias("days"))
        .agg(
            F.count("*").alias("leaving"),
            F.count("elevated_on").alias("elevated_count"),
        )
        .withColumn(
            "at_risk", F.sum("leaving").over(group_window.orderBy(F.desc("days")))
        )
        .withColumn(
            "free_share",
            F.product(conditional_survival).over(group_window.orderBy("days")),
        )
        .filter(F.col("elevated_count") > 0)
        .select("is_carrier", "days", "at_risk", "elevated_count", "free_share")
    )
