"""Compare a cohort's demographic and clinical traits with those of other registered patients."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.cohorts.unified import PatientTables
from cohortlake.functions.columns import explode_rows
from cohortlake.functions.text import null_if_empty, or_unknown, strip
from cohortlake.genomics.filtering import is_pathogenic
from cohortlake.medications.log import normalized_drug_name
from cohortlake.operators.joins import salted_join
from cohortlake.operators.relational import union_by_name
from cohortlake.patients.demographics import (
    REPORTING_DATE,
    age,
    age_group,
    patient_attributes,
)
from cohortlake.scratch import materialize, releasing
from cohortlake.session import run_concurrently


def characterize_cohort(
    tables: PatientTables, cohort: DataFrame, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count patients per ``kind`` and ``trait``, split by whether their ID is in ``cohort``.

    The kinds are ``sex``, ``site``, ``age_group``, ``diagnosis`` (by category), ``drug`` and
    ``gene`` (with a pathogenic call). Each patient is counted once per trait. ``std_difference``
    is the standardized mean difference: the difference in proportions divided by the pooled
    standard deviation. It does not grow with group size, and values above 0.1 are commonly taken
    to indicate imbalance. It is null when the variance is zero, and an empty group's share is null.
    """
    spark = cohort.sparkSession
    in_cohort = F.col("in_cohort")
    members = (
        cohort.select("patient_id").distinct().withColumn("in_cohort", F.lit(True))
    )
    registered = patient_attributes(tables.patients).join(members, "patient_id", "left")
    group_filters = {"cohort_count": in_cohort, "other_count": ~in_cohort}
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in group_filters.items()
    ]
    with releasing(spark, shuffles=False) as retain:
        patients, clinical_traits = run_concurrently(
            spark,
            lambda: materialize(registered.fillna(False)),
            lambda: materialize(_get_clinical_traits(tables)),
        )
        membership = patients.select("patient_id", in_cohort)
        matched = salted_join(clinical_traits, membership, ["patient_id"], "inner")
        traits = union_by_name(
            [patients.select(in_cohort, _explode_demographics(as_of)), matched]
        )
        trait_counts = retain(traits.groupBy("kind", "trait").agg(*count_exprs))
        group_sizes = patients.agg(*count_exprs).first()

    p, q = (F.try_divide(name, F.lit(group_sizes[name])) for name in group_filters)
    std_diff = F.try_divide(p - q, F.sqrt((p * (1 - p) + q * (1 - q)) / 2))
    return trait_counts.withColumns(
        {"cohort_share": p, "other_share": q, "std_difference": std_diff}
    )


def _explode_demographics(as_of: date) -> Column:
    traits = {"sex": "sex", "site": "site", "age_group": age_group(age("born", as_of))}
    return explode_rows(
        {"kind": kind, "trait": or_unknown(trait)} for kind, trait in traits.items()
    )


def _get_clinical_traits(tables: PatientTables) -> DataFrame:
    def select_trait(df: DataFrame, kind: str, trait: Column) -> DataFrame:
        return df.select("patient_id", F.lit(kind).alias("kind"), trait.alias("trait"))

    icd10_category = null_if_empty(F.substring(F.upper(strip("icd10_code")), 1, 3))
    trait_dfs = [
        select_trait(tables.diagnoses, "diagnosis", icd10_category),
        select_trait(tables.medications, "drug", normalized_drug_name()),
        select_trait(tables.variants.filter(is_pathogenic()), "gene", F.col("gene")),
    ]
    return union_by_name(trait_dfs).dropna().distinct()
