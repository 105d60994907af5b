"""Patient counts by ICD-10 chapter and category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.diagnoses.chapters import category, with_chapter
from cohortlake.functions.dates import DAY_FIRST, format_date, parse_date
from cohortlake.functions.text import UNKNOWN, or_unknown, strip
from cohortlake.operators.relational import (
    distinct_keys,
    filter_to_matching_keys,
    top_k,
)
from cohortlake.scratch import materialize

TOP_CHAPTERS = 15

# 2^14 buckets give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _drop_null_ids(diagnoses: DataFrame) -> DataFrame:
    return diagnoses.filter(
        F.col("diagnosis_id").isNotNull() & F.col("patient_id").isNotNull()
    )


def get_patient_chapters(
    diagnoses: DataFrame, patients: DataFrame, chapters: DataFrame
) -> DataFrame:
    """Return one row per registered patient and chapter, with its ``first_diagnosed`` date.

    Both sides are aggregated before the join, so each patient contributes at most one row per
    chapter.
    """
    patient_chapters = (
        with_chapter(_drop_null_ids(diagnoses), chapters)
        .groupBy("patient_id", "chapter_name")
        .agg(F.min(parse_date("diagnosis_date", DAY_FIRST)).alias("first_diagnosed"))
    )
    return filter_to_matching_keys(patient_chapters, patients, "patient_id")


def get_top_chapters(
    diagnoses: DataFrame,
    patients: DataFrame,
    chapters: DataFrame,
    k: int = TOP_CHAPTERS,
) -> DataFrame:
    """Return the top ``k`` chapters by distinct registered patients; ``Unknown`` is ranked too."""
    classified_diagnoses = with_chapter(_drop_null_ids(diagnoses), chapters)
    patient_chapters = distinct_keys(classified_diagnoses, "patient_id", "chapter_name")
    counts = (
        filter_to_matching_keys(patient_chapters, patients, "patient_id")
        .groupBy("chapter_name")
        .agg(F.count("*").alias("patient_count"))
    )
    return top_k(counts, "patient_count", "chapter_name", k)


def compute_monthly_incidence(patient_chapters: DataFrame) -> DataFrame:
    """Count new and cumulative patients per chapter and month from :func:`get_patient_chapters`."""
    cumulative_window = Window.partitionBy("chapter_name").orderBy("month")
    return (
        patient_chapters.dropna(subset="first_diagnosed")
        .groupBy("chapter_name", F.trunc("first_diagnosed", "month").alias("month"))
        .agg(F.count("*").alias("new_patients"))
        .withColumn(
            "cumulative_patients", F.sum("new_patients").over(cumulative_window)
        )
    )


def compute_chapter_cooccurrence(patient_chapters: DataFrame) -> DataFrame:
    """Compute chapter co-occurrence counts and lift from :func:`get_patient_chapters`.

    Patients are first aggregated by their set of chapters. Pairs are generated from these sets
    rather than from patient-level rows; set size is bounded by the number of chapters.
    """
    chapter_sets = materialize(
        patient_chapters.filter(F.col("chapter_name") != UNKNOWN)
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_list("chapter_name")).alias("chapters"))
        .groupBy("chapters")
        .count()
    )
    exploded = chapter_sets.select(
        "*", F.posexplode("chapters").alias("index", "chapter_a")
    )
    chapter_totals = exploded.groupBy("chapter_a").agg(F.sum("count"))
    remaining_chapters = F.slice("chapters", F.col("index") + 2, F.size("chapters"))
    total_patients = chapter_sets.select(F.sum("count").cast("double")).scalar()
    lift = F.col("patient_count") * total_patients / F.col("count_a") / F.col("count_b")
    return (
        exploded.withColumn("chapter_b", F.explode(remaining_chapters))
        .groupBy("chapter_a", "chapter_b")
        .agg(F.sum("count").alias("patient_count"))
        .join(chapter_totals.toDF("chapter_a", "count_a"), "chapter_a")
        .join(chapter_totals.toDF("chapter_b", "count_b"), "chapter_b")
        .select(
            "chapter_a",
            "chapter_b",
            "patient_count",
            "count_a",
            "count_b",
            lift.alias("lift"),
        )
    )


def get_top_categories_per_site(diagnoses: DataFrame, k: int = 10) -> DataFrame:
    """Return each site's top ``k`` categories by distinct patient count, ignoring code case."""
    window = Window.partitionBy("site").orderBy(F.desc("patient_count"), "category")
    return (
        diagnoses.withColumn("category", category(F.upper(strip("icd10_code"))))
        .filter(F.col("patient_id").isNotNull() & (F.col("category") != ""))
        .groupBy(or_unknown("site").alias("site"), "category")
        .agg(F.count_distinct("patient_id").alias("patient_count"))
        .select(
            "site",
            F.row_number().over(window).alias("position"),
            "category",
            "patient_count",
        )
        .filter(F.col("position") <= k)
    )


def build_yearly_sketches(diagnoses: DataFrame, chapters: DataFrame) -> DataFrame:
    """Count diagnoses and build a HyperLogLog sketch of patient ids per chapter and year."""
    year = F.substring(format_date(parse_date("diagnosis_date", DAY_FIRST)), 1, 4)
    return (
        with_chapter(_drop_null_ids(diagnoses), chapters)
        .groupBy("chapter_name", F.coalesce(year, F.lit("undated")).alias("period"))
        .agg(
            F.count("*").alias("diagnosis_count"),
            F.hll_sketch_agg(F.xxhash64("patient_id"), _HLL_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per chapter and period from sketches, with an ``all`` rollup."""
    overall = sketches.groupBy("chapter_name", F.lit("all").alias("period")).agg(
        F.sum("diagnosis_count").alias("diagnosis_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    combined = sketches.unionByName(overall)
    return combined.withColumn(
        "patient_estimate", F.hll_sketch_estimate("sketch")
    ).drop("sketch")
