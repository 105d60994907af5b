"""Lab jobs."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.text import or_unknown
from cohortlake.labs import course, distributions, feed, results, sites
from cohortlake.patients.demographics import (
    REPORTING_DATE,
    age,
    age_group,
    patient_attributes,
)
from cohortlake.scratch import materialize, releasing
from cohortlake.session import run_concurrently
from cohortlake.sources import Lake, LakeSpec, Sources, SourceSpec
from cohortlake.sources.incremental import UpsertTable


def lab_flagged_data(
    spark: SparkSession, source: SourceSpec, missing_flag: str = "normal"
) -> DataFrame:
    """Flag every result as normal, abnormal, critical or unknown against its test's limits."""
    labs, ranges = Sources.of(spark, source).tables("lab_results", "lab_ranges")
    return results.flag_results(labs, ranges, missing_flag)


def lab_trends(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Classify each patient's HbA1c and creatinine trends as worsening, improving or stable."""
    labs = Sources.of(spark, source)["lab_results"]
    return course.compute_series_trends(labs).select(*course.SERIES_KEY, "trend")


def lab_statistics(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Compute the mean, exact median and standard deviation of every test."""
    return distributions.compute_statistics_per_test(
        Sources.of(spark, source)["lab_results"]
    )


def lab_report(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None
) -> DataFrame:
    """Publish the statistics, flagged results and trends, and return the statistics."""
    sources = Sources.of(spark, source)
    zone = Lake.of(spark, lake).consumption
    sources.require("lab_results", "lab_ranges")
    statistics, *_ = run_concurrently(
        spark,
        lambda: zone.write("lab_statistics", lab_statistics(spark, sources)),
        lambda: zone.write("lab_flagged_data", lab_flagged_data(spark, sources)),
        lambda: zone.write("lab_trends", lab_trends(spark, sources)),
    )
    return statistics


def lab_unit_normalization(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Standardize test names and convert each value to its test's reference unit."""
    return results.normalize_units(
        *Sources.of(spark, source).tables("lab_results", "lab_ranges")
    )


def lab_flag_rollup(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Count flags by site, test and month, with subtotals and a grand total."""
    return feed.rollup_flag_counts(lab_flagged_data(spark, source))


def lab_quarantine(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None
) -> DataFrame:
    """Split the feed into valid and quarantined rows, and return the rejection reasons."""
    tables = Sources.of(spark, source).tables("lab_results", "lab_ranges", "patients")
    lake, is_valid = Lake.of(spark, lake), F.size("reasons") == 0
    with releasing(spark, shuffles=False):
        validated = materialize(feed.with_rejection_reasons(*tables))
        quarantined, _ = run_concurrently(
            spark,
            lambda: lake.quarantine.write("lab_results", validated.filter(~is_valid)),
            lambda: lake.refined.write(
                "lab_results", validated.filter(is_valid).drop("reasons")
            ),
        )
    return quarantined.select("row_seq", "lab_id", "patient_ref", "reasons")


def lab_corrections_upsert(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None, batches: int = 2
) -> DataFrame:
    """Upsert the feed into the current results table, deduplicating and applying corrections.

    The feed is merged in ``batches`` separately committed batches. The merge is idempotent,
    so an interrupted job can simply be rerun.
    """
    labs = Sources.of(spark, source)["lab_results"]
    lake = Lake.of(spark, lake)
    results_table = UpsertTable(
        lake.refined, "current_lab_results", labs.schema, ["lab_id"]
    )
    missing_id_table = UpsertTable(
        lake.quarantine, "labs_without_id", labs.schema, ["row_seq"]
    )
    missing_id_table.write(labs.filter(F.col("lab_id").isNull()))
    for batch in feed.split_into_batches(labs, batches):
        feed.merge_corrections(results_table, batch)
    return results_table.read()


def lab_quartiles_by_age_sex(
    spark: SparkSession, source: SourceSpec, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute exact quartiles of each test by sex and age group for registered patients."""
    labs, patients = Sources.of(spark, source).tables("lab_results", "patients")
    strata = patient_attributes(patients).select(
        "patient_id",
        or_unknown("sex").alias("sex"),
        or_unknown(age_group(age("born", as_of))).alias("age_group"),
    )
    return distributions.compute_quartiles_by_stratum(labs, strata)


def lab_outliers(
    spark: SparkSession, source: SourceSpec, spreads: float = 3.0
) -> DataFrame:
    """Find each test's IQR outliers, such as values with a misplaced decimal point."""
    return distributions.find_iqr_outliers(
        Sources.of(spark, source)["lab_results"], spreads
    )


def lab_reference_intervals(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Estimate each test's reference interval from the results, to cross-check ``lab_ranges``."""
    labs, ranges = Sources.of(spark, source).tables("lab_results", "lab_ranges")
    return distributions.estimate_reference_intervals(labs, ranges)


def approx_lab_quantiles(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Estimate the median, quartiles and tail percentiles of every test in a single pass."""
    return distributions.estimate_quantiles(Sources.of(spark, source)["lab_results"])


def lab_trend_slopes(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Compute the annual rate of change of each patient's HbA1c and creatinine."""
    return course.compute_series_slopes(Sources.of(spark, source)["lab_results"])


def latest_lab_panel(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Return the latest HbA1c, creatinine, CRP and bilirubin values, one row per patient."""
    return course.get_latest_panel(Sources.of(spark, source)["lab_results"])


def critical_lab_followup(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Return each critical result with the time and outcome of its follow-up test, if any."""
    return course.find_critical_followups(
        *Sources.of(spark, source).tables("lab_results", "lab_ranges")
    )


def abnormal_lab_episodes(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Find each patient's episodes of consecutive abnormal results and when they resolved."""
    return course.find_abnormal_episodes(
        *Sources.of(spark, source).tables("lab_results", "lab_ranges")
    )


def lab_delta_checks(
    spark: SparkSession, source: SourceSpec, within_days: float = math.inf
) -> DataFrame:
    """Find large changes from a patient's previous result, which may indicate a sample mix-up."""
    labs, ranges = Sources.of(spark, source).tables("lab_results", "lab_ranges")
    return course.run_delta_checks(labs, ranges, within_days)


def lab_range_coverage(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Count the results that match each entry in ``lab_ranges``."""
    return results.compute_range_coverage(
        *Sources.of(spark, source).tables("lab_results", "lab_ranges")
    )


def site_lab_comparison(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Compare each site's test distributions with all other sites, as a check before pooling."""
    labs, ranges = Sources.of(spark, source).tables("lab_results", "lab_ranges")
    return sites.compare_sites(results.normalize_units(labs, ranges, keep=["site"]))
