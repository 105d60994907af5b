"""Monitoring transformations that work on both streaming and batch DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.dates import parse_date, parse_timestamp
from cohortlake.functions.measures import is_finite
from cohortlake.functions.text import or_unknown
from cohortlake.genomics.filtering import is_pathogenic
from cohortlake.labs.feed import row_validation_rules
from cohortlake.labs.results import is_critical, is_elevated_hba1c, with_limits


def critical_alerts(labs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return one row per critical result, with the direction and value of the breached limit."""
    is_low = F.col("test_value") < F.col("critical_low")
    return (
        with_limits(labs, ranges)
        .filter(is_critical())
        .select(
            "lab_id",
            "patient_ref",
            "test_name",
            "test_value",
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.coalesce(F.when(is_low, F.col("critical_low")), "critical_high").alias(
                "limit_value"
            ),
        )
    )


def daily_series(labs: DataFrame) -> DataFrame:
    """Aggregate lab results by lowercased test name and collection day."""
    finite_value = F.when(is_finite("test_value"), F.col("test_value"))
    keys = {
        "test_name": F.lower("test_name"),
        "collection_day": parse_date("collection_date"),
    }
    return (
        labs.withColumns(keys)
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("result_count"),
            F.count(finite_value).alias("value_count"),
            F.avg(finite_value).alias("mean_value"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )


def weekly_feed_quality(labs: DataFrame, late_after_hours: int = 168) -> DataFrame:
    """Count total, invalid and late-arriving rows per site and week received."""
    week_start = F.next_day(F.date_sub(F.col("received_at").cast("date"), 7), "Monday")
    due_at = parse_timestamp("collection_date") + F.make_dt_interval(
        hours=F.lit(late_after_hours)
    )
    return labs.groupBy(
        or_unknown("site").alias("site"), week_start.alias("week_start")
    ).agg(
        F.count("*").alias("rows_in"),
        *[
            F.count_if(is_invalid).alias(f"{name}s")
            for name, is_invalid in row_validation_rules().items()
        ],
        F.count_if(F.col("received_at") > due_at).alias("late_rows"),
    )


def high_risk_evidence(labs: DataFrame, variants: DataFrame) -> DataFrame:
    """Return patients with elevated HbA1c and a pathogenic variant, and when each first arrived.

    Aggregating over the union keeps one state row per patient; a stream-stream join would have to
    keep every qualifying row in state.
    """

    def select_evidence(df: DataFrame, is_lab: bool) -> DataFrame:
        patient_id = F.col("patient_ref").alias("patient_id")
        return df.select(patient_id, "received_at", F.lit(is_lab).alias("is_lab"))

    is_lab = F.col("is_lab")
    received_at = F.col("received_at")
    lab_at = F.col("first_lab_at")
    variant_at = F.col("first_variant_at")
    qualified_at = F.when(lab_at >= variant_at, lab_at).when(
        lab_at < variant_at, variant_at
    )
    return (
        select_evidence(labs.filter(is_elevated_hba1c()), True)
        .unionByName(select_evidence(variants.filter(is_pathogenic()), False))
        .groupBy("patient_id")
        .agg(
            (F.bool_or(is_lab) & F.bool_or(~is_lab)).alias("has_both"),
            F.min(F.when(is_lab, received_at)).alias("first_lab_at"),
            F.min(F.when(~is_lab, received_at)).alias("first_variant_at"),
        )
        .filter("has_both")
        .select("patient_id", lab_at, variant_at, qualified_at.alias("qualified_at"))
    )
