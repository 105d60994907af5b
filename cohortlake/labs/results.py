"""Filtering, reference range checks and unit normalization for lab results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import column, literal_map
from cohortlake.functions.dates import parse_timestamp
from cohortlake.functions.measures import exceeds, is_finite, is_outside, nan_to_null
from cohortlake.functions.text import normalize_label
from cohortlake.operators.joins import lookup_join

HBA1C = "hba1c"
HBA1C_LIMIT = 7.0
TREND_TESTS = ("hba1c", "creatinine")
PANEL_TESTS = ("hba1c", "creatinine", "crp", "bilirubin")
FLAGS = ("normal", "abnormal", "critical", "unknown")
LIMITS = ("normal_low", "normal_high", "critical_low", "critical_high")

# Conversion factors from mass concentration units to mg/L.
_MG_PER_LITRE = {"g/dl": 10_000, "g/l": 1_000, "mg/dl": 10, "mg/l": 1}


def is_hba1c() -> Column:
    """Check whether a row is an HbA1c result (case-insensitive)."""
    return F.lower("test_name") == HBA1C


def is_elevated_hba1c(limit: float = HBA1C_LIMIT) -> Column:
    """Check whether a row is an HbA1c result strictly above the limit."""
    return is_hba1c() & exceeds("test_value", limit)


def is_critical(value: Column | str = "test_value") -> Column:
    """Check whether a value is strictly outside the critical limits from :func:`with_limits`."""
    return is_outside(value, "critical_low", "critical_high")


def is_abnormal() -> Column:
    """Check whether a result is strictly outside the normal limits from :func:`with_limits`."""
    return is_outside("test_value", "normal_low", "normal_high")


def filter_tests(
    labs: DataFrame, tests: Sequence[str], any_case: bool = False
) -> DataFrame:
    """Filter to the given tests. ``any_case`` lowercases names first; they are never trimmed."""
    if any_case:
        labs = labs.withColumn("test_name", F.lower("test_name"))
    return labs.filter(F.col("test_name").isin(*tests))


def get_dated_results(labs: DataFrame) -> DataFrame:
    """Return rows with a patient, a finite value and a valid date, parsed into ``collected_at``."""
    return (
        labs.filter(F.col("patient_ref").isNotNull() & is_finite("test_value"))
        .withColumn("collected_at", parse_timestamp("collection_date"))
        .filter(F.col("collected_at").isNotNull())
    )


def with_limits(labs: DataFrame, ranges: DataFrame, how: str = "inner") -> DataFrame:
    """Add the normal and critical limits by joining on the exact test name."""
    return lookup_join(labs, ranges.select("test_name", *LIMITS), ["test_name"], how)


def flag_results(
    labs: DataFrame, ranges: DataFrame, missing_flag: str = "normal"
) -> DataFrame:
    """Parse ``collection_date`` and add ``flag``: unknown, critical, abnormal or normal.

    A missing value for a known test violates no limit, so it is flagged as normal by default.
    Pass a different ``missing_flag`` to distinguish these rows.
    """
    flag = (
        F.when(F.col("critical_low").isNull(), "unknown")
        .when(F.col("test_value").isNull(), missing_flag)
        .when(is_critical(), "critical")
        .when(is_abnormal(), "abnormal")
        .otherwise("normal")
    )
    parsed = labs.withColumns(
        {
            "test_value": nan_to_null("test_value"),
            "collection_date": parse_timestamp("collection_date"),
        }
    )
    return with_limits(parsed, ranges, "left").select(
        *map(column, labs.columns), flag.alias("flag")
    )


def normalize_units(
    labs: DataFrame, ranges: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Standardize test names and convert each value to its test's reference unit.

    ``status`` records how the value was derived, or why it is null. ``keep`` adds input columns.
    """
    standardized = labs.withColumn("test_name", normalize_label("test_name"))
    units = ranges.select("test_name", "unit", F.lit(True).alias("is_listed"))
    conversion_factors = literal_map(_MG_PER_LITRE)
    source_unit = F.col("given")
    target_unit = F.col("listed")
    value = F.col("test_value")
    converted = (
        value * conversion_factors[source_unit] / conversion_factors[target_unit]
    )
    status = (
        F.when(F.col("is_listed").isNull(), "unknown_test")
        .when(value.isNull() | ~is_finite(value), "no_value")
        .when(source_unit.isNull() | target_unit.isNull(), "no_unit")
        .when(source_unit == target_unit, "same")
        .when(converted.isNotNull(), "converted")
        .otherwise("unconvertible")
    )
    normalized_value = F.when(F.col("status") == "same", value).when(
        F.col("status") == "converted", converted
    )
    return (
        lookup_join(
            standardized,
            units.withColumn("listed", normalize_label("unit")),
            ["test_name"],
        )
        .withColumn("given", normalize_label("test_unit"))
        .withColumn("status", status)
        .withColumn("value", normalized_value)
        .select("row_seq", "patient_ref", "test_name", "unit", "value", "status", *keep)
    )


def compute_range_coverage(labs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the results for every test in ``ranges``, joining on the exact test name."""
    counts = labs.groupBy("test_name").agg(F.count("*").alias("result_count"))
    return ranges.join(counts, "test_name", "left").fillna({"result_count": 0})
