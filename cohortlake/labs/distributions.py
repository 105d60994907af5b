"""Distribution statistics and outlier detection for each lab test."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.measures import is_finite
from cohortlake.operators.joins import lookup_join, salted_join
from cohortlake.operators.quantiles import MEDIAN, OUTER_QUARTILES, QUARTILES, describe
from cohortlake.scratch import materialize, cache_or_materialize

QUANTILE_LEVELS = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Values within this margin of an IQR fence are not outliers; it absorbs quartile rounding errors.
_FENCE_MARGIN = 1e-6
# The z-score that bounds the central 95% of a normal distribution.
_Z_SCORE_95 = 1.96


def _filter_valid_measurements(labs: DataFrame) -> DataFrame:
    return labs.filter(F.col("test_name").isNotNull() & is_finite("test_value"))


def compute_statistics_per_test(labs: DataFrame) -> DataFrame:
    """Compute the mean, exact median and sample standard deviation per raw test name."""
    stats = describe(labs, ["test_name"], "test_value", MEDIAN)
    return stats.select("test_name", "mean", "median", "std")


def estimate_quantiles(labs: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles per test with a fixed-size sketch; rank error is about ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "test_value", list(QUANTILE_LEVELS.values()), accuracy
    )
    quantile_columns = {
        name: F.col("estimates")[index] for index, name in enumerate(QUANTILE_LEVELS)
    }
    return (
        _filter_valid_measurements(labs)
        .groupBy("test_name")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .withColumns(quantile_columns)
        .drop("estimates")
    )


def compute_quartiles_by_stratum(labs: DataFrame, strata: DataFrame) -> DataFrame:
    """Compute exact quartiles per test and stratum. ``strata`` has one row per ``patient_id``."""
    group_keys = [
        "test_name",
        *[name for name in strata.columns if name != "patient_id"],
    ]
    measurements = _filter_valid_measurements(labs).select(
        F.col("patient_ref").alias("patient_id"), "test_name", "test_value"
    )
    stratified = salted_join(
        measurements.dropna(subset="patient_id"), strata, ["patient_id"], "inner"
    )
    return describe(stratified, group_keys, "test_value", QUARTILES).drop("mean", "std")


def find_iqr_outliers(labs: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return results more than ``iqr_multiplier`` IQRs outside their test's quartiles."""
    measurements = _filter_valid_measurements(labs).select(
        "row_seq", "patient_ref", "test_name", "test_value"
    )
    quartiles = describe(measurements, ["test_name"], "test_value", OUTER_QUARTILES)
    value = F.col("test_value")
    p25 = F.col("p25")
    p75 = F.col("p75")
    fence_offset = iqr_multiplier * (p75 - p25)
    side = F.when(value < p25 - fence_offset - _FENCE_MARGIN, "low").when(
        value > p75 + fence_offset + _FENCE_MARGIN, "high"
    )
    quartile_lookup = cache_or_materialize(quartiles.select("test_name", p25, p75))
    return (
        lookup_join(measurements, quartile_lookup, ["test_name"], "inner")
        .select(*measurements.columns, p25, p75, side.alias("side"))
        .dropna(subset="side")
    )


def estimate_reference_intervals(
    labs: DataFrame, ranges: DataFrame, max_z_score: float = 3.0
) -> DataFrame:
    """Estimate each known test's reference interval by sigma clipping until no outliers remain.

    The results are read once. Each iteration then works on the counts of distinct values and only
    narrows each test's bounds. Sums are centered on the median, which keeps them numerically
    stable however extreme the dropped values were.
    """
    measurements = lookup_join(
        _filter_valid_measurements(labs),
        ranges.select("test_name"),
        ["test_name"],
        "left_semi",
    )
    counts = materialize(measurements.groupBy("test_name", "test_value").count())
    state = cache_or_materialize(
        describe(counts, ["test_name"], "test_value", MEDIAN, weight="count")
        .filter(F.col("value_count") >= 2)
        .withColumns(
            {"low": F.lit(-math.inf), "high": F.lit(math.inf), "rounds": F.lit(0)}
        )
    )
    while True:
        state = cache_or_materialize(_trim_outliers_once(counts, state, max_z_score))
        if state.filter("dropped_any").isEmpty():
            break
    margin = _Z_SCORE_95 * F.col("std")
    return state.select(
        "test_name",
        "rounds",
        "kept_count",
        (F.col("value_count") - F.col("kept_count")).alias("dropped_count"),
        "mean",
        "std",
        (F.col("mean") - margin).alias("interval_low"),
        (F.col("mean") + margin).alias("interval_high"),
    )


def _trim_outliers_once(
    counts: DataFrame, state: DataFrame, max_z_score: float
) -> DataFrame:
    state_columns = ["test_name", "value_count", "median", "low", "high", "rounds"]
    value, count = F.col("test_value"), F.col("count")
    offset = value - F.col("median")
    kept_count = F.sum(count)
    offset_sum = F.sum(count * offset)
    sum_of_squares = (
        F.sum(count * offset * offset) - offset_sum * offset_sum / kept_count
    )
    max_deviation = max_z_score * F.col("std")
    low = F.col("mean") - max_deviation
    high = F.col("mean") + max_deviation
    has_outliers = is_finite(max_deviation) & (
        (F.col("least") < low) | (F.col("greatest") > high)
    )
    return (
        lookup_join(counts, state.select(*state_columns), ["test_name"], "inner")
        .filter(value.between(F.col("low"), F.col("high")))
        .groupBy(*state_columns)
        .agg(
            kept_count.alias("kept_count"),
            (F.col("median") + offset_sum / kept_count).alias("mean"),
            F.sqrt(
                F.try_divide(F.greatest(sum_of_squares, F.lit(0.0)), kept_count - 1)
            ).alias("std"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        .withColumns(
            {
                "dropped_any": has_outliers,
                "rounds": F.col("rounds") + F.when(has_outliers, 1).otherwise(0),
                "low": F.greatest("low", F.when(has_outliers, low)),
                "high": F.least("high", F.when(has_outliers, high)),
            }
        )
    )
