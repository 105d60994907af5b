"""Time-series analysis of each patient's lab results."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.dates import parse_timestamp
from cohortlake.functions.measures import nan_to_null
from cohortlake.labs.feed import get_latest_results
from cohortlake.labs.results import (
    PANEL_TESTS,
    TREND_TESTS,
    get_dated_results,
    is_abnormal,
    is_critical,
    filter_tests,
    normalize_units,
    with_limits,
)
from cohortlake.operators.ordered import (
    asof_join,
    with_row_number,
    running_max,
    running_sum,
    with_running_aggregates,
)
from cohortlake.operators.skew import HeavyKeys, find_heavy_keys
from cohortlake.scratch import materialize

SERIES_KEY = ("patient_ref", "test_name")

# Prevents unit conversion rounding errors from flagging a delta exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


def compute_series_trends(
    labs: DataFrame, tests: Sequence[str] = TREND_TESTS
) -> DataFrame:
    """Compare the first and last value of each patient's series; undated rows sort last.

    Only the endpoints of a series are kept, so this also runs on a stream with constant state.
    """
    collected_at = F.col("collected_at")
    observation = F.struct(
        collected_at.isNull().alias("is_undated"),
        collected_at,
        "row_seq",
        nan_to_null("test_value").alias("value"),
    )
    earliest = F.col("earliest_value")
    latest = F.col("latest_value")
    trend = (
        F.when(F.col("result_count") < 2, "insufficient_data")
        .when(latest > earliest, "worsening")
        .when(latest < earliest, "improving")
        .otherwise("stable")
    )
    return (
        filter_tests(labs, tests)
        .filter(F.col("patient_ref").isNotNull())
        .withColumn("collected_at", parse_timestamp("collection_date"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("result_count"),
            F.min(observation)["value"].alias("earliest_value"),
            F.max(observation)["value"].alias("latest_value"),
        )
        .withColumn("trend", trend)
    )


def compute_series_slopes(
    labs: DataFrame, tests: Sequence[str] = TREND_TESTS
) -> DataFrame:
    """Compute the annual least-squares slope of each series with results on two or more days."""
    return (
        get_dated_results(filter_tests(labs, tests))
        .withColumn("day", F.col("collected_at").cast("date"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("result_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            (365 * F.regr_slope("test_value", F.unix_date("day"))).alias(
                "slope_per_year"
            ),
        )
        .filter(F.col("first_date") < F.col("last_date"))
    )


def get_latest_panel(labs: DataFrame, tests: Sequence[str] = PANEL_TESTS) -> DataFrame:
    """Return one row per patient, with the latest value of each test pivoted into a column."""
    observation = F.struct("collected_at", "row_seq", "test_value")
    latest_values = [
        F.max(F.when(F.col("test_name") == test, observation))["test_value"].alias(test)
        for test in tests
    ]
    return (
        get_dated_results(filter_tests(labs, tests, any_case=True))
        .groupBy("patient_ref")
        .agg(*latest_values, F.max("collected_at").alias("last_collected_at"))
    )


def _prepare_series_results(
    labs: DataFrame, ranges: DataFrame, derived_column: Column
) -> tuple[DataFrame, HeavyKeys]:
    """Return dated results of known tests with a limit-derived column, and their heavy keys."""
    heavy_keys = find_heavy_keys(labs.select(*SERIES_KEY).dropna(), SERIES_KEY)
    results = with_limits(get_dated_results(labs), ranges).select(
        *SERIES_KEY, "collected_at", "row_seq", "test_value", derived_column
    )
    return heavy_keys.stage(results), heavy_keys


def find_critical_followups(labs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each critical result to the next strictly later result in its series, if any."""
    results, heavy_keys = _prepare_series_results(
        labs, ranges, is_critical().alias("is_critical")
    )
    critical = results.filter("is_critical")
    time_column = "collected_at"
    followups = asof_join(
        critical,
        results,
        SERIES_KEY,
        time_column,
        time_column,
        forward=True,
        strict=True,
        heavy=heavy_keys,
    )
    outcome = (
        F.when(F.col("match").isNull(), "none")
        .when(F.col("match.is_critical"), "still_critical")
        .otherwise("cleared")
    )
    return followups.select(
        "row_seq",
        *SERIES_KEY,
        "test_value",
        "collected_at",
        F.col("match.collected_at").alias("followup_at"),
        F.col("match.test_value").alias("followup_value"),
        outcome.alias("outcome"),
    )


def run_delta_checks(
    labs: DataFrame, ranges: DataFrame, within_days: float = math.inf
) -> DataFrame:
    """Return results that differ from the previous one by more than the normal range's width.

    Only the latest version of each result is used. Values are compared in the test's reference
    unit: those without a unit are assumed to use it, and unconvertible ones are skipped. The
    lookback to the previous result is unbounded unless ``within_days`` is set.
    """
    extra_columns = ["test_value", "collection_date"]
    value = F.when(F.col("status") == "no_unit", F.col("test_value")).otherwise(
        F.col("value")
    )
    converted = normalize_units(
        get_latest_results(labs), ranges, extra_columns
    ).withColumn("test_value", value)
    range_width = (
        F.col("normal_high") - F.col("normal_low") + _ROUNDING_TOLERANCE
    ).alias("width")
    normalized = materialize(converted.select("row_seq", *SERIES_KEY, *extra_columns))
    results, heavy_keys = _prepare_series_results(normalized, ranges, range_width)
    order_by = ["collected_at", "row_seq"]
    aggregates = {"previous": running_max(F.struct(*order_by, "test_value"))}
    return (
        with_running_aggregates(results, SERIES_KEY, order_by, aggregates, heavy_keys)
        .filter(F.datediff("collected_at", "previous.collected_at") <= within_days)
        .filter(
            F.abs(F.col("test_value") - F.col("previous.test_value")) > F.col("width")
        )
        .select(
            "row_seq",
            *SERIES_KEY,
            "test_value",
            "collected_at",
            F.col("previous.collected_at").alias("previous_at"),
            F.col("previous.test_value").alias("previous_value"),
        )
    )


def find_abnormal_episodes(labs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Find episodes of consecutive abnormal results in each series, and when each resolved.

    Uses gaps-and-islands grouping: an episode's rows and the normal result that ends it share
    the same count of preceding normal results, so that count serves as the grouping key.
    """
    results, heavy_keys = _prepare_series_results(
        labs, ranges, is_abnormal().alias("is_abnormal")
    )
    abnormal = F.col("is_abnormal")
    collected_at = F.col("collected_at")
    value = F.col("test_value")
    aggregates = {"run": running_sum((~abnormal).cast("int"))}
    episodes = (
        with_running_aggregates(
            results, SERIES_KEY, [collected_at, "row_seq"], aggregates, heavy_keys
        )
        .groupBy(*SERIES_KEY, F.coalesce("run", F.lit(0)).alias("run"))
        .agg(
            F.min(collected_at).alias("started_at"),
            F.max(F.when(abnormal, collected_at)).alias("ended_at"),
            F.count_if(abnormal).alias("result_count"),
            F.min(F.when(abnormal, value)).alias("min_value"),
            F.max(F.when(abnormal, value)).alias("max_value"),
            F.max(F.when(~abnormal, collected_at)).alias("resolved_at"),
        )
        .filter(F.col("result_count") > 0)
    )
    detail_columns = episodes.drop(*SERIES_KEY, "run").columns
    numbered = with_row_number(
        heavy_keys.stage(episodes), SERIES_KEY, ["run"], "episode_no", heavy_keys
    )
    return numbered.select(*SERIES_KEY, "episode_no", *detail_columns)
