"""Treatment episodes and changes in lab values around the start of a drug."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.columns import explode_rows
from cohortlake.labs.results import TREND_TESTS, get_dated_results, filter_tests
from cohortlake.operators.ordered import asof_join
from cohortlake.operators.periods import count_open_periods
from cohortlake.operators.relational import union_by_name
from cohortlake.operators.skew import find_heavy_keys
from cohortlake.scratch import materialize


def build_treatment_episodes(supplies: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Merge supplies into episodes per patient and drug, splitting at gaps over ``max_gap_days``.

    Supplies are pre-aggregated to one row per start date, so each window partition is bounded by
    the number of distinct dates, however many records a patient has.
    """
    keys = ["patient_id", "drug"]
    daily_supplies = supplies.groupBy(*keys, "start_date").agg(
        F.max("end_date").alias("end_date"),
        F.count_distinct("end_date").alias("supply_count"),
    )
    window = Window.partitionBy(*keys).orderBy("start_date")
    covered_until = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.datediff("start_date", "covered_until") - 1
    first_new_day = F.greatest("start_date", F.date_add("covered_until", 1))
    return (
        daily_supplies.withColumn("covered_until", covered_until)
        .withColumn("episode", F.count_if(gap_days > max_gap_days).over(window))
        .withColumn(
            "new_days", F.greatest(F.datediff("end_date", first_new_day) + 1, F.lit(0))
        )
        .groupBy(*keys, "episode")
        .agg(
            F.min("start_date").alias("first_day"),
            F.max("end_date").alias("last_day"),
            F.sum("supply_count").alias("supply_count"),
            F.sum("new_days").alias("covered_days"),
        )
        .drop("episode")
    )


def peak_drug_counts(supplies: DataFrame) -> DataFrame:
    """Return each patient's peak count of distinct concurrent drugs and the first day it occurs."""
    episodes = build_treatment_episodes(supplies, max_gap_days=0)
    active_counts = count_open_periods(
        episodes, ["patient_id"], F.col("first_day"), F.col("last_day") + 1
    )
    return active_counts.groupBy("patient_id").agg(
        F.max("open").alias("peak_drug_count"),
        F.min_by("day", F.struct(-F.col("open"), "day")).alias("first_peak_day"),
    )


def compute_lab_response(
    supplies: DataFrame,
    labs: DataFrame,
    tests: Sequence[str] = TREND_TESTS,
    window_days: int = 365,
) -> DataFrame:
    """Compare patients' latest results before and after a drug start, aggregated by drug and test.

    Both results must fall within ``window_days`` of the start. The start day counts as before.
    """
    join_keys = ["patient_id", "test_name"]
    starts = materialize(
        supplies.groupBy("patient_id", "drug").agg(F.min("start_date").alias("start"))
    ).withColumn("test_name", F.explode(F.lit(list(tests))))
    start = F.col("start")
    phases = [
        {"phase": "before", "opens": start - window_days, "closes": start},
        {"phase": "after", "opens": start + 1, "closes": start + window_days},
    ]
    selected_labs = filter_tests(labs, tests, any_case=True)
    results = get_dated_results(selected_labs).select(
        F.col("patient_ref").alias("patient_id"),
        "test_name",
        F.col("collected_at").cast("date").alias("day"),
        "row_seq",
        "test_value",
    )
    lab_keys = selected_labs.select("patient_ref", "test_name").toDF(*join_keys)
    heavy_keys = find_heavy_keys(
        union_by_name([starts.select(*join_keys), lab_keys]), join_keys
    )
    windows = starts.select("*", explode_rows(phases))
    latest_results = asof_join(
        windows, heavy_keys.stage(results), join_keys, "closes", "day", heavy=heavy_keys
    )
    value_by_phase = {
        phase: F.max(F.when(F.col("phase") == phase, F.col("match.test_value"))).alias(
            phase
        )
        for phase in ("before", "after")
    }
    return (
        latest_results.filter(F.col("match.day") >= F.col("opens"))
        .groupBy(*join_keys, "drug")
        .agg(*value_by_phase.values())
        .dropna(subset=list(value_by_phase))
        .groupBy("drug", "test_name")
        .agg(
            F.count("*").alias("patient_count"),
            F.avg("before").alias("mean_before"),
            F.avg("after").alias("mean_after"),
            F.count_if(F.col("after") < F.col("before")).alias("improved_count"),
        )
    )
