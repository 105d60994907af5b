"""Sequence symmetry analysis: the ratio of diagnosis onsets after a drug start to those before it.

Trends in prescribing and coding would bias the crude ratio, so it is divided by the background
ratio over all start-onset pairs, regardless of patient (Hallas, "Evidence of depression
provoked by cardiovascular medication", 1996).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import explode_rows
from cohortlake.functions.dates import DAY_FIRST, parse_date
from cohortlake.functions.text import null_if_empty, strip
from cohortlake.operators.joins import fan_out_join
from cohortlake.operators.ordered import running_sum, with_running_aggregates
from cohortlake.operators.relational import union_by_name
from cohortlake.scratch import materialize

_PAIR_KEYS = ["drug", "category"]


def compute_sequence_ratios(
    supplies: DataFrame, diagnoses: DataFrame, window_days: int = 365
) -> DataFrame:
    """Compute crude, background and adjusted sequence ratios per drug and diagnosis category.

    Onsets are counted within ``window_days`` before and after the drug start.
    """
    category = F.substring(F.upper(null_if_empty(strip("icd10_code"))), 1, 3).alias(
        "category"
    )
    starts = _first_event_dates(supplies, F.col("drug"), F.col("start_date"))
    onsets = _first_event_dates(
        diagnoses, category, parse_date("diagnosis_date", DAY_FIRST)
    )
    lag_days = F.col("onset") - F.col("day")
    observed = materialize(
        fan_out_join(
            [starts, onsets.withColumnRenamed("day", "onset")], ["patient_id"], "inner"
        )
        .filter(F.abs(lag_days).between(1, window_days))
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.count_if(lag_days > 0).alias("after_count"),
            F.count_if(lag_days < 0).alias("before_count"),
        )
    )
    return (
        observed.withColumn(
            "crude_ratio", _smoothed_ratio(F.col("after_count"), F.col("before_count"))
        )
        .join(
            _compute_background_ratio(
                observed.select(*_PAIR_KEYS), starts, onsets, window_days
            ),
            _PAIR_KEYS,
        )
        .withColumn("adjusted_ratio", F.col("crude_ratio") / F.col("background_ratio"))
    )


def _first_event_dates(
    events: DataFrame, event_type: Column, event_date: Column
) -> DataFrame:
    first_events = events.groupBy("patient_id", event_type).agg(
        F.unix_date(F.min(event_date)).alias("day")
    )
    return materialize(first_events).dropna()


def _smoothed_ratio(after_count: Column, before_count: Column) -> Column:
    return (after_count + 0.5) / (before_count + 0.5)


def _compute_background_ratio(
    pairs: DataFrame, starts: DataFrame, onsets: DataFrame, window_days: int
) -> DataFrame:
    """Compute the ratio over all start-onset pairs from daily counts, avoiding a cross join.

    In a sweep line over dates, each onset enters and leaves the window after the current day, then
    the window before it. Running sums of these deltas give both window counts on every start day.
    """
    day, count = F.col("day"), F.col("count")
    deltas = [
        {"day": day - window_days, "after": count, "before": 0},
        {"day": day, "after": -count, "before": 0},
        {"day": day + 1, "after": 0, "before": count},
        {"day": day + window_days + 1, "after": 0, "before": -count},
    ]
    daily_starts = starts.groupBy("drug", "day").agg(
        F.count("*").cast("double").alias("starts")
    )
    events = union_by_name(
        [
            onsets.groupBy("category", "day")
            .count()
            .select("category", explode_rows(deltas)),
            fan_out_join([pairs, materialize(daily_starts)], ["drug"], "inner"),
        ]
    )
    window_counts = {
        f"onsets_{side}": running_sum(side) for side in ("after", "before")
    }
    running_totals = with_running_aggregates(
        events, ["category"], ["day", "drug"], window_counts
    )
    pair_counts = [
        F.sum(F.col("starts") * F.coalesce(name, F.lit(0))) for name in window_counts
    ]
    ratio = _smoothed_ratio(*pair_counts).alias("background_ratio")
    return running_totals.dropna(subset="drug").groupBy(*_PAIR_KEYS).agg(ratio)
