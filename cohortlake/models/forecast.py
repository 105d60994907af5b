"""Forecast a patient's next HbA1c from earlier results."""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.labs.results import get_dated_results, is_hba1c
from cohortlake.scratch import materialize
from cohortlake.sources import Zone

CUTOFF = date(2025, 7, 1)
PLAUSIBLE_HBA1C = (2.0, 20.0)
MIN_TRAINING_EXAMPLES = 30

# Training examples come from backtest cutoffs this many days before the forecast cutoff.
_BACKTEST_OFFSET_DAYS = (180, 360, 540)
_FEATURES = ("latest_value", "mean_value", "recent_mean", "thinness", "thin_mean")
_RECENCY_DAYS = 365.0
_MODEL_NAME = "next_hba1c"


def build_history_features(labs: DataFrame, cutoff: date) -> DataFrame:
    """Return history features and the next result per patient and forecast or backtest cutoff.

    Backtest rows exclude results on or after the forecast ``cutoff`` to avoid leakage.
    """
    cutoff_dates = [
        cutoff - timedelta(days=offset) for offset in (0, *_BACKTEST_OFFSET_DAYS)
    ]
    cutoffs = F.lit([day.isoformat() for day in cutoff_dates]).cast("array<date>")
    day = F.col("day")
    value = F.col("test_value")
    is_forecast_cutoff = F.col("cutoff") == cutoffs[0]
    is_before_cutoff = day < F.col("cutoff")
    observation = F.struct("collected_at", "row_seq", "test_value")
    weight = F.when(
        is_before_cutoff, (1 + F.datediff("cutoff", day) / _RECENCY_DAYS) ** -2
    )
    return (
        get_dated_results(labs.filter(is_hba1c() & value.between(*PLAUSIBLE_HBA1C)))
        .withColumn("day", F.col("collected_at").cast("date"))
        .withColumn("cutoff", F.explode(cutoffs))
        .filter(is_forecast_cutoff | (day < cutoffs[0]))
        .groupBy("patient_ref", "cutoff")
        .agg(
            F.max(F.when(is_before_cutoff, observation))["test_value"].alias(
                "latest_value"
            ),
            F.min(F.when(~is_before_cutoff, observation))["test_value"].alias("actual"),
            F.avg(F.when(is_before_cutoff, value)).alias("mean_value"),
            (F.sum(weight * value) / F.sum(weight)).alias("recent_mean"),
            F.try_divide(F.lit(1), F.count_if(is_before_cutoff)).alias("thinness"),
        )
        .dropna(subset="latest_value")
        .withColumns(
            {
                "thin_mean": F.col("thinness") * F.col("mean_value"),
                "is_real": is_forecast_cutoff,
            }
        )
    )


def forecast_next(labs: DataFrame, zone: Zone, cutoff: date = CUTOFF) -> DataFrame:
    """Return the forecast and actual value of each patient's first HbA1c on or after the cutoff.

    The model is saved with a report of its RMSE and that of a last-value baseline. With too few
    training examples, the baseline is saved instead and the report records the fallback.
    """
    is_training_row = ~F.col("is_real") & F.col("actual").isNotNull()
    features = materialize(build_history_features(labs, cutoff))
    scoring_rows = features.filter("is_real")
    use_fallback = features.filter(is_training_row).count() < MIN_TRAINING_EXAMPLES
    if use_fallback:
        stages = [
            SQLTransformer(statement="SELECT *, latest_value AS forecast FROM __THIS__")
        ]
    else:
        stages = [
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            LinearRegression(
                labelCol="actual", predictionCol="forecast", regParam=0.02
            ),
        ]
    model = Pipeline(stages=stages).fit(features.filter(is_training_row))
    model.write().overwrite().save(zone.path(_MODEL_NAME))
    predictions = model.transform(scoring_rows)

    rmse_cols = [
        F.sqrt(F.avg((F.col(name) - F.col("actual")) ** 2)).alias(f"{name}_rmse")
        for name in ("forecast", "latest_value")
    ]
    metrics = predictions.agg(F.count("actual").alias("checked"), *rmse_cols)
    zone.write_report(
        f"{_MODEL_NAME}_quality", metrics.withColumn("fallback", F.lit(use_fallback))
    )
    return predictions.select("patient_ref", "latest_value", "actual", "forecast")
