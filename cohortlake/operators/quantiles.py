"""Exact quantiles for a few very large groups.

Spark's exact ``percentile`` keeps a group's distinct values in one task's memory. This module
counts each value, computes cumulative counts in blocks, and looks up each quantile by rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import ColumnOrName, column
from cohortlake.functions.measures import nan_to_null
from cohortlake.operators.joins import salted_join
from cohortlake.operators.ordered import running_sum, with_running_aggregates
from cohortlake.operators.skew import find_heavy_keys
from cohortlake.scratch import materialize

MEDIAN = {"median": 0.5}
OUTER_QUARTILES = {"p25": 0.25, "p75": 0.75}
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute ``value_count``, ``mean``, sample ``std`` and the named exact quantiles per group.

    The p-quantile is interpolated linearly at position ``p * (n - 1)`` of the sorted values. Rows
    with a null key are dropped. Null and NaN values are ignored, and a group with no other values
    has null statistics. ``weight`` names an optional frequency weight column.
    ``df`` is read once.
    """
    counts = materialize(
        df.dropna(subset=list(keys))
        .groupBy(*keys, nan_to_null(column(value).cast("double")).alias("_value"))
        .agg(F.sum(weight or F.lit(1)).alias("_weight"))
        .withColumn(
            "_weight", F.when(F.col("_value").isNull(), 0).otherwise(F.col("_weight"))
        )
    )
    value, weight = F.col("_value"), F.col("_weight")
    # If all values are equal, use that value as the mean so rounding can't make the std nonzero.
    mean = F.when(F.min(value) == F.max(value), F.min(value)).otherwise(
        F.try_divide(F.sum(value * weight), F.sum(weight))
    )
    totals = counts.groupBy(*keys).agg(
        F.sum(weight).alias("value_count"), mean.alias("mean")
    )
    heavy = find_heavy_keys(counts, keys)
    ranked = with_running_aggregates(
        counts, keys, ["_value"], {"_below": running_sum("_weight")}, heavy
    )
    sum_of_squares = F.sum(weight * (value - F.col("mean")) ** 2)
    return (
        salted_join(ranked, totals, keys, "inner", heavy)
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("value_count"),
            F.max("mean").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(weight) - 1)).alias("std"),
            *[
                _quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ],
        )
    )


def _quantile(probability: float) -> Column:
    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.coalesce("_below", F.lit(0)) <= rank, F.col("_value")))

    position = (F.col("value_count") - 1) * probability
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )
