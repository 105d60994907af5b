"""Operators on date intervals, such as hospital stays and drug supply periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.columns import explode_rows


def count_open_periods(
    periods: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Count the periods ``opened``, ``closed`` and still ``open`` per key and ``day``.

    Only days on which a period starts or ends are returned. Events are aggregated by day first,
    so each window partition has at most one row per calendar day.
    """
    events = [
        {"day": start, "opened": 1, "closed": 0},
        {"day": end, "opened": 0, "closed": 1},
    ]
    running_window = Window.partitionBy(*keys).orderBy("day")
    return (
        periods.select(*keys, explode_rows(events))
        .groupBy(*keys, "day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn(
            "open", F.sum(F.col("opened") - F.col("closed")).over(running_window)
        )
    )
