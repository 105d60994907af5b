"""Bucket rows into groups of bounded size, deterministically across passes and retries.

Rows are assigned by their bucket key, ``lot``, which is normally a hash of their identifying
columns. Hashing can't separate exact duplicates, so when those would overflow a group, new bucket
keys are generated and materialized with the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.scratch import materialize


def compute_bucket_stats(
    df: DataFrame, size: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows``, ``bytes`` and ``crowding`` for each group.

    ``crowding`` measures skew: the most bytes that duplicates add to any one bucket key.
    """
    bucket_stats = df.groupBy(*group_cols, "lot").agg(
        F.count("*").alias("rows"),
        F.sum(size).alias("bytes"),
        F.max(size).alias("largest"),
    )
    return bucket_stats.groupBy(*group_cols).agg(
        F.max(F.col("bytes") - F.col("largest")).alias("crowding"),
        F.sum("rows").alias("rows"),
        F.sum("bytes").alias("bytes"),
    )


def reassign_buckets(df: DataFrame) -> DataFrame:
    """Assign every row its own bucket key. This materializes a copy of the DataFrame."""
    return materialize(
        df.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
    )
