"""Detect skewed keys that have too many rows for a single task.

Splitting a key only changes where its rows are processed, never the result. A sample is therefore
enough to find the heavy keys, and data without skew runs as a plain join or window.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.columns import column
from cohortlake.operators.relational import null_safe_join
from cohortlake.scratch import materialize
from cohortlake.session import rows_per_task, shuffle_partitions

log = logging.getLogger(__name__)

NUM_SPLITS_COLUMN = "_pieces"

_SAMPLED_ROWS_PER_TASK = 100


def max_heavy_keys(spark: SparkSession) -> int:
    """Return the maximum number of keys to split, which bounds the collect and broadcast size.

    The limit is at least the number of shuffle partitions, so any key it excludes has no more
    rows than an average partition.
    """
    return max(1000, shuffle_partitions(spark))


def max_splits_per_key(spark: SparkSession) -> int:
    """Return the maximum splits per key, a small multiple of the shuffle partition count."""
    return 8 * shuffle_partitions(spark)


def row_salt(df: DataFrame) -> Column:
    """Return a deterministic salt that distributes the rows of a key.

    The salt depends on a row's values and input partition but not on its position, so a retried
    task sends every row to the same partition. Exact duplicates within an input partition thus
    share a salt, but they amount to at most one task's worth of rows.
    """
    hashable_cols = [column(name) for name, dtype in df.dtypes if "map<" not in dtype]
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work.

    Spark sizes partitions by stored bytes, which underestimates work that expands the data.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


@dataclass(frozen=True)
class HeavyKeys:
    """A bounded list of heavy keys and the number of splits each needs. Falsy if empty."""

    keys: Sequence[str]
    table: DataFrame | None = None
    total_pieces: int = 0

    def __bool__(self) -> bool:
        return self.table is not None

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input if there are heavy keys, as splitting rereads it."""
        return materialize(df) if self else df

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``NUM_SPLITS_COLUMN``, which is 1 for keys that are not heavy."""
        tagged = null_safe_join(df, F.broadcast(self.table), self.keys, "left")
        return tagged.withColumn(
            NUM_SPLITS_COLUMN, F.coalesce(NUM_SPLITS_COLUMN, F.lit(1))
        )


def find_heavy_keys(
    df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> HeavyKeys:
    """Estimate from a sample which keys of ``df`` exceed the target row count per task.

    ``max_rows`` is a known upper bound on rows per key; if it fits one task, the scan is skipped.
    """
    spark = df.sparkSession
    task_rows = rows_per_task(spark)
    if max_rows <= task_rows or df.isStreaming:
        return HeavyKeys(keys)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / task_rows)
    num_splits = F.least(
        F.ceil(F.col("_sampled") / (fraction * task_rows)),
        F.lit(max_splits_per_key(spark)),
    )
    heavy_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_sampled"))
        .filter(num_splits > 1)
        .orderBy(F.desc("_sampled"))
        .limit(max_heavy_keys(spark))
        .select(*keys, num_splits.alias(NUM_SPLITS_COLUMN))
        .toArrow()
    )
    if not heavy_keys.num_rows:
        return HeavyKeys(keys)
    log.info("Splitting %d heavy values of %s", heavy_keys.num_rows, ", ".join(keys))
    return HeavyKeys(
        keys,
        spark.createDataFrame(heavy_keys),
        sum(heavy_keys[NUM_SPLITS_COLUMN].to_pylist()),
    )
