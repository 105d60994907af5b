"""Mitigate skew when input files vary widely in size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.skew import ensure_min_partitions
from cohortlake.session import rows_per_task, shuffle_partitions

# Above this many scan tasks per core, the other cores stay busy while a large file is parsed.
_BUSY_TASKS_PER_CORE = 2
_BLOCKS_PER_TASK = 100


def split_into_records(
    files: DataFrame, split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``split_fn``, which splits files into unparsed records numbered by ``record_no``.

    Each file is read once and split by a single task. In a scan with few partitions, one oversized
    file would leave the other cores idle, so records are repartitioned in blocks before parsing.
    Scans with many partitions skip this shuffle and rely on the next one to rebalance the records.
    """
    spark = files.sparkSession
    partition_threshold = _BUSY_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    if not files.isStreaming and files.rdd.getNumPartitions() > partition_threshold:
        return split_fn(files)
    block_id = F.floor(
        F.col("record_no") / max(rows_per_task(spark) // _BLOCKS_PER_TASK, 1)
    )
    file_keys = [name for name in files.columns if name == "file_no"]
    return split_fn(ensure_min_partitions(files)).repartition(
        shuffle_partitions(spark), *file_keys, block_id
    )
