"""Fixed-size uniform sampling that is independent of input order and partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.session import shuffle_partitions

_HASH_RANGE = 1 << 52
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def sample_per_group(
    df: DataFrame, group_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement and add ``group_size``.

    Each row gets an arrival time derived from a hash of its values, and the earliest are selected.
    Duplicate rows need independent times, so they are counted first and only their earliest
    ``size`` times are generated, as later ones can't be selected. With n duplicates remaining, the
    interarrival time is exponential with rate n. Each task then keeps its earliest ``size`` rows
    per group before the final ranking.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    group_sizes = row_counts.groupBy(group_col).agg(
        F.sum("_copies").alias("group_size")
    )
    copy_indices = F.sequence(F.lit(1), F.least("_copies", F.lit(size)))
    uniform = (
        F.pmod(F.xxhash64(F.lit(seed), *df.columns, "_copy"), _HASH_RANGE) + 1
    ) / _HASH_RANGE
    interarrival_time = -F.log(uniform) / (F.col("_copies") - F.col("_copy") + 1)
    candidates = row_counts.withColumn("_copy", F.explode(copy_indices)).withColumn(
        "_time",
        F.sum(interarrival_time).over(Window.partitionBy(*df.columns).orderBy("_copy")),
    )

    def keep_earliest(rows: DataFrame, *keys: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy("_time", *df.columns)
        )
        return rows.withColumn("_rank", rank).filter(F.col("_rank") <= size)

    # Spark only applies small window limits before the shuffle; prefilter larger ones per salt.
    if size > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salt = F.pmod(F.xxhash64("_time"), shuffle_partitions(df.sparkSession))
        candidates = keep_earliest(candidates, salt, group_col)
    return (
        keep_earliest(candidates, group_col)
        .join(group_sizes, group_col)
        .select(*df.columns, "group_size")
    )
