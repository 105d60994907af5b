"""Helpers for writing streams to the lake's incremental tables.

Clinical results can arrive months late and must still be processed, so no stream uses a watermark.
Instead, state is limited to one small row per key and stored in RocksDB if it grows with the data.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import LOSSLESS_JSON_OPTIONS, column
from cohortlake.operators.cleaning import columns_of_type
from cohortlake.session import overridden, shuffle_partitions
from cohortlake.sources import Sources
from cohortlake.sources.incremental import AppendTable

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limit for a streaming query.

    By default the query processes all available files and stops, and the next run resumes from its
    checkpoint. With an ``interval`` such as ``"1 minute"`` it keeps running. A large backlog is
    split into several micro-batches, so a restart reprocesses at most one of them.
    """

    interval: str | None = None
    max_bytes_per_batch: int = 256 << 30

    def read(self, sources: Sources, name: str) -> DataFrame:
        """Read a source as a stream with the configured batch size limit."""
        return sources.stream(name, self.max_bytes_per_batch)


AVAILABLE_NOW = TriggerConfig()


def write_stream_to_table(
    table: AppendTable,
    stream: DataFrame,
    config: TriggerConfig,
    on_batch: Callable[[DataFrame, int], object] | None = None,
    large_state: bool = True,
) -> DataFrame:
    """Write each micro-batch of updated rows with ``on_batch``, which defaults to ``table.write``.

    The checkpoint is stored in the table's directory, so the two are moved or reset together.
    Returns the table's contents once the query has terminated.
    """
    spark = stream.sparkSession
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(on_batch or table.write)
    )
    defaults = _ROCKSDB_STATE_CONF if large_state else {}
    overrides = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with overridden(spark, overrides):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first arrives.

    The state holds only SHA-256 digests, regardless of row width. Duplicates are dropped within
    salted groups first, so a heavily duplicated row doesn't skew a single task.
    """
    # Adding zero normalizes -0.0 to 0.0, so values that compare equal get the same digest.
    float_cols = columns_of_type(stream, "double", "float")
    values = [
        (column(c) + 0 if c in float_cols else column(c)).alias(c)
        for c in stream.columns
    ]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*values), LOSSLESS_JSON_OPTIONS), 256))
    salt = F.spark_partition_id() % shuffle_partitions(stream.sparkSession)
    return (
        stream.withColumns({"_digest": digest, "_salt": salt})
        .dropDuplicates(["_digest", "_salt"])
        .dropDuplicates(["_digest"])
        .drop("_digest", "_salt")
    )
