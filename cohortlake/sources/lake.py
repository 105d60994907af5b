"""Data lake storage: zones of named tables under a single root."""

import logging
import os
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlake import filesystem
from cohortlake.scratch import create_scratch_folder
from cohortlake.session import overridden, run_concurrently
from cohortlake.sources.combinations import Combinations

log = logging.getLogger(__name__)

MAX_PART_BYTES = "spark.cohortlake.maxPartBytes"

_MAX_PART_ROWS = 5_000_000
# Readers rely on the success marker, so it is written regardless of the cluster default.
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_PARQUET_MAGIC = "PAR1"
# Hash aggregation of many lists falls back to sorting twice, and the subsequent join sorts again.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}

Table = DataFrame | Combinations


def overwrite_parquet(df: Table, path: str) -> None:
    """Overwrite the Parquet table at ``path`` and mark it committed once fully written.

    Each part file must be small enough to read whole for checksumming, but Spark only limits its
    row count. If wide rows make a part too large, only that part is read back and split, so ``df``
    is computed once.
    """
    output_df = _to_dataframe(df)
    if isinstance(df, Combinations) and df.has_plain_types():
        with overridden(output_df.sparkSession, _SORT_AGGREGATE_CONF):
            has_rows = _write_encoded_files(df.parquet_files(), path)
        if not has_rows:
            _write_parts(output_df.limit(0), path, _MAX_PART_ROWS, "append")
    else:
        _write_parts(output_df, path, _MAX_PART_ROWS, "overwrite")
    while _split_oversized_parts(output_df.sparkSession, path, output_df.schema):
        log.info("Cut outsize parts of %s", path)
    filesystem.mark_committed(output_df.sparkSession, path)
    log.info("Wrote %s", path)


def overwrite_concurrently(tables: Mapping[str, Table]) -> None:
    """Overwrite the Parquet table at each path concurrently."""
    writes = [partial(overwrite_parquet, df, path) for path, df in tables.items()]
    run_concurrently(_to_dataframe(next(iter(tables.values()))).sparkSession, *writes)


def _to_dataframe(table: Table) -> DataFrame:
    return table.rows() if isinstance(table, Combinations) else table


def _write_encoded_files(files: DataFrame, path: str) -> bool:
    """Overwrite ``path`` with pre-encoded Parquet files (one per row); return False if none.

    Spark has no binary sink, but its text sink writes bytes unchanged, works on any storage and
    commits only one attempt per task. It always appends a line separator, so the trailing Parquet
    magic bytes are used as the separator.
    """
    body = F.substr(
        "content", F.lit(1), F.octet_length("content") - len(_PARQUET_MAGIC)
    )
    writer = files.select(body.cast("string")).write.mode("overwrite")
    writer = writer.option(_SUCCESS_MARKER_KEY, False).option("maxRecordsPerFile", 1)
    writer.text(path, compression="none", lineSep=_PARQUET_MAGIC)
    return filesystem.OutputPartFiles(files.sparkSession, path).keep_filled_as(
        ".parquet"
    )


def _write_parts(df: DataFrame, path: str, rows_per_part: int, mode: str) -> None:
    writer = df.write.option(_SUCCESS_MARKER_KEY, False).option(
        "maxRecordsPerFile", rows_per_part
    )
    writer.parquet(path, mode=mode)


def _split_oversized_parts(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Split oversized part files to about half the limit; return False if none can be split."""
    max_bytes = int(spark.conf.get(MAX_PART_BYTES, str(1 << 30)))
    parts = filesystem.OutputPartFiles(spark, path)
    if not (sizes := parts.larger_than(max_bytes)):
        return False

    def read_parts(names: Iterable[str]) -> DataFrame:
        return spark.read.schema(schema).parquet(*[f"{path}/{name}" for name in names])

    row_counts = dict(
        read_parts(sizes)
        .groupBy("_metadata.file_name")
        .count()
        .filter("count > 1")
        .collect()
    )
    if row_counts:
        rows_per_part = min(
            count * max_bytes // (2 * sizes[name]) for name, count in row_counts.items()
        )
        _write_parts(read_parts(row_counts), path, max(rows_per_part, 1), "append")
    for name in row_counts:
        parts.remove(name)
    return bool(row_counts)


class Zone:
    """A directory of tables. Writes overwrite the table, so jobs are safe to rerun."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        """Return the path of ``name`` within this zone."""
        return f"{self.root}/{name}"

    def table_path(self, name: str) -> str:
        """Return the path of a Parquet table."""
        return self.path(f"{name}.parquet")

    def write(self, name: str, df: Table) -> DataFrame:
        """Overwrite a Parquet table and read it back from storage."""
        path = self.table_path(name)
        overwrite_parquet(df, path)
        return self.spark.read.schema(_to_dataframe(df).schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table, raising if it is missing or uncommitted."""
        return self.spark.read.parquet(self._finished(self.table_path(name)))

    def _finished(self, path: str) -> str:
        if not filesystem.is_committed(self.spark, path):
            raise FileNotFoundError(
                f"{path} is absent or incomplete; run the job that writes it"
            )
        return path

    def write_report(
        self, name: str, df: DataFrame, mode: str = "overwrite"
    ) -> DataFrame:
        """Write a report as JSON Lines and read it back from storage."""
        path = self.path(f"{name}.json")
        df.write.option(_SUCCESS_MARKER_KEY, True).json(path, mode=mode)
        log.info("Wrote %s", path)
        return self.spark.read.schema(df.schema).json(path)

    def read_report(self, name: str, schema: str) -> DataFrame:
        """Read a JSON report, returning no rows if it is missing and raising if uncommitted."""
        path = self.path(f"{name}.json")
        paths = [self._finished(path)] if filesystem.exists(self.spark, path) else []
        return self.spark.read.schema(schema).json(paths)

    def read_history(self, name: str, schema: str) -> DataFrame:
        """Read an append-only report, which remains valid even after an interrupted write."""
        path = self.path(f"{name}.json")
        paths = [path] if filesystem.exists(self.spark, path) else []
        return self.spark.read.schema(schema).json(paths)


class Lake:
    """The zones under one root directory, on any storage that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.root = str(root).rstrip("/")
        self.raw = Zone(spark, f"{self.root}/raw")
        self.refined = Zone(spark, f"{self.root}/refined")
        self.consumption = Zone(spark, f"{self.root}/consumption")
        self.charts = Zone(spark, f"{self.root}/consumption/charts")
        self.quarantine = Zone(spark, f"{self.root}/quarantine")
        self.exports = Zone(spark, f"{self.root}/exports")
        self.models = Zone(spark, f"{self.root}/models")
        self.erasure = Zone(spark, f"{self.root}/erasure")

    @classmethod
    def of(cls, spark: SparkSession, lake: "LakeSpec") -> "Lake":
        """Resolve a lake or root path. ``None`` creates a temporary, application-scoped lake."""
        if isinstance(lake, Lake):
            return lake
        return cls(
            spark, create_scratch_folder(spark, "lake") if lake is None else lake
        )


LakeSpec = str | os.PathLike | Lake | None
