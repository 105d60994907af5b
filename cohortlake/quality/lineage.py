"""Checksums for delivered files and manifests for written datasets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.columns import literal_map
from cohortlake.functions.dates import format_audit_timestamp
from cohortlake.functions.text import dataset_name
from cohortlake.operators.joins import salted_join
from cohortlake.operators.relational import union_by_name
from cohortlake.scratch import materialize
from cohortlake.sources import Zone

_MANIFEST_NAME = "manifest"
_MANIFEST_SCHEMA = """
    entry_no int, file_name string, path string, rows bigint, columns bigint,
    schema map<string,string>, created_at string, checksum string
"""


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Return each file's size and checksum, linking duplicates to their source's first copy."""
    keys = ["source", "checksum"]
    checksums = materialize(
        files.withColumn("dataset", dataset_name("path")).select(
            "source", "file_no", "dataset", "byte_count", "checksum"
        )
    )
    first_occurrences = checksums.groupBy(*keys).agg(F.min("file_no").alias("first_no"))
    joined = salted_join(checksums, first_occurrences, keys, "inner")
    return joined.select(
        *checksums.columns, F.nullif("first_no", "file_no").alias("duplicate_of")
    )


def dataset_checksum(spark: SparkSession, path: str) -> DataFrame:
    """Return the MD5 of a dataset's only data file, or of the sorted MD5s of multiple files."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digests = F.concat_ws("", F.sort_array(F.collect_list(F.md5("content"))))
    return files.select(F.when(F.count("*") == 1, digests).otherwise(F.md5(digests)))


def describe_dataset(
    spark: SparkSession, path: str, run_time: datetime | None = None
) -> DataFrame:
    """Return one row of metadata for a stored Parquet dataset."""
    dataset = spark.read.parquet(path)
    return dataset.agg(F.count("*").alias("rows")).select(
        F.lit(path.rstrip("/").rpartition("/")[2]).alias("file_name"),
        F.lit(path).alias("path"),
        "rows",
        F.lit(len(dataset.columns)).cast("bigint").alias("columns"),
        literal_map(dict(dataset.dtypes)).alias("schema"),
        format_audit_timestamp(run_time).alias("created_at"),
        dataset_checksum(spark, path).scalar().alias("checksum"),
    )


def read_manifests(zone: Zone) -> DataFrame:
    """Read the zone's manifest history; ``entry_no`` gives the append order."""
    return zone.read_history(_MANIFEST_NAME, _MANIFEST_SCHEMA)


def append_manifests(zone: Zone, *tables: str) -> None:
    """Append a manifest entry for each given table. Existing entries are never modified."""
    append_manifests_for_paths(zone, [zone.table_path(name) for name in tables])


def append_manifests_for_paths(zone: Zone, paths: Sequence[str]) -> None:
    """Like :func:`append_manifests`, but takes dataset paths."""
    last_entry_no = (
        read_manifests(zone).select(F.coalesce(F.max("entry_no"), F.lit(0))).scalar()
    )
    entries = [
        describe_dataset(zone.spark, path).select(
            (last_entry_no + offset).alias("entry_no"), "*"
        )
        for offset, path in enumerate(paths, start=1)
    ]
    zone.write_report(_MANIFEST_NAME, union_by_name(entries), mode="append")
