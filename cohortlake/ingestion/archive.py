"""Raw zone archive of source files.

Each small file is stored as one row of ``deliveries``. Files too large for a single task are read
by input split, and their lines are stored in ``large_deliveries`` without decoding or shuffling.
"""

from codecs import BOM_UTF8
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlake.operators.joins import lookup_join
from cohortlake.operators.relational import union_by_name
from cohortlake.scratch import cache_or_materialize
from cohortlake.sources import Sources, Zone
from cohortlake.sources.discovery import uri_to_path, read_files, scan_files
from cohortlake.sources.incremental import AppendTable
from cohortlake.sources.lines import exact_path, is_large_file, read_lines

_FILE_KEY = ["source", "path", "checksum"]
_SCHEMA = """
    source string, file_no bigint, path string, byte_count bigint, checksum string, content binary
"""
_VERSION_KEY = ["source", "path", "byte_count", "modified_at"]
_LINES_SCHEMA = """
    source string, path string, byte_count bigint, modified_at timestamp,
    split bigint, position bigint, line binary, ending binary
"""
# Sentinel split with one marker row per large file, for fast lookup. It sorts before all lines.
_HEAD = -1


def union_source_files(sources: Sources, *names: str) -> DataFrame:
    """Union the files of the named sources, including their raw bytes and MD5 checksums."""
    return union_by_name([to_archive_schema(sources[name], name) for name in names])


def to_archive_schema(files: DataFrame, source: str) -> DataFrame:
    """Convert one source's files to the archive schema."""
    content = F.col("content").cast("binary")
    return files.select(
        F.lit(source).alias("source"),
        "file_no",
        "path",
        F.octet_length(content).cast("bigint").alias("byte_count"),
        F.md5(content).alias("checksum"),
        content.alias("content"),
    )


def read_archive(zone: Zone) -> DataFrame:
    """Read all files archived in the zone's ``deliveries`` table."""
    return _get_archive_table(zone).read()


def _get_archive_table(zone: Zone) -> AppendTable:
    return AppendTable(zone, "deliveries", StructType.fromDDL(_SCHEMA))


def archive_files(files: DataFrame, zone: Zone) -> DataFrame:
    """Append new files to the zone's archive and return the full archive.

    Files are keyed by source, path and checksum, so both versions are kept when a path is
    redelivered with different content. The archive is append-only.
    """
    archive = _get_archive_table(zone)
    if archive.batch_ids():
        files = files.join(archive.read(), _FILE_KEY, "left_anti")
    archive.write(files)
    return archive.read()


def archive_dataset(
    zone: Zone, source: str, paths: Sequence[str], delimiter: str = "\n"
) -> None:
    """Archive the new files under ``paths``, regardless of format or size.

    Files over ``spark.cohortlake.wholeFileBytes`` are split on ``delimiter``, an ASCII character
    that must occur frequently in them; see :func:`read_large_files`. They are keyed by path, size
    and modification time. Compressed files are never split, because a scan would decompress them.
    """
    spark = zone.spark
    archive = _get_large_file_table(zone)
    is_large = is_large_file(spark)
    archive_files(
        to_archive_schema(read_files(spark, paths, only=~is_large), source), zone
    )

    uri = F.col("_metadata.file_path").alias("uri")
    large_files = (
        scan_files(spark, paths)
        .filter(is_large)
        .select(*_version_columns(source), uri)
        .distinct()
    )
    archived_files = archive.read().filter(F.col("split") == _HEAD)
    new_files = cache_or_materialize(
        large_files.join(archived_files, _VERSION_KEY, "left_anti")
    )
    if new_paths := [exact_path(row.uri) for row in new_files.select("uri").collect()]:
        order_columns = [
            F.col("_offset").alias("split"),
            F.col("_position").alias("position"),
        ]
        line = F.col("text").cast("binary").alias("line")
        lines = read_lines(spark, new_paths, delimiter).select(
            *_version_columns(source), *order_columns, line
        )
        lines = lines.withColumn("ending", F.lit(delimiter.encode()))
        archive.write(
            union_by_name([lines, new_files.withColumn("split", F.lit(_HEAD))])
        )


def read_large_files(zone: Zone) -> DataFrame:
    """Read large files as chunks, keyed by ``source``, ``path``, ``byte_count`` and ``modified_at``.

    Concatenating ``content`` in ``split`` and ``position`` order reconstructs a file's exact bytes.
    """
    lines = _get_large_file_table(zone).read()
    line = F.col("line")
    sort_key = F.struct("split", "position")
    # The size difference reveals a BOM stripped by the scan (+3) or a missing final delimiter (-1).
    size_delta = (F.col("byte_count") - F.sum(F.octet_length(line) + 1)).alias("hidden")
    file_stats = cache_or_materialize(
        lines.groupBy(*_VERSION_KEY).agg(size_delta, F.max(sort_key).alias("last"))
    )
    content = (
        F.when(
            F.col("split") == _HEAD,
            F.when(F.col("hidden") > 0, BOM_UTF8).otherwise(b""),
        )
        .when((sort_key == F.col("last")) & F.col("hidden").isin(-1, 2), line)
        .otherwise(F.concat(line, "ending"))
    )
    chunks = lookup_join(lines, file_stats, _VERSION_KEY, "inner")
    return chunks.select(*_VERSION_KEY, "split", "position", content.alias("content"))


def _get_large_file_table(zone: Zone) -> AppendTable:
    return AppendTable(zone, "large_deliveries", StructType.fromDDL(_LINES_SCHEMA))


def _version_columns(source: str) -> list[Column]:
    return [
        F.lit(source).alias("source"),
        uri_to_path("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("byte_count"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    ]
