"""Read text files line by line, so that files of any size can be split across tasks."""

import os
import re
from collections.abc import Callable, Sequence
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.columns import ColumnOrName, column
from cohortlake.operators.relational import union_by_name
from cohortlake.sources.discovery import with_origin

T = TypeVar("T")
Location = str | os.PathLike
Locations = Location | Sequence[Location]

WHOLE_FILE_BYTES = "spark.cohortlake.wholeFileBytes"
# File extensions that Spark's text readers decompress automatically.
COMPRESSED_NAME = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def as_paths(locations: Locations) -> list[str]:
    """Normalize one or more locations to a list of paths."""
    location_list = [locations] if isinstance(locations, Location) else locations
    return [str(location).rstrip("/") for location in location_list]


def exact_path(uri: str) -> str:
    """Convert a file URI from a scan to a path with glob characters escaped."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def is_large_file(spark: SparkSession) -> Column:
    """Return a scan predicate matching uncompressed files that are too large to read whole."""
    is_large = F.col("_metadata.file_size") > int(
        spark.conf.get(WHOLE_FILE_BYTES, str(128 << 20))
    )
    return is_large & ~F.col("_metadata.file_name").rlike(COMPRESSED_NAME)


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    line_sep: str = "\n",
    only: Column | None = None,
) -> DataFrame:
    """Read each line under ``paths`` as ``text``, with the columns added by :func:`with_origin`.

    Lines are split only on ``line_sep``. Bytes are not decoded, so the text may be invalid UTF-8.
    A byte order mark at the start of a file is dropped. ``only`` is a predicate on ``_metadata``;
    files that do not match it are never opened.
    """
    scan = spark.read.text(list(paths), lineSep=line_sep, recursiveFileLookup=True)
    if only is not None:
        scan = scan.filter(only)
    return with_origin(scan).withColumnRenamed("value", "text")


def decode_latin_1(text: Column) -> Column:
    """Decode raw text as Latin-1."""
    return F.decode(text.cast("binary"), "ISO-8859-1")


def strip_trailing_cr(text: ColumnOrName) -> Column:
    """Strip the carriage return left by a CRLF ending from a decoded line."""
    text = column(text)
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def is_blank(text: ColumnOrName) -> Column:
    """Return whether a line is empty apart from its line ending."""
    return column(text).isin("", "\r")


def inspect_files(
    spark: SparkSession,
    paths: Sequence[str],
    aggregates: Sequence[Column],
    map_row: Callable[[Row], T],
    only: Column | None = None,
) -> dict[str, T]:
    """Compute ``is_utf8`` and ``aggregates`` over the lines of each file in a single pass.

    Returns ``map_row(row)`` keyed by file URI. Results are held on the driver, so each should be no
    larger than an entry in Spark's own file listing. Files are ordered by input path, then by name.
    Empty files are omitted, and files listed more than once are deduplicated.
    """
    # Unlike bool_and, collect_set lets Spark aggregate strings without sorting the lines first.
    is_utf8 = F.array_min(F.collect_set(F.is_valid_utf8("text"))).alias("is_utf8")
    file_stats = [
        read_lines(spark, [path], only=only)
        .groupBy("_file")
        .agg(F.lit(path_index), is_utf8, *aggregates)
        for path_index, path in enumerate(paths)
    ]
    results = {
        row[:2]: map_row(row) for row in union_by_name(file_stats).toLocalIterator()
    }
    return {
        uri: results[uri, i]
        for uri, i in sorted(results, key=lambda key: (key[1], unquote(key[0])))
    }
