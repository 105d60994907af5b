"""Read Parquet files as one table, regardless of writer, directory layout, column order or types.

Spark's reader applies one file's schema to all files. It silently drops extra columns and files in
non-partition subdirectories, and only detects type conflicts at execution time. This module reads
every footer up front and scans each layout separately, with pushdown and no shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DatetimeType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from cohortlake.functions.columns import column
from cohortlake.operators.relational import SchemaMismatchError, union_by_name
from cohortlake.session import overridden
from cohortlake.sources.discovery import scan_files
from cohortlake.sources.lines import Locations, as_paths, exact_path

_FOOTER_THREADS = 16
_NANOS_AS_LONG = {"spark.sql.legacy.parquet.nanosAsLong": "true"}
# Types that differ between files are widened to the first entry whose family covers them all.
_WIDER_TYPES = [
    (LongType(), IntegralType),
    (DoubleType(), IntegralType | FloatType | DoubleType),
    (TimestampNTZType(), DateType | TimestampNTZType),
    (StringType(), NumericType | BooleanType | DatetimeType | StringType),
]


def read_parquet(spark: SparkSession, locations: Locations) -> DataFrame:
    """Recursively read all Parquet files from the given files, directories or glob patterns.

    Columns are matched by name and follow the first file's order. ``key=value`` directories add
    partition columns. Conflicting types are widened: integers to ``bigint``, integers and floats to
    ``double``, dates and local timestamps to ``timestamp_ntz``, and other scalars to ``string``.
    Nanosecond timestamps are rounded down to microseconds.

    Schemas are validated before any rows are read. A file whose column names differ from the first
    file's raises :class:`SchemaMismatchError` with its position, and conflicting nested or binary
    types raise :class:`TypeError`.
    """
    footers = _FooterReader(spark)
    paths = as_paths(locations)
    files = _list_files(spark, paths)
    if not files:
        raise FileNotFoundError(f"No Parquet file at {', '.join(paths)}")
    layouts = defaultdict(list)
    for (uri, location), schema_id in zip(files.items(), footers.schemas(list(files))):
        layouts[schema_id, *_parse_partition_path(uri, location)].append(uri)

    scans: dict[str, DataFrame] = {}
    for (_, base_path, _), uris in layouts.items():
        scan = scans[uris[0]] = _scan(
            spark, uris, base_path, footers.annotations(uris[0])
        )
        actual = set(scan.columns)
        expected = set(next(iter(scans.values())).columns)
        if actual != expected:
            file_no = list(files).index(uris[0]) + 1
            path = unquote(uris[0])
            raise SchemaMismatchError(
                file_no, sorted(expected - actual), sorted(actual - expected), path
            )
    names = next(iter(scans.values())).columns
    cast_cols = [
        column(name).cast(_common_type(scans, name)).alias(name) for name in names
    ]
    return union_by_name([scan.select(*cast_cols) for scan in scans.values()])


class _FooterReader:
    """Reads schemas from Parquet footers through Hadoop, skipping row group metadata."""

    def __init__(self, spark: SparkSession):
        parquet = spark._jvm.org.apache.parquet
        self._read = parquet.hadoop.ParquetFileReader.readFooter
        self._schema_only = (
            parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        )
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def schemas(self, uris: Sequence[str]) -> list[int]:
        """Return a schema ID per file. Files share an ID if and only if their schemas match."""
        schema_ids: dict[str, int] = {}
        with ThreadPoolExecutor(_FOOTER_THREADS) as pool:
            schema_strings = pool.map(lambda uri: self._fields(uri).toString(), uris)
            return [
                schema_ids.setdefault(schema, len(schema_ids))
                for schema in schema_strings
            ]

    def annotations(self, uri: str) -> dict[str, str]:
        """Return the Parquet logical type annotation of each column in a file."""
        return {
            field.getName(): str(field.getLogicalTypeAnnotation())
            for field in self._fields(uri)
        }

    def _fields(self, uri: str):
        footer = self._read(self._settings, self._path(unquote(uri)), self._schema_only)
        return footer.getFileMetaData().getSchema().getFields()


def _list_files(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Map each file URI to the first input path containing it, ordered by path and then name."""
    files: dict[str, str] = {}
    for path in paths:
        for uri in sorted(scan_files(spark, [path]).inputFiles(), key=unquote):
            if not uri.endswith(("/_metadata", "/_common_metadata")):
                files.setdefault(uri, path)
    return files


def _parse_partition_path(
    uri: str, location: str
) -> tuple[str | None, tuple[str, ...]]:
    """Return the base path and keys of a file's ``key=value`` partitions under ``location``."""
    directories = unquote(uri).split("/")[:-1]
    location_parts = location.split("/")
    partition_dirs = takewhile(
        lambda name: "=" in name and name not in location_parts, reversed(directories)
    )
    keys = tuple(directory.partition("=")[0] for directory in partition_dirs)
    return "/".join(directories[: -len(keys)]) if keys else None, keys


def _scan(
    spark: SparkSession,
    uris: Sequence[str],
    base_path: str | None,
    annotations: dict[str, str],
) -> DataFrame:
    """Read files that share a layout, converting logical types that Spark does not support."""
    options = {"basePath": base_path} if base_path else {"recursiveFileLookup": True}
    with overridden(spark, _NANOS_AS_LONG):
        scan = spark.read.options(**options).parquet(*map(exact_path, uris))
    return scan.select(
        *[_convert_logical_type(n, annotations.get(n)).alias(n) for n in scan.columns]
    )


def _convert_logical_type(name: str, annotation: str | None) -> Column:
    value = column(name)
    if annotation == "UNKNOWN":
        return F.lit(None)
    if annotation == "TIMESTAMP(NANOS,true)":
        return F.timestamp_micros(_nanos_to_micros(value))
    if annotation == "TIMESTAMP(NANOS,false)":
        return F.timestamp_add(
            "MICROSECOND", _nanos_to_micros(value), F.expr("TIMESTAMP_NTZ'1970-01-01'")
        )
    return value


def _nanos_to_micros(nanos: Column) -> Column:
    return F.call_function("div", nanos, F.lit(1000)) - (nanos % 1000 < 0).cast("int")


def _common_type(scans: dict[str, DataFrame], name: str) -> DataType:
    """Return a column's common type across all layouts, or string if it is always untyped."""
    first_uri_by_type = {
        scan.schema[name].dataType: uri for uri, scan in reversed(scans.items())
    }
    first_uri_by_type.pop(NullType(), None)
    if len(first_uri_by_type) <= 1:
        return next(iter(first_uri_by_type), StringType())
    for wider_type, family in _WIDER_TYPES:
        if all(isinstance(dtype, family) for dtype in first_uri_by_type):
            return wider_type
    conflicts = [
        f"{dtype.simpleString()} in {unquote(uri)}"
        for dtype, uri in first_uri_by_type.items()
    ]
    raise TypeError(f"Column {name} is {' but '.join(sorted(conflicts))}")
