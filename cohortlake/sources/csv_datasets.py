"""Read CSV files with headers as one table, across different sizes, encodings and column orders.

A single pass over all lines detects each file's encoding and header, and whether it is *regular*:
one well-formed record per line. Regular files use Spark's CSV reader, with one scan per encoding
and column order and no shuffle. Irregular files, such as those with line breaks in quoted cells,
have their lines reassembled into records. In both cases large files are read in parallel.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortlake.functions.columns import deduplicate_column_names
from cohortlake.functions.text import MISSING_TOKENS, null_if_missing
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.relational import SchemaMismatchError, union_by_name
from cohortlake.sources.column_types import cast_columns
from cohortlake.sources.csv_files import DIALECT, split_cells
from cohortlake.sources.csv_lines import assemble_records
from cohortlake.sources.discovery import ORIGIN_COLUMNS, with_origin
from cohortlake.sources.lines import (
    Locations,
    decode_latin_1,
    as_paths,
    exact_path,
    inspect_files,
    is_blank,
    read_lines,
    strip_trailing_cr,
)

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"

_PLAIN_CELL = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
# Exclude lines of only spaces and control characters, which Spark's reader would skip.
_REGULAR_LINE = rf"\A(?![\x00-\x20]++\z){_PLAIN_CELL}(?:,{_PLAIN_CELL})*+\r?\z"
_SPARE_CELLS = 20_480
# UTF-16 byte order marks, decoded as Latin-1.
_UTF_16_BOMS = ("\xff\xfe", "\xfe\xff")


@dataclass(frozen=True)
class CsvFile:
    """Metadata for one CSV file. ``number`` is its 1-based position in the input."""

    number: int
    uri: str
    encoding: str
    header: tuple[str, ...]
    is_regular: bool
    line_count: int


class CsvDataset:
    """A set of CSV files, given as files, folders or globs, that must share the same column names.

    Each file is decoded as UTF-8, or entirely as Latin-1 if it contains invalid UTF-8. Lines end in
    LF or CRLF, and empty lines are skipped. Quoted cells may contain commas, line breaks and
    doubled quotes. Missing cells are null, and cells beyond the header are ignored. Files without a
    header are skipped. Empty or duplicate column names (case-insensitive) get a numeric suffix.
    Folders are searched recursively, without partition discovery.

    A file whose column names differ from the first file's raises :class:`SchemaMismatchError` with
    its position. Files in UTF-16 or with CR-only line endings are rejected rather than misread.
    """

    def __init__(self, spark: SparkSession, locations: Locations):
        self.spark, paths = spark, as_paths(locations)
        files = _inspect_csv_files(spark, paths)
        if irregular_files := [file for file in files if not file.is_regular]:
            headers_df, self._records = assemble_records(
                _read_decoded_lines(spark, irregular_files)
            )
            headers_by_uri = dict(
                headers_df.select("_file", split_cells(F.col("text"))).collect()
            )
            for file in irregular_files:
                files[file.number - 1] = replace(
                    file, header=tuple(headers_by_uri.get(file.uri, ()))
                )
        self.files = [file for file in files if file.header]
        if not self.files:
            raise FileNotFoundError(f"No file with a CSV header at {', '.join(paths)}")
        self._names = _column_names(self.files[0].header)
        self.columns = list(self._names.values())
        for file in self.files:
            _check_readable(file)
            _check_header(file, self.files[0].header)

    def cells(
        self, missing_tokens: Sequence[str] = MISSING_TOKENS, origin: bool = False
    ) -> DataFrame:
        """Return all records as string columns, in the first file's column order.

        Empty cells and ``missing_tokens`` become null. If ``origin`` is set, the
        :func:`with_origin` columns are appended.
        """
        files_by_layout = defaultdict(list)
        irregular_files = []
        origin_cols = ORIGIN_COLUMNS if origin else ()
        for file in self.files:
            (
                files_by_layout[file.encoding, file.header]
                if file.is_regular
                else irregular_files
            ).append(file)
        dfs = [self._scan(files, origin_cols) for files in files_by_layout.values()]
        if irregular_files:
            dfs.append(self._split(irregular_files, origin_cols))
        cells = [
            null_if_missing(name, ["", *missing_tokens]).alias(name)
            for name in self.columns
        ]
        return union_by_name(dfs).select(*cells, *origin_cols)

    def report(self) -> DataFrame:
        """Return each file's position, path, encoding, line count and column reordering flag."""
        rows = [
            {
                "file_position": file.number,
                "path": unquote(file.uri),
                "encoding": file.encoding,
                "line_count": file.line_count,
                "is_reordered": file.header != self.files[0].header,
            }
            for file in self.files
        ]
        return self.spark.createDataFrame(pa.Table.from_pylist(rows))

    def _scan(self, files: Sequence[CsvFile], origin_cols: Sequence[str]) -> DataFrame:
        """Read regular files that share an encoding and column order."""
        names = [self._names[key] for key in _header_keys(files[0].header)]
        reader = self.spark.read.schema(
            StructType([StructField(n, StringType()) for n in names])
        )
        options = DIALECT | {
            "encoding": files[0].encoding,
            "maxColumns": len(names) + _SPARE_CELLS,
        }
        df = reader.options(**options).csv([exact_path(file.uri) for file in files])
        return with_origin(df) if origin_cols else df

    def _split(self, files: Sequence[CsvFile], origin_cols: Sequence[str]) -> DataFrame:
        """Split the records of irregular files into columns.

        Files that don't use the most common column order get their cell indices from a lookup join.
        """
        header_counts = Counter(file.header for file in files)
        indices_by_header = {
            header: _places(self._names, header) for header in header_counts
        }
        common_header = max(header_counts, key=header_counts.get)
        records_df = self._records
        indices = [F.lit(index) for index in indices_by_header[common_header]]
        if overrides := {
            file.uri: indices_by_header[file.header]
            for file in files
            if file.header != common_header
        }:
            index_lists = pa.array(overrides.values(), pa.list_(pa.int32()))
            lookup_table = pa.table({"_file": list(overrides), "places": index_lists})
            records_df = lookup_join(
                records_df, self.spark.createDataFrame(lookup_table), ["_file"]
            )
            indices = [
                F.coalesce(F.col("places")[i], index) for i, index in enumerate(indices)
            ]
        cells = [
            F.get("cells", index).alias(name)
            for index, name in zip(indices, self.columns)
        ]
        # Wrap the split in a generator so the optimizer can't re-evaluate it for each column.
        parsed_cells = F.explode(F.array(split_cells(F.col("text"))))
        return records_df.withColumn("cells", parsed_cells).select(*cells, *origin_cols)


def read_csv(
    spark: SparkSession,
    locations: Locations,
    types: Mapping[str, str] | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    infer_types: bool = False,
) -> DataFrame:
    """Read a :class:`CsvDataset`. Columns not in ``types`` stay strings unless ``infer_types``.

    Fails on a missing path, a schema mismatch between files, or a value that can't be cast.
    """
    return cast_columns(
        CsvDataset(spark, locations).cells(missing_tokens), types, infer_types
    )


def _inspect_csv_files(spark: SparkSession, paths: Sequence[str]) -> list[CsvFile]:
    text = F.col("text")
    # Fast path: most lines can be accepted without evaluating the regex.
    is_simple = text.contains(",") & ~text.contains('"') & ~text.contains("\r")
    all_regular = F.bool_and(is_simple | is_blank(text) | text.rlike(_REGULAR_LINE))
    first_line = F.min_by(text, F.when(F.col("_offset") == 0, F.col("_position")))
    decoded = F.when(F.bool_and(F.is_valid_utf8(text)), first_line).otherwise(
        decode_latin_1(first_line)
    )
    aggregates = [
        split_cells(strip_trailing_cr(decoded)).alias("header"),
        (all_regular & ~is_blank(first_line)).alias("is_regular"),
        F.count("*").alias("lines"),
    ]
    header_cache: dict[tuple, tuple] = {}

    def extract_metadata(row: Row) -> tuple:
        header = header_cache.setdefault(tuple(row.header), tuple(row.header))
        return UTF_8 if row.is_utf8 else LATIN_1, header, row.is_regular, row.lines

    file_metadata = inspect_files(spark, paths, aggregates, extract_metadata).items()
    return [
        CsvFile(number, uri, *metadata)
        for number, (uri, metadata) in enumerate(file_metadata, start=1)
    ]


def _read_decoded_lines(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    dfs = []
    for encoding, decoded in {
        UTF_8: F.col("text"),
        LATIN_1: decode_latin_1(F.col("text")),
    }.items():
        if paths := [
            exact_path(file.uri) for file in files if file.encoding == encoding
        ]:
            dfs.append(read_lines(spark, paths).withColumn("text", decoded))
    return union_by_name(dfs)


def _header_keys(header: Sequence[str]) -> list[tuple[str, int]]:
    """Pair each column name with its occurrence index to distinguish duplicates."""
    seen, keys = Counter(), []
    for name in header:
        keys.append((name, seen[name]))
        seen[name] += 1
    return keys


def _places(keys: Sequence[tuple[str, int]], header: Sequence[str]) -> list[int]:
    index_by_key = {key: index for index, key in enumerate(_header_keys(header))}
    return [index_by_key[key] for key in keys]


def _column_names(header: Sequence[str]) -> dict[tuple[str, int], str]:
    names: dict[tuple[str, int], str] = {}
    for name, occurrence in _header_keys(header):
        names[name, occurrence] = deduplicate_column_names(
            [name], taken=names.values()
        )[name]
    return names


def _check_readable(file: CsvFile) -> None:
    header = ",".join(file.header)
    label = f"Input {file.number} ({unquote(file.uri)})"
    if header.startswith(_UTF_16_BOMS) and "\0" in header:
        raise ValueError(f"{label} is UTF-16; deliver it as UTF-8")
    if file.line_count == 1 and "\r" in header:
        raise ValueError(
            f"{label} ends its lines in a lone CR; deliver it with LF or CRLF"
        )


def _check_header(file: CsvFile, expected: Sequence[str]) -> None:
    actual_counts = Counter(file.header)
    expected_counts = Counter(expected)
    if actual_counts != expected_counts:
        missing = sorted(expected_counts - actual_counts)
        extra = sorted(actual_counts - expected_counts)
        raise SchemaMismatchError(file.number, missing, extra, unquote(file.uri))
