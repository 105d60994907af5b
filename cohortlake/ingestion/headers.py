"""CSV header validation and merging of files with matching columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import deduplicate_column_names
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.ordered import with_row_number
from cohortlake.operators.relational import SchemaMismatchError
from cohortlake.scratch import materialize
from cohortlake.sources.csv_files import csv_header, csv_records, named_cell

RECORD_KEY = ("file_no", "record_no")


def read_headers(files: DataFrame) -> DataFrame:
    """Return each file's ``file_no`` and ``header``, materialized to avoid rereading the files."""
    return materialize(files.select("file_no", csv_header("content").alias("header")))


def get_first_header(headers: DataFrame) -> list[str]:
    """Return the column names of the file with the lowest ``file_no``."""
    row = headers.orderBy("file_no").select("header").first()
    return row[0] if row else []


def _names(names: Sequence[str]) -> Column:
    return F.lit(list(names)).cast("array<string>")


def check_headers(headers: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Report each file's position, header match status, and missing and extra columns."""
    header = F.col("header")
    expected = _names(expected)
    status = (
        F.when(header == expected, "same")
        .when(F.sort_array(header) == F.sort_array(expected), "reordered")
        .otherwise("mismatch")
    )
    return with_row_number(headers, [], ["file_no"], "file_position").select(
        "file_no",
        "file_position",
        status.alias("status"),
        F.sort_array(F.array_except(expected, header)).alias("missing_columns"),
        F.sort_array(F.array_except(header, expected)).alias("extra_columns"),
    )


def raise_on_mismatch(mismatches: DataFrame) -> None:
    """Raise :class:`SchemaMismatchError` for the first mismatched file, if any."""
    if mismatch := mismatches.orderBy("file_position").first():
        raise SchemaMismatchError(
            mismatch.file_position, mismatch.missing_columns, mismatch.extra_columns
        )


def merge_matching_files(
    files: DataFrame, mismatches: DataFrame, expected: Sequence[str]
) -> DataFrame:
    """Merge records from files not in ``mismatches``, reading the expected columns as strings."""
    matching_files = lookup_join(
        files, mismatches.select("file_no"), ["file_no"], "left_anti"
    )
    name_mapping = deduplicate_column_names(expected, taken=RECORD_KEY)
    columns = [
        named_cell(header_name).alias(name)
        for header_name, name in name_mapping.items()
    ]
    return csv_records(matching_files).select(*RECORD_KEY, *columns)
