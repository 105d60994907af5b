"""The CSV dialect, its writers, and parsers for delivered files stored one per row.

Delivered files vary in encoding and header, so they are parsed with column expressions, and every
record includes the header of its own file. To read files on storage as a single table, use
:mod:`cohortlake.sources.csv_datasets`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.columns import ColumnOrName, column, evaluate_once
from cohortlake.functions.text import null_if_missing
from cohortlake.operators.cleaning import nans_to_nulls
from cohortlake.sources.column_types import cast_columns
from cohortlake.sources.discovery import position_in_partition
from cohortlake.sources.splitting import split_into_records

DIALECT = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from the data.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching linear and avoid stack growth on cells of any length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
# A quote only opens a quoted section at the start of a cell; elsewhere it is a literal.
_LINE = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def read_export(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read :func:`write_csv` output. Its part files share a layout, so inspection is skipped."""
    raw_df = spark.read.options(**DIALECT, multiLine=True, enforceSchema=False).csv(
        path
    )
    return cast_columns(raw_df, types)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV, including a header, that :func:`read_export` round-trips.

    Nulls, NaNs and empty strings become empty fields, and nested values are serialized as JSON.
    """
    nested_types = ("array", "map", "struct")
    cells = [
        (
            F.to_json(column(name))
            if dtype.startswith(nested_types)
            else column(name).cast("string")
        )
        for name, dtype in df.dtypes
    ]
    # Quote empty values in single-column output, because readers skip blank lines.
    empty_value = '""' if len(cells) == 1 else ""
    output_cols = [
        F.coalesce(cell, F.lit("")).alias(name) for name, cell in zip(df.columns, cells)
    ]
    output_df = nans_to_nulls(df).select(*output_cols)
    output_df.write.options(**DIALECT, emptyValue=empty_value).csv(
        path, mode="overwrite"
    )


def write_fields_as_csv(
    df: DataFrame, fields_col: str, header: Sequence[str], path: str
) -> None:
    """Write CSV like :func:`write_csv`, from a map column of header names to string values.

    The header names never become Spark columns, so there may be any number of them, and they may
    differ only in case.
    """

    def format_line(get_cell: Callable[[Column], Column]) -> Column:
        cells = F.transform(names, lambda name: F.coalesce(get_cell(name), F.lit("")))
        return F.array_join(F.transform(cells, quote_if_needed), ",")

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(
            cell.rlike('[",\r\n]') | F.lit(len(header) == 1), quoted
        ).otherwise(cell)

    names = F.lit(list(header))
    header_line = F.when(position_in_partition() == 0, format_line(lambda name: name))
    lines_df = df.select(
        F.concat_ws(
            "\n", header_line, format_line(lambda name: column(fields_col)[name])
        )
    )
    # The header is emitted once per partition, so each task must write a single file.
    lines_df.write.option("maxRecordsPerFile", 0).mode("overwrite").text(path)


def is_utf8(content: ColumnOrName) -> Column:
    """Return whether the entire file content is valid UTF-8."""
    return F.is_valid_utf8(column(content).cast("string"))


def decode_text(content: ColumnOrName) -> Column:
    """Decode a file as UTF-8, stripping any BOM, or entirely as Latin-1 if it isn't valid UTF-8."""
    content = column(content)
    start = F.when(F.substring(content, 1, 3) == F.lit(_BYTE_ORDER_MARK), 4).otherwise(
        1
    )
    as_utf8 = F.substr(content, start).cast("string")
    return F.when(is_utf8(content), as_utf8).otherwise(F.decode(content, "ISO-8859-1"))


def _unquote(cell: Column) -> Column:
    inner = F.regexp_replace(cell, r'\A"((?:[^"]++|"")*+)"', "$1")
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a CSV record into an array of unquoted cells."""
    raw_cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CELL})"))
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def csv_header(content: ColumnOrName) -> Column:
    """Parse the column names from a delivered file's first non-empty line."""
    return evaluate_once(F.regexp_extract(decode_text(content), _LINE, 0), split_cells)


def csv_records(files_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each file's ``content`` into records with ``record_no``, ``header`` and ``cells``.

    There is one cell per header name, and absent cells and missing-value tokens become null. With
    ``keep_empty``, a file with no records yields one row with a null ``record_no``.
    """
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    lines = F.regexp_extract_all(decode_text("content"), F.lit(_LINE), 0)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    header = split_cells(F.get("_lines", 0))
    data_lines = explode(F.slice("_lines", 2, F.size("_lines"))).alias(
        "_index", "_line"
    )
    record_no = (F.col("_index").cast("bigint") + 1).alias("record_no")

    def explode_records(df: DataFrame) -> DataFrame:
        return (
            df.select(*passthrough_cols, lines.alias("_lines"))
            .withColumn("header", header)
            .select(*passthrough_cols, "header", data_lines)
            .select(*passthrough_cols, record_no, "header", "_line")
        )

    raw_cells = F.slice(split_cells(F.col("_line")), 1, F.size("header"))
    cells = F.zip_with("header", raw_cells, lambda _, cell: null_if_missing(cell))
    return (
        split_into_records(files_df, explode_records)
        .withColumn("cells", cells)
        .drop("_line")
    )


def named_cell(name: str) -> Column:
    """Look up a record's cell by header name, returning null if its file has no such column."""
    return F.get("cells", F.array_position("header", name).cast("int") - 1)
