"""Read JSON Lines files. With one object per line, files of any size can be read in parallel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.sources.csv_files import decode_text
from cohortlake.sources.discovery import uri_to_path
from cohortlake.sources.json_files import record_texts
from cohortlake.sources.lines import (
    exact_path,
    inspect_files,
    is_blank,
    read_lines,
    strip_trailing_cr,
)

_JSON_WHITESPACE = " \t\r\n"


def read_json_line_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each non-empty line under ``paths`` as either a ``record`` or a rejected row.

    A valid line holds exactly one JSON object and is parsed like an array element. Any other line
    is returned with its ``path``, ``text`` and rejection ``reason``, and does not affect adjacent
    lines. Lines end in LF or CRLF; a line that is not valid UTF-8 is decoded as Latin-1.
    """
    lines = read_lines(spark, paths).filter(~is_blank("text"))
    decoded = lines.select(
        "_file", decode_text(F.col("text").cast("binary")).alias("text")
    )
    # The explode is an optimizer barrier that avoids repeating the parse for each column.
    parsed = decoded.withColumn("found", F.explode(F.array(record_texts("text"))))
    is_record = _starts_with(F.col("text"), "{") & F.col("found").isNotNull()
    reason = F.when(F.col("found").isNull(), "invalid_json").otherwise("not_an_object")
    rejection_cols = {
        "path": uri_to_path("_file"),
        "reason": reason,
        "text": strip_trailing_cr("text"),
    }
    return parsed.select(
        F.when(is_record, F.get("found", 0)).alias("record"),
        *[
            F.when(~is_record, value).alias(name)
            for name, value in rejection_cols.items()
        ],
    )


def detect_json_formats(
    spark: SparkSession, paths: Sequence[str], excluded_uris: Sequence[str] = ()
) -> tuple[list[str], list[str]]:
    """Classify the files under ``paths``, returning (single JSON documents, JSON Lines files).

    A file is JSON Lines if its first line is an object. If that line is malformed, most lines must
    be enclosed in braces, or at least one if the file starts with neither ``{`` nor ``[``. An array
    is never JSON Lines, and a single one-line object parses the same in both formats. Files in
    ``excluded_uris`` are not opened.
    """
    text = F.col("text")
    position = F.struct("_offset", "_position")
    trimmed = F.btrim(text, F.lit(_JSON_WHITESPACE))
    is_nonblank = trimmed != ""
    # A single-line array can be huge, and its first character is enough to classify it.
    line_sample = F.when(trimmed.startswith("{"), text).otherwise(
        F.left(trimmed, F.lit(1))
    )
    first_line = F.min_by(line_sample, F.when(is_nonblank, position))
    braced_count = F.count_if(trimmed.startswith("{") & trimmed.endswith("}"))
    is_object = record_texts(F.make_valid_utf8(first_line)).isNotNull()
    is_jsonl = F.when(
        _starts_with(first_line, "{"),
        is_object | (2 * braced_count > F.count_if(is_nonblank)),
    )
    is_jsonl = is_jsonl.otherwise((first_line != "[") & (braced_count > 0))
    file_filter = (
        ~F.col("_metadata.file_path").isin(*excluded_uris) if excluded_uris else None
    )
    is_jsonl_by_uri = inspect_files(
        spark, paths, [is_jsonl], lambda row: row[-1], file_filter
    )
    documents, jsonl_files = [], []
    for uri, is_jsonl_file in is_jsonl_by_uri.items():
        (jsonl_files if is_jsonl_file else documents).append(exact_path(uri))
    return documents, jsonl_files


def _starts_with(text: Column, bracket: str) -> Column:
    return F.ltrim(text, F.lit(_JSON_WHITESPACE)).startswith(bracket)
