"""Generic ingestion for datasets whose name and schema are not known in advance."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortlake.ingestion import loading
from cohortlake.ingestion.archive import archive_dataset
from cohortlake.operators.cleaning import normalize_date_columns
from cohortlake.scratch import releasing
from cohortlake.sources import Lake
from cohortlake.sources.csv_files import write_csv
from cohortlake.sources.discovery import scan_files
from cohortlake.sources.lines import COMPRESSED_NAME, Locations

FORMATS = {
    "csv": loading.csv_delivery,
    "json": loading.json_delivery,
    "jsonl": loading.json_lines_delivery,
    "ndjson": loading.json_lines_delivery,
    "parquet": loading.parquet_delivery,
}


def onboard_dataset(
    lake: Lake,
    name: str,
    location: Locations,
    file_format: str = "auto",
    date_columns: Sequence[str] | None = None,
    types: Mapping[str, str] | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Archive a dataset's files, write it to the refined zone as ``name`` and export it as CSV.

    With ``auto``, the format is detected from the extension of the location, or else of its files.
    The ``date_columns``, by default those with "date" in their name, are parsed day-first and
    formatted as ``yyyy-MM-dd`` strings. Other CSV and JSON columns are cast to their ``types`` or,
    with ``infer_types``, to types inferred from all their values. Otherwise they remain strings, so
    that numbers lose no digits. Returns the refined table.
    """
    spark = lake.raw.spark
    paths = loading.locate(spark, name, location)
    if file_format == "auto":
        file_format = detect_format(spark, paths)
    if file_format not in FORMATS:
        raise ValueError(f"Name the format of {name}: one of {', '.join(FORMATS)}")

    with releasing(spark, shuffles=False):
        # Split JSON on closing braces, because an entire array may be on one line.
        archive_dataset(lake.raw, name, paths, "}" if file_format == "json" else "\n")
        delivery = FORMATS[file_format](spark, paths, types, infer_types)
        normalized_df = normalize_date_columns(delivery.rows, date_columns)
        refined_df = replace(delivery, rows=normalized_df).store(lake, name)
    write_csv(refined_df, lake.exports.path(f"{name}.csv"))
    return refined_df


def detect_format(spark: SparkSession, paths: Sequence[str]) -> str | None:
    """Detect the format from the first path's extension, or else one shared by all files."""
    if _get_extension(paths[0]) in FORMATS:
        return _get_extension(paths[0])
    extensions = set(map(_get_extension, scan_files(spark, paths).inputFiles()))
    return (
        extensions.pop()
        if len(extensions) == 1 and extensions <= set(FORMATS)
        else None
    )


def _get_extension(path: str) -> str:
    return re.sub(COMPRESSED_NAME, "", path).rpartition(".")[2].lower()
