"""Parse patient records from the sites' CSV and JSON deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.text import null_if_missing
from cohortlake.operators.cleaning import tokens_to_nulls
from cohortlake.operators.relational import union_by_name
from cohortlake.sources.csv_files import csv_records, named_cell
from cohortlake.sources.json_files import json_fields
from cohortlake.sources.schemas import PATIENT_COLUMNS, PATIENT_JSON_PATHS


def flatten_json_patients(files: DataFrame) -> DataFrame:
    """Flatten JSON patients into the standard columns, uncleaned. An empty file yields one row."""
    return json_fields(files, PATIENT_JSON_PATHS)


def as_csv_records(flat_json: DataFrame) -> DataFrame:
    """Convert flattened JSON patients to CSV records with the standard columns as the header."""
    return flat_json.select(
        *flat_json.drop("is_valid_json", *PATIENT_COLUMNS).columns,
        F.lit(list(PATIENT_COLUMNS)).alias("header"),
        F.transform(
            F.array(*PATIENT_COLUMNS), lambda cell: null_if_missing(cell)
        ).alias("cells"),
    )


def with_patient_columns(records: DataFrame) -> DataFrame:
    """Add the standard patient columns from each record's cells."""
    return records.withColumns({name: named_cell(name) for name in PATIENT_COLUMNS})


def read_csv_patients(files: DataFrame) -> DataFrame:
    """Parse CSV deliveries into the standard columns, converting missing-value tokens to null."""
    return with_patient_columns(csv_records(files)).drop("header", "cells")


def json_patients(files: DataFrame) -> DataFrame:
    """Parse JSON deliveries into the standard columns, converting missing-value tokens to null."""
    records = as_csv_records(flatten_json_patients(files).dropna(subset="record_no"))
    return with_patient_columns(records).drop("header", "cells")


def union_patient_records(
    patients: DataFrame, csv_files: DataFrame, json_files: DataFrame
) -> DataFrame:
    """Union the registry rows with all delivered records, tagging each with its ``source``.

    Registry rows have a null ``file_no`` and use ``row_seq`` as their ``record_no``.
    """
    records_by_source = {
        "registry": tokens_to_nulls(patients).withColumnRenamed("row_seq", "record_no"),
        "csv": read_csv_patients(csv_files),
        "json": json_patients(json_files),
    }
    combined = union_by_name(
        [df.withColumn("source", F.lit(name)) for name, df in records_by_source.items()]
    )
    return combined.select("source", "file_no", "record_no", *PATIENT_COLUMNS)
