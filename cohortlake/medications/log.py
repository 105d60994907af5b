"""Read, normalize and export the medication log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.dates import DAY_FIRST, parse_date
from cohortlake.functions.text import normalize_label, null_if_empty
from cohortlake.session import run_concurrently
from cohortlake.sources import Lake
from cohortlake.sources.free_form import FreeFormRecords
from cohortlake.sources.json_files import extract_fields, json_records
from cohortlake.sources.schemas import MEDICATION_KEYS


def read_medication_records(files: DataFrame, *keys: str) -> DataFrame:
    """Extract the given keys from every record as string columns, in one pass over the files."""
    return extract_fields(json_records(files), {key: key for key in keys}).select(*keys)


def read_log(files: DataFrame) -> FreeFormRecords:
    """Return every log record with all its keys, parsed once for reuse by multiple consumers."""
    return FreeFormRecords(files, expected=MEDICATION_KEYS)


def medication_table(log: FreeFormRecords) -> DataFrame:
    """Return the log with one column per documented key, followed by any extra keys in the data."""
    return log.table(
        [*MEDICATION_KEYS, *(key for key in log.keys if key not in MEDICATION_KEYS)]
    )


def export_log(log: FreeFormRecords, lake: Lake) -> None:
    """Export the log as CSV and write the list of files with no records to the quarantine zone."""
    run_concurrently(
        lake.exports.spark,
        lambda: log.write_csv(lake.exports.path("medications.csv")),
        lambda: lake.quarantine.write("medication_files", log.rejected()),
    )


def normalized_drug_name() -> Column:
    """Return the trimmed, case-normalized medication name, or null if it is empty."""
    return null_if_empty(normalize_label("medication_name"))


def with_supply_fields(records: DataFrame) -> DataFrame:
    """Add ``drug`` and ``start_date``, and parse ``end_date`` as a date."""
    return records.withColumns(
        {
            "drug": normalized_drug_name(),
            "start_date": parse_date("medication_date", DAY_FIRST),
            "end_date": parse_date("end_date", DAY_FIRST),
        }
    )


def read_supplies(files: DataFrame) -> DataFrame:
    """Read the supplies that have a patient, a drug and a start date.

    If the end date is missing or precedes the start date, the supply covers a single day.
    """
    keys = ("patient_id", "medication_name", "medication_date", "end_date")
    return (
        with_supply_fields(read_medication_records(files, *keys))
        .dropna(subset=["patient_id", "drug", "start_date"])
        .withColumn("end_date", F.greatest("start_date", "end_date"))
        .select("patient_id", "drug", "start_date", "end_date")
    )
