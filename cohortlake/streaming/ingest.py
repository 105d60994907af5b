"""Transformations and merge rules for micro-batches of source files and variant calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.medications.log import with_supply_fields
from cohortlake.patients.deliveries import with_patient_columns
from cohortlake.patients.master import fill_null_cells
from cohortlake.sources.csv_files import named_cell
from cohortlake.sources.incremental import latest_wins
from cohortlake.sources.json_files import (
    restore_number_literals,
    extract_fields,
    json_records,
)
from cohortlake.sources.schemas import PATIENT_COLUMNS

_POSITION = ("file_no", "record_no")
_PATIENT_FIELDS = tuple(name for name in PATIENT_COLUMNS if name != "patient_id")
_SUPPLY_KEYS = (
    "medication_id",
    "patient_id",
    "medication_name",
    "medication_date",
    "end_date",
)
_SUPPLY_REQUIRED = ("medication_id", "patient_id", "drug", "start_date")


def has_patient_id() -> Column:
    """Return whether a CSV record has a non-null patient ID."""
    return named_cell("patient_id").isNotNull()


def latest_patient_records(records: DataFrame) -> DataFrame:
    """Return each patient's latest CSV record, with nulls filled, and distinct file count."""
    return (
        with_patient_columns(fill_null_cells(records.filter(has_patient_id())))
        .groupBy("patient_id")
        .agg(
            F.max(F.struct(*_POSITION, *_PATIENT_FIELDS)).alias("latest"),
            F.count_distinct("file_no").alias("file_count"),
        )
        .select("patient_id", "latest.*", "file_count")
    )


def merge_patient_records(stored: Column, new: Column) -> dict[str, Column]:
    """Keep the latest record and sum the file counts, since each file is in only one batch."""
    latest = latest_wins(_POSITION, _PATIENT_FIELDS)(stored, new)
    return latest | {"file_count": stored["file_count"] + new["file_count"]}


def gene_totals(variants: DataFrame) -> DataFrame:
    """Compute partial aggregates per gene that can be merged across batches."""
    return (
        variants.filter(F.col("gene").isNotNull())
        .groupBy("gene")
        .agg(
            F.count("*").alias("variant_count"),
            F.sum("allele_frequency").alias("frequency_sum"),
            F.max("read_depth").alias("max_read_depth"),
        )
    )


def merge_gene_totals(stored: Column, new: Column) -> dict[str, Column]:
    """Merge a batch's gene aggregates into the stored aggregates."""
    return {
        "variant_count": stored["variant_count"] + new["variant_count"],
        "frequency_sum": stored["frequency_sum"] + new["frequency_sum"],
        "max_read_depth": F.greatest(stored["max_read_depth"], new["max_read_depth"]),
    }


def parse_supplies_and_rejects(files: DataFrame) -> DataFrame:
    """Parse medication records into ``supply`` or ``reject`` structs, rejecting malformed files.

    Supplies are identified by their values and rejects by their source position, so a single stream
    can deduplicate both while parsing each file only once.
    """
    records = json_records(files, keep_empty=True)
    records = with_supply_fields(
        extract_fields(records, {key: key for key in _SUPPLY_KEYS})
    )
    reason = F.coalesce(
        F.when(~F.col("is_valid_json"), "invalid_json"),
        *[F.when(F.col(name).isNull(), f"no_{name}") for name in _SUPPLY_REQUIRED],
    )
    supply = F.struct(*_SUPPLY_REQUIRED, "end_date")
    record = restore_number_literals("record").alias("record")
    reject = F.struct("file_no", "path", "record_no", record, reason.alias("reason"))
    return records.filter(F.col("record").isNotNull() | ~F.col("is_valid_json")).select(
        F.when(reason.isNull(), supply).alias("supply"),
        F.when(reason.isNotNull(), reject).alias("reject"),
    )
