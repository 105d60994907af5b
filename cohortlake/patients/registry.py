"""A persistent registry with one row per patient, maintained by upserting deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.relational import latest_per_key
from cohortlake.sources import Zone
from cohortlake.sources.incremental import UpsertTable
from cohortlake.sources.schemas import PATIENT_COLUMNS

_FIELDS = tuple(name for name in PATIENT_COLUMNS if name != "patient_id")
# Admission and discharge dates change with every delivery and describe the stay, not the patient.
_PERSONAL_FIELDS = tuple(
    name for name in _FIELDS if name not in ("admission_dt", "discharge_dt")
)


def get_latest_patient_records(patients: DataFrame) -> DataFrame:
    """Return the latest record for each patient in the source extract, by ``row_seq``."""
    with_id = patients.filter(F.col("patient_id").isNotNull())
    return latest_per_key(with_id, ["patient_id"], ["row_seq"]).select(*PATIENT_COLUMNS)


def open_registry(zone: Zone, baseline: DataFrame) -> UpsertTable:
    """Open the registry table, seeding it with ``baseline`` if it is new."""
    registry = UpsertTable(zone, "patient_registry", baseline.schema, ["patient_id"])
    if not registry.batch_ids():
        registry.write(baseline)
    return registry


def upsert_records(registry: UpsertTable, records: DataFrame) -> None:
    """Upsert delivered records in file order. Nulls never overwrite existing values."""
    position = F.struct("file_no", "record_no")
    last_non_null = [
        F.max_by(name, F.when(F.col(name).isNotNull(), position)).alias(name)
        for name in _FIELDS
    ]

    def coalesce_fields(existing: Column, incoming: Column) -> dict[str, Column]:
        return {name: F.coalesce(incoming[name], existing[name]) for name in _FIELDS}

    with_id = records.filter(F.col("patient_id").isNotNull())
    registry.merge(with_id.groupBy("patient_id").agg(*last_non_null), coalesce_fields)


def changes_since(baseline: DataFrame, registry: UpsertTable) -> DataFrame:
    """Return each patient's personal fields and change type: inserted, updated or unchanged."""
    personal_fields = F.struct(*_PERSONAL_FIELDS)
    baseline = baseline.select("patient_id", personal_fields.alias("start"))
    change_type = (
        F.when(F.col("start").isNull(), "inserted")
        .when(F.col("start") == personal_fields, "unchanged")
        .otherwise("updated")
    )
    current = registry.read().join(baseline, "patient_id", "left")
    return current.select("patient_id", *_PERSONAL_FIELDS, change_type.alias("change"))
