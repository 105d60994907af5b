"""Erase patients who withdrew consent from a lake's stored tables.

Every folder of Parquet part files is scanned, including superseded batches and snapshots, and only
those containing a requested patient are rewritten. The retained rows are first staged and recorded
in a journal, then the folders are overwritten from the staged copies. Each run starts by replaying
any pending journal entry, so an interruption never loses or duplicates rows. No other job may write
to the lake from the start of an erasure until it has finished.

A run cleans up only its own staged copies. Copies left by an interrupted run are logged, and are
scanned like any other table until they are manually deleted.
"""

import logging
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlake import filesystem
from cohortlake.functions.columns import column
from cohortlake.functions.text import strip
from cohortlake.ingestion.archive import read_archive
from cohortlake.operators.joins import salted_join, prefilter_by_keys
from cohortlake.operators.relational import union_by_name
from cohortlake.quality.lineage import append_manifests_for_paths
from cohortlake.scratch import materialize, releasing
from cohortlake.session import run_concurrently
from cohortlake.sources import Lake, Zone
from cohortlake.sources.csv_files import csv_records, decode_text, named_cell
from cohortlake.sources.incremental import AppendTable, get_table_folder
from cohortlake.sources.json_files import extract_fields, json_records
from cohortlake.sources.lake import overwrite_concurrently
from cohortlake.sources.schemas import PATIENT_JSON_PATHS

log = logging.getLogger(__name__)

ZONES = ("refined", "consumption", "quarantine")
ID_COLUMNS = ("patient_id", "patient_ref")
AFFECTED_FILES_TABLE = "files_with_erased_patients"

_KEY = ["id"]
_JSON_ID_PATHS = {
    "patient_json_files": PATIENT_JSON_PATHS["patient_id"],
    "medication_files": "patient_id",
}
_MAX_CONCURRENT_FOLDERS = 8
_STAGING_DIR = "copies"


class _TableFolder(NamedTuple):
    """A folder of Parquet part files: a table, or one batch or snapshot of a table."""

    zone: str
    name: str

    def path(self, lake: Lake) -> str:
        return getattr(lake, self.zone).path(self.name)

    def is_complete(self, lake: Lake) -> bool:
        return filesystem.is_committed(lake.raw.spark, self.path(lake))


def erase_patients(lake: Lake, requests: DataFrame) -> DataFrame:
    """Erase the patients in ``requests.patient_id`` from all tables that have a patient ID.

    IDs are stripped and uppercased before matching, and nulls never match. All other rows are
    unchanged. Each modified table gets a new manifest entry. Delivered files in the raw zone are
    left untouched, but those containing these patients are recorded in that zone's
    ``files_with_erased_patients`` table.

    Returns the row counts before and after, and the number of rows and distinct patients erased,
    per ``zone`` and ``dataset``.
    """
    spark = requests.sparkSession
    rewriter = _StagedRewriter(lake)
    rewriter.finish()
    folders = [folder for zone in ZONES for folder in _find_table_folders(lake, zone)]
    if uncommitted := [
        folder.path(lake) for folder in folders if not folder.is_complete(lake)
    ]:
        raise FileNotFoundError(
            f"{uncommitted[0]} is incomplete; run the job that writes it"
        )
    tables = _read_tables_with_ids(lake, folders + rewriter.leftovers())
    with releasing(spark, shuffles=False) as materialize_result:
        ids = materialize(
            requests.select(_normalize_id(F.col("patient_id"))).dropna().distinct()
        )
        matches, counts_before, _ = run_concurrently(
            spark,
            lambda: materialize(
                _find_matching_rows(_select_patient_ids(lake, tables), ids)
            ),
            lambda: materialize(_count_rows(lake, tables, "rows_before")),
            lambda: _record_affected_files(lake.raw, ids),
        )
        affected = sorted(
            map(
                _TableFolder._make,
                matches.select("zone", "folder").distinct().collect(),
            )
        )
        for start in range(0, len(affected), _MAX_CONCURRENT_FOLDERS):
            batch = affected[start : start + _MAX_CONCURRENT_FOLDERS]
            retained_dfs = run_concurrently(
                spark,
                *[partial(_exclude_patients, tables[folder], ids) for folder in batch],
            )
            rewriter.rewrite(dict(zip(batch, retained_dfs)))

        counts_after = _count_rows(
            lake, _read_tables_with_ids(lake, list(tables)), "rows_after"
        )
        patient_counts = matches.groupBy("zone", "dataset").agg(
            F.count_distinct("id").alias("patients")
        )
        totals = (
            union_by_name([counts_before, counts_after, patient_counts])
            .fillna(0)
            .groupBy("zone", "dataset")
        )
        return materialize_result(
            totals.agg(
                F.sum("rows_before").alias("rows_before"),
                F.sum(F.col("rows_before") - F.col("rows_after")).alias("rows_erased"),
                F.sum("rows_after").alias("rows_after"),
                F.sum("patients").alias("patients_erased"),
            )
        )


def _normalize_id(patient_id: Column) -> Column:
    return F.upper(strip(patient_id.cast("string"))).alias("id")


def _patient_id_column(rows: DataFrame) -> Column | None:
    """Return the normalized patient ID column, or None if the table has no ID.

    Cleaned deliveries store the ID in ``cells``, at the position given by ``header``.
    """
    id_columns = [
        column(name).cast("string")
        for name in rows.columns
        if name.lower() in ID_COLUMNS
    ]
    if {("header", "array<string>"), ("cells", "array<string>")} <= set(rows.dtypes):
        id_columns.append(named_cell("patient_id"))
    return _normalize_id(F.coalesce(*id_columns)) if id_columns else None


def _find_table_folders(
    lake: Lake, zone: str, parent: str = ""
) -> Iterator[_TableFolder]:
    spark = lake.raw.spark
    for child in filesystem.list_child_folders(
        spark, _TableFolder(zone, parent).path(lake)
    ):
        folder = _TableFolder(zone, f"{parent}/{child}" if parent else child)
        if filesystem.exists(spark, f"{folder.path(lake)}/part-*.parquet"):
            yield folder
        else:
            yield from _find_table_folders(lake, *folder)


def _read_tables_with_ids(
    lake: Lake, folders: Sequence[_TableFolder]
) -> dict[_TableFolder, DataFrame]:
    tables = {
        folder: lake.raw.spark.read.parquet(folder.path(lake)) for folder in folders
    }
    return {
        folder: df
        for folder, df in tables.items()
        if _patient_id_column(df) is not None
    }


def _union_with_labels(
    lake: Lake, tables: dict[_TableFolder, DataFrame], schema: str
) -> DataFrame:
    """Union tables that share ``schema``, adding zone, dataset and folder columns."""
    reader = lake.raw.spark.read.schema(
        f"zone string, dataset string, folder string, {schema}"
    )
    dfs = [reader.parquet()]
    for (zone, name), df in tables.items():
        dataset = get_table_folder(name).removesuffix(".parquet")
        labels = {"zone": zone, "dataset": dataset, "folder": name}
        dfs.append(
            df.withColumns({label: F.lit(value) for label, value in labels.items()})
        )
    return union_by_name(dfs)


def _select_patient_ids(lake: Lake, tables: dict[_TableFolder, DataFrame]) -> DataFrame:
    ids = {folder: df.select(_patient_id_column(df)) for folder, df in tables.items()}
    return _union_with_labels(lake, ids, "id string")


def _count_rows(
    lake: Lake, tables: dict[_TableFolder, DataFrame], count_col: str
) -> DataFrame:
    counts = {
        folder: df.agg(F.count("*").alias(count_col)) for folder, df in tables.items()
    }
    return _union_with_labels(lake, counts, f"{count_col} long")


def _find_matching_rows(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the distinct rows whose ``id`` is in ``ids``."""
    return prefilter_by_keys(df, ids, _KEY).distinct().join(ids, _KEY)


def _exclude_patients(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``rows`` with ``ids``, shuffling only the prefilter's few candidate matches."""
    keyed = rows.select(_patient_id_column(rows), F.struct("*").alias("row"))
    false_positives = salted_join(
        prefilter_by_keys(keyed, ids, _KEY), ids, _KEY, "left_anti"
    )
    return (
        prefilter_by_keys(keyed, ids, _KEY, "left_anti")
        .union(false_positives)
        .select("row.*")
    )


def _record_affected_files(raw_zone: Zone, ids: DataFrame) -> None:
    """Record archived site deliveries containing any of ``ids``, skipping those already listed."""
    files = read_archive(raw_zone)
    file_cols = ["source", "file_no", "path", "checksum"]

    def select_files(source: str) -> DataFrame:
        return files.filter(F.col("source") == source).select(*file_cols, "content")

    records = [
        csv_records(select_files("patient_csv_files")).withColumn(
            "id", named_cell("patient_id")
        )
    ]
    for source, id_path in _JSON_ID_PATHS.items():
        decoded = select_files(source).withColumn("content", decode_text("content"))
        records.append(extract_fields(json_records(decoded), {"id": id_path}))
    file_patient_ids = union_by_name(
        [df.select(*file_cols, _normalize_id(F.col("id"))) for df in records]
    )
    affected_files = (
        _find_matching_rows(file_patient_ids, ids).select(*file_cols).distinct()
    )
    audit_table = AppendTable(raw_zone, AFFECTED_FILES_TABLE, affected_files.schema)
    if not (
        new_files := materialize(affected_files.exceptAll(audit_table.read()))
    ).isEmpty():
        audit_table.write(new_files)


class _StagedRewriter:
    """Overwrites folders with a subset of their rows, using staged copies for crash recovery."""

    def __init__(self, lake: Lake):
        self._lake, self._spark = lake, lake.raw.spark
        journal_schema = StructType.fromDDL("zone string, name string, copy string")
        self._journal = AppendTable(lake.erasure, "journal", journal_schema)

    def rewrite(self, retained: dict[_TableFolder, DataFrame]) -> None:
        erasure_zone = self._lake.erasure
        staging = filesystem.RunFolder(self._spark, erasure_zone.root, _STAGING_DIR)
        copies = {
            folder: f"{staging.name}/{folder.zone}/{folder.name}" for folder in retained
        }
        overwrite_concurrently(
            {erasure_zone.path(copies[folder]): df for folder, df in retained.items()}
        )
        self._note(copies)
        self.finish()
        staging.remove()

    def finish(self) -> None:
        """Overwrite the folders in the latest journal batch from their staged copies."""
        lake = self._lake
        entries = self._journal.last_batch().collect()
        pending = {
            _TableFolder(zone, name): lake.erasure.path(copy)
            for zone, name, copy in entries
        }
        if not pending:
            return
        read_parquet = self._spark.read.parquet
        overwrite_concurrently(
            {folder.path(lake): read_parquet(copy) for folder, copy in pending.items()}
        )
        for zone in ZONES:
            if paths := {
                get_table_folder(folder.path(lake))
                for folder in pending
                if folder.zone == zone
            }:
                append_manifests_for_paths(getattr(lake, zone), sorted(paths))
        self._note({})

    def leftovers(self) -> list[_TableFolder]:
        """Return the fully written staged copies left by interrupted runs."""
        erasure_zone, folders = self._lake.erasure, []
        for name in filesystem.list_child_folders(self._spark, erasure_zone.root):
            if name.startswith(_STAGING_DIR):
                log.warning(
                    "A stopped erasure left patient data in %s; delete it",
                    erasure_zone.path(name),
                )
                folders += _find_table_folders(self._lake, "erasure", name)
        return [folder for folder in folders if folder.is_complete(self._lake)]

    def _note(self, copies: dict[_TableFolder, str]) -> None:
        schema = pa.schema(dict.fromkeys(self._journal.schema.names, pa.string()))
        rows = [folder._asdict() | {"copy": copy} for folder, copy in copies.items()]
        entries = self._spark.createDataFrame(pa.Table.from_pylist(rows, schema))
        self._journal.write(entries.coalesce(1))
