"""Incremental refresh of the unified table and high-risk cohort from new labs and variants.

Each batch writes only its delta. A patient's new unified rows are the new labs joined with all
variants, plus the new variants joined with existing labs; existing rows are not rewritten. The
exception is a patient's first lab or variant, which supersedes the rows that were null-padded for
that source. The batch records these patients, and readers filter out their earlier rows. Row counts
per id are computed once per batch, so existing labs are read only for patients with a new variant.

Every table has one folder per batch. A batch is committed by its journal entry, which is written
last. After an interrupted run, readers therefore see the last committed state, and the next batch
overwrites any uncommitted output. The tables support only one writer at a time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlake import filesystem
from cohortlake.cohorts.high_risk import high_risk_ids
from cohortlake.cohorts.unified import (
    PatientTables,
    count_rows_per_id,
    join_sources,
    with_patient_id,
)
from cohortlake.functions.columns import column
from cohortlake.operators.joins import salted_join, prefilter_by_keys
from cohortlake.operators.relational import union_by_name
from cohortlake.operators.skew import find_heavy_keys
from cohortlake.scratch import materialize, releasing
from cohortlake.sources import Lake
from cohortlake.sources.combinations import Combinations
from cohortlake.sources.incremental import AppendTable, batch_folder, batch_id_column
from cohortlake.sources.lake import Table, overwrite_concurrently

FOLDER = "refreshed"

_KEY = ["patient_id"]
_START = "(start)"
_FIXED = ("patients", "diagnoses", "medications")
_UNIFIED = "unified"
_RESTARTED = "restarted_patients"
_COHORT = "high_risk_patients"
_ROW_COUNTS = "patient_row_counts"


class RefreshedLake:
    """The unified table, the cohort and their sources, under ``refreshed/`` in a lake's zones."""

    def __init__(self, lake: Lake):
        self._lake, self._spark = lake, lake.refined.spark
        journal_schema = StructType.fromDDL("name string")
        self._journal = AppendTable(lake.refined, f"{FOLDER}/journal", journal_schema)
        self._schemas: dict[str, StructType] = {}

    def start(self, tables: PatientTables) -> None:
        """Run the initial load of the sources and both output tables, unless already committed."""
        if self._journal.batch_ids():
            return
        self._write(0, tables._asdict())
        stored = self._sources([0])
        cohort = high_risk_ids(stored.patients, stored.labs, stored.variants)
        empty_ids = stored.patients.select(*_KEY).limit(0)
        # Rows with unregistered ids are shuffled too, so they need the same skew handling.
        counts = self._count_rows(0).withColumn(
            "patient_rows", F.expr("greatest(patient_rows, 1)")
        )
        joined = Combinations(join_sources(stored, counts, nested=True), ["patient_id"])
        self._write(0, {_UNIFIED: joined, _COHORT: cohort, _RESTARTED: empty_ids})
        self._commit(0, _START)

    def apply(
        self,
        name: str,
        labs: DataFrame | None = None,
        variants: DataFrame | None = None,
    ) -> bool:
        """Ingest a batch without deduplicating; return False if ``name`` is already committed.

        Missing columns are filled with nulls. Columns not in the stored schema raise an error.
        """
        committed_ids = self.batch_ids()
        if not self._journal.read().filter(F.col("name") == name).isEmpty():
            return False
        existing = self._sources(committed_ids)
        batch_id = committed_ids[-1] + 1
        incoming = {
            "labs": _align_schema(existing.labs, labs),
            "variants": _align_schema(existing.variants, variants),
        }
        self._write(batch_id, incoming)
        stored = [self._read(table, [batch_id]) for table in incoming]
        counts = self._row_counts(committed_ids), self._count_rows(batch_id)
        with releasing(self._spark, shuffles=False):
            self._write(
                batch_id,
                _compute_batch_changes(existing, self.cohort(), *stored, *counts),
            )
        self._commit(batch_id, name)
        return True

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids; batch 0 is the initial load."""
        if not (committed_ids := self._journal.batch_ids()):
            raise FileNotFoundError(
                f"{self._lake.root} has no tables to refresh; start them first"
            )
        return committed_ids

    def unified(
        self, up_to: int | None = None, counts: DataFrame | None = None
    ) -> DataFrame:
        """Return the unified table as of batch ``up_to``, or the latest batch by default.

        A patient's rows from one batch are retained or superseded together. Given ``counts`` of
        stored rows per ``patient_id`` and ``batch``, return the counts of the active rows instead.
        """
        batches = self._batches(up_to)
        if counts is None:
            rows = self._read(_UNIFIED, batches)
            batch = batch_id_column()
        else:
            rows = counts.filter(F.col("batch").isin(batches))
            batch = F.col("batch")
        if len(batches) == 1:
            return rows
        restarts = self._read(_RESTARTED, batches)
        latest_restarts = restarts.groupBy(*_KEY).agg(
            F.max(batch_id_column()).alias("restart")
        )
        # Shuffle only the few rows that may have been superseded.
        wrapped = rows.select(*_KEY, batch.alias("batch"), F.struct("*").alias("row"))
        heavy_keys = (
            None
            if counts is None
            else find_heavy_keys(rows, _KEY, max_rows=len(batches))
        )
        candidates = salted_join(
            prefilter_by_keys(wrapped, restarts, _KEY),
            latest_restarts,
            _KEY,
            heavy=heavy_keys,
        )
        current = candidates.filter("restart IS NULL OR batch >= restart").select(
            "row.*"
        )
        return prefilter_by_keys(rows, restarts, _KEY, "left_anti").union(current)

    def cohort(self, up_to: int | None = None) -> DataFrame:
        """Return the high-risk cohort as of batch ``up_to``, or the latest batch by default."""
        return self._read(_COHORT, self._batches(up_to))

    def changes_since(self, batch_id: int) -> DataFrame:
        """Summarize new records and output changes since ``batch_id`` per registered patient."""
        later_batches = [batch for batch in self.batch_ids() if batch > batch_id]
        stored_counts = materialize(self._stored_counts())
        tables = {
            "registered": _with_unit_count(self._read("patients", [0])),
            "new_labs": _with_unit_count(self._read("labs", later_batches)),
            "new_variants": _with_unit_count(self._read("variants", later_batches)),
            "rows_before": self.unified(batch_id, stored_counts),
            "rows_after": self.unified(counts=stored_counts),
            "was_member": _with_unit_count(self.cohort(batch_id)),
            "is_member": _with_unit_count(self.cohort()),
        }
        tagged_counts = [
            table.select(*_KEY, "count", F.lit(i).alias("table"))
            for i, table in enumerate(tables.values())
        ]
        count_exprs = [
            F.sum(F.when(F.col("table") == i, F.col("count")).otherwise(0)).alias(name)
            for i, name in enumerate(tables)
        ]
        status = F.when(F.col("was_member") > 0, "already").when(
            F.col("is_member") > 0, "new"
        )
        return (
            union_by_name(tagged_counts)
            .groupBy(*_KEY)
            .agg(*count_exprs)
            .filter("patient_id IS NOT NULL AND registered > 0")
            .withColumn("high_risk", status.otherwise("no"))
            .drop("registered", "was_member", "is_member")
        )

    def _stored_counts(self) -> DataFrame:
        """Count unified rows per patient and batch in one scan, including superseded rows."""
        # Reading batch as a partition column resolves it per file instead of parsing it per row.
        schema = StructType([self._schema(_UNIFIED)["patient_id"]]).add("batch", "long")
        folders = [self._folder(_UNIFIED, batch_id) for batch_id in self.batch_ids()]
        reader = self._spark.read.schema(schema).option(
            "basePath", self._path(_UNIFIED)
        )
        return reader.parquet(*folders).groupBy(*_KEY, "batch").count()

    def _count_rows(self, batch_id: int) -> DataFrame:
        """Write and return a batch's row counts per id for each source."""
        tables = self._sources([batch_id])
        if batch_id:
            tables = tables._replace(
                **{name: getattr(tables, name).limit(0) for name in _FIXED}
            )
        self._write(batch_id, {_ROW_COUNTS: count_rows_per_id(tables)})
        return self._read(_ROW_COUNTS, [batch_id])

    def _row_counts(self, batches: Sequence[int]) -> DataFrame:
        """Read the row counts for the given batches, backfilling any that are missing."""
        for batch_id in batches:
            if not filesystem.is_committed(
                self._spark, self._folder(_ROW_COUNTS, batch_id)
            ):
                self._count_rows(batch_id)
        return self._read(_ROW_COUNTS, batches)

    def _batches(self, up_to: int | None) -> list[int]:
        return [
            batch_id
            for batch_id in self.batch_ids()
            if up_to is None or batch_id <= up_to
        ]

    def _sources(self, batches: Sequence[int]) -> PatientTables:
        static_tables = [self._read(table, [0]) for table in _FIXED]
        return PatientTables(
            *static_tables, self._read("variants", batches), self._read("labs", batches)
        )

    def _path(self, table: str) -> str:
        zone = self._lake.consumption if table == _COHORT else self._lake.refined
        return zone.path(f"{FOLDER}/{table}")

    def _folder(self, table: str, batch_id: int) -> str:
        return batch_folder(self._path(table), batch_id)

    def _schema(self, table: str) -> StructType:
        """Return a table's initial schema, cached because reading it triggers a Spark job."""
        if table not in self._schemas:
            self._schemas[table] = self._spark.read.parquet(
                self._folder(table, 0)
            ).schema
        return self._schemas[table]

    def _read(self, table: str, batches: Sequence[int]) -> DataFrame:
        folders = [self._folder(table, batch_id) for batch_id in batches]
        return self._spark.read.schema(self._schema(table)).parquet(*folders)

    def _write(self, batch_id: int, tables: Mapping[str, Table]) -> None:
        overwrite_concurrently(
            {self._folder(table, batch_id): rows for table, rows in tables.items()}
        )
        if batch_id == 0:
            for name, table in tables.items():
                rows = table.rows() if isinstance(table, Combinations) else table
                self._schemas[name] = rows.schema

    def _commit(self, batch_id: int, name: str) -> None:
        self._journal.write(self._spark.sql("SELECT ? AS name", [name]), batch_id)


def _with_unit_count(rows: DataFrame) -> DataFrame:
    return rows.select(*_KEY, F.lit(1).alias("count"))


def _align_schema(stored: DataFrame, incoming: DataFrame | None) -> DataFrame:
    """Align incoming rows with the stored table's columns and types."""
    if incoming is None:
        return stored.limit(0)
    incoming = with_patient_id(incoming)
    if unknown_columns := [
        name for name in incoming.columns if name not in stored.columns
    ]:
        raise ValueError(
            f"The stored tables lack the columns {unknown_columns}; start new ones"
        )
    missing_columns = {
        name: F.lit(None) for name in stored.columns if name not in incoming.columns
    }
    cast_columns = [
        column(name).cast(dtype).alias(name) for name, dtype in stored.dtypes
    ]
    return incoming.withColumns(missing_columns).select(*cast_columns)


def _materialize_together(tables: Sequence[DataFrame]) -> list[DataFrame]:
    """Materialize several tables in one query so that shared stages run only once.

    Each task writes rows from a single table, so readers can skip other files using statistics.
    """
    tagged_tables = [
        table.select(F.lit(i).alias("table"), F.struct("*").alias(f"row{i}"))
        for i, table in enumerate(tables)
    ]
    materialized = materialize(union_by_name(tagged_tables))
    return [
        materialized.filter(F.col("table") == i).select(f"row{i}.*")
        for i in range(len(tables))
    ]


def _compute_batch_changes(
    existing: PatientTables,
    cohort: DataFrame,
    labs: DataFrame,
    variants: DataFrame,
    existing_counts: DataFrame,
    batch_counts: DataFrame,
) -> dict[str, Table]:
    """Compute the rows to append to each table, using only the patients in the batch."""
    batch_patients = batch_counts.dropna(subset=_KEY).select(
        *_KEY,
        F.col("variant_rows").alias("new_variants"),
        F.col("lab_rows").alias("new_labs"),
    )
    # Existing labs only add unified or cohort rows when the patient has a new variant.
    variant_patients = batch_patients.filter("new_variants > 0")
    inputs = {**existing._asdict(), "cohort": cohort, "counts": existing_counts}
    *filtered_sources, prior_members, prior_counts = _materialize_together(
        [
            prefilter_by_keys(
                rows, variant_patients if name == "labs" else batch_patients, _KEY
            )
            for name, rows in inputs.items()
        ]
    )
    prior = PatientTables(*filtered_sources)
    all_counts = union_by_name([prior_counts, batch_patients])
    sum_exprs = [
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in all_counts.drop(*_KEY).columns
    ]
    counts = materialize(all_counts.groupBy(*_KEY).agg(*sum_exprs))
    heavy_keys = find_heavy_keys(prior.patients, _KEY)

    def build_delta(
        condition: Column, count_overrides: dict[str, Column], **sources: DataFrame
    ) -> DataFrame:
        ids = counts.filter(condition).select(*_KEY)
        patients = salted_join(prior.patients, ids, _KEY, "left_semi", heavy_keys)
        reordered = patients.select(*map(column, prior.patients.columns))
        # Rows with unmatched ids are shuffled too, so they need the same skew handling.
        patient_rows = F.greatest(F.when(condition, F.col("patient_rows")), F.lit(1))
        join_counts = counts.withColumns(
            {"patient_rows": patient_rows, **count_overrides}
        ).drop(new_labs, new_variants)
        return join_sources(
            prior._replace(patients=reordered, **sources), join_counts, nested=True
        )

    new_labs = F.col("new_labs")
    new_variants = F.col("new_variants")
    had_labs = F.col("lab_rows") > 0
    had_variants = F.col("variant_rows") > 0
    has_new_labs = new_labs > 0
    has_new_variants = new_variants > 0
    all_labs = prior.labs.union(labs)
    all_variants = prior.variants.union(variants)
    lab_delta = build_delta(
        has_new_labs,
        {"lab_rows": new_labs, "variant_rows": F.col("variant_rows") + new_variants},
        labs=labs,
        variants=all_variants,
    )
    variant_delta = build_delta(
        has_new_variants & (had_labs | ~has_new_labs),
        {"variant_rows": new_variants},
        variants=variants,
    )
    needs_restart = (has_new_labs & ~had_labs) | (has_new_variants & ~had_variants)
    # A union of sources with different id types widens the type, so cast back to the batch's.
    incoming_ids = union_by_name([labs.select(*_KEY), variants.select(*_KEY)])
    typed_patient_id = F.col("patient_id").cast(
        incoming_ids.schema["patient_id"].dataType
    )
    return {
        _UNIFIED: Combinations(lab_delta.union(variant_delta), ["patient_id"]),
        _RESTARTED: counts.filter(needs_restart).select(typed_patient_id),
        _COHORT: high_risk_ids(prior.patients, all_labs, all_variants).exceptAll(
            prior_members
        ),
    }
