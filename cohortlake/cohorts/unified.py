"""Join all five sources into one wide table, and audit the join's fan-out and orphan records."""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import explode_rows, deduplicate_column_names
from cohortlake.functions.text import strip
from cohortlake.medications.log import read_medication_records
from cohortlake.operators.cleaning import nans_to_nulls
from cohortlake.operators.joins import fan_out_join, suffix_shared_columns
from cohortlake.operators.relational import distinct_keys, union_by_name
from cohortlake.sources import Sources
from cohortlake.sources.schemas import COLUMN_TYPES, MEDICATION_KEYS

# The (left, right) suffixes for conflicting column names when joining diagnoses, medications,
# variants and labs, in that order. Downstream consumers rely on these names.
JOIN_SUFFIXES = (("_x", "_y"), ("", "_med"), ("", "_genom"), ("", "_diag"))

_DECLARED_COLUMNS = (
    COLUMN_TYPES["patients"],
    COLUMN_TYPES["diagnoses"],
    MEDICATION_KEYS,
    ("patient_id", *COLUMN_TYPES["variants"]),
    ("patient_id", *COLUMN_TYPES["lab_results"]),
)
_ROW_COUNT_COLUMNS = (
    "patient_rows",
    "diagnosis_rows",
    "medication_rows",
    "variant_rows",
    "lab_rows",
)


def with_patient_id(df: DataFrame) -> DataFrame:
    """Rename ``patient_ref``, the join key used by labs and variants, to ``patient_id``."""
    return df.withColumnRenamed("patient_ref", "patient_id")


class PatientTables(NamedTuple):
    """The five sources in join order, all keyed by ``patient_id``."""

    patients: DataFrame
    diagnoses: DataFrame
    medications: DataFrame
    variants: DataFrame
    labs: DataFrame

    @classmethod
    def read(
        cls, sources: Sources, medications: DataFrame | None = None
    ) -> "PatientTables":
        """Read the sources. If ``medications`` is omitted, parse only that source's patient ids."""
        if medications is None:
            medications = read_medication_records(
                sources["medication_files"], "patient_id"
            )
        return cls(
            sources["patients"],
            sources["diagnoses"],
            medications,
            with_patient_id(sources["variants"]),
            with_patient_id(sources["lab_results"]),
        )


def join_sources(
    tables: PatientTables, counts: DataFrame | None = None, nested: bool = False
) -> DataFrame:
    """Left join patients to the other sources, producing every combination of a patient's rows.

    Unmatched sources contribute nulls, and null ids never match. Because the join fans out, reports
    are computed from the source tables instead. ``counts`` accepts a precomputed result of
    :func:`count_rows_per_id`. ``nested`` returns the array representation used by
    :class:`Combinations`, which is much faster to write.
    """
    renamed = [
        nans_to_nulls(t).toDF(*names.values())
        for t, names in zip(tables, _names(tables))
    ]
    join_counts = (
        None if counts is None else compute_fanout(counts).drop("unified_rows")
    )
    return fan_out_join(renamed, ["patient_id"], counts=join_counts, nested=nested)


def _names(tables: PatientTables) -> list[dict[str, str]]:
    """Map each source's column names to their names in the unified table.

    Declared columns are resolved first, so extra source columns cannot affect their names. Each
    extra column keeps its name if available, and is suffixed otherwise.
    """
    declared = [
        t.select(*[c for c in t.columns if c in cols])
        for t, cols in zip(tables, _DECLARED_COLUMNS)
    ]
    suffixed = suffix_shared_columns(declared, ["patient_id"], JOIN_SUFFIXES)
    used_names = {name.lower() for table in suffixed for name in table.columns}
    suffixes = [JOIN_SUFFIXES[0][0], *(right for _, right in JOIN_SUFFIXES)]
    mappings = []
    for table, declared_df, suffixed_df, suffix in zip(
        tables, declared, suffixed, suffixes
    ):
        mapping = dict.fromkeys(table.columns) | dict(
            zip(declared_df.columns, suffixed_df.columns)
        )
        for name in [
            name for name, output_name in mapping.items() if output_name is None
        ]:
            is_available = name.lower() not in used_names
            candidate = name + suffix
            mapping[name] = (
                name
                if is_available
                else deduplicate_column_names([candidate], used_names)[candidate]
            )
            used_names.add(mapping[name].lower())
        mappings.append(mapping)
    return mappings


def get_declared_columns(tables: PatientTables) -> list[str]:
    """Return the unified table's declared columns, excluding pass-through source columns."""
    mappings = zip(_DECLARED_COLUMNS, _names(tables))
    columns = [
        new
        for declared, names in mappings
        for old, new in names.items()
        if old in declared
    ]
    return list(dict.fromkeys(columns))


def count_rows_per_id(tables: PatientTables, **conditions: Column) -> DataFrame:
    """Count rows per patient id in each source, including the null id.

    ``conditions`` maps source names to predicates; only ids with a matching row in each are kept.
    """
    tagged_ids = [
        table.select("patient_id", F.lit(i), F.lit(conditions.get(name, False)))
        for i, (name, table) in enumerate(zip(tables._fields, tables))
    ]
    source = F.col("source")
    count_exprs = [
        F.count_if(source == i).alias(name) for i, name in enumerate(_ROW_COUNT_COLUMNS)
    ]
    match_exprs = [
        F.bool_or((source == tables._fields.index(name)) & F.col("meets"))
        for name in conditions
    ]
    return (
        union_by_name([df.toDF("patient_id", "source", "meets") for df in tagged_ids])
        .groupBy("patient_id")
        .agg(
            *count_exprs,
            reduce(operator.and_, match_exprs, F.lit(True)).alias("meets_all"),
        )
        .filter("meets_all")
        .drop("meets_all")
    )


def fanout_factors() -> list[Column]:
    """Return each joined source's row multiplier, for use on :func:`compute_fanout` output."""
    return [F.greatest(name, F.lit(1)) for name in _ROW_COUNT_COLUMNS[1:]]


def compute_fanout(counts: DataFrame) -> DataFrame:
    """Compute the unified row count per registered id from :func:`count_rows_per_id` output.

    ``unified_rows`` is null if the count overflows a 64-bit integer.
    """
    has_id = F.col("patient_id").isNotNull()
    return (
        counts.filter(F.col("patient_rows") > 0)
        .withColumns(
            {
                name: F.when(has_id, F.col(name)).otherwise(0)
                for name in _ROW_COUNT_COLUMNS[1:]
            }
        )
        .withColumn(
            "unified_rows", reduce(F.try_multiply, fanout_factors(), "patient_rows")
        )
    )


def count_source_overlap(tables: PatientTables) -> DataFrame:
    """Count distinct patient ids in each combination of sources."""
    presence_flags = [
        (F.col(name) > 0).alias(f"in_{source}")
        for source, name in zip(tables._fields, _ROW_COUNT_COLUMNS)
    ]
    counts = count_rows_per_id(tables).filter(F.col("patient_id").isNotNull())
    return counts.groupBy(*presence_flags).agg(F.count("*").alias("patient_count"))


def find_orphans(tables: PatientTables) -> DataFrame:
    """Count rows per source and unregistered id, suggesting a registered id where possible."""
    source_counts = explode_rows(
        {"source": source, "row_count": F.col(name)}
        for source, name in zip(PatientTables._fields[1:], _ROW_COUNT_COLUMNS[1:])
    )
    registered_ids = distinct_keys(tables.patients, "patient_id").toDF("suggested_id")
    return (
        count_rows_per_id(tables)
        .filter((F.col("patient_rows") == 0) | F.col("patient_id").isNull())
        .join(
            registered_ids,
            F.upper(strip("patient_id")) == F.col("suggested_id"),
            "left",
        )
        .select("patient_id", "suggested_id", source_counts)
        .filter(F.col("row_count") > 0)
        .select("source", "patient_id", "row_count", "suggested_id")
    )
