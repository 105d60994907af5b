"""Lab feed ingestion: validation, corrections and counts by site."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import column
from cohortlake.functions.dates import format_date, parse_timestamp
from cohortlake.functions.measures import nan_to_null
from cohortlake.functions.text import or_unknown
from cohortlake.labs.results import FLAGS
from cohortlake.operators.cleaning import columns_of_type
from cohortlake.operators.joins import lookup_join, salted_join
from cohortlake.operators.ordered import with_row_number
from cohortlake.operators.relational import distinct_keys, latest_per_key, union_by_name
from cohortlake.operators.skew import find_heavy_keys
from cohortlake.sources.incremental import UpsertTable, latest_wins

_RECENCY_COLUMNS = ("received_at", "row_seq")


def row_validation_rules() -> dict[str, Column]:
    """Return the row-level failure conditions, keyed by rejection reason."""
    return {
        "missing_value": nan_to_null("test_value").isNull(),
        "negative_value": F.col("test_value") < 0,
        "bad_date": parse_timestamp("collection_date").isNull(),
    }


def _with_duplicate_number(labs: DataFrame) -> DataFrame:
    """Number the rows within each duplicate group, ignoring ``row_seq`` and treating NaN as null."""
    double_columns = columns_of_type(labs, "double")
    normalized_columns = {f"_{name}": nan_to_null(name) for name in double_columns}
    dedup_keys = [*labs.drop("row_seq", *double_columns).columns, *normalized_columns]
    return with_row_number(
        labs.withColumns(normalized_columns), dedup_keys, ["row_seq"], "_copy"
    ).drop(*normalized_columns)


def with_rejection_reasons(
    labs: DataFrame, ranges: DataFrame, patients: DataFrame
) -> DataFrame:
    """Add ``reasons``, the array of validation rules a row fails; it is empty for valid rows."""
    match_flag = F.lit(True)
    known_patients = (
        distinct_keys(patients, "patient_id")
        .toDF("patient_ref")
        .withColumn("_known", match_flag)
    )
    known_tests = ranges.select("test_name", match_flag.alias("_listed"))
    rules = {
        "unknown_patient": F.col("_known").isNull(),
        "unknown_test": F.col("_listed").isNull(),
        **row_validation_rules(),
        "repeat": F.col("_copy") > 1,
    }
    reasons = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    )
    heavy_keys = find_heavy_keys(labs, ["patient_ref"])
    joined = salted_join(
        _with_duplicate_number(labs), known_patients, ["patient_ref"], heavy=heavy_keys
    )
    return lookup_join(joined, known_tests, ["test_name"]).select(
        *map(column, labs.columns), reasons.alias("reasons")
    )


def split_into_batches(labs: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split the whole feed into contiguous ``row_seq`` ranges, so scans can use data skipping."""
    min_seq, max_seq = labs.select(F.min("row_seq"), F.max("row_seq")).first()
    if min_seq is None:
        return
    batch_width = (max_seq - min_seq) // num_batches + 1
    for start in range(min_seq, max_seq + 1, batch_width):
        yield labs.filter(
            F.col("row_seq").between(start, min(start + batch_width - 1, max_seq))
        )


def get_latest_results(messages: DataFrame) -> DataFrame:
    """Return the latest received message per ``lab_id``, keeping all rows with a null ID."""
    with_fallback_key = messages.withColumn(
        "_alone", F.when(F.col("lab_id").isNull(), F.col("row_seq"))
    )
    return latest_per_key(
        with_fallback_key, ["lab_id", "_alone"], _RECENCY_COLUMNS
    ).drop("_alone")


def merge_corrections(target: UpsertTable, messages: DataFrame) -> None:
    """Upsert messages into the current results table, keeping the latest received per ``lab_id``."""
    messages_with_id = messages.filter(F.col("lab_id").isNotNull())
    latest = latest_per_key(messages_with_id, ["lab_id"], _RECENCY_COLUMNS)
    target.merge(latest, latest_wins(_RECENCY_COLUMNS, messages.columns))


def rollup_flag_counts(flagged: DataFrame) -> DataFrame:
    """Count flags by site, test and month, with subtotals and a grand total."""
    dimensions = {
        "site": or_unknown("site"),
        "test_name": or_unknown("test_name"),
        "month": or_unknown(F.substring(format_date("collection_date"), 1, 7)),
    }
    base_counts = (
        flagged.withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(*[F.count_if(F.col("flag") == flag).alias(flag) for flag in FLAGS])
    )
    level = (
        F.when(F.grouping("site") == 1, "total")
        .when(F.grouping("test_name") == 1, "site")
        .when(F.grouping("month") == 1, "site_test")
        .otherwise("site_test_month")
    )
    # A rollup over empty input returns no rows, so add a zero row to guarantee a grand total.
    zero_row = flagged.sparkSession.range(1).select(
        *[F.lit(0).alias(flag) for flag in FLAGS]
    )
    return (
        union_by_name([base_counts, zero_row])
        .rollup(*dimensions)
        .agg(
            level.alias("level"),
            *[F.sum(flag).alias(f"{flag}_count") for flag in FLAGS],
        )
        .filter(F.col("site").isNotNull() | (F.col("level") == "total"))
        .select("level", *dimensions, *[f"{flag}_count" for flag in FLAGS])
    )
