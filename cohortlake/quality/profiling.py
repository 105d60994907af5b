"""Data profiling: counts of missing and invalid values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import explode_rows, column
from cohortlake.functions.text import is_missing_token
from cohortlake.operators.cleaning import (
    deduplicate_with_counts,
    nans_to_nulls,
    tokens_to_nulls,
)
from cohortlake.operators.relational import union_by_name

MAX_AGE = 120


def count_missing_cells(df: DataFrame, dataset: str) -> DataFrame:
    """Count null or NaN cells and missing-value tokens per column, in a single scan."""
    counts = explode_rows(
        {
            "dataset": dataset,
            "column_name": name,
            "row_count": F.count("*"),
            "null_count": F.count_if(column(name).isNull()),
            "token_count": F.count_if(
                is_missing_token(name) if dtype == "string" else F.lit(False)
            ),
        }
        for name, dtype in df.dtypes
    )
    return nans_to_nulls(df).select(counts)


def count_duplicates_and_missing(
    df: DataFrame, dataset: str, order: str | None = None
) -> DataFrame:
    """Count duplicate rows, and the missing cells that remain after deduplication."""
    deduplicated = deduplicate_with_counts(tokens_to_nulls(nans_to_nulls(df)), order)
    rows_in = F.coalesce(F.sum("copies"), F.lit(0))
    return deduplicated.agg(
        F.lit(dataset).alias("dataset"),
        rows_in.alias("rows_in"),
        F.count("*").alias("distinct_rows"),
        (rows_in - F.count("*")).alias("repeated_rows"),
        sum(F.count_if(column(name).isNull()) for name in df.columns).alias(
            "missing_cells"
        ),
    )


def count_anomalies(*tables: DataFrame) -> DataFrame:
    """Return one row counting out-of-range ``age`` and negative ``test_value`` across the tables.

    A count is omitted if no table has the corresponding column.
    """
    counts = {
        "age": F.count_if(~F.col("age").between(0, MAX_AGE)).alias("invalid_age"),
        "test_value": F.count_if(F.col("test_value") < 0).alias("negative_lab_values"),
    }
    values = union_by_name(
        [df.select(*[name for name in counts if name in df.columns]) for df in tables]
    )
    if not values.columns:
        raise ValueError(
            f"Nothing to check: no table has any of the columns {list(counts)}"
        )
    return values.agg(
        *[count for name, count in counts.items() if name in values.columns]
    )
