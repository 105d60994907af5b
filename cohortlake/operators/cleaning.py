"""Table-level cleaning: null normalization, deduplication and date formatting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import column
from cohortlake.functions.dates import DAY_FIRST, format_date, parse_date
from cohortlake.functions.measures import nan_to_null
from cohortlake.functions.text import MISSING_TOKENS, null_if_missing


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of the columns whose data type is in ``types``."""
    return [name for name, dtype in df.dtypes if dtype in types]


def tokens_to_nulls(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Replace missing-value tokens with null in every string column."""
    string_cols = columns_of_type(df, "string")
    return df.withColumns({name: null_if_missing(name, tokens) for name in string_cols})


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = columns_of_type(df, "double", "float")
    return df.withColumns({name: nan_to_null(name) for name in float_cols})


def deduplicate_with_counts(df: DataFrame, order: str | None = None) -> DataFrame:
    """Deduplicate rows, treating nulls as equal, and add the occurrence count as ``copies``.

    The ``order`` column, if given, is excluded from the comparison and keeps its minimum value.
    """
    group_cols = [column(name) for name in df.columns if name != order]
    order_aggs = [F.min(order).alias(order)] if order else []
    return df.groupBy(*group_cols).agg(*order_aggs, F.count("*").alias("copies"))


def normalize_date_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    formats: Sequence[str] = DAY_FIRST,
) -> DataFrame:
    """Format dates, timestamps and date strings as ``yyyy-MM-dd``; unparseable values become null.

    ``columns`` defaults to every column with "date" in its name. Listed columns missing from
    the table are skipped, so one list can be reused across tables.
    """
    if columns is None:
        columns = [name for name in df.columns if "date" in name.lower()]
    temporal_cols = columns_of_type(df, "date", "timestamp", "timestamp_ntz")
    existing_cols = set(columns) & set(df.columns)
    dates = {
        name: name if name in temporal_cols else parse_date(name, formats)
        for name in existing_cols
    }
    return df.withColumns({name: format_date(date) for name, date in dates.items()})
