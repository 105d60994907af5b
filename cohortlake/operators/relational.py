"""Set operations, rankings and counts, with consistent tie-breaking and null handling for reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import column


class SchemaMismatchError(ValueError):
    """Raised when an input's column names differ from those of the first input."""

    def __init__(
        self,
        position: int,
        missing: Sequence[str],
        extra: Sequence[str],
        path: str = "",
    ):
        super().__init__(
            f"Input {position}{path and f' ({path})'} differs from the first: "
            f"it lacks {list(missing)} and adds {list(extra)}"
        )
        self.position = position


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_by_name_strict(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables that must have the same column names, in the first table's column order."""
    expected = set(tables[0].columns)
    for position, table in enumerate(tables, start=1):
        actual = set(table.columns)
        if actual != expected:
            raise SchemaMismatchError(
                position, sorted(expected - actual), sorted(actual - expected)
            )
    return union_by_name(tables)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of ``keys`` that contain no nulls."""
    return df.select(*keys).dropna().distinct()


def filter_to_matching_keys(
    aggregated: DataFrame, other: DataFrame, key: str
) -> DataFrame:
    """Filter an aggregated DataFrame to the rows whose key occurs in ``other``.

    Uses an inner join to the distinct keys, because the optimizer would push a semi join below
    the aggregate and shuffle all rows of a heavy key to one task.
    """
    return aggregated.join(distinct_keys(other, key), key)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by ``order``, with nulls first.

    Uses an aggregate rather than a window, so partial aggregation reduces a heavy key to one row
    per task before the shuffle.
    """
    values = F.struct(*[column(name) for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(F.max_by(values, F.struct(*order)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*map(column, df.columns))


def sort_rows(
    df: DataFrame, key: str, ascending: bool = True, ties: Sequence[str] = ()
) -> DataFrame:
    """Sort by ``key`` with nulls last, breaking ties by the ``ties`` columns in ascending order."""
    direction = F.asc_nulls_last if ascending else F.desc_nulls_last
    return df.orderBy(direction(key), *ties)


def top_k(df: DataFrame, measure: str, tiebreaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, breaking ties by ascending ``tiebreaker``."""
    return sort_rows(df, measure, ascending=False, ties=[tiebreaker]).limit(k)


def most_frequent(df: DataFrame, col_name: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values of a column, each with its ``count``."""
    counts = df.filter(F.col(col_name).isNotNull()).groupBy(col_name).count()
    return top_k(counts, "count", col_name, k)
