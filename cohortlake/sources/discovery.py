"""Derive metadata that raw files don't store: file order, row order and column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators.joins import lookup_join
from cohortlake.operators.ordered import with_row_number
from cohortlake.operators.relational import union_by_name_strict
from cohortlake.scratch import cache_or_materialize

ORIGIN_COLUMNS = ("_file", "_offset", "_position")

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITIONS_PER_SPLIT = 1 << 33


def position_in_partition() -> Column:
    """Return a row's 0-based position within its partition."""
    return F.monotonically_increasing_id() % _POSITIONS_PER_SPLIT


def scan_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per file under ``paths``. A file is opened only if its ``content`` is used."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )


def uri_to_path(uri_col: str) -> Column:
    """Decode a column of URIs, as reported by file scans, into plain paths."""
    return F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))


def read_files(
    spark: SparkSession, paths: Sequence[str], only: Column | None = None
) -> DataFrame:
    """Read the files under ``paths`` as ``file_no`` (in path order), ``path`` and ``content``.

    ``only`` is an optional predicate on ``_metadata``. Files it filters out are never opened.
    """
    files_df = scan_files(spark, paths)
    if only is not None:
        files_df = files_df.filter(only)
    file_numbers_df = cache_or_materialize(
        with_row_number(files_df.select("path"), [], ["path"], "file_no")
    )
    return lookup_join(files_df, file_numbers_df, ["path"], "inner").select(
        "file_no", "path", "content"
    )


def with_origin(df: DataFrame) -> DataFrame:
    """Add each row's ``_file``, split ``_offset`` and increasing ``_position`` within the split."""
    origin_exprs = [
        F.input_file_name(),
        F.input_file_block_start(),
        position_in_partition(),
    ]
    return df.withColumns(dict(zip(ORIGIN_COLUMNS, origin_exprs)))


def union_in_file_order(dfs: Sequence[DataFrame], order_col: str) -> DataFrame:
    """Union DataFrames, replacing their origin columns with a single ``order_col``.

    The column increases in file order but may have gaps. Only the list of file splits is sorted;
    the rows themselves are not shuffled.
    """
    split_keys = ["_scan", "_file", "_offset"]
    union_df = union_by_name_strict(
        [df.withColumn("_scan", F.lit(i)) for i, df in enumerate(dfs)]
    )
    split_numbers_df = cache_or_materialize(
        with_row_number(
            union_df.select(*split_keys).distinct(), [], split_keys, "_split_no"
        )
    )
    order_expr = F.col("_split_no") * _POSITIONS_PER_SPLIT + F.col("_position")
    numbered_df = lookup_join(union_df, split_numbers_df, split_keys).withColumn(
        order_col, order_expr
    )
    return numbered_df.drop("_scan", "_split_no", *ORIGIN_COLUMNS)


def discover_columns(df: DataFrame, names: Column) -> list[str]:
    """Collect the sorted, distinct column names from the array column ``names``."""
    return sorted(row[0] for row in df.select(F.explode(names)).distinct().collect())
