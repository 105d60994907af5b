"""Joins that keep tasks balanced when the join keys are skewed.

Adaptive query execution (AQE) only splits a skewed partition that feeds a join directly and is
large in bytes. It doesn't help when the other side is an aggregate, when the skew is on the
nullable side of an outer join, or when small inputs fan out into a large output. These joins cover
those cases.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import LOSSLESS_JSON_OPTIONS, ColumnOrName, column
from cohortlake.operators.relational import null_safe_join, union_by_name
from cohortlake.operators.skew import (
    NUM_SPLITS_COLUMN,
    HeavyKeys,
    find_heavy_keys,
    max_heavy_keys,
    max_splits_per_key,
    row_salt,
)
from cohortlake.session import broadcast_rows, rows_per_task, shuffle_partitions

_SALT = "_salt"
_SHARES = "_shares"
_CELL = "_cell"
_ROWS = "_rows"
_MAX_BROADCAST_BYTES = 16 << 20
_SIEVE_BLOCKS = 1 << 17


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Join facts to a lookup table of any size with few rows per key (inner, left, semi or anti).

    Fact rows with a heavy key are salted across tasks, and the matching lookup rows are replicated
    for each salt value.
    """
    heavy = find_heavy_keys(facts, keys) if heavy is None else heavy
    if not heavy:
        return facts.join(lookup, list(keys), how)
    salted = heavy.tag(facts).withColumn(
        _SALT, F.pmod(row_salt(facts), F.col(NUM_SPLITS_COLUMN))
    )
    replicated = heavy.tag(lookup).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.col(NUM_SPLITS_COLUMN) - 1))
    )
    return (
        salted.drop(NUM_SPLITS_COLUMN)
        .join(replicated.drop(NUM_SPLITS_COLUMN), [*keys, _SALT], how)
        .drop(_SALT)
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Measure the lookup table, then use a broadcast join if it is small or a salted join if not."""
    max_rows = broadcast_rows(lookup.sparkSession)
    row_sizes = lookup.select(F.octet_length(F.to_json(F.struct("*")))).take(
        max_rows + 1
    )
    if (
        len(row_sizes) <= max_rows
        and sum(row[0] for row in row_sizes) <= _MAX_BROADCAST_BYTES
    ):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Drop most rows with no matching key in ``keys_df`` before a join, without shuffling ``rows``.

    As with a Bloom filter, there are no false negatives. The keys are hashed into a fixed-size
    bitmap that can always be broadcast; many millions of keys only raise the false positive rate.
    ``left_anti`` returns the rows that would be dropped.
    """
    if rows.select(*keys).dtypes != keys_df.select(*keys).dtypes:
        # Skip filtering: values of different types can compare equal but hash differently.
        return rows if how == "left_semi" else rows.limit(0)
    key_hash = F.xxhash64(*map(column, keys))
    block = F.pmod(F.shiftright(key_hash, 6), F.lit(_SIEVE_BLOCKS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(block.alias("_block")).agg(F.bit_or(mask).alias("_bits"))
    is_set = (block == bitmap["_block"]) & (bitmap["_bits"].bitwiseAND(mask) != 0)
    return rows.join(F.broadcast(bitmap), is_set, how)


def suffix_shared_columns(
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    suffixes: Sequence[tuple[str, str]],
) -> list[DataFrame]:
    """Suffix the column names that would collide when the tables are joined from left to right.

    ``suffixes`` has one (left, right) pair per join. Other column names are unchanged.
    """
    table_cols = [list(tables[0].columns)]
    for table, (left_suffix, right_suffix) in zip(tables[1:], suffixes, strict=True):
        shared = {
            name.lower() for cols in table_cols for name in cols if name not in keys
        }
        shared &= {name.lower() for name in table.columns}
        table_cols = [_add_suffix(cols, shared, left_suffix) for cols in table_cols]
        table_cols.append(_add_suffix(table.columns, shared, right_suffix))
    output_cols = [
        name.lower() for cols in table_cols for name in cols if name not in keys
    ]
    if duplicates := sorted(
        {name for name in output_cols if output_cols.count(name) > 1}
    ):
        raise ValueError(f"Columns still clash after adding suffixes: {duplicates}")
    return [table.toDF(*cols) for table, cols in zip(tables, table_cols)]


def _add_suffix(names: Sequence[str], shared: set[str], suffix: str) -> list[str]:
    return [name + suffix if name.lower() in shared else name for name in names]


def fan_out_join(
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
    nested: bool = False,
) -> DataFrame:
    """Run a many-to-many join (inner or left), shuffling each table once.

    A key's output size is the product of its row counts. A key that is too large for one task is
    partitioned over a grid with one axis per table. Each row is assigned one position on its own
    axis and replicated along the others, so every combination of rows occurs in exactly one cell
    (Afrati and Ullman, "Optimizing joins in a map-reduce environment", 2010).

    Pass ``counts`` (the key columns, then one row count column per table) to skip counting here.

    With ``nested``, the combinations are not exploded: each key, or grid cell, produces one row
    with an array of structs per table. :class:`Combinations` expands these into the flat table.
    """
    num_partitions = shuffle_partitions(tables[0].sparkSession)
    table_cols = [table.columns for table in tables]
    output_cols = table_cols[0] + [
        name for cols in table_cols[1:] for name in cols if name not in keys
    ]
    # Column names may come from the data, so alias them to avoid collisions with helper columns.
    tables = [
        table.toDF(
            *[c if c in keys else f"_{axis}_{n}" for n, c in enumerate(table.columns)]
        )
        for axis, table in enumerate(tables)
    ]
    internal_cols = list(
        dict.fromkeys(name for table in tables for name in table.columns)
    )
    if nested:
        tables = [
            _pack_as_struct(table, axis, table_cols[axis], keys)
            for axis, table in enumerate(tables)
        ]
        output_cols = internal_cols = [f"{_ROWS}{axis}" for axis in range(len(tables))]
    join_keys = list(keys)
    tables = [tables[0], *[table.dropna(subset=join_keys) for table in tables[1:]]]
    grids = _plan_grids(
        _count_rows(tables, keys) if counts is None else counts, keys, nested
    )
    if grids is not None:
        tables = [
            _replicate_to_grid(table, axis, grids, keys)
            for axis, table in enumerate(tables)
        ]
        join_keys.append(_CELL)

    # An explicit partition count stops AQE from coalescing small partitions that will fan out.
    joined = tables[0].repartition(num_partitions, *join_keys)
    if nested:
        tables = [
            _collect_per_cell(
                table.repartition(num_partitions, *join_keys), axis, join_keys
            )
            for axis, table in enumerate(tables)
        ]
        joined = tables[0]
    for axis, table in enumerate(tables[1:], start=1):
        if grids is None:
            joined = joined.join(table, join_keys, how)
        else:
            # On a split axis, a row that is unmatched in one cell may still match in another.
            joined = joined.join(
                table.drop(_SHARES).withColumn("_matched", F.lit(True)), join_keys, how
            )
            is_split = F.coalesce(F.col(_SHARES)[axis] > 1, F.lit(False))
            joined = joined.filter(F.col("_matched") | ~is_split).drop("_matched")
    return joined.select(*map(column, internal_cols)).toDF(*output_cols)


def _pack_as_struct(
    table: DataFrame, axis: int, field_names: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Select the keys and a struct of the table's columns, renamed to ``field_names``.

    Packing before the shuffle lets Spark sort and collect the struct as a unit, not field by field.
    """
    fields = {
        name: column(source).alias(name)
        for source, name in zip(table.columns, field_names)
    }
    value_fields = [
        fields[name]
        for source, name in zip(table.columns, field_names)
        if source not in keys
    ]
    row = F.struct(*(value_fields if axis and value_fields else fields.values()))
    return table.select(*keys, row.alias(f"{_ROWS}{axis}"))


def _collect_per_cell(
    table: DataFrame, axis: int, join_keys: Sequence[str]
) -> DataFrame:
    """Collect a packed table's structs into one array per cell."""
    rows = F.collect_list(f"{_ROWS}{axis}")
    dimension_aggs = [F.first(_SHARES).alias(_SHARES)] if _CELL in join_keys else []
    return (
        table.groupBy(*join_keys)
        .agg(rows.alias(f"{_ROWS}{axis}"), *dimension_aggs)
        .hint("merge")
    )


def _count_rows(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    axes = range(len(tables))
    tagged = union_by_name(
        [tables[axis].select(*keys, F.lit(axis).alias("_axis")) for axis in axes]
    )
    return tagged.groupBy(*keys).agg(
        *[F.count_if(F.col("_axis") == axis) for axis in axes]
    )


def _plan_grids(
    counts: DataFrame, keys: Sequence[str], nested: bool
) -> pa.Table | None:
    """Return grid dimensions for a capped number of the heaviest keys, or None if none is heavy."""
    spark = counts.sparkSession
    task_rows = rows_per_task(spark)
    factors = [
        F.greatest(column(name), F.lit(1))
        for name in counts.columns
        if name not in keys
    ]
    heavy = (
        counts.select(*keys, F.array(*factors).alias("_counts"))
        .withColumn(
            "_output", F.aggregate("_counts", F.lit(1.0), lambda acc, n: acc * n)
        )
        .filter(F.col("_output") > task_rows)
        .orderBy(F.desc("_output"))
        .limit(max_heavy_keys(spark))
        .toArrow()
    )
    if not heavy.num_rows:
        return None
    max_cells = max_splits_per_key(spark)
    # A nested cell is held in memory, so cap its row count even if that exceeds max_cells.
    max_rows = task_rows if nested else math.inf
    dims = [
        _compute_grid_dimensions(
            row_counts, min(math.prod(row_counts) / task_rows, max_cells), max_rows
        )
        for row_counts in heavy["_counts"].to_pylist()
    ]
    return heavy.select(list(keys)).append_column(_SHARES, pa.array(dims))


def _compute_grid_dimensions(
    counts: Sequence[int], min_cells: float, max_rows: float
) -> list[int]:
    """Repeatedly double the axis with the most rows per cell, to minimize replication."""
    dims = [1] * len(counts)
    while math.prod(dims) < min_cells or any(
        n > max_rows * k for n, k in zip(counts, dims)
    ):
        heaviest_axis = max(
            range(len(counts)), key=lambda axis: counts[axis] / dims[axis]
        )
        dims[heaviest_axis] *= 2
    return dims


def _replicate_to_grid(
    table: DataFrame, axis: int, grids: pa.Table, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row to its cells, numbered in mixed radix. Keys without a grid use cell 0."""

    def array_product(dims: ColumnOrName) -> Column:
        one = F.lit(1).cast("bigint")
        return F.coalesce(F.aggregate(dims, one, lambda acc, n: acc * n), one)

    grids_df = table.sparkSession.createDataFrame(grids).withColumns(
        {
            "_cells": array_product(_SHARES),
            "_stride": array_product(F.slice(_SHARES, 1, axis)),
            "_length": F.col(_SHARES)[axis],
        }
    )
    num_cells, stride, axis_size = (
        F.coalesce(n, F.lit(1)) for n in ("_cells", "_stride", "_length")
    )
    replica_id = F.col("_copy")
    position = F.col("_position")
    rows = null_safe_join(table, F.broadcast(grids_df), keys, "left")
    row_index = F.lit(0)
    if any(dims[axis] > 1 for dims in grids[_SHARES].to_pylist()):
        # Assign positions round-robin, which also spreads exact duplicates. Sort by row content
        # first so that a retried task assigns the same rows to each position.
        # A single numeric sort key lets Spark sort without comparing full rows.
        row_hash = F.xxhash64(
            F.to_json(F.struct(*map(column, table.columns)), LOSSLESS_JSON_OPTIONS)
        )
        rows = rows.withColumn("_values", F.when(axis_size > 1, row_hash))
        rows = rows.sortWithinPartitions("_values").drop("_values")
        row_index = F.monotonically_increasing_id() + F.spark_partition_id()
    is_replicated = any(
        math.prod(dims) > dims[axis] for dims in grids[_SHARES].to_pylist()
    )
    replica_ids = (
        F.explode(F.sequence(F.lit(0), F.floor(num_cells / axis_size) - 1))
        if is_replicated
        else F.lit(0)
    )
    return (
        rows.withColumn("_position", row_index % axis_size)
        .withColumn("_copy", replica_ids)
        .withColumn(
            _CELL,
            (F.floor(replica_id / stride) * axis_size + position) * stride
            + replica_id % stride,
        )
        .drop("_cells", "_stride", "_length", "_position", "_copy")
    )
