"""Hilbert-curve sharding for data skipping on multiple columns.

Each column is quantised by rank, which supports any sortable type and any amount of skew. The
cells are sorted along a Hilbert curve, which preserves locality in every dimension, and the sorted
rows are split into equal ranges. Uses only built-in Spark SQL; no Python runs on executors.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import ColumnOrName, column, evaluate_once
from cohortlake.operators.ordered import running_sum, with_running_aggregates
from cohortlake.scratch import materialize, releasing

_RESULT_COLUMNS = ("curve_index", "shard", "slot")


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    ties: Sequence[str] = ("doc_id",),
    weight: ColumnOrName | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (0-based) and ``slot`` (0-based row number in the shard).

    Row counts differ by at most one between shards. With a ``weight``, such as a size in bytes,
    each shard's total instead differs from an equal share by at most the largest weight; weights
    that are null or below 1 count as 1. The ``ties`` columns break ties within a cell, and a
    skewed cell is split across tasks and shards like any other range of the curve.

    Nulls sort first. Duplicate rows each get their own slot. All input columns are preserved
    regardless of size, except that the three output columns replace any with the same name. With
    fewer rows than shards, some shards are empty. Empty input produces an empty result.
    """
    if num_shards < 1 or not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 62:
        raise ValueError(
            "Expected a shard, 1 to 16 bits per dimension and at most 62 in all"
        )
    row_weight = F.lit(1) if weight is None else F.greatest(column(weight), F.lit(1))
    passthrough_cols = [
        column(name) for name in df.columns if name.lower() not in _RESULT_COLUMNS
    ]
    with releasing(df.sparkSession) as keep:
        row_count, total_weight = df.agg(
            F.count("*"), F.sum(row_weight.cast("long"))
        ).first()
        coordinates = _quantise(df, dimensions, row_count, bits)
        keyed_df = df.select(
            hilbert_index(coordinates, bits).alias("curve_index"),
            F.struct(*map(column, ties)).alias("tie"),
            row_weight.cast("long").alias("weight"),
            F.struct(*passthrough_cols).alias("row"),
        )
        running_totals = {"rank": running_sum(F.lit(1)), "load": running_sum("weight")}
        ranked_df = with_running_aggregates(
            materialize(keyed_df), [], ["curve_index", "tie"], running_totals
        )
        shard = F.expr(
            f"int(cast(load AS decimal(20)) * {num_shards} div {total_weight or 1})"
        )
        ranked_df = materialize(
            ranked_df.fillna(0, list(running_totals)).withColumn("shard", shard)
        )
        # Small enough to broadcast: one row per shard.
        shard_starts_df = F.broadcast(
            ranked_df.groupBy("shard").agg(F.min("rank").alias("first"))
        )
        slot = (F.col("rank") - F.col("first")).alias("slot")
        return keep(
            ranked_df.join(shard_starts_df, "shard").select(
                "row.*", "curve_index", "shard", slot
            )
        )


def write_shards(
    sharded_df: DataFrame, path: str, dimensions: Sequence[str]
) -> DataFrame:
    """Write ``shard=<n>`` partitions sorted by slot to a new path and return file statistics.

    The result has one row per file, with ``shard``, ``path``, ``rows`` and the structs ``least``
    and ``greatest``. These hold each dimension's min and max, which readers can use to prune files.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.groupBy("shard", F.col("_metadata.file_path").alias("path")).agg(
        F.count("*").alias("rows"),
        F.struct(*[F.min(column(name)).alias(name) for name in dimensions]).alias(
            "least"
        ),
        F.struct(*[F.max(column(name)).alias(name) for name in dimensions]).alias(
            "greatest"
        ),
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute a cell's position on the Hilbert curve; each coordinate has ``bits`` bits.

    The coordinates are reflected and swapped from the most significant bit down, then interleaved
    and Gray-decoded (Skilling, "Programming the Hilbert curve", 2004).
    """
    num_axes = len(coordinates)

    def get_axis_and_bit(step: Column) -> tuple[Column, Column]:
        """Return the axis and bit mask for a step."""
        level = (bits - 1 - F.floor(step / num_axes)).cast("int")
        return step % num_axes, F.call_function("shiftleft", F.lit(1), level)

    def reflect_or_swap(point: Column, step: Column) -> Column:
        axis, bit = get_axis_and_bit(step)
        is_set = point[axis].bitwiseAND(bit) != 0
        swap_mask = point[0].bitwiseXOR(point[axis]).bitwiseAND(bit - 1)
        xor_masks = [F.when(is_set, bit - 1).otherwise(swap_mask)]
        xor_masks += [
            F.when((axis == i) & ~is_set, swap_mask).otherwise(0)
            for i in range(1, num_axes)
        ]
        return F.array(*[point[i].bitwiseXOR(mask) for i, mask in enumerate(xor_masks)])

    def gray_decode(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            axis, bit = get_axis_and_bit(step)
            return (
                index * 2 + (index + (point[axis].bitwiseAND(bit) != 0).cast("int")) % 2
            )

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    steps = F.sequence(F.lit(0), F.lit(bits * num_axes - 1))
    return F.aggregate(
        steps, F.array(*coordinates).cast("array<int>"), reflect_or_swap, gray_decode
    )


def _quantise(
    df: DataFrame, dimensions: Sequence[str], row_count: int, bits: int
) -> list[Column]:
    """Return a cell coordinate per dimension: the value's mid-rank, scaled to ``bits`` bits."""
    axes = range(len(dimensions))
    schema = df.select(*map(column, dimensions)).schema

    def build_axis_struct(axis: int) -> Column:
        fields = [
            F.when(F.lit(i == axis), column(dimensions[i])).alias(f"on_{i}")
            for i in axes
        ]
        return F.struct(*fields)

    values_df = df.select(
        F.posexplode(F.array(*map(build_axis_struct, axes))).alias("axis", "value")
    )
    counts_df = materialize(values_df.groupBy("axis", "value").count())
    ranked_df = with_running_aggregates(
        counts_df, [], ["axis", "value"], {"before": running_sum("count")}
    )
    mid_rank_sql = f"coalesce(before, 0) - axis * {row_count}L + count div 2"
    cell = F.expr(f"({mid_rank_sql}) * {2**bits} div {row_count or 1}").alias("cell")
    # Safe to collect: at most 2 ** bits rows per dimension.
    cell_bounds = sorted(ranked_df.groupBy("axis", cell).agg(F.min("value")).collect())

    def find_cell(axis: int) -> Column:
        axis_bounds = [
            (cell, value[axis]) for i, cell, value in cell_bounds if i == axis
        ] or [(0, None)]
        lower_bounds = F.array(
            *[F.lit(value).cast(schema[axis].dataType) for _, value in axis_bounds]
        )

        def bisect_step(acc: Column, stride: int) -> Column:
            def advance(index: Column) -> Column:
                can_advance = F.get(lower_bounds, index + stride) <= column(
                    dimensions[axis]
                )
                return F.when(can_advance, index + stride).otherwise(index)

            return evaluate_once(acc, advance)

        strides = [2**i for i in reversed(range((len(axis_bounds) - 1).bit_length()))]
        return F.get(
            F.lit([cell for cell, _ in axis_bounds]),
            reduce(bisect_step, strides, F.lit(0)),
        )

    return [find_cell(axis) for axis in axes]
