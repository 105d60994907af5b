"""Running aggregates, row numbers and as-of joins for groups of any size.

A window function processes a whole group in one task. To handle skew, heavy groups are first
range-partitioned into blocks of consecutive rows. The window is evaluated per block and combined
with the totals of the preceding blocks, which gives exactly the same result as a single window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.columns import ColumnOrName
from cohortlake.operators.relational import null_safe_join, union_by_name
from cohortlake.operators.skew import (
    NUM_SPLITS_COLUMN,
    HeavyKeys,
    find_heavy_keys,
    max_splits_per_key,
    row_salt,
)
from cohortlake.scratch import materialize

_BLOCK = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` and a function that merges two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a running sum over the preceding rows."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum over the preceding rows."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a running minimum over the preceding rows."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group; a group's first row gets null.

    Without keys the whole table is one group. Pass ``heavy`` when the heavy keys are known or can
    be computed from a cheaper table. When a group is split, ``df`` is read more than once; see
    :meth:`HeavyKeys.stage`.
    """
    if not keys:
        blocks = _assign_block_ids(df.repartitionByRange(*order, row_salt(df)))
        return _aggregate_over_blocks(blocks, blocks, keys, order, aggregates)
    if heavy is None:
        heavy = find_heavy_keys(df, keys)
    if not heavy:
        return _aggregate_preceding_rows(df, keys, order, aggregates)

    tagged = heavy.tag(df)
    is_heavy = F.col(NUM_SPLITS_COLUMN) > 1
    num_partitions = min(heavy.total_pieces, max_splits_per_key(df.sparkSession))
    partitioned = tagged.filter(is_heavy).repartitionByRange(
        num_partitions, *keys, *order, row_salt(df)
    )
    blocks = _assign_block_ids(partitioned)
    rows = union_by_name([blocks, tagged.filter(~is_heavy)]).drop(NUM_SPLITS_COLUMN)
    return _aggregate_over_blocks(rows, blocks, keys, order, aggregates)


def _aggregate_over_blocks(
    rows: DataFrame,
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Evaluate the window per block and merge in the totals of the preceding blocks.

    ``blocks`` is the range-partitioned subset of ``rows``.
    """
    # Blocks are ranges, so the prefix totals have at most one row per heavy key plus one per block.
    block_keys = [*keys, _BLOCK]
    carry_aggs = {f"_carry_{name}": agg for name, agg in aggregates.items()}
    block_totals = blocks.groupBy(*block_keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in carry_aggs.items()]
    )
    prefix_aggs = {name: replace(agg, value=name) for name, agg in carry_aggs.items()}
    prefix_totals = _aggregate_preceding_rows(block_totals, keys, [_BLOCK], prefix_aggs)

    within_blocks = _aggregate_preceding_rows(rows, block_keys, order, aggregates)
    combined = {
        name: agg.combine(F.col(f"_carry_{name}"), F.col(name))
        for name, agg in aggregates.items()
    }
    joined = null_safe_join(
        within_blocks, F.broadcast(prefix_totals), block_keys, "left"
    )
    return joined.withColumns(combined).drop(_BLOCK, *carry_aggs)


def _assign_block_ids(partitioned: DataFrame) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep block IDs consistent across reads.
    return materialize(partitioned.withColumn(_BLOCK, F.spark_partition_id()))


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted = with_running_aggregates(
        df, keys, order, {output_col: running_sum(F.lit(1))}, heavy
    )
    return counted.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    *,
    forward: bool = False,
    strict: bool = False,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Add a ``match`` struct to each probe row: the nearest event with the same key, or null.

    The match is the latest event at or before the probe time, or with ``forward`` the earliest at
    or after it; ``strict`` excludes exact time matches. The events' other columns break ties in
    the same direction. Keys and times must not be null. The two sides are unioned and sorted, so
    no probe is ever paired with more than one event.
    """
    payload_cols = [name for name in events.columns if name not in (*keys, event_time)]
    combined = union_by_name(
        [
            probes.withColumns({"_time": F.col(probe_time), "_is_probe": F.lit(True)}),
            events.select(
                *keys,
                F.col(event_time).alias("_time"),
                F.lit(False).alias("_is_probe"),
                F.struct(event_time, *payload_cols).alias("_event"),
            ),
        ]
    )
    order = [
        F.desc("_time") if forward else F.asc("_time"),
        F.desc("_is_probe") if strict else F.asc("_is_probe"),
    ]
    nearest_event = running_min("_event") if forward else running_max("_event")
    matched = with_running_aggregates(
        combined, keys, order, {"match": nearest_event}, heavy
    )
    return matched.filter("_is_probe").drop("_time", "_is_probe", "_event")
