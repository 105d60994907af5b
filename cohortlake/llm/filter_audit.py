"""Audit what each filter in a cleaning pipeline removes under every possible filter order.

The filters are evaluated once, reducing each document to a *bitmask* of the filters it fails. In
any order, a document is removed by the first filter it fails. Permutations with a common prefix
have consecutive Lehmer ranks, so the orders that remove a mask at a given step form a few rank
intervals. The mask's counts are added at each interval's start and subtracted at its end, and a
prefix sum over the ranks gives the totals for all orders. This avoids a cross join between
documents and orders.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.columns import ColumnOrName, column
from cohortlake.operators.joins import salted_join
from cohortlake.operators.relational import union_by_name
from cohortlake.operators.skew import ensure_min_partitions
from cohortlake.scratch import materialize, releasing

# Output columns of :func:`evaluate_text_filters`, keyed by their letter code in a filter order.
TEXT_FILTERS = {
    "A": "is_short",
    "B": "is_repetitive",
    "C": "is_shouting",
    "D": "has_symbols",
    "E": "is_later_copy",
}

# Bounds the broadcast size: seven filters give 5,040 orders and under 75,000 interval endpoints.
_MAX_FILTERS = 7


def evaluate_text_filters(
    docs: DataFrame,
    carry: Sequence[str] = (),
    min_words: int = 50,
    min_distinct_percent: int = 65,
    max_capital_percent: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``carry`` columns and a failure flag for five filters.

    ``is_short`` flags too few words, ``is_repetitive`` too low a percentage of distinct words, and
    ``is_shouting`` too high a percentage of A-Z characters; values exactly at a threshold pass.
    ``has_symbols`` flags any of ``#$%&*|``, and ``is_later_copy`` flags text that also appears
    under a smaller id.

    Null text is treated as empty, and long texts are not truncated. Rows that share an id are not
    duplicates of each other, and rows with a null id are excluded from duplicate detection.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    n_words, n_distinct = (
        F.size(arr).cast("long") for arr in (words, F.array_distinct(words))
    )
    n_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    flags = {
        "is_short": n_words < min_words,
        "is_repetitive": 100 * n_distinct < min_distinct_percent * n_words,
        "is_shouting": 100 * n_uppercase
        > max_capital_percent * F.length(text).cast("long"),
        "has_symbols": text.rlike("[#$%&*|]"),
    }
    row = F.struct(
        "doc_id",
        *map(column, carry),
        *[flag.alias(name) for name, flag in flags.items()],
    )
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    with releasing(docs.sparkSession) as keep:
        flagged_df = materialize(
            ensure_min_partitions(docs).select(row.alias("row"), digest)
        )
        id_ranges_df = flagged_df.groupBy("digest").agg(
            F.min("row.doc_id"), F.max("row.doc_id")
        )
        duplicates_df = id_ranges_df.toDF("digest", "first_id", "last_id").filter(
            "first_id < last_id"
        )
        is_duplicate = F.expr("(row.doc_id > first_id) IS TRUE").alias("is_later_copy")
        return keep(
            salted_join(flagged_df, materialize(duplicates_df), ["digest"]).select(
                "row.*", is_duplicate
            )
        )


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, ColumnOrName],
    group_col: ColumnOrName,
    losses: Mapping[str, ColumnOrName] | None = None,
    separator: str = "",
) -> DataFrame:
    """Compute row counts per ``group_col`` value at each step of every filter order.

    ``filters`` maps each filter name to its failure condition. The result has one row, including
    zero counts, per ``part`` (the group value), ``filter_order`` (the names joined by
    ``separator``) and ``step`` (1-based), with the step's ``filter`` and these counts:

    - ``kept`` and ``removed``: rows remaining after the step and rows it removed;
    - ``redundant``: rows that fail this filter but were removed earlier;
    - ``unique_fails``: rows that fail only this filter;
    - one column per ``losses`` entry: removed rows that match its condition;
    - ``shapley``: rows removed by this filter, summed over all orders. Divide by the number of
      orders to get the filter's Shapley value.

    Null conditions are treated as false, null group values form their own group, and repeated rows
    are each counted. Empty input produces an empty result.
    """
    if not 1 <= len(filters) <= _MAX_FILTERS:
        raise ValueError(f"Expected 1 to {_MAX_FILTERS} filters")
    spark, losses = df.sparkSession, losses or {}
    bits = [
        F.when(column(condition), 1 << i).otherwise(0)
        for i, condition in enumerate(filters.values())
    ]
    metrics = {"removed": F.lit(True)} | {
        f"loss_{n}": condition for n, condition in enumerate(losses.values())
    }
    mask_counts_df = materialize(
        df.groupBy(column(group_col).alias("part"), sum(bits).alias("mask")).agg(
            *[
                F.count_if(column(condition)).alias(name)
                for name, condition in metrics.items()
            ]
        )
    )
    steps_df = F.broadcast(
        spark.createDataFrame(_build_steps_table(list(filters), separator))
    )
    removals_df = _count_removals(mask_counts_df, len(filters), list(metrics)).join(
        steps_df, ["rank", "step"]
    )

    removed = F.col("removed")
    filter_window = Window.partitionBy("part", "filter")
    cumulative_removed = F.sum(removed).over(
        Window.partitionBy("part", "rank").orderBy("step")
    )

    def count_removed_at(step: int) -> Column:
        return F.max(F.when(F.col("step") == step, removed)).over(filter_window)

    # Run first, a filter removes every row that fails it; run last, only rows that fail no other.
    return removals_df.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - cumulative_removed).alias("kept"),
        "removed",
        (count_removed_at(1) - removed).alias("redundant"),
        count_removed_at(len(filters)).alias("unique_fails"),
        *[F.col(f"loss_{n}").alias(name) for n, name in enumerate(losses)],
        F.sum(removed).over(filter_window).alias("shapley"),
        "filter",
    )


def rank_interval(prefix: Sequence[int], size: int) -> range:
    """Return the lexicographic ranks of permutations of ``range(size)`` starting with ``prefix``."""
    lehmer_digits = (
        item - sum(prev < item for prev in prefix[:i]) for i, item in enumerate(prefix)
    )
    first_rank = sum(
        digit * factorial(size - 1 - i) for i, digit in enumerate(lehmer_digits)
    )
    return range(first_rank, first_rank + factorial(size - len(prefix)))


def _build_interval_endpoints(n_filters: int) -> pa.Table:
    """Build the start (+1) and end (-1) ranks of the removal intervals for each mask and step."""
    endpoints = []
    for step in range(1, n_filters + 1):
        for *passed, failed in permutations(range(n_filters), step):
            ranks, passed_mask = rank_interval([*passed, failed], n_filters), sum(
                1 << i for i in passed
            )
            endpoints += [
                {"mask": mask, "step": step, "rank": rank, "sign": sign}
                for mask in range(1 << n_filters)
                if mask >> failed & 1 and not mask & passed_mask
                for rank, sign in ((ranks.start, 1), (ranks.stop, -1))
                if rank < factorial(n_filters)
            ]
    return pa.Table.from_pylist(
        endpoints, pa.schema(dict.fromkeys(endpoints[0], pa.int32()))
    )


def _build_steps_table(filter_names: Sequence[str], separator: str) -> pa.Table:
    steps = [
        {
            "rank": rank,
            "step": step,
            "filter_order": separator.join(order),
            "filter": name,
        }
        for rank, order in enumerate(permutations(filter_names))
        for step, name in enumerate(order, start=1)
    ]
    return pa.Table.from_pylist(steps)


def _count_removals(
    mask_counts_df: DataFrame, n_filters: int, metric_cols: Sequence[str]
) -> DataFrame:
    """Return the removal metrics per part, step and rank, along with the part's ``total``."""
    endpoints_df = F.broadcast(
        mask_counts_df.sparkSession.createDataFrame(
            _build_interval_endpoints(n_filters)
        )
    )
    signed_counts = [(F.col(name) * F.col("sign")).alias(name) for name in metric_cols]
    deltas_df = mask_counts_df.join(endpoints_df, "mask").select(
        "part", "step", "rank", *signed_counts
    )
    zero_grid_df = (
        mask_counts_df.groupBy("part")
        .agg(F.sum("removed").alias("total"))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n_filters))))
        .withColumn(
            "rank", F.explode(F.sequence(F.lit(0), F.lit(factorial(n_filters) - 1)))
        )
        .withColumns(dict.fromkeys(metric_cols, F.lit(0)))
    )
    # The row count per part is bounded here, regardless of how many documents the part has.
    grouped = (
        union_by_name([deltas_df, zero_grid_df])
        .repartition("part")
        .groupBy("part", "step", "rank")
    )
    net_deltas_df = grouped.agg(
        *[F.sum(name).alias(name) for name in ("total", *metric_cols)]
    )
    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    return net_deltas_df.withColumns(
        {name: F.sum(name).over(rank_window) for name in metric_cols}
    )
