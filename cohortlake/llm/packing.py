"""Best-fit bin packing of documents into training sequences, in bulk-synchronous steps.

Each step opens as many new sequences as are provably needed, range-sorts the pending pieces and
the gaps (free space in open sequences) together by descending size, and sweeps them with a
distributed running sum. As in bracket matching, each piece is matched with the nearest preceding
unmatched gap: the smallest one it fits that no higher-ranked piece has taken. The gaps are then
updated. Text corpora need six to ten steps and finish within a fraction of a percent of the
optimal sequence count.

Only the size histograms of pieces and gaps are collected, and their length is bounded by the
capacity. They determine the range boundaries and the starting balance of each range's sweep.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.columns import deduplicate_column_names
from cohortlake.llm.tokenization import tokenize_into_pieces
from cohortlake.operators.ordered import running_sum, with_running_aggregates
from cohortlake.operators.relational import union_by_name
from cohortlake.operators.skew import NUM_SPLITS_COLUMN, HeavyKeys
from cohortlake.scratch import materialize, releasing
from cohortlake.session import rows_per_task, shuffle_partitions

_MIN_RANGE_ROWS = 100


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and contiguous ``offset`` based on ``length``.

    All other columns pass through and act as tie-breakers, so they should be few and must be
    sortable; the result doesn't depend on partitioning. Existing ``sequence_id`` and ``offset``
    columns are replaced. Duplicate rows are packed separately. A length that is null, below 1 or
    above the capacity raises ``ValueError``. Empty input returns an empty result.
    """
    spark = pieces.sparkSession
    pending = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"),
        F.col("length").cast("long").alias("size"),
        F.lit(None).cast("long").alias("sequence_id"),
    )
    # A row is pending (piece only), a gap (sequence only) or assigned (both).
    is_assigned = F.col("piece").isNotNull() & F.col("sequence_id").isNotNull()
    with releasing(spark) as keep:
        states, num_sequences = [materialize(pending)], 0
        while True:
            unassigned = states[-1].filter(~is_assigned)
            piece_counts, gap_counts = _count_by_size(unassigned, capacity)
            if not piece_counts.any():
                break
            # No two pieces over half the capacity can share a sequence, so assign them first.
            if piece_counts[capacity // 2 + 1 :].any():
                piece_counts[: capacity // 2 + 1] = 0
            start_id, num_sequences = (
                num_sequences,
                num_sequences + _min_sequences_needed(piece_counts, gap_counts),
            )
            new_gaps = spark.range(start_id, num_sequences).selectExpr(
                f"{capacity}L size", "id sequence_id"
            )
            gap_counts[capacity] += num_sequences - start_id
            with releasing(spark) as keep_step:
                states.append(
                    keep_step(
                        _fill_gaps(
                            union_by_name([unassigned, new_gaps]),
                            piece_counts,
                            gap_counts,
                        )
                    )
                )

        sequence_window = Window.partitionBy("sequence_id").orderBy(
            F.desc("size"), "piece"
        )
        end_offset = F.sum("size").over(
            sequence_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        offset = (end_offset - F.col("size")).alias("offset")
        assigned = (
            union_by_name(states)
            .filter(is_assigned)
            .select("piece", "sequence_id", offset)
        )
        return keep(assigned.select("piece.*", "sequence_id", "offset"))


def pack_with_ids(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Like :func:`pack`, but keep the large ``ids`` column on disk and join it back at the end."""
    row_id_col = deduplicate_column_names(["row"], taken=pieces.columns)["row"]
    pieces = materialize(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    assignments = pack(pieces.drop("ids"), capacity)
    return assignments.join(pieces.select(row_id_col, "ids"), row_id_col).drop(
        row_id_col
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize and pack a corpus, splitting only documents longer than a sequence.

    Returns one row per sequence with ``sequence_id``, ``ids`` (little-endian uint32, unpadded) and
    ``pieces`` with their ``offset``, ``length``, ``doc_id`` and ``piece``. A null or empty text
    becomes a single ``end_id``. Duplicate rows and rows with a null id are packed like any other.
    """
    with releasing(docs.sparkSession) as keep:
        pieces = tokenize_into_pieces(docs, tokenizer_file, end_id, capacity)
        packed = pack_with_ids(pieces.drop("start"), capacity)
        part = F.struct("offset", "length", "doc_id", "piece", "ids")
        parts = F.array_sort(F.collect_list(part)).alias("parts")
        sequences = packed.groupBy("sequence_id").agg(parts)
        ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
        layout = F.transform("parts", lambda x: x.dropFields("ids"))
        return keep(
            sequences.select("sequence_id", ids.alias("ids"), layout.alias("pieces"))
        )


def _count_by_size(df: DataFrame, capacity: int) -> np.ndarray:
    """Return the size histograms of pending pieces and of gaps."""
    size = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(0)
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, value, count in (
        df.groupBy(F.col("piece").isNull(), size).count().collect()
    ):
        counts[int(is_gap), value] = count
    if counts[0, 0]:
        raise ValueError(f"{counts[0, 0]} lengths are not between 1 and {capacity}")
    return counts


def _min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on new sequences, from piece volume and count at each size cutoff."""

    def suffix_sum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    capacity = len(piece_counts) - 1
    sizes = np.flatnonzero(piece_counts)
    excess_volume = suffix_sum(
        (piece_counts - gap_counts) * np.arange(capacity + 1)
    ).max()
    larger_gaps = suffix_sum(gap_counts)
    excess_count = suffix_sum(piece_counts)[sizes] - [
        larger_gaps[size::size].sum() for size in sizes
    ]
    count_bounds = -(-excess_count // (capacity // sizes))
    return int(max(0, -(-excess_volume // capacity), count_bounds.max()))


def _fill_gaps(
    df: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Match the pieces in ``piece_counts`` with gaps and subtract the used space from each gap."""
    min_size, max_size = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    size = F.col("size")
    is_gap = F.col("piece").isNull()

    # Explode a large gap into slots, each sized as if the largest piece took the previous one. Any
    # assignment then fits, and a sequence can receive many small pieces in a single step.
    sizes = F.sequence(size, F.least(size, F.lit(max_size)), F.lit(-max_size))
    events = df.filter(size >= min_size).select(
        "piece", "sequence_id", F.posexplode(sizes).alias("turn", "size")
    )
    slot_counts = np.where(np.arange(len(gap_counts)) < min_size, 0, gap_counts)
    for slot_size in range(len(slot_counts) - 1 - max_size, max_size - 1, -1):
        slot_counts[slot_size] += slot_counts[slot_size + max_size]

    # Gaps and pieces alternate within a depth, so each partition has at most two rows per size.
    with_depth = _with_depth(events, piece_counts, slot_counts)
    prev_sequence_id = F.lag("sequence_id").over(
        Window.partitionBy("depth").orderBy(*_sweep_order())
    )
    matched = with_depth.withColumn(
        "sequence_id", F.coalesce("sequence_id", prev_sequence_id)
    )

    # Unmatched pieces have distinct depths, so salting by depth avoids skew on the null key.
    salt = F.when(F.col("sequence_id").isNull(), F.col("depth"))
    used_space = F.sum(F.when(is_gap, 0).otherwise(size))
    free_space = size - used_space.over(Window.partitionBy("sequence_id", salt))
    updated = matched.filter("turn = 0").withColumn(
        "size", F.when(is_gap, free_space).otherwise(size)
    )
    return union_by_name(
        [updated.filter(size > 0).select(*df.columns), df.filter(size < min_size)]
    )


def _sweep_order() -> list[Column]:
    """Return the sort order: descending size, then gaps before pieces, then piece value."""
    return [F.desc("size"), F.col("piece"), F.col("sequence_id")]


def _with_depth(
    events: DataFrame, piece_counts: np.ndarray, slot_counts: np.ndarray
) -> DataFrame:
    """Add ``depth``: the slot count up to and including an event, minus the pieces before it."""

    def sum_larger_sizes(counts: np.ndarray) -> np.ndarray:
        return counts.sum() - np.cumsum(counts)

    def lookup_by_size(values: np.ndarray) -> Column:
        lookup = F.split(F.lit(" ".join(map(str, values))), " ").cast("array<long>")
        return lookup[F.col("size").cast("int")]

    spark = events.sparkSession
    counts = piece_counts + slot_counts
    rows_per_partition = max(counts.sum() // shuffle_partitions(spark), _MIN_RANGE_ROWS)
    range_rows = min(rows_per_partition, rows_per_task(spark))
    range_idx = -(sum_larger_sizes(counts) // range_rows)
    # Each range is keyed by its largest size. Ranges skewed by a single size are split further.
    range_keys = np.searchsorted(range_idx, range_idx, side="right") - 1
    with_range = events.withColumn("range", lookup_by_size(range_keys))
    num_splits = np.bincount(range_keys, counts).astype(np.int64) // range_rows
    skewed_ranges = pa.table(
        {
            "range": np.flatnonzero(num_splits > 1),
            NUM_SPLITS_COLUMN: num_splits[num_splits > 1],
        }
    )
    skewed_df = spark.createDataFrame(skewed_ranges) if len(skewed_ranges) else None
    heavy_keys = HeavyKeys(["range"], skewed_df, int(num_splits[num_splits > 1].sum()))

    is_gap = F.col("piece").isNull()
    balance = {"balance": running_sum(F.when(is_gap, 1).otherwise(-1))}
    with_balance = with_running_aggregates(
        with_range, ["range"], _sweep_order(), balance, heavy_keys
    )
    start_balance = lookup_by_size(
        sum_larger_sizes(slot_counts - piece_counts)[range_keys]
    )
    return with_balance.withColumn(
        "depth", start_balance + F.coalesce("balance", F.lit(0)) + is_gap.cast("int")
    )
