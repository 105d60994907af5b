"""Infer one wrapper per host using a distributed tree reduction.

A page's *shape* is the expression for that page alone, and each distinct shape is aligned once.
A host's shapes are the leaves of a binary trie keyed by hash, and each internal node aligns the
wrappers of its two children. A task reduces a whole subtree, and later rounds merge the results.
The trie is independent of partitioning, so batch size does not affect the wrappers.

Pages with no common template would make a wrapper grow without bound. When two wrappers are too
large to align, the larger is finalized as a separate wrapper and the smaller continues up the trie.
"""

from bisect import bisect_left
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.html.wrapper import Term
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.relational import union_by_name
from cohortlake.scratch import materialize, materialize_with_count
from cohortlake.session import shuffle_partitions

MAX_TERMS = 20_000

_HASH_BITS = 60
_ALIGNED_SCHEMA = """
    host string, wrapper binary, terms string, is_final boolean,
    members array<struct<shape binary, slots array<struct<slot int, repeated boolean>>>>
"""
_SLOTS_TYPE = pa.list_(pa.struct({"slot": pa.int32(), "repeated": pa.bool_()}))
_MEMBERS_TYPE = pa.list_(pa.struct({"shape": pa.binary(), "slots": _SLOTS_TYPE}))


@dataclass(frozen=True)
class Templates:
    """Inferred ``wrappers`` (``host``, ``wrapper``, ``terms``) and their slot mappings.

    ``places`` maps each ``shape`` to its ``wrapper`` and, in ``slots``, each term to its slot.
    """

    wrappers: DataFrame
    places: DataFrame


def infer_templates(
    shapes: DataFrame, batch_bytes: int, max_terms: int = MAX_TERMS
) -> Templates:
    """Align distinct rows of ``host``, ``shape`` (a hash) and ``terms`` (see ``Term.dumps``)."""
    final_wrappers, slot_mappings = [], None
    while True:
        batches = _assign_batches(shapes, batch_bytes).groupBy("host", "batch")
        aligned = batches.applyInArrow(
            lambda batch: _align_batch(batch, max_terms), _ALIGNED_SCHEMA
        )
        aligned, pending_count = materialize_with_count(aligned, "NOT is_final")
        final_wrappers.append(
            aligned.filter("is_final").select("host", "wrapper", "terms")
        )
        new_mappings = aligned.select("wrapper", F.inline("members"))
        slot_mappings = (
            new_mappings
            if slot_mappings is None
            else _compose_slot_mappings(slot_mappings, new_mappings)
        )
        if not pending_count:
            return Templates(union_by_name(final_wrappers), slot_mappings)
        shapes = aligned.filter("NOT is_final").selectExpr(
            "host", "wrapper AS shape", "terms"
        )


def _assign_batches(shapes: DataFrame, batch_bytes: int) -> DataFrame:
    """Partition each host's shapes into batches by a hash prefix of ``depth`` bits.

    The depth targets ``batch_bytes`` per batch, but is capped so each round leaves fewer shapes.
    """
    target_depth = F.ceil(F.log2(F.sum(F.octet_length("terms")) / batch_bytes))
    depth = (
        F.least(target_depth, F.floor(F.log2(F.count("*") / 4)))
        .cast("int")
        .alias("depth")
    )
    large_hosts = materialize(shapes.groupBy("host").agg(depth).filter("depth > 0"))
    hash_prefix = f"bigint(conv(left(hex(shape), {_HASH_BITS // 4}), 16, 10))"
    batch_id = F.expr(f"shiftright({hash_prefix}, {_HASH_BITS} - depth)")
    batched = (
        lookup_join(shapes, large_hosts, ["host"])
        .fillna({"depth": 0})
        .withColumn("batch", batch_id)
    )
    # A fixed partition count stops AQE from coalescing small but compute-heavy partitions.
    return batched.repartition(shuffle_partitions(shapes.sparkSession), "host", "batch")


def _compose_slot_mappings(
    slot_mappings: DataFrame, new_mappings: DataFrame
) -> DataFrame:
    """Remap each shape's slots from its intermediate wrapper to the merged wrapper, if any."""
    parent_mappings = new_mappings.selectExpr(
        "shape AS wrapper", "wrapper AS joined", "slots AS moved"
    )
    remapped_slots = F.transform(
        "slots", lambda mapping: F.col("moved")[mapping["slot"]]
    )
    return slot_mappings.join(parent_mappings, "wrapper", "left").select(
        F.coalesce("joined", "wrapper").alias("wrapper"),
        "shape",
        F.when(F.col("joined").isNull(), F.col("slots"))
        .otherwise(remapped_slots)
        .alias("slots"),
    )


@dataclass
class _Branch:
    """A subtree's wrapper, identified by its smallest shape hash, with each shape's term count."""

    name: bytes
    wrapper: Term
    sizes: dict[bytes, int]

    @classmethod
    def of(cls, shape: bytes, terms: str) -> "_Branch":
        wrapper = Term.loads(terms, shape)
        return cls(shape, wrapper, {shape: wrapper.size()})

    def members(self) -> list[dict]:
        slots_by_shape = {shape: [None] * size for shape, size in self.sizes.items()}
        for slot, term in enumerate(self.wrapper.walk()):
            for shape, term_index in term.matches:
                slots_by_shape[shape][term_index] = (slot, term.repeated)
        return [
            {"shape": shape, "slots": slots} for shape, slots in slots_by_shape.items()
        ]


def _align_batch(batch: pa.Table, max_terms: int) -> pa.Table:
    shapes = sorted(zip(batch["shape"].to_pylist(), batch["terms"].to_pylist()))
    finalized = []

    def merge_range(start: int, end: int) -> _Branch:
        if end - start == 1:
            return _Branch.of(*shapes[start])
        first_hash, last_hash = (int.from_bytes(shapes[i][0]) for i in (start, end - 1))
        split_bit = (first_hash ^ last_hash).bit_length() - 1
        split = bisect_left(
            shapes,
            1,
            start,
            end,
            key=lambda row: int.from_bytes(row[0]) >> split_bit & 1,
        )
        left = merge_range(start, split)
        right = merge_range(split, end)
        if left.wrapper.size() + right.wrapper.size() > max_terms:
            smaller, larger = sorted(
                [left, right], key=lambda branch: branch.wrapper.size()
            )
            finalized.append(larger)
            return smaller
        left.wrapper.absorb(right.wrapper)
        left.sizes |= right.sizes
        return left

    branches = [merge_range(0, len(shapes)), *finalized]
    return pa.table(
        {
            "host": pa.repeat(batch["host"][0], len(branches)),
            "wrapper": [branch.name for branch in branches],
            "terms": [branch.wrapper.dumps() for branch in branches],
            "is_final": [batch["depth"][0].as_py() == 0] + [True] * len(finalized),
            "members": pa.array(
                [branch.members() for branch in branches], _MEMBERS_TYPE
            ),
        }
    )
