"""Skew-resistant exact deduplication.

Duplicates are aggregated in three stages: within each batch, within each salted digest group, and
across salts. The final stage therefore sees each text at most once per salt. Digests are only used
to co-locate candidates; every stage compares the full content, which is compressed for the shuffle.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.llm.selection import filter_documents
from cohortlake.operators.joins import salted_join
from cohortlake.scratch import materialize, releasing
from cohortlake.session import shuffle_partitions

_LOCAL_GROUPS_SCHEMA = (
    "digest binary, content binary, members array<struct<doc_id long, spelling long>>"
)
_MEMBERS_TYPE = pa.list_(pa.struct({"doc_id": pa.int64(), "spelling": pa.int64()}))


def sha256(content: bytes) -> bytes:
    """Return the SHA-256 digest of ``content``."""
    return hashlib.sha256(content).digest()


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[bytes], bytes] = bytes.lower,
    digest: Callable[[bytes], bytes] = sha256,
) -> DataFrame:
    """Group rows whose UTF-8 text is identical after ``normalize`` (default: lowercase A-Z).

    Returns one row per input row with ``doc_id``, ``keep_id`` (the group's largest id),
    ``group_size`` (its row count), ``kept`` and the ``digest`` of the normalized text.

    Null text is treated as empty, and long texts are not truncated. Repeated rows are each counted
    and get the same result. A row with a null id is kept only if all ids in its group are null.
    Empty input produces an empty result.
    """
    with releasing(docs.sparkSession) as keep:
        salted_df = materialize(
            _combine_by_salt(_combine_locally(docs, normalize, digest))
        )
        content_window = Window.partitionBy("digest", "content")
        group_stats_df = salted_df.filter(F.col("content").isNotNull()).select(
            "salt_group",
            F.max("winner.doc_id").over(content_window).alias("keep_id"),
            F.sum("size").over(content_window).alias("group_size"),
        )
        members_df = salted_df.select(
            "salt_group", "digest", F.col("members.doc_id").alias("members")
        )
        joined_df = keep(
            salted_join(
                members_df, materialize(group_stats_df), ["salt_group"], "inner"
            )
        )
    exploded_df = joined_df.select(
        F.explode("members").alias("doc_id"), "keep_id", "group_size", "digest"
    )
    return exploded_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.expr("doc_id <=> keep_id").alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[bytes], bytes] = bytes.lower
) -> DataFrame:
    """Return exactly one row, with all columns, per :func:`find_exact_duplicates` group.

    The retained row has the group's largest id, or a null id if all ids in the group are null.
    Different texts that share an id are deduplicated independently.
    """
    with releasing(docs.sparkSession) as keep:
        salted_df = materialize(
            _combine_by_salt(_combine_locally(docs, normalize, sha256))
        )
        groups = salted_df.filter(F.col("content").isNotNull()).groupBy(
            "digest", "content"
        )
        canonical_df = keep(
            groups.agg(F.max("winner").alias("winner")).select("winner")
        )
    keys_df = canonical_df.select("winner.doc_id", F.col("winner").alias("key"))
    return filter_documents(docs, _row_key(), keys_df, "left_semi")


def _row_key() -> Column:
    """Build a key from the id and a text hash, which disambiguates shared or null ids."""
    text_hash = F.xxhash64(F.col("text").cast("binary")).alias("spelling")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash)


def _combine_locally(
    docs: DataFrame,
    normalize: Callable[[bytes], bytes],
    digest: Callable[[bytes], bytes],
) -> DataFrame:
    texts_df = docs.select(_row_key().alias("identity"), F.col("text").cast("binary"))
    local_groups_df = texts_df.mapInArrow(
        partial(_combine_batches, normalize, digest), _LOCAL_GROUPS_SCHEMA
    )
    # A retried task may get different batch boundaries, but its salt stays the same.
    return local_groups_df.withColumn(
        "salt", F.spark_partition_id() % shuffle_partitions(docs.sparkSession)
    )


def _combine_batches(
    normalize: Callable[[bytes], bytes],
    digest: Callable[[bytes], bytes],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Compression is lossless and deterministic, so compressed content can be compared directly.
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        keys_by_text: dict[bytes, list[dict]] = {}
        for row_key, text in zip(batch["identity"].to_pylist(), batch["text"]):
            keys_by_text.setdefault(normalize(text.as_py() or b""), []).append(row_key)
        yield pa.record_batch(
            {
                "digest": pa.array(map(digest, keys_by_text), pa.binary()),
                "content": pa.array(map(compress, keys_by_text), pa.binary()),
                "members": pa.array(keys_by_text.values(), _MEMBERS_TYPE),
            }
        )


def _combine_by_salt(local_groups_df: DataFrame) -> DataFrame:
    """Assign an id to each (salt, content) group and keep the content only on its first row."""
    salt_window = Window.partitionBy("digest", "salt", "content")
    # Row ids are assigned after the shuffle and materialized immediately, so a retry can't mix ids
    # from different attempts.
    numbered_df = local_groups_df.repartition("digest", "salt").withColumn(
        "row", F.monotonically_increasing_id()
    )
    combined_df = numbered_df.withColumns(
        {
            "salt_group": F.min("row").over(salt_window),
            "winner": F.max(F.array_max("members")).over(salt_window),
            "size": F.sum(F.size("members")).over(salt_window),
        }
    )
    content = F.when(F.col("row") == F.col("salt_group"), F.col("content"))
    return combined_df.withColumn("content", content).drop("row", "salt")
