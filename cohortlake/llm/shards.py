"""Corpus-wide n-gram aggregation that shuffles only a few bytes per n-gram.

Shuffling one row per n-gram would move many times the size of the corpus. Instead, documents are
hash-partitioned into *shards* of bounded size. Each shard deduplicates its n-gram keys and sends
them as arrays, one message row (a *parcel*) per key range. Each range is aggregated, and responses
are returned in request order, so they need no keys. A shard requests each n-gram only once,
however frequent it is, which avoids hot keys.

With many shards, each message would hold only a few keys. Messages are then routed in two hops: a
relay receives one band of key ranges from a group of shards and regroups it by range. With ``n``
shards, each one then sends about ``sqrt(n)`` messages.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlake.llm.arrays import Groups, lengths_to_offsets, find_run_bounds
from cohortlake.llm.lots import reassign_buckets, compute_bucket_stats
from cohortlake.operators.relational import union_by_name
from cohortlake.scratch import materialize
from cohortlake.session import shuffle_partitions

SHARD_BYTES = "spark.cohortlake.shardBytes"

_DEFAULT_SHARD_BYTES = 5 << 20
_ROW_BYTES = 16
# Relay messages if a shard would send too many of them, or each would cover too little text.
_MAX_DIRECT_PARCELS = 1024
_MIN_PARCEL_BYTES = 256
_PARCELS = "topic string, target int, sender int, size int, columns array<binary>"


class Shard:
    """A single shard within a task: its rows, sorted by id and text, and its incoming messages.

    Null ids become the maximum int64 in ``ids``; null texts become empty in ``texts``.
    """

    def __init__(self, number: int, rows: pa.Table, messages: pa.Table | None = None):
        self.number, self.mail = number, messages
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.texts = self.rows["text"].fill_null(b"").to_pylist()

    def mail_on(self, topic: str) -> pa.Table:
        """Return the incoming messages for ``topic``."""
        return self.mail.filter(pc.equal(self.mail["topic"], topic))

    def answers(self, topic: str) -> list[np.ndarray]:
        """Return the response columns from :meth:`Shards.exchange`, in request key order."""
        return unpack_messages(self.mail_on(topic))


@dataclass(frozen=True)
class Shards:
    """Documents partitioned into evenly sized shards that are stable across passes and retries."""

    rows: DataFrame
    count: int
    relayed: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "Shards":
        """Shard ``doc_id``, ``text`` and other columns, sized by ``spark.cohortlake.shardBytes``."""
        spark = docs.sparkSession
        df = docs.withColumns(
            {
                "doc_id": F.col("doc_id").cast("long"),
                "text": F.col("text").cast("binary"),
            }
        )
        df = df.withColumn("lot", F.xxhash64("doc_id", "text"))
        stats = compute_bucket_stats(
            df, F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
        ).first()
        shard_bytes = int(spark.conf.get(SHARD_BYTES, str(_DEFAULT_SHARD_BYTES)))
        if (stats.crowding or 0) > shard_bytes:
            df = reassign_buckets(df)
        num_shards = max(
            math.ceil((stats.bytes or 0) / shard_bytes), shuffle_partitions(spark)
        )
        df = df.withColumn("shard", F.pmod("lot", F.lit(num_shards)).cast("int")).drop(
            "lot"
        )
        max_direct_messages = min(_MAX_DIRECT_PARCELS, shard_bytes // _MIN_PARCEL_BYTES)
        return cls(df, num_shards, num_shards > max_direct_messages)

    def only(self, *columns: str) -> "Shards":
        """Return the same shards projected to ``doc_id``, ``text`` and the given columns."""
        return replace(self, rows=self.rows.select("shard", "doc_id", "text", *columns))

    def apply(
        self,
        func: Callable[[Shard], pa.Table],
        schema: StructType | str,
        message_dfs: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Apply ``func`` to each shard. Message rows have a ``topic`` and a ``target`` shard."""
        shards = self.rows.groupBy("shard")
        if not message_dfs:
            return shards.applyInArrow(
                lambda key, rows: func(Shard(key[0].as_py(), rows)), schema
            )
        return shards.cogroup(
            union_by_name(message_dfs).groupBy("target")
        ).applyInArrow(
            lambda key, rows, messages: func(Shard(key[0].as_py(), rows, messages)),
            schema,
        )

    def exchange(
        self,
        topic: str,
        request_fn: Callable[[Shard], Sequence[np.ndarray]],
        aggregate_fn: Callable[..., Sequence[np.ndarray]],
        message_dfs: Sequence[DataFrame] = (),
        short_keys: bool = False,
    ) -> DataFrame:
        """Aggregate by key across all shards and return the responses as messages.

        ``request_fn`` returns a shard's distinct 64-bit hashes in ascending order, followed by
        integer columns. ``aggregate_fn`` takes the :class:`Groups` for one key range and those
        columns, and returns columns with one value per request. ``short_keys`` truncates keys to
        32 bits, so about one in ten thousand collides: use it only where collisions add work
        without affecting correctness.
        """
        num_shards = self.count
        key_mask = (1 << 32) - 1 if short_keys else -1
        use_relay = self.relayed
        band_size = math.isqrt(num_shards - 1) + 1

        def build_requests(shard: Shard) -> pa.Table:
            keys, *columns = request_fn(shard)
            targets = (((keys >> 32) * np.uint64(num_shards)) >> 32).view(np.int64)
            columns = [keys.view(np.int64) & key_mask, *columns]
            if use_relay:
                columns.insert(0, targets)
                targets = shard.number // band_size * band_size + targets // band_size
            return _pack_messages(topic, shard.number, targets, columns)

        def build_responses(key: tuple, parcels: pa.Table) -> pa.Table:
            keys, *columns = unpack_messages(parcels)
            return _pack_messages(
                topic,
                key[0].as_py(),
                _expand_senders(parcels),
                aggregate_fn(Groups(keys), *columns),
            )

        requests_df = self.apply(build_requests, _PARCELS, message_dfs)
        if not use_relay:
            return requests_df.groupBy("target").applyInArrow(build_responses, _PARCELS)
        requests_df = materialize(requests_df)
        forwarded_df = requests_df.groupBy("target").applyInArrow(
            _forward_messages, _PARCELS
        )
        responses_df = forwarded_df.groupBy("target").applyInArrow(
            build_responses, _PARCELS
        )
        routes = requests_df.withColumn("columns", F.slice("columns", 1, 1)).groupBy(
            "target"
        )
        return routes.cogroup(responses_df.groupBy("target")).applyInArrow(
            _route_replies, _PARCELS
        )


def _forward_messages(key: tuple, parcels: pa.Table) -> pa.Table:
    targets, *columns = unpack_messages(parcels)
    order = np.argsort(targets, kind="stable")
    topic = parcels["topic"][0].as_py()
    return _pack_messages(
        topic, key[0].as_py(), targets[order], [values[order] for values in columns]
    )


def _route_replies(key: tuple, routes: pa.Table, answers: pa.Table) -> pa.Table:
    request_order = np.argsort(np.argsort(unpack_messages(routes)[0], kind="stable"))
    columns = [values[request_order] for values in unpack_messages(answers)]
    return _pack_messages(
        routes["topic"][0].as_py(), key[0].as_py(), _expand_senders(routes), columns
    )


def _expand_senders(parcels: pa.Table) -> np.ndarray:
    parcels = parcels.select(["sender", "size"]).sort_by("sender")
    return np.repeat(parcels["sender"].to_numpy(), parcels["size"].to_numpy())


def _pack_messages(
    topic: str, sender: int, targets: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.Table:
    """Pack the columns into one compressed message per run of equal targets."""
    compress = zstandard.ZstdCompressor(level=1).compress
    bounds = find_run_bounds(targets)
    column_planes = [_to_byte_planes(values) for values in columns]
    payloads = [
        [compress(planes[:, start:end].copy()) for planes in column_planes]
        for start, end in pairwise(bounds)
    ]
    return pa.table(
        {
            "topic": pa.repeat(topic, len(payloads)),
            "target": targets[bounds[:-1]].astype(np.int32),
            "sender": np.full(len(payloads), sender, np.int32),
            "size": np.diff(bounds).astype(np.int32),
            "columns": pa.array(payloads, pa.list_(pa.binary())),
        }
    )


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Downcast values and split them into byte planes, lowest first, for better compression."""
    is_non_negative = values.min(initial=0) >= 0
    downcast = values.astype(
        np.min_scalar_type(int(values.max(initial=0))) if is_non_negative else np.int64
    )
    return np.ascontiguousarray(
        downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    )


def unpack_messages(parcels: pa.Table) -> list[np.ndarray]:
    """Unpack messages into int64 columns ordered by sender; empty input returns an empty list."""
    decompress = zstandard.ZstdDecompressor().decompress
    parcels = parcels.sort_by("sender")
    bounds = lengths_to_offsets(parcels["size"].to_numpy()).tolist()
    columns = []
    for payloads in zip(*parcels["columns"].to_pylist()):
        value_bytes = np.zeros((bounds[-1], 8), np.uint8)
        for payload, (start, end) in zip(payloads, pairwise(bounds)):
            planes = np.frombuffer(decompress(payload), np.uint8).reshape(
                -1, end - start
            )
            for byte_index, plane in enumerate(planes):
                value_bytes[start:end, byte_index] = plane
        columns.append(value_bytes.view(np.int64).ravel())
    return columns
