"""Parquet sinks for incremental jobs.

Each batch is written to its own folder and becomes visible once Spark commits that folder. An
interrupted write therefore leaves the previous version readable, batch replays are idempotent, and
write cost scales with the batch rather than the table. Each table supports one writer at a time.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlake import filesystem
from cohortlake.functions.columns import column
from cohortlake.operators.relational import latest_per_key, null_safe_join
from cohortlake.scratch import cached
from cohortlake.sources.lake import Zone, overwrite_parquet

Resolver = Callable[[Column, Column], dict[str, Column]]

_BATCH_PREFIX = "batch="
_SNAPSHOTS = "_snapshots"


def latest_wins(order: Sequence[str], columns: Sequence[str]) -> Resolver:
    """Return a resolver that takes ``columns`` from the latest row by ``order`` (nulls first)."""
    names = list(dict.fromkeys([*order, *columns]))

    def resolve(*rows: Column) -> dict[str, Column]:
        latest = F.greatest(
            *[F.struct(*[row[name].alias(name) for name in names]) for row in rows]
        )
        return {name: latest[name] for name in names}

    return resolve


def batch_folder(parent: str, batch_id: int) -> str:
    """Return the folder path for one batch of a table."""
    return f"{parent}/{_BATCH_PREFIX}{batch_id:010d}"


def get_table_folder(folder: str) -> str:
    """Return the table root of a batch or snapshot folder, or any other folder unchanged."""
    return re.sub(rf"(/{_SNAPSHOTS})?/{_BATCH_PREFIX}\d+\Z", "", folder)


def batch_id_column() -> Column:
    """Extract each row's batch ID from its file path in a scan of batch folders."""
    return F.regexp_extract(
        "_metadata.file_path", rf"{_BATCH_PREFIX}(\d+)/[^/]*\z", 1
    ).cast("long")


class AppendTable:
    """An append-only table. Other tools can read it as Parquet partitioned by batch."""

    def __init__(self, zone: Zone, name: str, schema: StructType):
        self.spark = zone.spark
        self.path = zone.path(name)
        self.schema = schema

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs, oldest first."""
        return self._complete(self.path)

    def write(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write a batch, using the next batch ID by default, and return the stored rows."""
        if batch_id is None:
            batch_id = max(self.batch_ids(), default=-1) + 1
        folder = batch_folder(self.path, batch_id)
        if filesystem.is_committed(self.spark, folder):
            # A replayed micro-batch must still be evaluated to rebuild the streaming state.
            df.write.format("noop").save(mode="overwrite")
        else:
            overwrite_parquet(df.select(*map(column, self.schema.names)), folder)
        return self._scan(self.path, [batch_id])

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self._scan(self.path, self.batch_ids())

    def last_batch(self) -> DataFrame:
        """Read the rows of the last committed batch, if any."""
        return self._scan(self.path, self.batch_ids()[-1:])

    def _scan(self, parent: str, batch_ids: Sequence[int]) -> DataFrame:
        folders = [batch_folder(parent, batch_id) for batch_id in batch_ids]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _complete(self, parent: str) -> list[int]:
        names = filesystem.list_child_names(self.spark, parent)
        ids = [
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        ]
        # A failed write is retried before any later one, so only the latest can be uncommitted.
        while ids and not filesystem.is_committed(
            self.spark, batch_folder(parent, ids[-1])
        ):
            ids.pop()
        return ids


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, where later batches replace matching rows.

    A full snapshot is written every ``snapshot_every`` batches, which caps the number of batches a
    read has to apply. Older folders are retained for readers that still use them.
    """

    def __init__(
        self,
        zone: Zone,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        super().__init__(zone, name, schema)
        self.keys = keys
        self.snapshot_every = snapshot_every
        self._snapshots = f"{self.path}/{_SNAPSHOTS}"

    def write(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the stored rows."""
        stored_df = super().write(df, batch_id)
        _, later_batch_ids = self._base_and_later_batches()
        if len(later_batch_ids) >= self.snapshot_every:
            overwrite_parquet(
                self.read(), batch_folder(self._snapshots, later_batch_ids[-1])
            )
        return stored_df

    def merge(
        self, changes_df: DataFrame, resolver: Resolver, batch_id: int | None = None
    ) -> None:
        """Merge ``changes_df`` (one row per key), inserting new keys and resolving matched ones.

        ``resolver`` receives the stored and incoming rows as structs and returns the columns in
        which the merged row differs from the incoming one. Only changed rows are written.
        """
        if not self.batch_ids():
            self.write(changes_df, batch_id)
            return
        row_struct = F.struct(*map(column, self.schema.names))
        # Caching gives Spark the batch size, so it can match keys without shuffling the table.
        with cached(changes_df):
            matched_df = null_safe_join(
                self.read(), changes_df.select(*self.keys), self.keys, "semi"
            )
            stored_df = matched_df.select(*self.keys, row_struct.alias("_stored"))
            resolved_cols = resolver(F.col("_stored"), row_struct)
            is_new = F.col("_stored").isNull()
            merged_df = null_safe_join(
                changes_df, stored_df, self.keys, "left"
            ).withColumns(
                {
                    name: F.when(is_new, F.col(name)).otherwise(value)
                    for name, value in resolved_cols.items()
                }
            )
            self.write(
                merged_df.filter(~row_struct.eqNullSafe(F.col("_stored"))), batch_id
            )

    def read(self) -> DataFrame:
        """Read the latest row for each key, as of the last committed batch."""
        base_df, later_batch_ids = self._base_and_later_batches()
        if not later_batch_ids:
            return base_df
        updates_df = self._scan(self.path, later_batch_ids)
        if len(later_batch_ids) > 1:
            versions_df = updates_df.withColumn("_file", F.col("_metadata.file_path"))
            updates_df = latest_per_key(versions_df, self.keys, ["_file"]).drop("_file")
        unchanged_df = null_safe_join(
            base_df, updates_df.select(*self.keys), self.keys, "anti"
        )
        return unchanged_df.unionByName(updates_df)

    def _base_and_later_batches(self) -> tuple[DataFrame, list[int]]:
        batch_ids = self.batch_ids()
        snapshot_ids = self._complete(self._snapshots)
        if not snapshot_ids:
            return self._scan(self.path, batch_ids[:1]), batch_ids[1:]
        latest_snapshot_id = snapshot_ids[-1]
        return self._scan(self._snapshots, [latest_snapshot_id]), [
            n for n in batch_ids if n > latest_snapshot_id
        ]
