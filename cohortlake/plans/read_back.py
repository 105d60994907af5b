"""Read back tables that a build has just written, without rescanning their data."""

from collections.abc import Callable
from copy import copy

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlake.session import overridden
from cohortlake.sources.lake import Lake, Table, Zone

# Only Spark's V2 Parquet reader can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class _SchemaCachingZone(Zone):
    """A zone that caches the schemas of tables it writes, since inference costs a Spark job."""

    def __init__(self, zone: Zone):
        super().__init__(zone.spark, zone.root)
        self._schemas: dict[str, StructType] = {}

    def write(self, name: str, df: Table) -> DataFrame:
        stored = super().write(name, df)
        self._schemas[name] = stored.schema
        return stored

    def read(self, name: str) -> DataFrame:
        if name not in self._schemas:
            return super().read(name)
        path = self._finished(self.table_path(name))
        return self.spark.read.schema(self._schemas[name]).parquet(path)


def with_schema_cache(lake: Lake) -> Lake:
    """Return a copy of the lake that caches table schemas on write.

    Use it for a single build only, since a later build may write different columns.
    """
    caching_lake = copy(lake)
    zones = (lake.refined, lake.consumption, lake.charts)
    caching_lake.refined, caching_lake.consumption, caching_lake.charts = map(
        _SchemaCachingZone, zones
    )
    return caching_lake


def count_from_footers(
    spark: SparkSession, build_counts: Callable[[], DataFrame]
) -> DataFrame:
    """Evaluate ``build_counts()``, which reads Parquet tables and returns a ``row_count`` for each.

    Aggregate pushdown sums the counts in the file footers without scanning rows. Session settings
    are temporarily overridden, so nothing else should run concurrently in the session.
    """
    with overridden(spark, _AGGREGATE_PUSHDOWN_CONF):
        counts_df = build_counts()
        # An empty table's footers have no count, so Spark's sum is null.
        rows = [
            row.asDict() | {"row_count": row.row_count or 0}
            for row in counts_df.collect()
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), counts_df.schema)
