"""Helpers for building small test DataFrames and source directories."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortlake.sources.schemas import COLUMN_TYPES, ORDER_COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def _to_arrow_table(types: dict[str, str], records: list[dict]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in types.items()])
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a ``"name type, name type"`` schema and tuples (scalars for one column)."""
    types = dict(field.split() for field in schema.split(","))
    records = [
        dict(zip(types, row if len(types) > 1 else [row], strict=True)) for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(types, records), schema)


def source_table(name: str, records: list[dict]) -> pa.Table:
    """Build a source table from dicts. Missing columns are null; rows and files are numbered in order."""
    order_column = ORDER_COLUMNS.get(name, "file_no")
    numbered = [
        {order_column: n, "path": f"inbox/{n}.dat", **row}
        for n, row in enumerate(records, 1)
    ]
    return _to_arrow_table(COLUMN_TYPES[name], numbered)


def write_sources(folder: Path, **records: list[dict]) -> Path:
    """Write every source table to ``folder`` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in COLUMN_TYPES:
        pq.write_table(
            source_table(name, records.get(name, [])), folder / f"{name}.parquet"
        )
    return folder
