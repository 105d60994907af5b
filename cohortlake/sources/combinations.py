"""Columnar Parquet encoding for the result of a many-to-many join.

Such a join repeats each input value many times, and Spark's writer copies, hashes and compares it
for every row. Here each task dictionary-encodes a value once and repeats only its index.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Types that Spark reads back unchanged from Arrow-written Parquet.
_PRIMITIVE_TYPES = {
    "string",
    "binary",
    "boolean",
    "byte",
    "short",
    "integer",
    "long",
    "float",
    "double",
    "decimal",
    "date",
    "timestamp",
    "timestamp_ntz",
}
_VALUES_PER_ROW_GROUP = 5_000_000
_FILE_BYTES = 8 << 20
_PAGE_ROWS = 1 << 16


@dataclass(frozen=True)
class Combinations:
    """A table stored unexploded in ``lists``, the result of a nested :func:`fan_out_join`.

    Every column of ``lists`` is an array of structs, and each row represents the Cartesian product
    of its arrays. A null or empty array yields nulls. A field present in several arrays is taken
    from the first. ``keys`` are the join keys, by which each partition is sorted.
    """

    lists: DataFrame
    keys: Sequence[str] = ()

    def _origins(self) -> dict[str, str]:
        """Map each output column to its source array column."""
        origins = {}
        for array_field in self.lists.schema:
            for name in array_field.dataType.elementType.names:
                origins.setdefault(name, array_field.name)
        return origins

    def rows(self) -> DataFrame:
        """Explode the arrays into one row per combination."""
        exploded_df = self.lists
        for array_col in self.lists.columns:
            exploded_df = exploded_df.withColumn(array_col, F.explode_outer(array_col))
        return exploded_df.select(
            *[
                F.col(array_col)[name].alias(name)
                for name, array_col in self._origins().items()
            ]
        )

    def has_plain_types(self) -> bool:
        """Return whether :meth:`parquet_files` can encode every column."""
        dtypes = [
            field.dataType
            for array in self.lists.schema
            for field in array.dataType.elementType
        ]
        is_collated = any(" collate " in dtype.simpleString() for dtype in dtypes)
        return not is_collated and all(
            dtype.typeName() in _PRIMITIVE_TYPES for dtype in dtypes
        )

    def parquet_files(
        self, file_bytes: int = _FILE_BYTES, group_values: int = _VALUES_PER_ROW_GROUP
    ) -> DataFrame:
        """Encode the table as Parquet files of about ``file_bytes``, one per row in ``content``.

        Regardless of the fan-out of a row of ``lists``, a task materializes at most
        ``group_values`` values at a time, which form one row group.
        """
        origins = self._origins()
        group_rows = max(group_values // len(origins), 1)
        encode = partial(
            _encode_parquet_files, origins, self.keys, group_rows, file_bytes
        )
        return self.lists.mapInArrow(encode, "content binary")


def _encode_parquet_files(
    origins: dict[str, str],
    keys: Sequence[str],
    group_rows: int,
    file_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    row_groups = (
        group
        for batch in batches
        for group in _iter_row_groups(batch, origins, group_rows)
    )
    for first_group in row_groups:
        sink = pa.BufferOutputStream()
        with _create_parquet_writer(sink, first_group.schema, keys) as writer:
            for group in chain([first_group], row_groups):
                writer.write_table(group)
                if sink.tell() >= file_bytes:
                    break
        yield pa.record_batch([pa.array([sink.getvalue().to_pybytes()])], ["content"])


def _create_parquet_writer(
    sink: pa.NativeFile, schema: pa.Schema, keys: Sequence[str]
) -> pq.ParquetWriter:
    dictionary_cols = [
        field.name for field in schema if pa.types.is_dictionary(field.type)
    ]
    return pq.ParquetWriter(
        sink,
        schema,
        # Omit the Arrow schema so readers see plain columns rather than dictionary types.
        store_schema=False,
        write_batch_size=_PAGE_ROWS,
        # For repeated numeric values, compression is cheaper than a dictionary lookup per value.
        use_dictionary=dictionary_cols,
        compression="zstd",
        compression_level=1,
        # Min/max statistics on unsorted strings are expensive and allow little data skipping.
        write_statistics=[
            name for name in schema.names if name in keys or name not in dictionary_cols
        ],
    )


def _iter_row_groups(
    batch: pa.RecordBatch, origins: dict[str, str], group_rows: int
) -> Iterator[pa.Table]:
    """Yield all combinations of a batch as row groups.

    Each combination's index is decoded as a mixed-radix number with one struct index per array.
    """
    lengths = [array.value_lengths().fill_null(0).to_numpy() for array in batch.columns]
    radixes = np.maximum(lengths, 1)
    if radixes.prod(axis=0, dtype=float).sum() >= 2**62:
        raise OverflowError("The join has too many combinations to write")
    bounds = np.append(0, radixes.prod(axis=0, dtype=np.int64).cumsum())
    for start in range(0, bounds[-1], group_rows):
        stop = min(start + group_rows, bounds[-1])
        row_idx = np.repeat(np.arange(len(batch)), np.diff(bounds.clip(start, stop)))
        run_starts = np.arange(start, stop)
        combination_idx, columns = run_starts - bounds[row_idx], {}
        for axis in reversed(range(batch.num_columns)):
            combination_idx, element_idx = np.divmod(
                combination_idx, radixes[axis][row_idx]
            )
            array = batch.column(axis)
            offsets = array.offsets.to_numpy()[row_idx] + element_idx
            min_offset = int(offsets.min())
            max_offset = int(offsets.max())
            structs = array.values[min_offset : max_offset + 1]
            indices = np.where(
                lengths[axis][row_idx], offsets - min_offset, len(structs)
            )
            if len(indices) < stop - start:
                indices = indices.repeat(np.diff(run_starts, append=stop))
            for field, values in zip(structs.type, structs.flatten()):
                if origins[field.name] == batch.schema.names[axis]:
                    padded = pa.concat_arrays([values, pa.nulls(1, field.type)])
                    columns[field.name] = _take(padded, indices)
            # Indices into the earlier arrays only change when this index wraps to zero.
            run_idx = np.append(0, np.flatnonzero(element_idx[1:] == 0) + 1)
            row_idx = row_idx[run_idx]
            combination_idx = combination_idx[run_idx]
            run_starts = run_starts[run_idx]
        yield pa.table({name: columns[name] for name in origins})


def _take(values: pa.Array, indices: np.ndarray) -> pa.Array:
    """Take the values at ``indices``, dictionary-encoding strings and binary to avoid copies."""
    if values.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        encoded = values.dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy().take(indices, mode="wrap")
        buffers = _to_arrow_buffers(codes >= 0, codes)
        return pa.DictionaryArray.from_buffers(
            encoded.type, len(indices), buffers, encoded.dictionary
        )
    if values.type.bit_width != 64:
        return values.take(indices)
    # Use NumPy because Arrow's take checks every value for null and is several times slower.
    raw_values = (
        values.view(pa.int64()).fill_null(0).to_numpy().take(indices, mode="wrap")
    )
    validity_mask = (
        values.is_valid().to_numpy(zero_copy_only=False).take(indices, mode="wrap")
    )
    return pa.Array.from_buffers(
        values.type, len(indices), _to_arrow_buffers(validity_mask, raw_values)
    )


def _to_arrow_buffers(validity_mask: np.ndarray, values: np.ndarray) -> list[pa.Buffer]:
    return [
        pa.py_buffer(np.packbits(validity_mask, bitorder="little")),
        pa.py_buffer(values),
    ]
