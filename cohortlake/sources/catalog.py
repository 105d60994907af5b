"""Catalog of source locations and their readers."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlake import filesystem
from cohortlake.operators.relational import union_by_name_strict
from cohortlake.scratch import lasting
from cohortlake.session import run_concurrently
from cohortlake.sources.column_types import cast_columns
from cohortlake.sources.csv_datasets import CsvDataset
from cohortlake.sources.csv_files import decode_text
from cohortlake.sources.discovery import union_in_file_order, read_files, with_origin
from cohortlake.sources.json_files import read_keyed_json
from cohortlake.sources.lines import Location, as_paths
from cohortlake.sources.schemas import (
    COLUMN_TYPES,
    ORDER_COLUMNS,
    REQUIRED_COLUMNS,
    to_ddl,
)


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


class Sources:
    """Lazily loaded source tables for a run, accessed by name: ``sources["lab_results"]``.

    A location ending in ``.parquet`` is read as a Parquet table. Otherwise deliveries are read as
    raw files (a file, folder or glob), a ``.json`` location as a keyed lookup, and the rest as CSV.
    A source may be a list of locations that have the same columns, in any order.
    """

    def __init__(
        self, spark: SparkSession, locations: Mapping[str, Location | list[Location]]
    ):
        if unknown := sorted(set(locations) - set(COLUMN_TYPES)):
            raise ValueError(
                f"Unknown sources {unknown}; choose from {sorted(COLUMN_TYPES)}"
            )
        self.spark = spark
        self._locations = locations
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "SourceSpec") -> "Sources":
        """Create sources from a folder of ``<name>.parquet`` tables or a name-to-location map."""
        if isinstance(source, Sources):
            return source
        return cls(
            spark, source if isinstance(source, Mapping) else default_locations(source)
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            with lasting():
                self._opened[name] = self._read(name)
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        """Return whether the source has a configured location, even one that doesn't exist."""
        return bool(self._locations.get(name))

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named sources in the order requested."""
        return [self[name] for name in names]

    def require(self, *names: str) -> None:
        """Validate that the named sources exist and have their required columns."""
        dfs = run_concurrently(
            self.spark, *[partial(self.__getitem__, name) for name in names]
        )
        for name, df in zip(names, dfs):
            if missing := [c for c in REQUIRED_COLUMNS[name] if c not in df.columns]:
                raise MissingColumnsError(f"Source {name} lacks the columns {missing}")

    def stream(self, name: str, max_bytes_per_batch: int) -> DataFrame:
        """Read a Parquet source as a file stream, using its declared schema."""
        location, *extra_locations = self._locate(name)
        if extra_locations:
            raise ValueError(f"The stream of {name} needs a single location")
        if filesystem.is_file(self.spark, location):
            # The file stream source requires a folder or a glob.
            folder, separator, file_name = location.rpartition("/")
            location = f"{folder}{separator}{{{file_name}}}"
        reader = self.spark.readStream.schema(to_ddl(COLUMN_TYPES[name]))
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
            location
        )

    def _locate(self, name: str) -> list[str]:
        locations = self._locations.get(name)
        if not locations:
            raise FileNotFoundError(f"No location was given for source {name}")
        paths = as_paths(locations)
        if missing_paths := [
            path for path in paths if not filesystem.exists(self.spark, path)
        ]:
            raise FileNotFoundError(f"Source {name} not found at {missing_paths[0]}")
        return paths

    def _read(self, name: str) -> DataFrame:
        paths = self._locate(name)
        types = COLUMN_TYPES[name]
        if "content" in types and not paths[0].endswith(".parquet"):
            files_df = read_files(self.spark, paths)
            is_text = types["content"] == "string"
            return (
                files_df.withColumn("content", decode_text("content"))
                if is_text
                else files_df
            )
        order = ORDER_COLUMNS.get(name)
        dfs = [self._read_table(path, types, order) for path in paths]
        return (
            union_in_file_order(dfs, order)
            if _is_missing_order_column(dfs[0], order)
            else union_by_name_strict(dfs)
        )

    def _read_table(
        self, path: str, types: Mapping[str, str], order: str | None
    ) -> DataFrame:
        """Read one table, adding row origin columns if its order column is missing."""
        if path.endswith(".parquet"):
            df = self.spark.read.parquet(path)
        elif path.endswith(".json"):
            df = read_keyed_json(self.spark, path, types)
        else:
            dataset = CsvDataset(self.spark, path)
            return cast_columns(
                dataset.cells(origin=_is_missing_order_column(dataset, order)), types
            )
        return with_origin(df) if _is_missing_order_column(df, order) else df


def _is_missing_order_column(table: DataFrame | CsvDataset, order: str | None) -> bool:
    return order is not None and order not in table.columns


SourceSpec = Location | Mapping[str, Location | list[Location]] | Sources


def default_locations(folder: Location) -> dict[str, str]:
    """Return the default location of each source under ``folder``."""
    return {name: f"{str(folder).rstrip('/')}/{name}.parquet" for name in COLUMN_TYPES}
