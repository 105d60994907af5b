"""Materialize intermediate tables on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortlake import filesystem
from cohortlake.session import broadcast_rows, overridden

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "folders_of_block", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return filesystem.make_temporary_folder(
        spark, _get_checkpoint_dir(spark), f"cohortlake-{label}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage."""
    return _write_to_scratch(df, _scoped_folders.get())


def materialize_with_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching a SQL condition in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.count_if(F.expr(condition)).alias("rows"))
    )
    return materialized, observation.get["rows"]


def _write_to_scratch(df: DataFrame, cleanup_folders: list[str] | None) -> DataFrame:
    folder = create_scratch_folder(df.sparkSession, "stage")
    if cleanup_folders is not None:
        cleanup_folders.append(folder)
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def releasing(
    spark: SparkSession, shuffles: bool = True
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes the tables materialized inside it on exit.

    Yields a function that materializes a table in the enclosing scope, so it outlives this one.
    With ``shuffles``, the session also deletes each action's shuffle files when the action ends.
    """
    outer_folders = _scoped_folders.get()
    inner_folders = []
    token = _scoped_folders.set(inner_folders)
    try:
        with overridden(spark, _SHUFFLE_CLEANUP_CONF if shuffles else {}):
            yield lambda df: _write_to_scratch(df, outer_folders)
    finally:
        _scoped_folders.reset(token)
        for folder in inner_folders:
            filesystem.remove_temporary_folder(spark, folder)


@contextmanager
def lasting() -> Iterator[None]:
    """Keep this scope's tables until the application exits, even inside :func:`releasing`."""
    token = _scoped_folders.set(None)
    try:
        yield
    finally:
        _scoped_folders.reset(token)


def cache_or_materialize(df: DataFrame) -> DataFrame:
    """Keep ``df`` in memory if it is within the broadcast row limit; otherwise materialize it."""
    max_rows = broadcast_rows(df.sparkSession)
    arrow_table = df.limit(max_rows + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table)
        if len(arrow_table) <= max_rows
        else materialize(df)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df``, preserving its lineage, and unpersist it on exit."""
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()
