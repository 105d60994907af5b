"""Tests for the state of storage after a failed run or a rerun."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortlake import filesystem
from cohortlake.scratch import materialize, releasing
from cohortlake.session import run_concurrently
from cohortlake.sources import Lake
from cohortlake.sources.lake import MAX_PART_BYTES
from tests.compare import assert_rows
from tests.tables import table


def test_reading_incomplete_report_raises(spark, tmp_path):
    zone = Lake(spark, tmp_path).refined
    assert zone.read_report("counts", "id long").isEmpty()
    zone.write_report("counts", spark.range(3))
    with pytest.raises(PySparkException):
        zone.write_report("counts", spark.range(3).selectExpr("1 div (id - id) AS id"))
    with pytest.raises(FileNotFoundError, match="incomplete"):
        zone.read_report("counts", "id long")


def test_part_files_respect_size_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_PART_BYTES, "30000")
    wide_df = session.range(0, 2000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS allele"
    )
    stored_df = Lake(session, tmp_path).refined.write("wide", wide_df)
    sizes = [
        part.stat().st_size for part in tmp_path.glob("refined/wide.parquet/*.parquet")
    ]
    assert stored_df.count() == 2000 and len(sizes) > 1 and max(sizes) <= 30000


@pytest.fixture
def uneven(spark):
    """Return a DataFrame whose last two of four partitions far exceed the part file size limit."""
    session = spark.newSession()
    session.conf.set(MAX_PART_BYTES, "30000")
    digests = "transform(sequence(1, if(id = 999, 900, 4)), n -> sha2(concat(id, '-', n), 256))"
    allele = f"CASE WHEN id >= 500 THEN array_join({digests}, '') END"
    return session.range(0, 1000, numPartitions=4).selectExpr(
        "id", f"{allele} AS allele"
    )


def test_splits_only_oversized_files_without_recomputing_input(uneven, tmp_path):
    rows_computed = uneven.sparkSession.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: rows_computed.add(1) or value, "long")
    zone = Lake(uneven.sparkSession, tmp_path).refined
    zone.write("wide", uneven.withColumn("id", counting_udf("id")))
    assert rows_computed.value == 1000
    assert_rows(zone.read("wide"), uneven)
    grouped_by_file = zone.read("wide").groupBy(
        "_metadata.file_name", "_metadata.file_size"
    )
    file_stats = grouped_by_file.count().collect()
    assert [count for _, size, count in file_stats if size > 30000] == [1]
    assert [count for _, _, count in file_stats].count(250) == 2


def test_reading_table_after_failed_file_split_raises(uneven, tmp_path, monkeypatch):
    zone = Lake(uneven.sparkSession, tmp_path).refined
    monkeypatch.setattr(filesystem.OutputPartFiles, "remove", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        zone.write("wide", uneven)
    with pytest.raises(FileNotFoundError, match="incomplete"):
        zone.read("wide")


def test_releasing_removes_only_scratch_tables_created_in_its_scope(spark, tmp_path):
    outer_df = materialize(spark.range(1))
    with releasing(spark) as retain:
        [inner_df] = run_concurrently(spark, lambda: materialize(spark.range(2)))
        part = Path(inner_df.inputFiles()[0].removeprefix("file://"))
        retained_df = retain(inner_df)
        assert part.exists()
    filesystem.remove_temporary_folder(spark, str(tmp_path))
    assert not part.exists() and tmp_path.exists()
    assert (outer_df.count(), retained_df.count()) == (1, 2)
