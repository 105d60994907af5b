from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortlake.operators.relational import SchemaMismatchError
from cohortlake.scratch import (
    materialize,
    materialize_with_count,
    releasing,
    create_scratch_folder,
)
from cohortlake.sources import Sources, Zone
from cohortlake.sources.incremental import AppendTable, UpsertTable
from tests.compare import assert_rows
from tests.tables import table


@pytest.fixture
def zone(spark, tmp_path):
    return Zone(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, "key string, n int", values)


def inject_failure(df):
    return df.repartition(1).withColumn("n", F.raise_error("stopped").cast("int"))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("size", [0, 10])
def test_matching_rows_are_counted_during_materialization(spark, size):
    stored_df, count = materialize_with_count(
        spark.range(size).repartition(3), "id % 2 = 0"
    )
    assert (stored_df.count(), count) == (size, size // 2)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "stage")


def test_reading_incomplete_table_raises(zone, rows):
    with pytest.raises(Exception, match="stopped"):
        zone.write("table", inject_failure(rows(("a", 1))))
    with pytest.raises(FileNotFoundError, match="incomplete"):
        zone.read("table")


def test_batch_replay_is_idempotent(zone, rows):
    append_table = AppendTable(zone, "log", rows().schema)
    assert_rows(append_table.read(), [])
    for batch_id in (0, 1, 1):
        append_table.write(rows(("a", batch_id)), batch_id)
    assert_rows(append_table.read(), [("a", 0), ("a", 1)])


def test_failed_write_preserves_previous_version(zone, rows):
    upsert_table = UpsertTable(zone, "current", rows().schema, ["key"])
    upsert_table.write(rows(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        upsert_table.write(inject_failure(rows(("a", 2))))
    assert_rows(upsert_table.read(), [("a", 1)])
    upsert_table.write(rows(("a", 3)))
    assert_rows(upsert_table.read(), [("a", 3)])


def test_merges_accumulate_across_snapshots(zone, rows):
    totals = UpsertTable(zone, "totals", rows().schema, ["key"], snapshot_every=3)
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        changes = rows((None, 1), (f"k{batch_id % 4}", 10))
        totals.merge(
            changes, lambda target, source: {"n": target["n"] + source["n"]}, batch_id
        )
    assert_rows(
        totals.read(), [(None, 6), ("k0", 20), ("k1", 20), ("k2", 10), ("k3", 10)]
    )
    folders = {Path(path).parent.name for path in totals.read().inputFiles()}
    assert len(folders) == 3


def test_csv_sources_preserve_row_order(spark, tmp_path):
    for name, lab_ids in (
        ("a.csv", range(3)),
        ("b b.csv", range(3, 500)),
        ("c.csv", [500]),
    ):
        (tmp_path / name).write_text("lab_id\n" + "".join(f"{n}\n" for n in lab_ids))
    labs = Sources(spark, {"lab_results": tmp_path})["lab_results"]
    assert [row.lab_id for row in labs.orderBy("row_seq").collect()] == list(range(501))


def test_source_remains_readable_after_scratch_cleanup(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('notes\n"two\nlines"\n')
    sources = Sources(spark, {"diagnoses": tmp_path / "notes.csv"})
    with releasing(spark):
        sources["diagnoses"]
    assert_rows(sources["diagnoses"], [("two\nlines",)])


def test_source_unions_multiple_paths_with_matching_columns(spark, tmp_path):
    contents = {
        "z.csv": "sex,site\nF,A\n",
        "a.csv": "site,sex\nB,M\n",
        "odd.csv": "sex\nF\n",
    }
    paths = [tmp_path / name for name in contents]
    for path in paths:
        path.write_text(contents[path.name])
    patients = Sources(spark, {"patients": paths[:2]})["patients"].orderBy("row_seq")
    assert [(row.sex, row.site) for row in patients.collect()] == [
        ("F", "A"),
        ("M", "B"),
    ]
    with pytest.raises(SchemaMismatchError, match="Input 3"):
        Sources(spark, {"patients": paths})["patients"]


def test_raw_files_are_numbered_in_path_order(spark, tmp_path):
    for name, size in (("b.csv", 900), ("a.csv", 1), ("c.csv", 50)):
        (tmp_path / name).write_bytes(b"x" * size)
    files = Sources(spark, {"patient_csv_files": tmp_path})["patient_csv_files"]
    assert_rows(
        files.select("file_no", F.length("content")), [(1, 1), (2, 900), (3, 50)]
    )


def test_unknown_and_missing_sources_raise(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown sources"):
        Sources(spark, {"labs": tmp_path})
    with pytest.raises(FileNotFoundError, match="variants"):
        Sources.of(spark, tmp_path)["variants"]
