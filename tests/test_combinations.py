import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortlake.cohorts.jobs import unified_patient_records
from cohortlake.cohorts.sql import UNIFIED_PATIENT_RECORDS
from cohortlake.operators.joins import fan_out_join
from cohortlake.sources import Zone
from cohortlake.sources.combinations import Combinations
from tests.compare import assert_rows, plan_of, to_rows, run_sql
from tests.tables import table, write_sources
from tests.test_joins import generate_skewed_rows


@pytest.fixture
def zone(spark, tmp_path):
    return Zone(spark, str(tmp_path))


def make_combinations(*dfs, how="left"):
    return Combinations(fan_out_join(dfs, ["key"], how, nested=True))


def test_unified_records_fan_out_only_during_parquet_encoding(
    spark, tmp_path, monkeypatch
):
    folder = write_sources(
        tmp_path / "sources",
        patients=[{"patient_id": key} for key in ("a", "a", "b", None)],
        diagnoses=[{"patient_id": "a", "severity": n} for n in range(5)],
        variants=[{"patient_ref": "a", "variant_id": n} for n in range(6)],
        lab_results=[
            {"patient_ref": key, "test_value": math.nan} for key in ["a"] * 7 + [None]
        ],
    )
    input_counts = []
    encode = Combinations.parquet_files

    def parquet_files_spy(self):
        input_counts.append(self.lists.count())
        return encode(self)

    monkeypatch.setattr(Combinations, "parquet_files", parquet_files_spy)
    unified = unified_patient_records(spark, folder, tmp_path / "lake")
    assert (input_counts, unified.count()) == ([3], 2 * 5 * 6 * 7 + 2)
    expected = run_sql(folder, UNIFIED_PATIENT_RECORDS).select(unified.columns)
    assert_rows(unified, to_rows(expected))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_nested_join_output_matches_standard_join(any_session, zone, how):
    inputs = [
        generate_skewed_rows(seed, count) for seed, count in enumerate((30, 8, 40))
    ]
    a, b, c = (
        table(any_session, f"key string, v{n} int", rows)
        for n, rows in enumerate(inputs)
    )
    joined = make_combinations(a, b, c, how=how)
    expected = a.join(b, "key", how).join(c, "key", how)
    assert_rows(joined.rows(), expected)
    assert_rows(zone.write("joined", joined), expected)


def test_hot_key_list_sizes_stay_within_task_limit(cramped):
    left = table(cramped, "key string, a int", [("hot", 0)])
    right = cramped.range(0, 2000, numPartitions=1).selectExpr("'hot' AS key", "id")
    sizes = [len(row[1]) for row in make_combinations(left, right).lists.collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 5


def test_rows_are_partially_aggregated_before_shuffle(any_session):
    a, b = (
        table(any_session, f"key string, {name} int", generate_skewed_rows(0, 30))
        for name in "ab"
    )
    assert (
        plan_of(make_combinations(a, b).lists).count("partial_collect_list(_rows") == 2
    )


def test_statistics_cover_only_key_and_numeric_columns_without_breaking_filters(
    spark, zone
):
    rows = [("a", "x", 1), ("b", "y", None), ("b", None, 3), ("c", "x", 4)]
    a = table(spark, "key string", "abbd")
    b = table(spark, "key string, t string, n bigint", rows)
    nested_df = make_combinations(a, b).lists.coalesce(1)
    stored = zone.write("joined", Combinations(nested_df, ["key"]))
    (part,) = Path(zone.table_path("joined")).glob("part-*")
    key_meta, text_meta, numeric_meta = map(
        pq.read_metadata(part).row_group(0).column, range(3)
    )
    assert (key_meta.statistics.min, key_meta.statistics.max, text_meta.statistics) == (
        "a",
        "d",
        None,
    )
    assert (numeric_meta.statistics.max, numeric_meta.has_dictionary_page) == (3, False)
    for condition in (
        "key = 'b'",
        "t = 'x'",
        "t > 'x'",
        "t IS NULL",
        "t IS NOT NULL",
        "n > 1",
    ):
        assert_rows(
            stored.filter(condition), a.join(b, "key", "left").filter(condition)
        )


def test_single_key_can_span_row_groups_and_files(spark):
    a = table(spark, "key string, a int", generate_skewed_rows(0, 30))
    b = table(spark, "key string, b int", generate_skewed_rows(1, 20)).selectExpr(
        "key", "string(b) AS b"
    )
    files = (
        make_combinations(a, b)
        .parquet_files(file_bytes=1000, group_values=21)
        .collect()
    )
    parts = [pq.ParquetFile(pa.BufferReader(row.content)) for row in files]
    row_groups = [
        part.read_row_group(n) for part in parts for n in range(part.num_row_groups)
    ]
    assert len(row_groups) > len(parts) > 2 and max(map(len, row_groups)) == 7
    assert_rows(a.join(b, "key", "left"), to_rows(pa.concat_tables(row_groups)))


@pytest.mark.parametrize("extra", [[], ["array(id) AS list", "map('k', id) AS pairs"]])
def test_write_preserves_column_names_types_and_values(spark, zone, extra):
    # Synthetic values; one is deliberately invalid UTF-8.
    exprs = [
        "id = 1 AS `a.b`",
        "tinyint(id) AS `c``d`",
        "smallint(id) AS `e f`",
        "float(id / 3) AS _rows0",
        "double('nan') AS _cell",
        "cast(id / 7 AS decimal(5, 2)) AS short_decimal",
        "cast(id / 7 AS decimal(30, 10)) AS long_decimal",
        "date'1500-03-01' AS day",
        "timestamp'2024-11-03 01:30:00.000001' AS moment",
        "timestamp_ntz'2024-03-10 02:30:00' AS wall_time",
        "x'00ff0a' AS bytes",
        "string(x'ff0a') AS no_utf8",
        "'PAR1' AS ending",
        "string(NULL) AS nothing",
    ]
    left = spark.range(3).selectExpr("id AS key")
    right = spark.range(4).selectExpr("id % 2 AS key", *exprs, *extra)
    joined = make_combinations(left, right, right.select("key"))
    assert joined.has_plain_types() == (not extra)
    stored = zone.write("joined", joined)
    expected = left.join(right, "key", "left").join(right.select("key"), "key", "left")
    for result in (stored, zone.read("joined")):
        assert result.dtypes == expected.dtypes
        collected = [
            df.withColumn("no_utf8", F.hex("no_utf8")).collect()
            for df in (result, expected)
        ]
        assert sorted(map(repr, collected[0])) == sorted(map(repr, collected[1]))


def test_empty_join_overwrites_table_and_preserves_columns(spark, zone):
    a, b = (table(spark, f"key string, {name} int", [("k", 1)]) for name in "ab")
    zone.write("joined", make_combinations(a, b))
    assert [part.suffix for part in Path(zone.table_path("joined")).glob("part-*")] == [
        ".parquet"
    ]
    zone.write("joined", make_combinations(a.limit(0), b))
    assert (zone.read("joined").columns, zone.read("joined").count()) == (
        ["key", "a", "b"],
        0,
    )


def test_read_raises_after_failed_write(spark, zone):
    joined = make_combinations(
        *(table(spark, f"key string, {name} int", [("k", 1)]) for name in "ab")
    )
    zone.write("joined", joined)
    failing_df = joined.lists.filter(
        F.when(F.rand() >= 0, F.raise_error("stopped")).isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        zone.write("joined", Combinations(failing_df))
    with pytest.raises(FileNotFoundError, match="incomplete"):
        zone.read("joined")
