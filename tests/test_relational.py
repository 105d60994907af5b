import math

import pytest

from cohortlake.operators.cleaning import (
    deduplicate_with_counts,
    nans_to_nulls,
    normalize_date_columns,
)
from cohortlake.operators.relational import (
    SchemaMismatchError,
    latest_per_key,
    most_frequent,
    sort_rows,
    union_by_name,
    union_by_name_strict,
)
from tests.compare import assert_rows
from tests.tables import table


def test_union_aligns_by_name_and_fills_missing_columns_with_nulls(spark):
    dfs = [table(spark, "a int, b int", [(1, 2)]), table(spark, "b int", [2, 2])]
    assert_rows(union_by_name(dfs), [(1, 2), (None, 2), (None, 2)])


def test_strict_union_reports_first_schema_mismatch(spark):
    first_df = table(spark, "a int, b int", [(1, 2)])
    reordered_df = table(spark, "b int, a int", [(4, 3)])
    assert_rows(union_by_name_strict([first_df, reordered_df]), [(1, 2), (3, 4)])
    with pytest.raises(SchemaMismatchError, match=r"Input 3 .* lacks \['b'\]"):
        union_by_name_strict([first_df, reordered_df, first_df.drop("b")])


def test_nulls_sort_last_in_both_directions(spark):
    df = table(spark, "a int", [2, None, 1])
    assert [row.a for row in sort_rows(df, "a").collect()] == [1, 2, None]
    assert [row.a for row in sort_rows(df, "a", ascending=False).collect()] == [
        2,
        1,
        None,
    ]


def test_most_frequent_skips_nulls_and_breaks_ties_by_name(spark):
    df = table(spark, "a string", [None, None, None, "z", "z", "c", "b"])
    assert_rows(most_frequent(df, "a", 2), [("z", 2), ("b", 1)])


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = table(
        spark, "value int, key int, at int", [(5, 1, 1), (None, 1, 2), (9, 1, None)]
    )
    assert_rows(latest_per_key(df, ["key"], ["at"]), [(None, 1, 2)])


def test_deduplication_keeps_first_occurrence(spark):
    df = table(spark, "seq int, value double", [(3, None), (2, math.nan), (1, 1.0)])
    assert_rows(
        deduplicate_with_counts(nans_to_nulls(df), "seq"), [(None, 2, 2), (1.0, 1, 1)]
    )


def test_date_columns_are_detected_by_name_or_listed_explicitly(spark):
    df = table(spark, "Start_DATE string, seen string", [("03/04/2024", "18-09-2024")])
    assert_rows(normalize_date_columns(df), [("2024-04-03", "18-09-2024")])
    assert_rows(
        normalize_date_columns(df, ["seen", "absent"]), [("03/04/2024", "2024-09-18")]
    )
