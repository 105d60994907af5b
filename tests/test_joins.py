import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from cohortlake.operators.joins import (
    fan_out_join,
    lookup_join,
    salted_join,
    prefilter_by_keys,
    suffix_shared_columns,
)
from cohortlake.patients.stays import count_labs_per_stay
from tests.compare import assert_rows, plan_of
from tests.tables import source_table, table

SKEWED_KEYS = ["hot"] * 6 + [None, None, "a", "b", "c", "d"]


def generate_skewed_rows(seed, count):
    rng = random.Random(seed)
    return [(rng.choice(SKEWED_KEYS), rng.randrange(count)) for _ in range(count)]


def largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cramped, how):
    facts = table(cramped, "key string, fact int", generate_skewed_rows(0, 120))
    lookup = table(
        cramped, "key string, label int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    assert_rows(
        salted_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(cramped):
    facts = table(cramped, "key string, fact int", [("hot", n) for n in range(400)])
    joined = salted_join(facts, facts.groupBy("key").count(), ["key"], "inner")
    assert largest_partition_share(joined) < 0.5


@pytest.mark.parametrize(
    "join", [salted_join, lambda *args: fan_out_join(args[:2], args[2])]
)
def test_partitioning_is_deterministic_after_executor_loss(cramped, join):
    facts = table(
        cramped, "key string, fact int", generate_skewed_rows(0, 200)
    ).repartition(3, "fact")
    joined = join(facts, facts.groupBy("key").count(), ["key"])
    with_partition_id = joined.withColumn("partition", F.spark_partition_id())
    before = Counter(with_partition_id.collect())
    spark_env = cramped._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(with_partition_id.collect()) == before


def test_lookup_is_broadcast_only_when_small(cramped):
    facts = table(cramped, "key string, fact int", [("a", 1)])
    lookup = table(cramped, "key string, label int", [("a", 1), ("b", 2)])
    assert "Broadcast" in plan_of(lookup_join(facts, lookup.limit(1), ["key"]))
    assert "Broadcast" not in plan_of(lookup_join(facts, lookup, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_returns_every_combination_once(any_session, how):
    sides = [
        generate_skewed_rows(seed, count) for seed, count in enumerate((30, 8, 40))
    ]
    expected = []
    for key, value in sides[0]:
        matches = [
            [v for k, v in side if k == key and key is not None] for side in sides[1:]
        ]
        padded = [values or [None] for values in matches] if how == "left" else matches
        expected += [(key, value, *rest) for rest in product(*padded)]
    tables = [
        table(any_session, f"key string, v{n} int", side)
        for n, side in enumerate(sides)
    ]
    assert_rows(fan_out_join(tables, ["key"], how), expected)


def test_fan_out_join_distributes_hot_key_on_nullable_side(cramped):
    left_df = table(cramped, "key string, a int", [("hot", 0)])
    right_df = table(cramped, "key string, b int", [("hot", n) for n in range(400)])
    assert largest_partition_share(fan_out_join([left_df, right_df], ["key"])) < 0.5


def test_fan_out_join_distributes_duplicate_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    base_df = session.range(0, 2000, numPartitions=1)
    sides = [
        base_df.selectExpr("string(id div 2000) key", f"1 {name}")
        for name in ("a", "_cell")
    ]
    joined = fan_out_join(sides, ["key"])
    assert joined.count() == 4_000_000 and largest_partition_share(joined) <= 0.25


def test_only_conflicting_columns_are_suffixed(spark):
    tables = [
        table(spark, f"key int, {name} int", [])
        for name in ("site", "Site", "site", "own")
    ]
    renamed = suffix_shared_columns(
        tables, ["key"], [("_x", "_y"), ("", "_z"), ("", "_w")]
    )
    assert [df.columns[1] for df in renamed] == ["site_x", "Site_y", "site", "own"]
    with pytest.raises(ValueError, match="still clash"):
        suffix_shared_columns(tables[:2], ["key"], [("", "")])


def test_lab_counts_for_overlapping_stays_match_brute_force(cramped):
    rng = random.Random(0)
    start_date = date(2020, 1, 1)
    days = [start_date + timedelta(n) for n in range(1000)]
    stays = [
        ("P", admitted, discharged)
        for admitted, discharged in product(days[:500:10], days[500::10])
    ]
    labs = [(rng.choice(days), f"test {int(rng.paretovariate(1))}") for _ in range(300)]
    expected = []
    for stay in stays:
        tests = [test for day, test in labs if stay[1] <= day <= stay[2]]
        expected.append((*stay, len(tests), len(set(tests)), 0))
    rows = [
        {"patient_ref": "P", "collection_date": str(d), "test_name": t} for d, t in labs
    ]
    sources = [source_table("lab_results", rows), source_table("lab_ranges", [])]
    stays = table(cramped, "patient_id string, admitted date, discharged date", stays)
    assert_rows(
        count_labs_per_stay(stays, *map(cramped.createDataFrame, sources)), expected
    )


def test_prefilter_keeps_all_matching_rows_without_a_shuffle(cramped):
    df = cramped.range(20_000).selectExpr(
        "nullif(string(id), '7') AS key", "id AS _bits"
    )
    keys_df = df.filter("_bits % 100 = 7").select("key")
    candidates_df, excluded_df = (
        prefilter_by_keys(df, keys_df, ["key"], how)
        for how in ("left_semi", "left_anti")
    )
    assert (
        keys_df.exceptAll(candidates_df.select("key")).isEmpty()
        and candidates_df.count() < 210
    )
    assert_rows(candidates_df.union(excluded_df), df)
    assert "hashpartitioning(key" not in plan_of(candidates_df)
    assert (
        prefilter_by_keys(df, keys_df.selectExpr("int(key) AS key"), ["key"]).count()
        == 20_000
    )
