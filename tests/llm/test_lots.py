import numpy as np
from pyspark.sql import functions as F

from cohortlake.llm import shards
from cohortlake.llm.html.extraction import extract_main_text
from cohortlake.llm.shards import SHARD_BYTES, Shards
from cohortlake.llm.substring_dedup import remove_repeated_passages
from cohortlake.session import overridden
from tests.compare import assert_rows
from tests.llm.corpora import documents

PASSAGE = " ".join(f"w{n}" for n in range(20))


def test_duplicate_rows_are_distributed_across_shards(spark):
    docs = documents(
        spark, [(1, PASSAGE)] + [(2, PASSAGE)] * 300 + [(None, PASSAGE)] * 300
    )
    with overridden(spark, {SHARD_BYTES: "5000"}):
        shard_sizes = (
            Shards.of(docs.select("doc_id", "text")).rows.groupBy("shard").count()
        )
        removal_counts = (
            remove_repeated_passages(docs).groupBy("doc_id", "n_removed").count()
        )
    assert max(size for _, size in shard_sizes.collect()) < 100
    assert_rows(removal_counts, [(1, 0, 1), (2, 20, 300), (None, 20, 300)])


def test_fan_out_is_sqrt_of_shard_count_above_direct_exchange_limit(spark, monkeypatch):
    captured_dfs = []
    original_materialize = shards.materialize
    monkeypatch.setattr(
        shards,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    monkeypatch.setattr(shards, "_MAX_DIRECT_PARCELS", 35)
    with overridden(spark, {"spark.sql.shuffle.partitions": "36"}):
        sharded = Shards.of(
            documents(spark, [(n, "a") for n in range(500)]).select("doc_id", "text")
        )
    keys = np.arange(1000, dtype=np.uint64) * np.uint64(2**64 // 1000)
    responses = sharded.exchange(
        "echo", lambda shard: [keys], lambda groups: [groups.of]
    )
    assert {
        count for _, count in captured_dfs[0].groupBy("sender").count().collect()
    } == {6}
    assert_rows(
        responses.groupBy("target").sum("size"), [(shard, 1000) for shard in range(36)]
    )


def test_pages_with_null_id_and_url_do_not_skew_partitions(cramped):
    rows = [(None, None, f"<p>story {n}") for n in range(400)] + [
        (None, None, "<h1>a</h1><p>b")
    ]
    pages = cramped.createDataFrame(rows, "page_id long, url string, html string")
    actual = extract_main_text(pages)
    assert (
        max(
            size for _, size in actual.groupBy(F.spark_partition_id()).count().collect()
        )
        < 150
    )
    assert_rows(
        actual.select("text"), [(f"story {n}",) for n in range(400)] + [("a b",)]
    )
