import random
import zlib
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from cohortlake.llm import jobs
from cohortlake.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.compare import assert_rows, to_records
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, edge_case_rows


def group_by_shard(assigned):
    """Return rows grouped by shard, asserting that slots are contiguous and in Hilbert order."""
    rows = to_records(assigned)
    shards = defaultdict(list)
    rows.sort(key=lambda row: (row["shard"], row["slot"]))
    assert all(
        prev["curve_index"] <= curr["curve_index"] for prev, curr in pairwise(rows)
    )
    for row in rows:
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return list(shards.values())


def reference_hilbert_curve(bits):
    """Return the cells of the 2D Hilbert curve in order, built recursively from four quadrants."""
    if not bits:
        return [(0, 0)]
    half = 2 ** (bits - 1)
    subcurve = reference_hilbert_curve(bits - 1)
    return (
        [(y, x) for x, y in subcurve]
        + [(x, half + y) for x, y in subcurve]
        + [(half + x, half + y) for x, y in subcurve]
        + [(2 * half - 1 - y, half - 1 - x) for x, y in subcurve]
    )


def quantised(values, bits):
    """Map each value to one of ``2 ** bits`` buckets by mid-rank, with nulls first."""
    ordered = sorted(values, key=lambda value: (value is not None, value))
    return [
        (ordered.index(v) + ordered.count(v) // 2) * 2**bits // len(values)
        for v in values
    ]


@pytest.mark.parametrize("bits", [3, 6])
def test_shard_assignment_matches_reference(any_session, bits):
    rng = random.Random(bits)
    tags = rng.choices([None, "a", "b", "b", "b", "é", "zz"], k=300)
    sizes = [int(rng.paretovariate(0.7)) for _ in tags]
    cell_index = {
        cell: index for index, cell in enumerate(reference_hilbert_curve(bits))
    }
    indexes = [
        cell_index[cell] for cell in zip(quantised(tags, bits), quantised(sizes, bits))
    ]
    ordered = sorted(range(300), key=lambda doc_id: (indexes[doc_id], doc_id))
    shards = [
        ordered[-(-300 * shard // 7) : -(-300 * (shard + 1) // 7)] for shard in range(7)
    ]
    expected = [
        (doc_id, indexes[doc_id], shard, slot)
        for shard, doc_ids in enumerate(shards)
        for slot, doc_id in enumerate(doc_ids)
    ]
    rows = list(zip(range(300), tags, sizes))
    docs = any_session.createDataFrame(rows, "doc_id long, tag string, size long")
    assert_rows(
        assign_shards(docs, ["tag", "size"], 7, bits=bits).drop("tag", "size"), expected
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells = spark.createDataFrame(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index([F.col(name) for name in cells.columns], bits)
    curve = sorted(cells.select(index, F.array("*")).collect())
    assert [position for position, _ in curve] == list(range(2 ** (axes * bits)))
    for (_, prev), (_, curr) in pairwise(curve):
        assert sum(abs(a - b) for a, b in zip(prev, curr)) == 1


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid = spark.range(1024).selectExpr(
        "id doc_id", "chr(65 + id % 32) tag", "exp(id div 32) x"
    )
    path = str(tmp_path / "shards")
    file_stats = write_shards(assign_shards(grid, ["tag", "x"], 16), path, ["tag", "x"])
    for predicate in (
        "'C' BETWEEN least.tag AND greatest.tag",
        "1 BETWEEN least.x AND greatest.x",
    ):
        assert file_stats.filter(predicate).select("shard").distinct().count() == 4
    assert_rows(spark.read.parquet(path).select(*grid.columns), grid)


def test_skewed_and_edge_case_rows_are_sharded_evenly(cramped):
    rows = [(n, "same") for n in range(100)] + edge_case_rows()
    assigned = assign_shards(documents(cramped, rows), ["text", "a.b"], 7)
    assert {len(shard) for shard in group_by_shard(assigned)} == {
        len(rows) // 7,
        len(rows) // 7 + 1,
    }
    expected = [(*row, *CONFLICTING_COLUMNS[1:]) for row in rows]
    assert_rows(assigned.drop("curve_index", "shard", "slot"), expected)


def test_weights_are_balanced(spark):
    docs = spark.range(400).selectExpr("id doc_id", "nullif(id % 50, 0) AS bytes")
    shards = group_by_shard(assign_shards(docs, ["bytes"], 5, weight="bytes"))
    loads = [sum(row["bytes"] or 1 for row in shard) for shard in shards]
    assert len(loads) == 5 and all(abs(load - sum(loads) / 5) <= 49 for load in loads)


def test_empty_table(spark):
    assert group_by_shard(assign_shards(documents(spark, []), ["text"], 4)) == []


def test_job_assigns_every_document_to_a_shard(spark, small_dir, small_corpus):
    assigned = jobs.curve_shards(spark, small_dir)
    sizes = [len(shard) for shard in group_by_shard(assigned)]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in small_corpus
    ]
    assert_rows(assigned.select("doc_id", "size", "text_crc32"), expected)


def test_job_computes_size_for_null_and_edge_case_texts(spark, tmp_path):
    docs = documents(spark, edge_case_rows()).selectExpr(
        "*", "string(NULL) AS lang", "'s' AS source"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    contents = [(n, (text or "").encode()) for n, text in edge_case_rows()]
    expected = [(n, len(content) + 1, zlib.crc32(content)) for n, content in contents]
    assert_rows(
        jobs.curve_shards(spark, tmp_path).select("doc_id", "size", "text_crc32"),
        expected,
    )
