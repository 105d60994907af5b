import math

import numpy as np
import pytest
from pyspark.sql import GroupedData

from cohortlake.llm import jobs, sql
from cohortlake.llm.embedding_dedup import HashTables, cluster_embeddings
from tests.compare import assert_rows
from tests.llm.corpora import assert_matches_sql, reference_components


def table(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return vectors.selectExpr("*", "1 AS vector", "2 AS point", "3 AS n_links")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_with_similarity(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_tiled_clustering_matches_brute_force_with_clique_and_dense_cluster(cramped):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((60, 32)))
    neighbors = vectors_with_similarity(rng, base, 0.94)
    dense_cluster = np.vstack(
        [
            vectors_with_similarity(rng, base[[0] * 100], cosine)
            for cosine in (0.995, 0.98)
        ]
    )
    chained = vectors_with_similarity(rng, neighbors[1:20], 0.94)
    below_threshold = vectors_with_similarity(rng, base[30:], 0.899)
    vectors = np.vstack(
        [base, 7 * neighbors, dense_cluster, base[[1] * 30], chained, below_threshold]
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    labels = reference_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [(n, int(adjacency[n].sum()), labels[n], labels[n] == n) for n in labels]
    df = table(cramped, list(enumerate(vectors.tolist())))
    assert_rows(cluster_embeddings(df, tile_rows=60, tables_per_pass=6), expected)


@pytest.mark.parametrize("corpus_rows", [10**3, 10**6])
def test_pairs_at_threshold_share_an_lsh_bucket(corpus_rows):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((3000, 64)))
    tables = HashTables.for_corpus(corpus_rows, 0.9, 0.995, 1024, seed=0)
    base_buckets = tables.buckets(base)
    neighbor_buckets = tables.buckets(vectors_with_similarity(rng, base, 0.9))
    assert (base_buckets == neighbor_buckets).any(axis=1).mean() >= 0.99
    assert (base_buckets[1:] == base_buckets[:-1]).mean() * corpus_rows <= 1.5 * 1024


def test_job_finds_pairs_just_above_threshold_and_none_below(
    spark, tmp_path, monkeypatch
):
    shuffled_dtypes = set()
    original_apply = GroupedData.applyInArrow

    def record_dtypes_and_apply(grouped, *args):
        shuffled_dtypes.update(grouped._df.dtypes)
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_dtypes_and_apply)
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((1000, 64)))
    cosines = np.append(
        np.linspace(0.90001, 0.91, 500), np.linspace(0.89, 0.89999, 500)
    )
    neighbors = [
        vectors_with_similarity(rng, vector[None], cosine)
        for vector, cosine in zip(base, cosines)
    ]
    rows = list(enumerate(np.vstack([base, *neighbors]).tolist()))
    table(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    linked = jobs.near_copy_embeddings(spark, tmp_path).filter("n_links > 0").collect()
    assert all(
        row[1:3] == (1, row.vec_id % 1000) and row.vec_id % 1000 < 500 for row in linked
    )
    assert len(linked) >= 0.98 * 1000
    assert [name for name, dtype in shuffled_dtypes if dtype.startswith("array")] == [
        "vector"
    ]


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1.0001]),
    ]
    result = cluster_embeddings(table(spark, rows), recall=1 - 1e-9, tables_per_pass=99)
    assert_rows(result, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_bucket_assignment_is_independent_of_batching():
    vectors = np.random.default_rng(3).standard_normal((200, 300))
    tables = HashTables.for_corpus(10**6, 0.9, 0.995, 1024, seed=0)
    unbatched = np.vstack([tables.buckets(vector[None]) for vector in vectors])
    assert np.array_equal(tables.buckets(vectors), unbatched)


def test_edge_case_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    rows = list(enumerate(invalid)) + [
        (20, [1e200, 0.0]),
        (21, [1e-200, -0.0]),
        (22, [1.0]),
    ]
    rows += [(23, [0.0, 1.0]), (23, [-0.0, 1.0]), (None, [0.0, 1.0]), (24, [-1.0, 0.0])]
    expected = [(n, 0, n, True) for n in [*range(len(invalid)), 22, 24, None]]
    expected += [(20, 1, 20, True), (21, 1, 20, False)] + [(23, 1, 23, True)] * 2
    assert_rows(cluster_embeddings(table(spark, rows), tables_per_pass=20), expected)


def test_empty_table(spark):
    assert_rows(cluster_embeddings(table(spark, []), tables_per_pass=20), [])


def test_job_matches_reference_sql(spark, small_dir):
    result = jobs.near_copy_embeddings(spark, small_dir)
    assert_matches_sql(result, small_dir, sql.NEAR_DUPLICATE_EMBEDDINGS)
