import random
from itertools import combinations

import pytest
from pyspark.sql import GroupedData

from cohortlake.llm import jaccard_join, jobs
from cohortlake.llm.components import find_connected_components
from cohortlake.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_similar_documents,
)
from cohortlake.llm.shards import Shards
from tests.compare import assert_rows
from tests.llm.corpora import (
    reference_components,
    documents,
    lower_ascii,
    edge_case_rows,
    random_words,
    split_words,
)


def shingles(text, size):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + bool(words))
    }


def links_of(rows, size, threshold_pct):
    shingle_sets = sorted(
        ((n, shingles(text, size)) for n, text in rows if n is not None)
    )
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets, 2):
        overlap = len(shingles_a & shingles_b)
        union_size = len(shingles_a) + len(shingles_b) - overlap
        if overlap and 100 * overlap >= threshold_pct * union_size:
            yield a, b, overlap / union_size


def brute_force(rows, size, threshold_pct):
    cluster_ids = reference_components(
        [n for n, _ in rows], [pair[:2] for pair in links_of(rows, size, threshold_pct)]
    )
    return [(n, len(shingles(text, size)), cluster_ids[n]) for n, text in rows]


def near_duplicate_rows(seed):
    """Generate texts by successive word-level edits, so similarities straddle any threshold."""
    rng = random.Random(seed)
    texts = [
        random_words(rng, rng.randrange(5, 90), rng.choice([4, 5000])) for _ in range(8)
    ]
    for _ in range(160):
        words = list(rng.choice(texts))
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randrange(3)] = random_words(
            rng, rng.randrange(3), vocabulary=6
        )
        texts.append(words)
    return list(zip(rng.sample(range(900), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (1, 70)])
def test_clusters_match_brute_force_including_edge_cases(spark, size, percent):
    rows = near_duplicate_rows(size) + edge_case_rows()
    clusters = cluster_similar_documents(documents(spark, rows), size, percent / 100)
    assert_rows(clusters, brute_force(rows, size, percent))


def test_splitting_join_keys_preserves_clusters(cramped):
    rows = near_duplicate_rows(5)
    assert_rows(
        cluster_similar_documents(documents(cramped, rows)), brute_force(rows, 5, 80)
    )


def test_clusters_match_brute_force_with_relayed_shards(relaying):
    rows = near_duplicate_rows(6) + [(1000, None)]
    docs = documents(relaying, rows)
    assert Shards.of(docs).relayed
    assert_rows(cluster_similar_documents(docs), brute_force(rows, 5, 80))


def test_edges_missed_by_likely_pairs_still_merge_clusters(spark, monkeypatch):
    original_likely_pairs = jaccard_join._GroupedPrefixJoin.likely_pairs
    monkeypatch.setattr(
        jaccard_join._GroupedPrefixJoin,
        "likely_pairs",
        lambda self: original_likely_pairs(self).filter("a % 3 = 0"),
    )
    rows = near_duplicate_rows(8)
    assert_rows(
        cluster_similar_documents(documents(spark, rows), 2, 0.8),
        brute_force(rows, 2, 80),
    )


def test_finds_all_similar_pairs_between_representatives(spark):
    rows = near_duplicate_rows(7) + [
        (1000, "a b c d e f g h i j k"),
        (1001, "A b c d e f g h i"),
    ]
    all_pairs = list(links_of(rows, 2, 80))
    duplicates = {b: a for a, b, similarity in reversed(all_pairs) if similarity == 1}
    pairs, membership = find_similar_pairs(documents(spark, rows), 2, 0.8)
    assert (1000, 1001, 0.8) in all_pairs
    assert_rows(pairs, [pair for pair in all_pairs if not duplicates.keys() & pair[:2]])
    assert_rows(membership, duplicates.items())


def test_duplicate_rows_are_verified_once(spark):
    rows = [(1, "a b c d e f g h i"), (2, "a b c d e f g h i j")] * 60
    pairs, _ = find_similar_pairs(documents(spark, rows), 1, 0.9)
    assert pairs.count() == 1
    assert_rows(pairs, [(1, 2, 0.9)])


def test_deduplication_keeps_unmatched_documents(spark):
    text = " ".join(random_words(random.Random(0), 60))
    expected = [(1, text), (None, "no id"), (3, None), (4, "")]
    docs = documents(spark, [*expected, (1, text), (2, text + " more")])
    assert_rows(drop_near_duplicates(docs).select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert_rows(cluster_similar_documents(documents(spark, [])), [])


def test_job_matches_brute_force(spark, small_dir, small_corpus):
    assert_rows(
        jobs.near_copy_classes(spark, small_dir), brute_force(small_corpus, 3, 90)
    )


def test_connected_components_of_chain_and_star_graphs(any_session):
    chain = random.Random(0).sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(700, n) for n in range(500, 600)]
    edges_df = any_session.createDataFrame(
        [*edges, (900, 900), (901, None)], "a long, b long"
    )
    assert_rows(
        find_connected_components(edges_df),
        reference_components({n for edge in edges for n in edge}, edges).items(),
    )


def test_small_graph_is_not_processed_in_single_python_task(spark, monkeypatch):
    monkeypatch.setattr(
        GroupedData, "applyInArrow", lambda *_: pytest.fail("Gathered in a task")
    )
    edges_df = spark.createDataFrame([(3, 2), (2, 1), (8, 7)], "a long, b long")
    assert_rows(
        find_connected_components(edges_df), [(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)]
    )
