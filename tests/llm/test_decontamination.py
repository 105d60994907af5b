import hashlib
import random

import pytest
from pyspark.sql import DataFrameWriter

from cohortlake.llm import jobs, sql
from cohortlake.llm.decontamination import find_contamination, drop_contaminated
from cohortlake.llm.inverted_index import PositionalIndex
from tests.compare import assert_rows, plan_of
from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    lower_ascii,
    edge_case_rows,
    random_words,
)


def terms(text):
    chars = [c if c.isalnum() or ord(c) > 127 else " " for c in lower_ascii(text)]
    return [word for word in "".join(chars).split(" ") if word]


def matches(words, phrase, slop):
    """Yield (first, last, slop used) for each phrase match by trying every start position."""
    if not phrase or not set(phrase) <= set(words):
        return
    word_by_pos = dict(enumerate(words))
    for start in range(-slop, len(words)):
        shifts = [
            next(
                (
                    shift
                    for shift in range(slop + 1)
                    if word_by_pos.get(pos + shift) == word
                ),
                None,
            )
            for pos, word in enumerate(phrase, start)
        ]
        if None not in shifts and min(shifts) == 0:
            positions = [pos + shift for pos, shift in enumerate(shifts, start)]
            yield min(positions), max(positions), max(shifts)


def brute_force(rows, items, window, slop=0):
    for doc_id, text in rows:
        words, hits, item_ids = terms(text), set(), set()
        for item_id, item in items:
            for offset in range(max(len(terms(item)) - window, 0) + 1):
                for first, last, _ in matches(
                    words, terms(item)[offset : offset + window], slop
                ):
                    hits |= set(range(first, last + 1))
                    item_ids |= {item_id} - {None}
        starts, ends = (
            sorted(pos for pos in hits if pos + step not in hits) for step in (-1, 1)
        )
        spans = [{"first": first, "last": last} for first, last in zip(starts, ends)]
        yield doc_id, len(words), len(hits), spans, sorted(item_ids)


def make_benchmark(spark, items):
    df = spark.createDataFrame(items, "item_id long, text string")
    return df.selectExpr("*", "1 AS terms", "2 AS start", "3 AS phrase", "4 AS row")


def small_vocabulary_rows(seed, count=40):
    """Generate (id, text) rows from a small vocabulary so that partial matches are common."""
    rng = random.Random(seed)
    return [
        (n, " ".join(random_words(rng, rng.randrange(60), vocabulary=5)))
        for n in range(count)
    ]


def test_contamination_matches_brute_force_with_edge_cases(spark):
    rows = (
        small_vocabulary_rows(0)
        + edge_case_rows()
        + [(7, "It's W1,w2_w3 [w4] ÉTÉ 42"), (8, "w1 " * 500)]
    )
    long_doc = rows[50][1].split()
    duplicate_doc = rows[54][1].split()
    items = [(n, text[:20]) for n, text in small_vocabulary_rows(1, 12)]
    items += [
        (20, " ".join(long_doc[-9:] + ["END"])),
        (21, "-".join(duplicate_doc[5:15])),
        (22, "w1 " * 9),
    ]
    items += [
        (23, "S w1 W2 w3 w4 Été"),
        (24, "éTé"),
        (25, "漢字 😀"),
        (25, "x y"),
        items[0],
    ]
    items += [
        (26, "z" * 70_000),
        (27, None),
        (28, " ?! "),
        (None, "negative id"),
        (29, "not seen"),
    ]
    result = find_contamination(
        PositionalIndex.build(documents(spark, rows)), make_benchmark(spark, items), 4
    )
    assert_rows(result, brute_force(rows, items, 4))


@pytest.mark.parametrize("slop", [0, 1])
def test_high_frequency_passage_is_split_across_tasks(cramped, slop):
    rows = [
        (n, f"{text} which of these is true")
        for n, text in small_vocabulary_rows(2, 25)
    ]
    items = [
        (n, f"Which of these is true? {text[:12]}")
        for n, text in small_vocabulary_rows(3, 12)
    ]
    index = PositionalIndex.build(documents(cramped, rows))
    result = find_contamination(index, make_benchmark(cramped, items), 5, slop)
    assert_rows(result, brute_force(rows, items, 5, slop))


@pytest.mark.parametrize("slop", [0, 2])
def test_saved_index_supports_phrase_and_proximity_search(spark, tmp_path, slop):
    rows = small_vocabulary_rows(4, 15) + [
        (100, "a b c"),
        (101, "a x b c"),
        (102, "b a c"),
        (103, "c b a"),
    ]
    queries = [(n, text[: 3 * n]) for n, text in small_vocabulary_rows(5, 7)] + [
        (9, "a b c")
    ] * 2
    PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    result = index.search(
        spark.createDataFrame(queries, "query_id int, text string"), slop
    )
    expected = [
        (query_id, doc_id, *match)
        for query_id, query in set(queries)
        for doc_id, text in rows
        for match in matches(terms(text), terms(query), slop)
    ]
    assert_rows(result, expected)
    hand_computed = [(9, 100, 0, 2, 0), (9, 101, 0, 3, 1), (9, 102, 0, 2, 2)]
    assert_rows(result.filter("query_id = 9"), hand_computed[: slop + 1])


def test_index_segments_contain_all_postings_grouped_by_term(spark):
    rows = [(1, "b A, b"), (2, None)]
    index = PositionalIndex.build(documents(spark, rows, partitions=1))
    postings = [
        (row.term, row.position) for row in index.postings.collect() if row.term
    ]
    assert postings in ([("a", 1), ("b", 0), ("b", 2)], [("b", 0), ("b", 2), ("a", 1)])
    assert_rows(index.documents().drop("row"), [(1, 3), (2, 0)])


def test_empty_tables(spark):
    index, empty_index = (
        PositionalIndex.build(documents(spark, rows)) for rows in ([(1, "a b")], [])
    )
    assert_rows(
        find_contamination(index, make_benchmark(spark, [])), [(1, 2, 0, [], [])]
    )
    assert_rows(
        find_contamination(empty_index, make_benchmark(spark, [(1, "a b")])), []
    )


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs = documents(
        spark, [(1, "a leak here"), (2, "leak a"), (2, "leak a"), (None, "A leak")]
    )
    clean_docs = drop_contaminated(
        docs.selectExpr("*", "1 AS key"), make_benchmark(spark, [(1, "a leak")])
    )
    assert_rows(clean_docs.drop("key"), docs.filter("doc_id = 2"))


def test_job_sorts_item_ids_lexicographically(spark, tmp_path):
    documents(spark, [(1, "a b c"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_benchmark(spark, [(9, "a"), (10, "c")]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    ids_digest, empty_digest = (
        hashlib.sha256(ids).hexdigest() for ids in (b"10,9", b"")
    )
    expected = [(1, 3, 2, 2, ids_digest, True), (2, 0, 0, 0, empty_digest, False)]
    assert_rows(jobs.benchmark_leaks(spark, tmp_path), expected)


def test_job_matches_reference_sql_without_python_udfs(spark, medium_dir, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    result = jobs.benchmark_leaks(spark, medium_dir)
    assert_matches_sql(result, medium_dir, sql.BENCHMARK_LEAKS)
    assert 0 < result.filter("contaminated").count() < result.count() / 10
    assert plans and not any(
        node in " ".join(plans) for node in ("Python", "Arrow", "NestedLoop")
    )
