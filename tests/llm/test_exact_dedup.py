import hashlib
from collections import defaultdict

import pytest

from cohortlake.llm import sql
from cohortlake.llm.cli import main
from cohortlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_matches_sql,
    documents,
    lower_ascii,
    edge_case_rows,
)

ROWS = [
    (n, ["Hot copy", "hot COPY", f"text {n % 40}"][n % 3]) for n in range(300)
] + edge_case_rows()


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lower_ascii(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = max((n for n in ids if n is not None), default=None)
        digest = hashlib.sha256(text.encode()).digest()
        yield from ((n, canonical_id, len(ids), n == canonical_id, digest) for n in ids)


@pytest.mark.parametrize(
    "rows", [ROWS, [], [(None, "alone")]], ids=["odd", "empty", "no id"]
)
def test_duplicate_groups_match_brute_force(any_session, rows):
    assert_rows(
        find_exact_duplicates(documents(any_session, rows, partitions=7)),
        brute_force(rows),
    )


def test_hash_collisions_do_not_merge_different_texts(cramped):
    duplicates = find_exact_duplicates(
        documents(cramped, ROWS, partitions=7), digest=lambda _: b"same"
    )
    assert_rows(duplicates.drop("digest"), [row[:-1] for row in brute_force(ROWS)])


def test_keeps_one_full_row_per_text(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (3, None), (4, ""), (5, "a "), (None, "b")]
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in [(2, "A"), (4, ""), (5, "a "), (None, "b")]
    ]
    assert_rows(drop_exact_duplicates(documents(spark, rows)), expected)


def test_cli_job_matches_reference_sql(spark, medium_dir, tmp_path):
    main(["exact_copies", f"--source={medium_dir}", f"--output={tmp_path}/copies"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/copies"), medium_dir, sql.EXACT_DUPLICATES
    )


def test_keeps_one_row_per_text_with_duplicate_or_null_ids(any_session):
    rows = [
        (1, "a"),
        (1, "b"),
        (2, "B"),
        (None, "b"),
        (None, "c"),
        (None, "C"),
        (None, "d"),
    ]
    rows += [(3, "e"), (3, "E"), (4, None), (4, "")]
    docs = documents(any_session, rows).selectExpr("*", "1 AS Identity")
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    result = deduplicated.selectExpr("doc_id", "lower(coalesce(text, '')) AS text")
    assert_rows(
        result, [(1, "a"), (2, "b"), (None, "c"), (None, "d"), (3, "e"), (4, "")]
    )
