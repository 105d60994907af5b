import hashlib
import math
import random

import numpy as np
import pytest

from cohortlake.llm import jobs, sql, substring_dedup
from cohortlake.llm.shards import Shards
from cohortlake.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_rows, sort_rows, to_records
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_matches_sql,
    documents,
    edge_case_rows,
    random_words,
    split_words,
)


def brute_force(rows, window):
    def ngrams(words):
        return [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]

    docs = [(i, math.inf if i is None else i, split_words(text)) for i, text in rows]
    min_rank = {}
    for _, rank, words in docs:
        for ngram in ngrams(words):
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    for doc_id, rank, words in docs:
        starts = [
            pos for pos, ngram in enumerate(ngrams(words)) if min_rank[ngram] < rank
        ]
        removed = {pos + offset for pos in starts for offset in range(window)}
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), deduped_text


def run_dedup(docs, window):
    return sort_rows(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            " ".join(split_words(row["text"])),
        )
        for row in to_records(remove_repeated_passages(docs, window))
    )


@pytest.mark.parametrize("window", [1, 4, 13])
def test_matches_brute_force_for_all_alignments_and_edge_cases(cramped, window):
    rng = random.Random(window)
    source = random_words(rng, 200)
    texts = [source] + [
        random_words(rng, rng.randrange(60), vocabulary=2) for _ in range(40)
    ]
    for start in range(15):
        for length in (12, 13, 14, 60):
            texts.append(
                random_words(rng, rng.randrange(9))
                + source[start:][:length]
                + random_words(rng, start)
            )
    rows = (
        list(zip(rng.sample(range(500), len(texts)), map(" ".join, texts)))
        + edge_case_rows()
    )
    assert run_dedup(documents(cramped, rows), window) == sort_rows(
        brute_force(rows, window)
    )


def test_relayed_shards_match_brute_force(relaying):
    rng = random.Random(0)
    source = random_words(rng, 300)
    texts = [
        random_words(rng, 20) + source[rng.randrange(280) :][: rng.randrange(30)]
        for _ in range(90)
    ]
    rows = [*enumerate(map(" ".join, texts)), (100, None)]
    docs = documents(relaying, rows)
    assert Shards.of(docs).relayed
    assert run_dedup(docs, 13) == sort_rows(brute_force(rows, 13))


def test_reports_spans_and_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\n\na  b\tc y\nb c d\n"),
        (3, "q r s q r s "),
        (4, None),
    ]
    deduped = remove_repeated_passages(
        documents(spark, rows).selectExpr("*", "0 AS spans"), 3
    )
    expected = [
        (1, "a b c d", 4, 0, [], []),
        (2, " x\n\ny", 8, 6, [[1, 4], [5, 8]], [1]),
    ]
    expected += [(3, "q r s q r s ", 6, 0, [], []), (4, None, 0, 0, [], [])]
    assert deduped.columns[2:] == [
        "n_words",
        "n_removed",
        "spans",
        "source_ids",
        *CONFLICTING_COLUMNS,
    ]
    assert_rows(deduped, [(*row, *CONFLICTING_COLUMNS) for row in expected])


def test_hash_collisions_do_not_remove_distinct_passages(spark, monkeypatch):
    monkeypatch.setattr(
        substring_dedup, "rolling_hashes", lambda words, _: np.zeros_like(words)
    )
    rows = [(1, "a b c"), (2, "x y z"), (3, "a b c")]
    assert run_dedup(documents(spark, rows), 3) == sort_rows(brute_force(rows, 3))


def test_empty_table(spark):
    assert run_dedup(documents(spark, []), 13) == []


def test_job_hashes_deduplicated_text(spark, tmp_path, small_corpus):
    rows = small_corpus + edge_case_rows()
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in brute_force(rows, 13)
    ]
    assert_rows(jobs.repeated_passages(spark, tmp_path), expected)


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        jobs.repeated_passages(spark, small_dir), small_dir, sql.REPEATED_PASSAGES
    )
