import random
import re
from collections import Counter

import pytest

from cohortlake.llm import frequent_phrases as mining
from cohortlake.llm import jobs, sql
from cohortlake.llm.collocations import mine_collocations, rank_collocations
from cohortlake.llm.frequent_phrases import SamplingConfig, find_frequent_phrases
from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_matches_sql,
    lower_ascii,
    edge_case_rows,
    random_words,
)


def make_corpus(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    return docs.selectExpr(
        "*", "NULL AS doc_id", "1 AS phrase", "2 AS count", "3 AS rank"
    )


def count_ngrams(rows, min_count, max_words=4):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return {key: count for key, count in counts.items() if count >= min_count}


def brute_force(counts):
    ranked = {lang: [] for lang, _ in counts}
    for (lang, phrase), count in counts.items():
        words, splits = phrase.split(" "), []
        for k in range(1, len(words)):
            left, right = (
                counts[lang, " ".join(part)] for part in (words[:k], words[k:])
            )
            splits.append((2_000_000 * count // (left + right), k, left, right))
        is_nested = any(
            other_lang == lang
            and longer != phrase
            and f" {phrase} " in f" {longer} "
            and 5 * longer_count >= 4 * count
            for (other_lang, longer), longer_count in counts.items()
        )
        if splits and not is_nested:
            score, _, left, right = min(splits)
            ranked[lang].append((phrase, count, left, right, counts[lang, ""], score))
    for lang, rows in ranked.items():
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows, start=1))


def random_phrase_rows(seed, count=60):
    """Generate (lang, text) rows with common phrases, every separator and separator lookalikes."""
    rng = random.Random(seed)
    phrases = [
        "New York",
        "new york city hall",
        "É é",
        "a\xa0b c",
        "😀 \uffff",
        "😀 😀",
        "x\x00y z",
    ]
    separators = [*"      \t.,;:!?\n\v\f\r", "  ", "-"]
    rows = []
    for _ in range(count):
        parts = rng.choices(
            phrases + random_words(rng, 20, vocabulary=12), k=rng.randrange(80)
        )
        text = "".join(
            part + (rng.choice(separators) if rng.random() < 0.4 else " ")
            for part in parts
        )
        rows.append((rng.choice(["en", "en", "fr", None, "und", ""]), text))
    return rows


@pytest.mark.parametrize(
    "sampling",
    [
        SamplingConfig(),
        SamplingConfig(share=0),
        SamplingConfig(share=1),
        SamplingConfig(share=0.5, filter_bytes=64),
    ],
    ids=["usual", "no sample", "whole corpus", "crowded filters"],
)
def test_counts_are_exact_for_any_sampling_config(spark, sampling):
    rows = random_phrase_rows(0)
    result = find_frequent_phrases(make_corpus(spark, rows), 5, 4, sampling)
    assert_rows(
        result.counts, [(*key, count) for key, count in count_ngrams(rows, 5).items()]
    )
    assert result.failures[-1] == 0
    if sampling.share in (0, 1):
        assert len(result.failures) == (1 if sampling.share else 4)


def test_single_pass_counts_only_candidates_and_negative_border(spark):
    sample = make_corpus(spark, [("en", "a b. a b. c. c")]).selectExpr(
        "lang", "binary(text) text"
    )
    texts = make_corpus(spark, [("en", "a b c d. a b")]).selectExpr(
        "lang", "binary(text) text"
    )
    filters = mining._propose(sample, 2, 3, SamplingConfig(share=1, lowering=1))
    counts = mining._count_candidates(texts, filters, 0, 3, 2).drop("lang")
    candidates = {"": 6, "a": 2, "b": 2, "c": 1, "a b": 2}
    border = {"d": 1, "b c": 1}
    assert_rows(
        counts, [(key, key in border, n) for key, n in (candidates | border).items()]
    )


def test_collocations_match_brute_force_with_edge_cases(spark):
    rows = (
        random_phrase_rows(1)
        + [("xx", text) for _, text in edge_case_rows()]
        + [("yy", "la " * 3000)]
    )
    rows += [("zz", "said twice")] * 30 + [("few", "too few")]
    result = mine_collocations(make_corpus(spark, rows), min_count=19)
    assert_rows(result, brute_force(count_ngrams(rows, 19)))


def test_skewed_words_and_languages_are_split_across_tasks(cramped):
    rows = random_phrase_rows(2)
    result = mine_collocations(make_corpus(cramped, rows), min_count=3, max_words=3)
    assert_rows(result, brute_force(count_ngrams(rows, 3, max_words=3)))


def test_ranking_handles_large_counts_ties_and_nesting_threshold(spark):
    large_count = 2**62
    counts = {
        "": large_count + 9,
        "a": large_count,
        "b": large_count + 1,
        "a b": large_count - 1,
    }
    # The two splits of "p q r" have different scores that tie after flooring.
    counts |= {
        "p": 10**9,
        "q": 10**9,
        "r": 10**9 + 5,
        "p q": 100,
        "q r": 101,
        "p q r": 80,
    }
    counts = {("en", phrase): count for phrase, count in counts.items()}
    rows = [(*key, count) for key, count in counts.items()]
    result = rank_collocations(
        spark.createDataFrame(rows, "lang string, phrase string, count long")
    )
    assert_rows(result, brute_force(counts))
    hand_computed = [
        (1, "a b", large_count, 999_999),
        (2, "q r", 10**9, 0),
        (3, "p q r", 10**9, 0),
    ]
    assert_rows(result.select("rank", "phrase", "left_count", "score"), hand_computed)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " . ")]])
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert_rows(mine_collocations(make_corpus(spark, rows)), [])


def test_job_matches_reference_sql(spark, medium_dir):
    result = jobs.top_collocations(spark, medium_dir)
    assert_matches_sql(result, medium_dir, sql.TOP_COLLOCATIONS)
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
