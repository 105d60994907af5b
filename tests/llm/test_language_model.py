import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlake.llm import jobs
from cohortlake.llm.language_model import score_documents
from cohortlake.llm.shards import SHARD_BYTES, Shards
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    lower_ascii,
    edge_case_rows,
    random_words,
    split_words,
)

START, END = " start", " end"


def extract_ngrams(text, order):
    tokens = [START, *split_words(lower_ascii(text)), END]
    return [tuple(tokens[max(i - order + 1, 0) : i + 1]) for i in range(1, len(tokens))]


class KneserNey:
    """In-memory reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for n in range(order, 1, -1):
            self.counts.update([ngram[1:] for ngram in self.counts if len(ngram) == n])
        self.mass, self.kinds = Counter(), Counter(ngram[:-1] for ngram in self.counts)
        for ngram, count in self.counts.items():
            self.mass[ngram[:-1]] += count
        self.seen = Counter((len(ngram), count) for ngram, count in self.counts.items())

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.kinds[()] + 1)
        backoff_prob = self.probability(ngram[1:])
        history = ngram[:-1]
        if not self.mass[history]:
            return backoff_prob
        n1 = self.seen[len(ngram), 1]
        n2 = self.seen[len(ngram), 2]
        discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.95)
        discounted = max(self.counts[ngram] - discount, 0)
        return (discounted + discount * self.kinds[history] * backoff_prob) / self.mass[
            history
        ]


def brute_force(rows, is_training, order):
    texts = [text for doc_id, text in rows if is_training(doc_id)]
    model = KneserNey(texts, order)
    unigrams = KneserNey(texts, 1).counts
    total = unigrams.total()
    for doc_id, text in rows:
        counts = [unigrams[ngram] for ngram in extract_ngrams(text, 1)]
        base_score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(unigrams) + 1))) for c in counts
        )
        score = sum(
            math.log10(model.probability(ngram))
            for ngram in extract_ngrams(text, order)
        )
        n_in_vocab = sum(count > 0 for count in counts)
        yield doc_id, not is_training(doc_id), len(
            counts
        ), n_in_vocab, total, base_score, score


def random_rows():
    rng = random.Random(4)
    return [
        (n, " ".join(random_words(rng, rng.randrange(300), vocabulary=5 + n)))
        for n in range(40)
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_including_edge_cases(cramped, order):
    rows = random_rows() + edge_case_rows()
    scores = score_documents(documents(cramped, rows), F.col("doc_id") % 3 != 0, order)
    assert_rows(
        scores, brute_force(rows, lambda doc_id: bool(doc_id and doc_id % 3), order)
    )


def test_scores_match_reference_with_relayed_shards(spark):
    session = spark.newSession()
    rows = random_rows() + [(50, None)]
    session.conf.set(SHARD_BYTES, "1000")
    docs = documents(session, rows)
    assert Shards.of(docs).relayed
    scores = score_documents(docs, F.col("doc_id") % 3 != 0)
    assert_rows(scores, brute_force(rows, lambda doc_id: doc_id % 3 != 0, 3))


@pytest.mark.parametrize(
    "history", [(START,), (START, "w1"), ("w1", "w2"), ("new", "w3")]
)
def test_reference_probabilities_sum_to_one(history):
    model = KneserNey([text for _, text in random_rows()], 3)
    unigrams = [ngram for ngram in model.counts if len(ngram) == 1] + [("unknown",)]
    assert sum(
        model.probability(history + unigram) for unigram in unigrams
    ) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_empty_training_set(spark, rows):
    scores = score_documents(documents(spark, rows), F.lit(False))
    assert_rows(scores, brute_force(rows, lambda _: False, 3))


def test_job_matches_reference(spark, small_dir, small_corpus):
    expected = brute_force(
        small_corpus, lambda n: zlib.crc32(str(n).encode()) % 10 != 0, 3
    )
    assert_rows(jobs.language_model_scores(spark, small_dir), expected)


def test_model_beats_unigram_baseline_on_held_out_texts(spark, medium_dir):
    held_out = jobs.language_model_scores(spark, medium_dir).filter("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
