import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlake.llm import classifier, jobs
from cohortlake.llm.classifier import SubwordClassifier, TrainingConfig
from tests.compare import to_records
from tests.llm.corpora import documents, edge_case_rows, split_words

SMALL_TRAINING_CONFIG = TrainingConfig(bucket_bits=12)
ENDINGS = ["ung", "tion", "mente"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def chances(model, docs):
    scored = docs.select(
        "doc_id", model.probabilities(docs.sparkSession, F.col("text"))
    )
    return scored.collect()


TEXTS = [
    "the cat sat on the mat",
    "that cat\tcat  cat chatters",
    "",
    "é 漢字😀漢字",
    "the cat",
]


def reference_features(text):
    """Return words, word bigrams, and character 3- and 4-grams of whitespace-padded words."""
    tokens = split_words(text)
    words = [
        None if word == previous else word
        for previous, word in zip([None, *tokens], tokens)
    ]
    padded_tokens = re.findall(r"(?=(\s\S+\s))", f" {text} ")
    padded_words = [
        token for token, word in zip(padded_tokens, words, strict=True) if word
    ]
    ngrams = [
        [w[i : i + n] for w in padded_words for i in range(len(w) - n + 1)]
        for n in (3, 4)
    ]
    return [words, list(zip(words, words[1:])), *ngrams]


def feature_buckets(text, n_buckets):
    return [
        n
        for _, ids in classifier._extract_features([text.encode()], n_buckets)
        for n in ids
    ]


def reference_forward_pass(embeddings, output, text):
    vectors = [embeddings[bucket] for bucket in feature_buckets(text, len(embeddings))]
    hidden = sum(vectors, np.zeros(embeddings.shape[1])) / (len(vectors) + 100)
    exp_logits = [
        np.exp(hidden @ output[:-1, n] + output[-1, n]) for n in range(output.shape[1])
    ]
    return hidden, np.array(exp_logits) / sum(exp_logits)


def random_layers():
    rng = np.random.default_rng(0)
    return [
        (3 * rng.standard_normal(shape)).astype(np.float32)
        for shape in ((64, 4), (5, 3))
    ]


def test_reference_features_map_one_to_one_to_hash_buckets():
    hashed = classifier._extract_features([text.encode() for text in TEXTS], 2**40)
    for kind, (doc_indices, buckets) in enumerate(hashed):
        expected = [
            (n, f)
            for n, text in enumerate(TEXTS)
            for f in reference_features(text)[kind]
        ]
        features = [feature for _, feature in expected]
        assert doc_indices.tolist() == [n for n, _ in expected]
        assert (
            len(set(zip(features, buckets))) == len(set(features)) == len(set(buckets))
        )


def test_scores_are_softmax_of_mean_embedding(spark):
    layers = random_layers()
    for n, actual in chances(
        SubwordClassifier(*layers), documents(spark, list(enumerate(TEXTS)))
    ):
        assert actual == pytest.approx(
            reference_forward_pass(*layers, TEXTS[n])[1], abs=1e-5
        )


def test_training_step_matches_numerical_log_loss_gradient(monkeypatch):
    monkeypatch.setattr(classifier, "_MIN_STEPS", 1)
    before = [layer.astype(np.float64) for layer in random_layers()]
    after = random_layers()
    example = pa.table({"text": [TEXTS[0].encode()], "label": [2]})
    classifier._run_gradient_descent(
        *after, example, TrainingConfig(epochs=1, learning_rate=0.5), done=0
    )
    before[1][-1] = np.log([1, 1, 2])

    def compute_loss(layer, index, delta):
        perturbed = [weights.copy() for weights in before]
        perturbed[layer][index] += delta
        return -np.log(reference_forward_pass(*perturbed, TEXTS[0])[1][2])

    counts = np.array(list(Counter(feature_buckets(TEXTS[0], 64)).values()))
    hidden = reference_forward_pass(*before, TEXTS[0])[0]
    rates = [
        0.5 / ((counts / (counts.sum() + 100)) ** 2).sum(),
        0.5 / (1 + hidden @ hidden),
    ]
    for layer, shape in enumerate([(64, 4), (4, 3)]):
        for index in np.ndindex(shape):
            gradient = (
                compute_loss(layer, index, 1e-5) - compute_loss(layer, index, -1e-5)
            ) / 2e-5
            expected = before[layer][index] - rates[layer] * gradient
            assert after[layer][index] == pytest.approx(expected, abs=1e-3)


def test_unseen_words_are_classified_by_their_subwords(spark, tmp_path):
    rows = [(n, f"k{n}{ENDINGS[n % 3]} m{n}{ENDINGS[n % 3]}") for n in range(120)]
    labels = make_labels_df(spark, [(n, n % 3) for n in range(90)])
    model = SubwordClassifier.fit(
        documents(spark, rows), labels, 3, SMALL_TRAINING_CONFIG
    )
    assert all(
        np.argmax(p) == n % 3 for n, p in chances(model, documents(spark, rows[90:]))
    )

    model.save(spark, str(tmp_path / "model"))
    retrained = SubwordClassifier.fit(
        documents(spark, rows[::-1] * 2, 5), labels, 3, SMALL_TRAINING_CONFIG
    )
    loaded = SubwordClassifier.load(spark, str(tmp_path / "model"))
    assert np.array_equal(loaded.embeddings, retrained.embeddings)
    assert np.array_equal(loaded.output, retrained.output)


def test_trains_on_and_scores_edge_case_rows(spark):
    rows = edge_case_rows()
    labels = make_labels_df(
        spark, [(n, [0, 1, None, 7][i % 4]) for i, (n, _) in enumerate(rows)]
    )
    docs = documents(spark, rows)
    scored = chances(
        SubwordClassifier.fit(docs, labels, training=SMALL_TRAINING_CONFIG), docs
    )
    assert len(scored) == len(rows)
    assert all(sum(p) == pytest.approx(1) and min(p) >= 0 for _, p in scored)


def test_empty_training_set_gives_uniform_probabilities(spark):
    empty_docs = documents(spark, [])
    model = SubwordClassifier.fit(
        empty_docs, make_labels_df(spark, [(1, 1)]), training=SMALL_TRAINING_CONFIG
    )
    assert chances(model, documents(spark, [(1, "a")])) == [(1, [0.5, 0.5])]
    assert chances(model, empty_docs) == []


def test_job_is_accurate_on_held_out_labels(spark, medium_dir):
    scores = jobs.quality_scores(spark, medium_dir).filter("held_out")
    rows = to_records(
        scores.join(jobs.read_table(spark, medium_dir, "labels"), "doc_id")
    )
    for label in (0, 1):
        assert (
            np.mean([r["predicted"] == label for r in rows if r["quality"] == label])
            >= 0.95
        )


def test_skewed_doc_id_does_not_dominate_or_inflate_training_sample(spark):
    rows = [(1, "aung"), (2, "btion")]
    labels = [(1, 0), (2, 1)]
    config = TrainingConfig(max_examples=2, bucket_bits=12, averagings=1)
    baseline_model = SubwordClassifier.fit(
        documents(spark, rows), make_labels_df(spark, labels), 2, config
    )
    skewed_docs = documents(spark, rows + [(1, f"z{n}") for n in range(50)])
    skewed_model = SubwordClassifier.fit(
        skewed_docs, make_labels_df(spark, labels * 20), 2, config
    )
    assert np.array_equal(baseline_model.embeddings, skewed_model.embeddings)
