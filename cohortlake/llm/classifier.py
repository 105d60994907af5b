"""A text classifier based on averaged subword embeddings.

Words, word bigrams and character n-grams are hashed into one embedding table. A text's embeddings
are mean-pooled and classified by a softmax layer (Joulin, Grave, Bojanowski and Mikolov,
"Bag of tricks for efficient text classification", 2017). Both layers are trained with stochastic
gradient descent: each task trains on one partition of the examples, and the weights are averaged.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_batches,
    to_list_array,
    concat_ranges,
    find_run_bounds,
)
from cohortlake.llm.words import Words, rolling_hashes
from cohortlake.scratch import materialize, releasing

_SLICE_BYTES = 1 << 17
_CHAR_GRAMS = range(3, 5)
_EXAMPLES_PER_TASK = 2000
_MIN_STEPS = 4000
_BLOCKS = 64
_WEIGHT_BLOCKS = "block long, weights binary"
# Sentinel hash for any word that repeats the previous word.
_DITTO = np.uint64(0)
# Number of zero vectors added to each mean to shrink very short texts towards the class priors.
_BLANK_FEATURES = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for classifier training.

    ``max_examples`` caps the number of labelled rows; larger inputs are sampled by id hash.
    Training runs ``averagings`` rounds of parameter averaging, with ``epochs`` epochs per round.
    The model has ``2 ** bucket_bits * dimensions`` embedding weights, regardless of corpus size.
    """

    max_examples: int = 12_000
    bucket_bits: int = 18
    dimensions: int = 8
    epochs: int = 2
    averagings: int = 2
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Hash bucket embeddings and softmax weights, with log priors in the last row of ``output``."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        classes: int = 2,
        training: TrainingConfig = TrainingConfig(),
    ) -> "SubwordClassifier":
        """Train a model to predict the ``label`` (0 to ``classes`` - 1) of a ``doc_id`` from text.

        Rows with a null id or a null or out-of-range label are ignored, null text is treated as
        empty, and examples are deduplicated. If an id has several texts, the lexicographically
        smallest is used. With no examples, all classes are equally likely. The result is
        deterministic and independent of row order and partitioning.
        """
        spark = docs.sparkSession
        rng = np.random.default_rng(training.seed)
        weights = (
            rng.standard_normal((training.dimensions, classes))
            / training.dimensions**0.5
        )
        model = cls(
            np.zeros((2**training.bucket_bits, training.dimensions), np.float32),
            np.vstack([weights, np.zeros(classes)]).astype(np.float32),
        )
        with releasing(spark):
            sample = materialize(_sample_examples(docs, labels, classes, training))
            num_tasks = math.ceil(sample.count() / _EXAMPLES_PER_TASK)
            for round_index in range(training.averagings if num_tasks else 0):
                model = model._train_and_average(
                    sample, num_tasks, training, round_index
                )
        return model

    def _train_and_average(
        self, sample: DataFrame, num_tasks: int, training: TrainingConfig, done: int
    ) -> "SubwordClassifier":
        broadcast_layers = sample.sparkSession.sparkContext.broadcast(
            (self.embeddings, self.output)
        )

        def train_partition(examples: pa.Table) -> pa.Table:
            layers = [layer.copy() for layer in broadcast_layers.value]
            _run_gradient_descent(*layers, examples.sort_by("draw"), training, done)
            flat_weights = np.append(*layers)
            blocks = [
                block.tobytes() for block in np.array_split(flat_weights, _BLOCKS)
            ]
            return pa.table({"block": np.arange(_BLOCKS), "weights": blocks})

        def average_weights(task_blocks: pa.Table) -> pa.Table:
            serialized = sorted(task_blocks["weights"].to_pylist())
            mean = np.mean(
                [np.frombuffer(data, np.float32) for data in serialized], axis=0
            )
            return pa.table(
                {"block": task_blocks["block"][:1], "weights": [mean.tobytes()]}
            )

        assigned = sample.withColumn(
            "task", F.pmod("draw", F.lit(num_tasks)).cast("int")
        )
        by_task = assigned.repartitionById(num_tasks, "task").groupBy("task")
        trained = by_task.applyInArrow(train_partition, _WEIGHT_BLOCKS)
        blocks = (
            trained.groupBy("block")
            .applyInArrow(average_weights, _WEIGHT_BLOCKS)
            .collect()
        )
        broadcast_layers.unpersist()
        flat_weights = np.frombuffer(
            b"".join(weights for _, weights in sorted(blocks)), np.float32
        )
        embeddings, output = np.split(flat_weights, [self.embeddings.size])
        return SubwordClassifier(
            embeddings.reshape(self.embeddings.shape), output.reshape(self.output.shape)
        )

    def probabilities(self, spark: SparkSession, text: Column) -> Column:
        """Return a column of class probabilities, computed without truncating the text.

        Null or empty text gets the class priors. No other column is read, so duplicate rows get
        identical scores. Empty input produces an empty result.
        """
        # Mean pooling and the output layer are both linear, so precompute the logits per bucket.
        broadcast_logits = spark.sparkContext.broadcast(
            (self.embeddings @ self.output[:-1]).T.copy()
        )
        biases = self.output[-1]

        @F.arrow_udf("array<double>")
        def predict(texts: pa.Array) -> pa.Array:
            batches = slice_batches(
                [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
            )
            logits = [
                _mean_logits(broadcast_logits.value, _get_texts(batch))
                for batch in batches
            ]
            probs = _softmax(np.vstack([np.empty((0, len(biases))), *logits]) + biases)
            return to_list_array(probs.ravel(), np.arange(len(texts) + 1) * len(biases))

        # Mark as nondeterministic so Spark can't push this expensive UDF below the repartition.
        return predict.asNondeterministic()(text.cast("binary"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new Parquet table."""
        layers = {"embeddings": self.embeddings, "output": self.output}
        rows = [
            (name, layer.shape[1], layer.tobytes()) for name, layer in layers.items()
        ]
        spark.createDataFrame(
            rows, "layer string, width int, weights binary"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SubwordClassifier":
        """Load a model written by :meth:`save`."""
        rows = spark.read.parquet(path).collect()
        return cls(
            **{
                name: np.frombuffer(data, np.float32).reshape(-1, width)
                for name, width, data in rows
            }
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, classes: int, training: TrainingConfig
) -> DataFrame:
    """Return the texts and labels of the labelled documents with the smallest id hashes."""
    labels = labels.select("doc_id", F.col("label").cast("int"))
    labels = labels.filter(F.col("label").between(0, classes - 1))
    matched_labels = labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    id_hash = F.xxhash64(F.lit(training.seed), "doc_id")
    sampled_labels = materialize(
        matched_labels.orderBy(id_hash, "label").limit(training.max_examples)
    )
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    sampled_docs = docs.select("doc_id", text).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = (
        sampled_docs.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )
    return examples.distinct().withColumn("draw", F.xxhash64("text", "label"))


def _get_texts(rows: pa.RecordBatch) -> list[bytes]:
    return rows["text"].fill_null(b"").to_pylist()


def _extract_features(
    texts: Sequence[bytes], num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hash buckets of all occurrences, one feature type at a time."""
    shift = 65 - num_buckets.bit_length()
    words = Words(texts)
    starts = words.window_starts(2)
    repeats = starts[words.hashes[starts] == words.hashes[starts + 1]] + 1
    hashes = words.hashes.copy()
    data = np.frombuffer(words.data, np.uint8).copy()
    hashes[repeats] = _DITTO
    data[concat_ranges(words.begin[repeats], (words.end - words.begin)[repeats])] = ord(
        " "
    )
    yield words.text_of, (hashes >> shift).view(np.int64)
    yield words.text_of[starts], (rolling_hashes(hashes, 2)[starts] >> shift).view(
        np.int64
    )

    # Whitespace marks word boundaries: it may start or end an n-gram, but not appear inside one.
    padded = [
        str(data[start - 1 : end], "utf-8", "replace")
        for start, end in pairwise(words.text_begin)
    ]
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_ids = np.repeat(np.arange(len(texts)), [len(text) for text in padded])
    is_word_char = chars > 32
    ngram_hashes = (chars[:-1] * GOLDEN_RATIO_64 + chars[1:]) * GOLDEN_RATIO_64
    is_valid = np.ones(len(chars) - 1, bool)
    for size in _CHAR_GRAMS:
        ngram_hashes = (ngram_hashes[:-1] + chars[size - 1 :]) * GOLDEN_RATIO_64
        is_valid = is_valid[:-1] & is_word_char[size - 2 : -1]
        positions = np.flatnonzero(is_valid)
        yield text_ids[positions], (ngram_hashes[positions] >> shift).view(np.int64)


def _mean_logits(logits: np.ndarray, texts: Sequence[bytes]) -> np.ndarray:
    sums = np.zeros((len(texts), len(logits)))
    counts = np.zeros(len(texts))
    for text_ids, buckets in _extract_features(texts, logits.shape[1]):
        bounds = find_run_bounds(text_ids)
        unique_ids = text_ids[bounds[:-1]]
        counts[unique_ids] += np.diff(bounds)
        for label, class_logits in enumerate(logits):
            sums[unique_ids, label] += np.add.reduceat(
                class_logits[buckets], bounds[:-1], dtype=np.float64
            )
    return sums / (counts + _BLANK_FEATURES)[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _build_feature_bags(
    examples: pa.Table, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their smoothed relative frequencies."""
    for batch in slice_batches(examples.to_batches(), "text", _SLICE_BYTES):
        key_arrays = [
            text_ids * num_buckets + buckets
            for text_ids, buckets in _extract_features(_get_texts(batch), num_buckets)
        ]
        keys = np.sort(np.concatenate(key_arrays))
        bounds = find_run_bounds(keys)
        keys = keys[bounds[:-1]]
        counts = np.diff(bounds).astype(np.float32)
        for start, end in pairwise(
            np.searchsorted(keys, np.arange(len(batch) + 1) * num_buckets)
        ):
            frequencies = counts[start:end] / (
                counts[start:end].sum() + _BLANK_FEATURES
            )
            yield (keys[start:end] % num_buckets).astype(np.int32), frequencies


def _run_gradient_descent(
    embeddings: np.ndarray,
    output: np.ndarray,
    examples: pa.Table,
    training: TrainingConfig,
    done: int,
) -> None:
    """Update both layers in place with SGD on one task's examples.

    The learning rate decays linearly to zero across all rounds, of which ``done`` are complete.
    """
    bags = list(_build_feature_bags(examples, len(embeddings)))
    labels = examples["label"].to_pylist()
    weights, log_priors = output[:-1], output[-1]
    log_priors[:] = np.log(
        (np.bincount(labels, minlength=len(log_priors)) + 1) / len(labels)
    )
    rng = np.random.default_rng([training.seed, done])
    epochs = max(training.epochs, round(_MIN_STEPS / len(bags)))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(epochs)]
    )
    for step, index in enumerate(shuffled_indices):
        lr = training.learning_rate * (
            1 - (done + step / len(shuffled_indices)) / training.averagings
        )
        buckets, frequencies = bags[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ weights + log_priors)
        error[labels[index]] -= 1
        # Normalize the update so the mean embedding's step size is independent of text length.
        update = weights @ error * (lr / (frequencies @ frequencies or 1))
        embeddings[buckets] = vectors - np.outer(frequencies, update)
        weights -= np.outer(hidden, error * (lr / (1 + hidden @ hidden)))
