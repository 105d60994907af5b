"""Score texts with a Kneser-Ney n-gram model, implemented as a weighted backoff automaton.

Every n-gram in the training texts is counted, without pruning. The full automaton is therefore as
large as the corpus and is never collected. Counts are exchanged one order at a time, from highest
to lowest, and each shard then builds only the states and arcs reachable from its own texts.
N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.arrays import Groups, concat_ranges
from cohortlake.llm.automaton import BackoffAutomaton, NGrams
from cohortlake.llm.shards import Shard, Shards, unpack_messages
from cohortlake.llm.words import Words, rolling_hashes
from cohortlake.operators.relational import union_by_name
from cohortlake.scratch import releasing

_END_TOKEN = np.uint64(1)
_DISCOUNT_LIMITS = (0.1, 0.95)
_RESULT_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3, base_smoothing: float = 0.1
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Tokens are the words with A-Z lowercased, followed by an end token. Returns one row per input
    row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (the log10 probability of the text) and ``base_score`` (the same
    under a unigram model with additive smoothing of ``base_smoothing``). All out-of-vocabulary
    words map to a single unknown word.

    A null or empty text consists of only the end token; long texts are not truncated. Rows where
    ``is_training`` is null are held out. Duplicate rows are counted and scored separately; ids,
    including nulls, are only passed through. With no training rows, every token is unknown and
    scores 0. Empty input returns an empty result.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    held_out = ~F.coalesce(is_training, F.lit(False))
    shards = Shards.of(docs.select("doc_id", "text", held_out.alias("held_out")))
    counts: list[DataFrame] = []
    with releasing(docs.sparkSession) as keep:
        for n in range(order, 0, -1):
            count_fn = partial(_count_ngrams, n=n, order=order)
            counts.append(
                keep(shards.exchange(str(n), count_fn, _sum_ngram_counts, counts[-1:]))
            )
        totals = _Totals.of(union_by_name(counts), order)
    return shards.apply(
        partial(_score_shard, totals=totals, smoothing=base_smoothing),
        _RESULT_SCHEMA,
        counts,
    )


class _TokenStream:
    """A shard's concatenated tokens; each text's end token is also the next text's start token."""

    def __init__(self, shard: Shard):
        words = Words([text.lower() for text in shard.texts])
        self.hashes = np.insert(words.hashes, words.bounds, _END_TOKEN)
        self.counts = words.counts + 1
        self.first = words.bounds[:-1] + np.arange(len(self.counts)) + 1
        self.history = np.append(0, concat_ranges(1, self.counts))
        is_training = ~shard.rows["held_out"].to_numpy()
        self.is_training = np.append(False, np.repeat(is_training, self.counts))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first)


class _NgramOccurrences:
    """Index of the distinct n-grams in a token stream.

    ``at[i]`` is the n-gram ending at token ``i``, and ``end[g]`` is the end position of one
    occurrence of n-gram ``g``.
    """

    def __init__(self, tokens: _TokenStream, n: int):
        if n <= 2:
            groups = Groups(
                rolling_hashes(tokens.hashes, n) if n > 1 else tokens.hashes
            )
            self.end = groups.sample + (n - 1)
            self.at = np.append(np.full(n - 1, -1), groups.of)
        else:
            ends = np.flatnonzero(tokens.history >= n - 1)
            groups = Groups(rolling_hashes(tokens.hashes, n)[ends - (n - 1)])
            self.end = ends[groups.sample]
            self.at = np.full(len(tokens.hashes), -1)
            self.at[ends] = groups.of
        self.keys = groups.keys

    def count(self, positions: np.ndarray) -> np.ndarray:
        return np.bincount(self.at[positions], minlength=len(self.keys))


def _count_ngrams(shard: Shard, n: int, order: int) -> list[np.ndarray]:
    """Compute the shard's partial count, successor mass and successor count for each n-gram.

    Lower orders use continuation counts (the number of distinct preceding words), except for
    n-grams that start a text. Each higher-order n-gram is reported only by the shard that owns it,
    to avoid double counting. Unigrams also get their raw frequency.
    """
    tokens = _TokenStream(shard)
    grams = _NgramOccurrences(tokens, n)
    if n == order:
        columns = [grams.count(tokens.is_training & (tokens.history >= n - 1))]
    else:
        is_owned, higher_order_counts, *_ = shard.answers(str(n + 1)) or np.empty(
            (2, 0), np.int64
        )
        owned = np.flatnonzero(is_owned > 0)
        ends = _NgramOccurrences(tokens, n + 1).end[owned]
        prefixes = grams.at[ends - 1]
        starts_text = tokens.is_training & (tokens.history == n - 1)
        columns = [
            grams.count(np.append(ends, np.flatnonzero(starts_text))),
            np.bincount(prefixes, higher_order_counts[owned], len(grams.keys)).astype(
                np.int64
            ),
            np.bincount(prefixes, minlength=len(grams.keys)),
        ]
    return [
        grams.keys,
        *columns,
        *([grams.count(tokens.is_training)] if n == 1 else []),
    ]


def _sum_ngram_counts(grams: Groups, *columns: np.ndarray) -> list[np.ndarray]:
    sums = [grams.sum(values)[grams.of] for values in columns]
    request_idx = np.arange(len(grams.of))
    return [(grams.min(request_idx)[grams.of] == request_idx) & (sums[0] > 0), *sums]


@dataclass(frozen=True)
class _Totals:
    """Global model statistics needed by every shard."""

    discounts: tuple[float, ...]
    vocabulary: int
    unigram_mass: int
    tokens: int

    @classmethod
    def of(cls, counts: DataFrame, order: int) -> "_Totals":
        schema = "n int, once long, twice long, distinct long, mass long, tokens long"
        required_columns = F.expr("if(topic = '1', columns, slice(columns, 1, 2))")
        sums = counts.withColumn("columns", required_columns).mapInArrow(
            _summarize, schema
        )
        sums = sums.groupBy("n").sum().drop("sum(n)")
        stats = {n: [0] * 5 for n in range(1, order + 1)} | {
            r[0]: r[1:] for r in sums.collect()
        }
        # Estimate discounts from the n-grams seen once and twice (Ney, Essen and Kneser, 1994).
        estimates = [n1 / max(n1 + 2 * n2, 1) for n1, n2, *_ in stats.values()]
        return cls(tuple(np.clip(estimates, *_DISCOUNT_LIMITS)), *stats[1][2:])


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for messages in (
        chunk for batch in batches for chunk in pa.table(batch).to_batches(64)
    ):
        for topic in messages["topic"].unique().to_pylist():
            topic_messages = messages.filter(messages["topic"].to_numpy(False) == topic)
            is_owned, *columns = unpack_messages(pa.table(topic_messages))
            count = columns[0] * is_owned
            counts_of_counts = [
                np.count_nonzero(count == frequency) for frequency in (1, 2)
            ]
            partial_sums = [
                *counts_of_counts,
                is_owned.sum(),
                count.sum(),
                columns[-1] @ is_owned,
            ]
            sums[topic] = sums.get(topic, 0) + np.array(partial_sums)
    for topic, values in sums.items():
        columns = [np.array([int(topic)], np.int32), *values.reshape(-1, 1)]
        yield pa.record_batch(
            columns, ["n", "once", "twice", "distinct", "mass", "tokens"]
        )


def _build_automaton(
    shard: Shard, tokens: _TokenStream, unigrams: _NgramOccurrences, totals: _Totals
):
    def iter_orders() -> Iterator[NGrams]:
        lower_order = None
        for n in range(1, len(totals.discounts) + 1):
            grams = unigrams if n == 1 else _NgramOccurrences(tokens, n)
            _, count, *rest = shard.answers(str(n)) or np.empty((4, 0), np.int64)
            mass, successors = rest[:2] if n < len(totals.discounts) else (None, None)
            root = np.zeros(len(count), np.int32)
            yield NGrams(
                label=unigrams.at[grams.end],
                prefix=lower_order.at[grams.end - 1] if lower_order else root,
                suffix=lower_order.at[grams.end] if lower_order else root,
                count=count,
                mass=mass,
                successors=successors,
            )
            lower_order = grams

    return BackoffAutomaton(
        iter_orders(), totals.discounts, totals.vocabulary, totals.unigram_mass
    )


def _score_shard(shard: Shard, totals: _Totals, smoothing: float) -> pa.Table:
    tokens = _TokenStream(shard)
    unigrams = _NgramOccurrences(tokens, 1)
    log_probabilities = _build_automaton(shard, tokens, unigrams, totals).traverse(
        unigrams.at
    )
    frequency = shard.answers("1")[-1]
    base_scores = np.log10(
        (frequency + smoothing) / (totals.tokens + smoothing * (totals.vocabulary + 1))
    )
    return pa.table(
        {
            "doc_id": shard.rows["doc_id"],
            "held_out": shard.rows["held_out"],
            "n_tokens": tokens.counts,
            "n_known": tokens.per_text((frequency > 0).astype(np.int64)[unigrams.at]),
            "train_tokens": np.full(len(tokens.counts), totals.tokens),
            "base_score": tokens.per_text(base_scores[unigrams.at]),
            "score": tokens.per_text(log_probabilities),
        }
    )
