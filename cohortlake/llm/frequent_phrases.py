"""Exact frequent phrase mining using sampling and negative border verification.

Candidate phrases are mined from a sample at a lowered support threshold. Their *negative border* is
the set of non-candidate phrases whose subphrases are all candidates. One pass over the corpus
counts both sets. If no border phrase is frequent, no frequent phrase was missed. Otherwise the
frequent border phrases (*failures*) become candidates, and further passes count the extended border
until there are no new failures (Toivonen, "Sampling large databases for association rules", 1996).
Every phrase still to be counted contains a failure, so these passes only scan the text segments
that contain one.

The border is never materialized, since it covers every pair of candidate words; tasks detect border
phrases on the fly. Candidates are broadcast as Bloom filters of bounded size, where a false
positive only adds a candidate. Phrases are grouped by text, so hash collisions can't affect counts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.arrays import (
    GOLDEN_RATIO_64,
    Groups,
    slice_batches,
    to_list_array,
    mix64,
    lengths_to_offsets,
    find_run_bounds,
    sorted_distinct,
)
from cohortlake.operators.relational import union_by_name
from cohortlake.operators.skew import ensure_min_partitions
from cohortlake.scratch import materialize, materialize_with_count, releasing
from cohortlake.session import shuffle_partitions

_SPACES = b" \t"
_BREAKS = b".,;:!?\n\v\f\r"
_LETTER, _SPACE, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BREAK if n in _BREAKS else _SPACE if n in _SPACES else _LETTER for n in range(256)
)

_SLICE_BYTES = 3 << 20
_BUNDLE_SCHEMA = (
    "bucket int, lang string, on_border boolean, phrases string, counts array<int>"
)
# Blocked Bloom filter: each phrase sets a few bits in a single 64-bit block.
_BLOOM_BITS_PER_HASH = 4
_PHRASES_PER_BLOCK = 3
_MIN_BLOCKS = 1 << 14

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SamplingConfig:
    """Candidate generation settings. These affect performance only, never the result.

    ``share`` is the fraction of documents sampled, and ``lowering`` scales down the support
    threshold used on the sample. ``filter_bytes`` caps the size of each Bloom filter; below one
    byte per candidate, the false positive rate rises until eventually all phrases are counted.
    """

    share: float = 0.2
    lowering: float = 0.5
    filter_bytes: int = 32 << 20
    seed: int = 0


@dataclass(frozen=True)
class FrequentPhrases:
    """Phrase ``counts`` (``lang``, ``phrase``, ``count``) and border ``failures`` per pass.

    Words are joined by a single space. The empty phrase holds its language's total word count.
    """

    counts: DataFrame
    failures: list[int]


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    sampling: SamplingConfig = SamplingConfig(),
) -> FrequentPhrases:
    """Count phrases of up to ``max_words`` that occur at least ``min_count`` times per ``lang``.

    A-Z are lowercased. Each ``text`` is split into segments on line breaks and ``.,;:!?``, then
    into words on spaces and tabs. All occurrences within a segment count, including overlaps.

    A null language becomes ``und``, and null or empty text has no words. Long texts are not
    truncated, repeated rows are each counted, and ids are ignored. Empty input yields no phrases.
    """
    if min_count < 1 or max_words < 1 or not 0 <= sampling.share <= 1:
        raise ValueError(
            "Expected a positive count and length, and a share between 0 and 1"
        )
    lang = F.make_valid_utf8(F.coalesce(F.col("lang").cast("string"), F.lit("und")))
    text = F.make_valid_utf8("text").cast("binary")
    texts_df = ensure_min_partitions(
        docs.select(lang.alias("lang"), text.alias("text"))
    )
    with releasing(docs.sparkSession) as keep:
        bloom_filters = _propose(texts_df, min_count, max_words, sampling)
        frequent_dfs, failure_counts, min_level = [], [], 0
        while True:
            counts_df = _count_candidates(
                texts_df, bloom_filters, min_level, max_words, max_words - 1
            )
            frequent_df, n_failures = materialize_with_count(
                _filter_min_count(counts_df, min_count), "on_border"
            )
            frequent_dfs.append(frequent_df.drop("on_border"))
            failure_counts.append(n_failures)
            if not n_failures:
                break
            bloom_filters = [
                *bloom_filters,
                _build_bloom_filter(frequent_df, n_failures, max_words, sampling),
            ]
            texts_df = materialize(
                _find_segments_with_failures(texts_df, bloom_filters[-1], max_words - 1)
            )
            min_level = len(bloom_filters)
        for broadcast in bloom_filters:
            broadcast.unpersist()
        return FrequentPhrases(keep(union_by_name(frequent_dfs)), failure_counts)


def _propose(
    texts_df: DataFrame, min_count: int, max_words: int, sampling: SamplingConfig
) -> list[Broadcast]:
    """Mine candidates from a sample, one phrase length at a time, and return their Bloom filters.

    Maximum-length phrases are skipped: if their subphrases are candidates, they are counted anyway
    as part of the negative border.
    """
    sample_df = materialize(texts_df.sample(float(sampling.share), sampling.seed))
    sample_min_count = max(round(min_count * sampling.share * sampling.lowering), 1)
    bloom_filters: list[Broadcast] = []
    for _ in range(1, max_words):
        counts_df = _count_candidates(
            sample_df, bloom_filters, len(bloom_filters), max_words - 1, max_words - 1
        )
        frequent_df, n_added = materialize_with_count(
            _filter_min_count(counts_df, sample_min_count), "on_border"
        )
        bloom_filters = [
            *bloom_filters,
            _build_bloom_filter(frequent_df, n_added, max_words, sampling),
        ]
    return bloom_filters


def _filter_min_count(counts_df: DataFrame, min_count: int) -> DataFrame:
    return counts_df.filter(F.col("count") >= min_count)


def _count_candidates(
    texts_df: DataFrame,
    bloom_filters: Sequence[Broadcast],
    min_level: int,
    max_words: int,
    max_border_words: int,
) -> DataFrame:
    """Count the candidates and negative border phrases whose level is at least ``min_level``.

    A phrase's level is the number of leading Bloom filters needed to cover all its subphrases.
    Only phrases of up to ``max_border_words`` are flagged ``on_border``, since longer ones can't be
    extended.
    """
    n_buckets = shuffle_partitions(texts_df.sparkSession)
    counter = _PhraseCounter(
        bloom_filters, min_level, max_words, max_border_words, n_buckets
    )
    # Most border phrases occur once, so shuffling a row per phrase would cost more than counting.
    exploded_counts = F.inline(
        F.arrays_zip(F.split("phrases", "\n").alias("phrase"), "counts")
    )
    return (
        texts_df.mapInArrow(counter.count, _BUNDLE_SCHEMA)
        .repartitionById(n_buckets, "bucket")
        .select("bucket", "lang", "on_border", exploded_counts)
        .groupBy("bucket", "lang", "phrase", "on_border")
        .agg(F.sum("counts").alias("count"))
        .drop("bucket")
    )


def _build_bloom_filter(
    frequent_df: DataFrame, n_phrases: int, max_words: int, sampling: SamplingConfig
) -> Broadcast:
    """Build a Bloom filter of the ``n_phrases`` border phrases in parallel and broadcast it."""
    target_blocks = max(math.ceil(n_phrases / _PHRASES_PER_BLOCK), _MIN_BLOCKS)
    n_blocks = min(target_blocks, max(sampling.filter_bytes // 8, 1))

    def compute_block_bits(batches: Batches) -> Batches:
        for batch in batches:
            segments = _TokenizedSegments(batch)
            starts = segments.bounds[:-1]
            lengths = np.diff(segments.bounds)
            for length, hashes in enumerate(segments.hashes(max_words), start=1):
                phrase_hashes = hashes[starts[lengths == length]]
                bits = _bloom_bit_masks(phrase_hashes).view(np.int64)
                yield pa.record_batch(
                    {
                        "block": _bloom_block_indices(phrase_hashes, n_blocks),
                        "bits": bits,
                    }
                )

    phrases_df = frequent_df.filter("on_border").selectExpr(
        "lang", "binary(phrase) AS text"
    )
    block_bits_df = phrases_df.mapInArrow(compute_block_bits, "block long, bits long")
    # Collects at most one row per block to the driver.
    merged_blocks = (
        block_bits_df.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom = np.zeros(n_blocks, np.int64)
    bloom[merged_blocks["block"].to_numpy()] = merged_blocks["bits"].to_numpy()
    return frequent_df.sparkSession.sparkContext.broadcast(bloom.view(np.uint64))


def _find_segments_with_failures(
    texts_df: DataFrame, failure_filter: Broadcast, max_words: int
) -> DataFrame:
    """Return one text row for each segment that may contain a border failure."""

    def filter_segments(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            segments = _TokenizedSegments(batch)
            matches = [
                _find_first_matching_filter(hashes, [failure_filter.value])
                for hashes in segments.hashes(max_words)
            ]
            yield segments.around(
                np.concatenate(
                    [np.flatnonzero(first_match == 1) for first_match in matches]
                )
            )

    return texts_df.mapInArrow(filter_segments, "lang string, text binary")


class _TokenizedSegments:
    """A batch of texts with words encoded as ``vocabulary`` indices, plus segment ``bounds``."""

    def __init__(self, rows: pa.RecordBatch):
        texts = rows["text"].fill_null(b"").to_numpy(zero_copy_only=False)
        self._data = b"\n".join([b"", *texts, b""]).lower()
        byte_classes = np.frombuffer(self._data.translate(_BYTE_CLASSES), np.uint8)
        word_bounds = np.flatnonzero(np.diff(byte_classes == _LETTER)) + 1
        self._begin = word_bounds[::2]
        self._end = word_bounds[1::2]
        self.bounds = sorted_distinct(
            np.searchsorted(self._begin, np.flatnonzero(byte_classes == _BREAK))
        )

        offsets = lengths_to_offsets(self._end - self._begin).astype(np.int32)
        buffers = map(
            pa.py_buffer, [offsets, self._data.translate(None, _SPACES + _BREAKS)]
        )
        words = pa.Array.from_buffers(pa.string(), len(self._begin), [None, *buffers])
        words = words.dictionary_encode()
        languages = rows["lang"].dictionary_encode()
        self.vocabulary = words.dictionary
        self.words = words.indices.to_numpy()
        text_bounds = np.searchsorted(
            self._begin, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.languages = languages.dictionary
        self.language_of = np.repeat(languages.indices.to_numpy(), np.diff(text_bounds))

    def hashes(self, max_words: int) -> Iterator[np.ndarray]:
        """Yield the (language, n-gram) hash at every position, for n from 1 to ``max_words``."""
        word_hashes = _hash_values(self.vocabulary)[self.words]
        hashes = _hash_values(self.languages)[self.language_of]
        for offset in range(max_words):
            next_word_hashes = word_hashes[offset:]
            hashes = mix64(
                hashes[: len(next_word_hashes)] * GOLDEN_RATIO_64 + next_word_hashes
            )
            yield hashes

    def around(self, positions: np.ndarray) -> pa.RecordBatch:
        """Return the language and text of the segments at these word positions, once each."""
        end_indices = sorted_distinct(
            np.searchsorted(self.bounds, positions, side="right")
        )
        first_words = self.bounds[end_indices - 1]
        last_words = self.bounds[end_indices] - 1
        texts = [
            self._data[start:end]
            for start, end in zip(self._begin[first_words], self._end[last_words])
        ]
        lang = self.languages.take(self.language_of[first_words])
        return pa.record_batch({"lang": lang, "text": pa.array(texts, pa.binary())})


def _hash_values(values: pa.StringArray) -> np.ndarray:
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def _bloom_block_indices(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_blocks) >> 32).view(np.int64)


def _bloom_bit_masks(hashes: np.ndarray) -> np.ndarray:
    bits = np.zeros_like(hashes)
    for i in range(_BLOOM_BITS_PER_HASH):
        bits |= np.uint64(1) << (hashes >> 6 * i & 63)
    return bits


def _find_first_matching_filter(
    hashes: np.ndarray, bloom_filters: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each hash's first matching filter (1-based), or ``len(bloom_filters) + 1`` if none."""
    first_match = np.full(len(hashes), len(bloom_filters) + 1, np.int16)
    bits = _bloom_bit_masks(hashes)
    for i, bloom in reversed(list(enumerate(bloom_filters, start=1))):
        first_match[bloom[_bloom_block_indices(hashes, len(bloom))] & bits == bits] = i
    return first_match


@dataclass(frozen=True)
class _PhraseCounter:
    """Map side of :func:`_count_candidates`: count phrases per slice and pack by hash bucket."""

    filters: Sequence[Broadcast]
    since: int
    longest: int
    longest_part: int
    buckets: int

    def count(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            segments = _TokenizedSegments(batch)
            if not self.since:
                word_counts = np.bincount(segments.language_of)
                lang_ids = np.arange(len(word_counts))
                empty_phrases = pa.repeat("", len(word_counts))
                yield self._bundles(
                    segments, lang_ids * self.buckets * 2, empty_phrases, word_counts
                )
            yield from self._count_phrases(segments)

    def _count_phrases(self, segments: _TokenizedSegments) -> Batches:
        """Count phrases by length, extending only where both prefix and suffix are candidates.

        For each occurrence, ``prefix_ids`` identifies the phrase without its last word, and
        ``levels`` is the number of leading Bloom filters needed to cover all its subphrases.
        """
        bloom_filters = [broadcast.value for broadcast in self.filters]
        continues_segment = np.ones(len(segments.words) + 1, bool)
        continues_segment[segments.bounds] = False
        starts = np.arange(len(segments.words))
        prefix_ids = segments.language_of.astype(np.int64)
        levels = np.zeros(len(starts), np.int16)
        phrases = None
        for length, position_hashes in enumerate(
            segments.hashes(self.longest), start=1
        ):
            groups = Groups(prefix_ids << 32 | segments.words[starts + length - 1])
            last_words = segments.vocabulary.take(groups.keys & 0xFFFFFFFF)
            prefixes = [] if phrases is None else [phrases.take(groups.keys >> 32)]
            phrases = pc.binary_join_element_wise(*prefixes, last_words, " ")
            phrase_starts = starts[groups.sample]
            phrase_levels = levels[groups.sample]
            hashes = position_hashes[phrase_starts]
            candidate_levels = np.maximum(
                phrase_levels, _find_first_matching_filter(hashes, bloom_filters)
            )

            to_emit = np.flatnonzero(phrase_levels >= self.since)
            on_border = (candidate_levels[to_emit] > len(bloom_filters)) & (
                length <= self.longest_part
            )
            lang_ids = segments.language_of[phrase_starts[to_emit]].astype(np.int64)
            group_keys = (
                lang_ids * self.buckets
                + _bloom_block_indices(hashes[to_emit], self.buckets)
            ) * 2 + on_border
            yield self._bundles(
                segments,
                group_keys,
                phrases.take(to_emit),
                np.bincount(groups.of)[to_emit],
            )

            levels = candidate_levels[groups.of]
            levels = np.maximum(levels[:-1], levels[1:])
            is_adjacent = (np.diff(starts) == 1) & continues_segment[starts[1:]]
            to_extend = np.flatnonzero(is_adjacent & (levels <= len(bloom_filters)))
            starts = starts[to_extend]
            prefix_ids = groups.of[to_extend]
            levels = levels[to_extend]

    def _bundles(
        self,
        segments: _TokenizedSegments,
        group_keys: np.ndarray,
        phrases: pa.StringArray,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        """Pack counts into one row per group key, which encodes language, bucket and border flag."""
        order = np.argsort(
            group_keys.astype(np.min_scalar_type(group_keys.max(initial=0))),
            kind="stable",
        )
        bounds = find_run_bounds(group_keys[order])
        lang_bucket, on_border = np.divmod(group_keys[order[bounds[:-1]]], 2)
        return pa.record_batch(
            {
                "bucket": (lang_bucket % self.buckets).astype(np.int32),
                "lang": segments.languages.take(lang_bucket // self.buckets),
                "on_border": on_border > 0,
                "phrases": pc.binary_join(
                    to_list_array(phrases.take(order), bounds), "\n"
                ),
                "counts": to_list_array(counts[order].astype(np.int32), bounds),
            }
        )
