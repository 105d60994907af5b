"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlake.llm.arrays import slice_batches, lengths_to_offsets, concat_ranges
from cohortlake.llm.shipping import broadcast_with_code
from cohortlake.llm.words import Words

_SLICE_BYTES = 1 << 20
_WORDS_PER_CALL = 256
# Sentinel word that rarely occurs in real text.
_SEPARATOR = "\x01"
_CACHED_WORDS = 2_000_000
_CACHED_IDS = 12_000_000


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``max_tokens`` ids.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and
    ``ids`` (packed little-endian uint32). A null or empty text yields only the EOS id. Invalid
    UTF-8 is replaced with U+FFFD. Rows that share a ``doc_id`` are tokenized independently.
    """
    broadcast_encoder = broadcast_with_code(
        docs.sparkSession, _CachingEncoder(tokenizer_file)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids, offsets = broadcast_encoder.value.encode(
                batch["text"].fill_null(b"").to_pylist()
            )
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_tokens)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[row_idx] - piece_idx * max_tokens, max_tokens
            )
            buffers = map(
                pa.py_buffer,
                [(4 * lengths_to_offsets(piece_lengths)).astype(np.int32), ids],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_tokens,
                    "length": piece_lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(row_idx), [None, *buffers]
                    ),
                }
            )

    text = F.make_valid_utf8("text").cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _CachingEncoder:
    """Tokenizer with a bounded word cache that persists for the lifetime of the worker.

    If the tokenizer discards whitespace, a text's token ids are the concatenated ids of its words,
    most of which are cache hits. Otherwise texts are encoded whole, bypassing the cache.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._places = np.zeros(1, np.int64)
        self._ids, self._used = np.empty(0, np.uint32), 0

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _discards_space(self) -> bool:
        sample = " It's 12\tgreen,\r\nwords  . "
        text_ids, *ids_per_word = self._encode_each([sample, *sample.split()])
        return text_ids == list(chain(*ids_per_word))

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        return [encode([text], add_special_tokens=False)[0].ids for text in texts]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._discards_space:
            ids = self._encode_each([text.decode() for text in texts])
            return np.fromiter(chain(*ids), np.uint32), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        if len(self._hashes) > _CACHED_WORDS or self._used > _CACHED_IDS:
            self._forget()
        words = Words(texts)
        locations = self._look_up(words)
        starts = locations >> 32
        lengths = locations & 0xFFFFFFFF
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _look_up(self, words: Words) -> np.ndarray:
        """Return each word's cache location as ``start << 32 | length``, caching any misses."""
        codes, hashes = pd.factorize(words.hashes, sort=True)
        word_idx = np.empty(len(hashes), np.int64)
        word_idx[codes] = np.arange(len(codes))
        cache_idx = np.searchsorted(self._hashes, hashes)
        locations = self._places[cache_idx]
        is_miss = self._hashes[cache_idx] != hashes
        spans = zip(
            words.begin[word_idx[is_miss]].tolist(),
            words.end[word_idx[is_miss]].tolist(),
        )
        locations[is_miss] = self._learn(
            [words.data[begin:end].decode() for begin, end in spans]
        )
        self._hashes = np.insert(self._hashes, cache_idx[is_miss], hashes[is_miss])
        self._places = np.insert(self._places, cache_idx[is_miss], locations[is_miss])
        return locations[codes]

    def _learn(self, words: list[str]) -> np.ndarray:
        batch_starts = range(0, len(words) + 1, _WORDS_PER_CALL)
        encoded = [
            self._encode_words(words[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        ]
        ids, lengths = map(np.concatenate, zip(*encoded))
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used * 3 // 2)
        self._ids[start : self._used] = ids
        return (start + lengths_to_offsets(lengths)[:-1]) << 32 | lengths

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and the token count of each word.

        Encoding one separator-delimited string is fastest. If the separators are ambiguous, fall
        back to the tokenizer's token-to-word mapping.
        """
        separator_ids, joined_ids = self._encode_each(
            [_SEPARATOR, f" {_SEPARATOR} ".join([*words, ""])]
        )
        ids = np.array(joined_ids, np.uint32)
        word_ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) == 1 and len(word_ends) == len(words):
            return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        word_idx = np.array(encoded.word_ids, np.int64)
        return np.array(encoded.ids, np.uint32), np.bincount(
            word_idx, minlength=len(words)
        )
