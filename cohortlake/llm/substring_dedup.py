"""Substring deduplication: remove passages seen in earlier documents, using fixed-block anchors.

1. *Anchor.* Split each document into non-overlapping blocks of half a window, so any repeated
   window contains a complete block of its source. Probe the block index with every n-gram of the
   block length.
2. *Extend.* Extend each hit left and right into every full window that contains it, and pair each
   window with its earliest occurrence. Pairing it with every matching block would be quadratic
   for a common passage. Merge consecutive hits from the same source into maximal repeats, and
   drop repeats that are fully covered by their neighbours.
3. *Verify.* Fetch the source passages and remove a repeat only if it matches its source word for
   word. Nothing is removed on a hash match alone.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlake.functions.columns import column
from cohortlake.llm.arrays import Groups, concat_ranges, find_run_bounds
from cohortlake.llm.shards import Shard, Shards
from cohortlake.llm.words import Words, rolling_hashes
from cohortlake.scratch import materialize, releasing

# A word's address packs its shard number (high 32 bits) and position in the shard (low 32 bits).
_POSITION_BITS = 32
_QUOTE_WORDS = 32
_REPEATS = "target int, start long, length long, source long, source_id long"
_RESULT = """
    doc_id long, text binary, n_words long, n_removed long, spans array<array<long>>,
    source_ids array<long>
"""


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Returns each input row with the remaining ``text``, ``n_words`` (before removal), ``n_removed``,
    ``spans`` (the maximal removed ranges as half-open ``[start, end)`` word offsets) and
    ``source_ids`` (the earlier documents containing them). Other columns pass through unless they
    have one of these names. Words are compared without normalization, always against the original
    input. Whitespace between retained words is preserved.

    Null text stays null and has zero words. Text shorter than the window is unchanged, and long
    text is not truncated. Repeats within a document, or between rows with the same id, are kept.
    Null ids sort last. Empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("The window must hold at least one word")
    schema = StructType.fromDDL(_RESULT)
    passthrough_names = [
        name for name in docs.columns if name.lower() not in schema.names
    ]
    passthrough_cols = [
        column(name).alias(f"carried_{i}") for i, name in enumerate(passthrough_names)
    ]
    shards = Shards.of(docs.select("doc_id", "text", *passthrough_cols))
    text_shards = shards.only()
    search = _RepeatSearch(window)

    with releasing(docs.sparkSession) as keep:
        hits_df = materialize(
            text_shards.exchange("hits", search.probe, _is_hit, short_keys=True)
        )
        sources_df = materialize(
            text_shards.exchange(
                "sources", search.grow, _earliest_occurrence, [hits_df]
            )
        )
        repeats_df = keep(
            text_shards.apply(search.join_up, _REPEATS, [hits_df, sources_df])
        )
        passages_df = keep(_fetch_source_passages(text_shards, repeats_df))

    output_names = schema.names + passthrough_names
    schema = StructType(
        [*schema, *(f for f in shards.rows.schema if f.name.startswith("carried"))]
    )
    deduped_df = shards.apply(
        _remove_repeats,
        schema,
        [_with_topic("repeats", repeats_df), _with_topic("quotes", passages_df)],
    )
    return deduped_df.withColumn("text", F.col("text").cast("string")).toDF(
        *output_names
    )


def _with_topic(topic: str, rows: DataFrame) -> DataFrame:
    return rows.withColumn("topic", F.lit(topic))


@dataclass(frozen=True)
class _RepeatSearch:
    """Per-shard logic for each pass of the repeated-passage search."""

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _probes(self, words: Words) -> tuple[np.ndarray, Groups]:
        starts = words.window_starts(self.block)
        return starts, Groups(rolling_hashes(words.hashes, self.block)[starts])

    def probe(self, shard: Shard) -> list[np.ndarray]:
        """Return the shard's distinct probe hashes with block-aligned and multi-document flags."""
        words = Words(shard.texts)
        starts, probes = self._probes(words)
        doc_indices = words.text_of[starts]
        is_block = (starts - words.bounds[doc_indices]) % self.block == 0
        in_other_doc = doc_indices != doc_indices[probes.sample][probes.of]
        return [probes.keys, probes.sum(is_block) > 0, probes.sum(in_other_doc) > 0]

    def _grown_hits(self, shard: Shard, words: Words) -> tuple[np.ndarray, Groups]:
        """Extend hits to full windows and return their start positions and hash groups."""
        starts, probes = self._probes(words)
        is_start = np.zeros(len(words), bool)
        if len(starts):
            hits = starts[shard.answers("hits")[0][probes.of] > 0]
            for left_offset in range(self.window - self.block + 1):
                is_start[np.maximum(hits - left_offset, 0)] = True
        starts = words.window_starts(self.window)
        starts = starts[is_start[starts]]
        return starts, Groups(rolling_hashes(words.hashes, self.window)[starts])

    def grow(self, shard: Shard) -> list[np.ndarray]:
        """Return each distinct extended hit's hash, with its first id and address in the shard."""
        words = Words(shard.texts)
        starts, extended_hits = self._grown_hits(shard, words)
        first_starts = extended_hits.min(starts)
        return [
            extended_hits.keys,
            shard.ids[words.text_of[first_starts]],
            shard.number << _POSITION_BITS | first_starts,
        ]

    def join_up(self, shard: Shard) -> pa.Table:
        """Merge extended hits at consecutive positions of one earlier source into maximal runs."""
        words = Words(shard.texts)
        starts, extended_hits = self._grown_hits(shard, words)
        source_ids, source_addresses = shard.answers("sources") or (starts, starts)
        has_earlier_source = (
            source_ids[extended_hits.of] < shard.ids[words.text_of[starts]]
        )
        starts = starts[has_earlier_source]
        group_indices = extended_hits.of[has_earlier_source]
        source_ids = source_ids[group_indices]
        source_addresses = source_addresses[group_indices]
        is_new_run = (np.diff(starts, prepend=0) != 1) | (
            np.diff(source_addresses, prepend=0) != 1
        )
        bounds = find_run_bounds(np.cumsum(is_new_run))
        run_starts = bounds[:-1]
        lengths = np.diff(bounds) + self.window - 1
        selected_runs = _minimal_interval_cover(
            starts[run_starts], starts[run_starts] + lengths
        )
        return pa.table(
            {
                "target": np.full(len(selected_runs), shard.number, np.int32),
                "start": starts[run_starts[selected_runs]],
                "length": lengths[selected_runs],
                "source": source_addresses[run_starts[selected_runs]],
                "source_id": source_ids[run_starts[selected_runs]],
            }
        )


def _minimal_interval_cover(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the indices of a smallest subset of these sorted intervals with the same coverage.

    In periodic text a new repeat starts at every period, and most of them are redundant.
    """
    furthest_reachable = (np.searchsorted(starts, ends, side="right") - 1).tolist()
    selected, index = [], 0
    while index < len(furthest_reachable):
        selected.append(index)
        index = max(furthest_reachable[index], index + 1)
    return np.array(selected, np.int64)


def _is_hit(
    probes: Groups, is_block: np.ndarray, in_several: np.ndarray
) -> list[np.ndarray]:
    return [((probes.sum(is_block) > 0) & (probes.sum(1 + in_several) > 1))[probes.of]]


def _earliest_occurrence(
    grown: Groups, ids: np.ndarray, addresses: np.ndarray
) -> list[np.ndarray]:
    min_id = grown.min(ids)[grown.of]
    min_id_addresses = np.where(ids == min_id, addresses, np.iinfo(np.int64).max)
    return [min_id, grown.min(min_id_addresses)[grown.of]]


def _fetch_source_passages(texts: Shards, repeats_df: DataFrame) -> DataFrame:
    """Fetch source words in fixed-size chunks, sending each once to every shard that needs it."""
    first_chunk = f"source div {_QUOTE_WORDS}"
    last_chunk = f"(source + length - 1) div {_QUOTE_WORDS}"
    required_chunks_df = repeats_df.selectExpr(
        "target", f"explode(sequence({first_chunk}, {last_chunk})) AS stretch"
    )
    source_shard = F.shiftright(F.col("stretch") * _QUOTE_WORDS, _POSITION_BITS).cast(
        "int"
    )
    requests_df = required_chunks_df.select(
        source_shard.alias("target"), "stretch"
    ).distinct()
    passages_df = texts.apply(
        _extract_passages, "stretch long, words binary", [requests_df]
    )
    return required_chunks_df.distinct().join(passages_df, "stretch")


def _extract_passages(shard: Shard) -> pa.Table:
    words = Words(shard.texts)
    chunk_ids = shard.mail["stretch"]
    starts = chunk_ids.to_numpy() * _QUOTE_WORDS - (shard.number << _POSITION_BITS)
    passages = [words.passage(start, _QUOTE_WORDS) for start in starts.tolist()]
    return pa.table({"stretch": chunk_ids, "words": pa.array(passages, pa.binary())})


def _verify_repeats(shard: Shard, words: Words) -> tuple[np.ndarray, list[set[int]]]:
    """Return the word positions of repeats that match their source, and each text's source ids."""
    passages = shard.mail_on("quotes").select(["stretch", "words"])
    repeats = shard.mail_on("repeats").select(
        ["start", "length", "source", "source_id"]
    )
    passage_by_chunk = dict(zip(*passages.to_pydict().values()))
    is_removed = np.zeros(len(words), bool)
    source_ids = [set() for _ in shard.texts]
    for start, length, source_address, source_id in zip(*repeats.to_pydict().values()):
        first_chunk, offset = divmod(source_address, _QUOTE_WORDS)
        chunk_ids = range(
            first_chunk, (source_address + length - 1) // _QUOTE_WORDS + 1
        )
        source_words = b" ".join(
            [passage_by_chunk[chunk_id] for chunk_id in chunk_ids]
        ).split()
        if (
            words.passage(start, length).split()
            == source_words[offset : offset + length]
        ):
            is_removed[start : start + length] = True
            source_ids[words.text_of[start]].add(source_id)
    return np.flatnonzero(is_removed), source_ids


def _remove_repeats(shard: Shard) -> pa.Table:
    words = Words(shard.texts)
    removed_positions, source_ids = _verify_repeats(shard, words)
    doc_indices = words.text_of[removed_positions]
    word_offsets = concat_ranges(0, words.counts)[removed_positions]
    bounds = find_run_bounds(
        removed_positions - np.arange(len(removed_positions)) + doc_indices
    )
    spans = [[] for _ in shard.texts]
    for first, last in zip(bounds[:-1], bounds[1:] - 1):
        spans[doc_indices[first]].append([word_offsets[first], word_offsets[last] + 1])
    texts = [
        _remove_spans(words, doc_index, spans[doc_index]) if spans[doc_index] else text
        for doc_index, text in enumerate(shard.rows["text"].to_pylist())
    ]
    return pa.table(
        {
            "doc_id": shard.rows["doc_id"],
            "text": pa.array(texts, pa.binary()),
            "n_words": words.counts,
            "n_removed": np.bincount(doc_indices, minlength=len(texts)),
            "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
            "source_ids": pa.array(map(sorted, source_ids), pa.list_(pa.int64())),
            **{
                name: shard.rows[name]
                for name in shard.rows.column_names
                if name.startswith("carried")
            },
        }
    )


def _remove_spans(words: Words, text: int, spans: list[list[int]]) -> bytes:
    """Return the text at index ``text`` with each span and its trailing whitespace removed."""
    first_word = words.bounds[text]
    word_count = words.counts[text]
    parts, cursor = [], words.text_begin[text]
    for start, end in spans:
        parts.append(words.data[cursor : words.begin[first_word + start]])
        if end == word_count:
            return b"".join(parts).rstrip()
        cursor = words.begin[first_word + end]
    return b"".join([*parts, words.data[cursor : words.text_begin[text + 1] - 1]])
