"""SentencePiece BPE encoding with seeded BPE-dropout, and lossless decoding.

Encoding starts from single characters and applies candidate merges in priority order: highest
score first, with ties going to the leftmost. A candidate is skipped when a hash of the seed, the
document, its position and its piece falls below the dropout rate (Provilkov, Emelianenko and
Voita, "BPE-Dropout", 2020). Token ids are therefore deterministic for a given seed, regardless of
partitioning or task retries, while a different seed gives a different segmentation.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_batches,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from cohortlake.llm.shipping import broadcast_with_code

_SPACE_MARK = "▁"
_SLICE_BYTES = 1 << 17
_NO_MERGE = (1 << 31) - 1
_LOCKSTEP_CHARS = 512


def encode(
    docs: DataFrame,
    model_file: str,
    dropout: float = 0.1,
    seed: int = 0,
    verify: bool = True,
) -> DataFrame:
    """Tokenize each text, returning ``doc_id``, ``ids`` and ``lossless`` for every input row.

    ``lossless`` is true if the ids decode back to exactly the text; it is null unless ``verify``
    is set. Without dropout the ids match the SentencePiece library's, except that a literal U+2581
    is encoded with byte fallback, because the library would decode it as a space.

    Null text yields null ids, empty text yields an empty array, and long text is not truncated.
    Invalid UTF-8 is replaced with U+FFFD. Rows with the same ``doc_id`` (including null) and text
    get the same ids. Empty input produces an empty result.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout rate must lie in [0, 1]")
    broadcast_model = broadcast_with_code(docs.sparkSession, PieceModel(model_file))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.value
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            texts = batch["text"].to_pylist()
            ids = model.encode(texts, batch["key"].to_numpy().view(np.uint64), dropout)
            decoded = model.decode(ids) if verify else texts
            lossless = [
                actual == expected if verify else None
                for actual, expected in zip(decoded, texts)
            ]
            columns = [batch["doc_id"], ids, pa.array(lossless, pa.bool_())]
            yield pa.record_batch(columns, ["doc_id", "ids", "lossless"])

    doc_id = F.col("doc_id").cast("long")
    keyed_df = docs.select(
        doc_id, F.make_valid_utf8("text"), F.xxhash64(F.lit(seed), doc_id)
    )
    return keyed_df.toDF("doc_id", "text", "key").mapInArrow(
        encode_batches, "doc_id long, ids array<int>, lossless boolean"
    )


def decode(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null ``ids`` array yields null text. Control pieces are dropped. Null elements,
    out-of-vocabulary ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    broadcast_model = broadcast_with_code(
        encoded_df.sparkSession, PieceModel(model_file)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(broadcast_model.value.decode(batch["ids"]), pa.string())
            yield pa.record_batch([batch["doc_id"], texts], ["doc_id", "text"])

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


class PieceModel:
    """The vocabulary of a BPE model with byte fallback, stored as lookup arrays."""

    def __init__(self, model_file: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        round_trip_text = " ﬁ  A\t\U0010fffd "
        if processor.decode(processor.encode(round_trip_text)) != round_trip_text:
            raise ValueError("Lossless coding needs byte fallback and no normalization")
        vocab = [processor.id_to_piece(i) for i in range(len(processor))]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_ids = {
            piece.replace(_SPACE_MARK, " "): i
            for i, piece in enumerate(vocab)
            if not any(is_special(i) for is_special in special_checks)
        }
        self.unknown = len(vocab)
        self.edge = len(vocab) + 1
        self._prefix = (
            " " if processor.encode("a", out_type=str)[0][0] == _SPACE_MARK else ""
        )
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._char_ids = np.full(0x110000, self.unknown, np.int32)
        chars = [piece for piece in piece_ids if len(piece) == 1]
        self._char_ids[list(map(ord, chars))] = [piece_ids[char] for char in chars]

        surfaces = {i: b"" for i in range(len(vocab)) if processor.is_control(i)}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids)}
        surfaces |= {i: piece.encode() for piece, i in piece_ids.items()}
        self._surfaces = pa.array(
            [surfaces.get(i, "�".encode()) for i in range(self.edge)]
        )
        self._index_rules(
            piece_ids, [processor.get_score(i) for i in range(len(vocab))]
        )

    def _index_rules(self, piece_ids: dict[str, int], scores: list[float]) -> None:
        """Index the mergeable pairs, plus every character pair that is adjacent in some piece."""
        adjacent_pairs = {pair for piece in piece_ids for pair in pairwise(piece)}
        rules = dict.fromkeys(adjacent_pairs, self.unknown) | {
            (piece[:split], piece[split:]): i
            for piece, i in piece_ids.items()
            for split in range(1, len(piece))
        }
        valid_pairs = [(a, b) for a, b in rules if a in piece_ids and b in piece_ids]
        left, right, merged = np.array(
            [(piece_ids[a], piece_ids[b], rules[a, b]) for a, b in valid_pairs]
        ).T
        ranks = np.append(
            np.unique(np.negative(scores), return_inverse=True)[1], _NO_MERGE
        )
        self._rules = pd.Index(self._pair_keys(left, right))
        # Append a sentinel entry for failed lookups, which return index -1.
        self.rule_piece = np.append(merged, self.unknown)
        self.rule_rank = ranks[self.rule_piece]

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * 0x9E3779B1 + right

    def find_rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rule index for each pair of pieces, or -1 if there is none."""
        return self._rules.get_indexer(self._pair_keys(left, right))

    def encode(
        self, texts: Sequence[str | None], seeds: np.ndarray, dropout: float
    ) -> pa.Array:
        """Encode each text as token ids; ``seeds`` holds one dropout seed per text."""
        delimited_texts = [
            "\0" + self._prefix + text if text else "\0" for text in texts
        ] + ["\0"]
        lengths = np.array([len(text) for text in delimited_texts])
        boundaries = lengths_to_offsets(lengths)[:-1]
        code_points = np.frombuffer(
            "".join(delimited_texts).encode("utf-32-le"), np.uint32
        )
        symbols = self._char_ids[code_points].astype(np.int64)
        symbols[boundaries] = self.edge
        position_seeds = np.repeat(np.append(seeds, seeds[:1]), lengths)
        position_seeds += concat_ranges(0, lengths).view(np.uint64) * GOLDEN_RATIO_64
        _MergeQueue(self, symbols, position_seeds, dropout).work_off()

        symbols[boundaries] = -1
        piece_positions = np.flatnonzero(symbols >= 0)
        pieces = symbols[piece_positions]
        token_counts = np.ones(len(piece_positions), np.int64)
        oov_code_points = code_points[piece_positions[pieces == self.unknown]]
        token_counts[pieces == self.unknown] += np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], oov_code_points
        )
        ids = np.repeat(pieces.astype(np.int32), token_counts)
        fallback_bytes = np.frombuffer(
            oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self.unknown] = self._byte_ids[fallback_bytes]
        offsets = pa.array(
            lengths_to_offsets(token_counts)[
                np.searchsorted(piece_positions, boundaries)
            ],
            pa.int32(),
        )
        return pa.ListArray.from_arrays(
            offsets, ids, mask=pa.array([t is None for t in texts])
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        surfaces = self._surfaces.take(np.minimum(flat_ids, self.unknown))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(to_list_array(surfaces, offsets), pa.scalar(b""))
        return [
            (
                data.decode(errors="replace").removeprefix(self._prefix)
                if is_valid
                else None
            )
            for data, is_valid in zip(joined.to_pylist(), ids.is_valid().to_pylist())
        ]


class _MergeQueue:
    """Candidate merges for a batch of texts. Updates ``symbols`` in place, marking removals as -1.

    A merge cannot span two characters that are never adjacent in any piece, so the texts split
    into short independent segments. Each vectorized step applies the best candidate in every
    segment. ``entries`` packs each candidate's rank and position, longest segment first.
    """

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        position_seeds: np.ndarray,
        dropout: float,
    ):
        self.model = model
        self.symbols = symbols
        self.noise = position_seeds
        self.skip_below = np.uint64(dropout * 2**53)
        positions = np.arange(len(symbols))
        self.before = positions - 1
        self.after = positions + 1
        self.merged, self.entries, self.slot = np.empty((3, len(symbols)), np.int64)

        rules = np.append(model.find_rules(symbols[:-1], symbols[1:]), -1)
        segment_ends = np.flatnonzero(rules < 0) + 1
        lengths = np.diff(segment_ends, prepend=0)
        clipped_lengths = np.minimum(lengths, _LOCKSTEP_CHARS + 1).astype(np.int16)
        order = np.argsort(-clipped_lengths, kind="stable")
        self.bounds = lengths_to_offsets(lengths[order])
        self.slot[concat_ranges((segment_ends - lengths)[order], lengths[order])] = (
            positions
        )
        self._propose(positions, rules)

    def _propose(self, left: np.ndarray, rules: np.ndarray) -> None:
        pieces = self.model.rule_piece[rules]
        ranks = self.model.rule_rank[rules]
        if self.skip_below:
            draws = mix64(self.noise[left] ^ pieces.view(np.uint64)) >> 11
            ranks[draws < self.skip_below] = _NO_MERGE
        self.merged[left] = pieces
        self.entries[self.slot[left]] = ranks << 32 | left

    def _merge(self, left: np.ndarray) -> np.ndarray:
        """Apply the merges at these positions and return the positions of the new candidates."""
        right = self.after[left]
        self.symbols[left], self.symbols[right] = self.merged[left], -1
        self.entries[self.slot[right]] = _NO_MERGE << 32
        self.after[left] = successors = self.after[right]
        self.before[successors] = left
        new_positions = np.concatenate([self.before[left], left])
        right_symbols = self.symbols[np.concatenate([left, successors])]
        self._propose(
            new_positions,
            self.model.find_rules(self.symbols[new_positions], right_symbols),
        )
        return new_positions

    def work_off(self) -> None:
        """Apply merges until no candidates remain."""
        first = np.count_nonzero(np.diff(self.bounds) > _LOCKSTEP_CHARS)
        self._work_off_heaps(
            [
                self.entries[start:end]
                for start, end in pairwise(self.bounds[: first + 1])
            ]
        )
        last = len(self.bounds) - 1
        while last > first:
            best_entries = np.minimum.reduceat(
                self.entries[: self.bounds[last]], self.bounds[first:last]
            )
            active_segments = np.flatnonzero(best_entries < _NO_MERGE << 32)
            self._merge(best_entries[active_segments] & 0xFFFFFFFF)
            last = first + active_segments.max(initial=-1) + 1

    def _work_off_heaps(self, segments: list[np.ndarray]) -> None:
        """Merge long segments using one heap each; rescanning at every step would be quadratic."""
        heaps = [sorted(entries.tolist()) for entries in segments]
        while candidates := [
            (heap, pos) for heap in heaps if (pos := self._pop(heap)) is not None
        ]:
            heaps = [heap for heap, _ in candidates]
            new_positions = self._merge(np.array([pos for _, pos in candidates]))
            for heap, entry in zip(
                heaps * 2, self.entries[self.slot[new_positions]].tolist()
            ):
                heapq.heappush(heap, entry)

    def _pop(self, heap: list[int]) -> int | None:
        while heap and (entry := heapq.heappop(heap)) < _NO_MERGE << 32:
            if self.entries[self.slot[entry & 0xFFFFFFFF]] == entry:
                return entry & 0xFFFFFFFF
        return None
