import bisect
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlake.llm import jobs
from cohortlake.llm.packing import pack, pack_documents, pack_with_ids
from cohortlake.llm.tokenization import tokenize_into_pieces
from tests.compare import assert_rows, sort_rows, to_records
from tests.llm.corpora import documents, edge_case_rows


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_tightly_packed(packed, capacity):
    """Assert sequences are numbered from 0, contiguous, within capacity and near best-fit count."""
    sequences = defaultdict(list)
    for row in packed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for chunks in map(sorted, sequences.values()):
        *offsets, total = accumulate((length for _, length in chunks), initial=0)
        assert [offset for offset, _ in chunks] == offsets and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    reference_count = best_fit_decreasing([row["length"] for row in packed], capacity)
    assert len(sequences) <= 1.01 * reference_count + 1


def reference_chunks(rows, vocab_name, chunk_size):
    tokenizer = Tokenizer.from_file(jobs.resolve_vocabulary_path(vocab_name))
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            chunk = ids[start : start + chunk_size]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_reference_tokenizer_on_edge_cases(spark, name):
    rows = edge_case_rows() + [
        (1, "It's ΟΔΟΣ e ́ x<|endoftext|>y   12 a\x85b"),
        (2, "a\x01 \x01"),
    ]
    chunks = tokenize_into_pieces(
        documents(spark, rows), jobs.resolve_vocabulary_path(name), 1, 1000
    )
    assert_rows(chunks, reference_chunks(rows, name, 1000))


def test_packs_many_small_duplicate_chunks(cramped):
    rng = random.Random(0)
    rows = (
        [(n, rng.randint(20, 100)) for n in range(600)]
        + [(0, 1)] * 3000
        + [(None, 100)]
    )
    chunks = cramped.createDataFrame(rows, "size int, length int").selectExpr(
        "*", "7 AS offset"
    )
    packed = to_records(pack(chunks, 100))
    assert sort_rows((row["size"], row["length"]) for row in packed) == sort_rows(rows)
    assert_tightly_packed(packed, 100)


def test_best_fit_prioritizes_larger_chunk(spark):
    chunks = spark.createDataFrame([(n,) for n in (55, 60, 70, 30, 29)], "length int")
    sequence_ids = {
        row["length"]: row["sequence_id"] for row in to_records(pack(chunks, 100))
    }
    assert (sequence_ids[30], sequence_ids[29]) == (sequence_ids[70], sequence_ids[60])


def test_column_named_row_stays_aligned_with_token_ids(spark):
    rows = [(6, "a", b"x"), (4, "b", b"y")]
    packed = pack_with_ids(
        spark.createDataFrame(rows, "length int, Row string, ids binary"), 10
    )
    assert_rows(packed, [(6, "a", 0, 0, b"x"), (4, "b", 0, 6, b"y")])


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="not between 1 and 10"):
        pack(spark.createDataFrame([(length,)], "length int"), 10)


@pytest.mark.parametrize(
    "rows", [[(1, "a b c d e"), (2, None), (2, None), (None, "f g h")], []]
)
def test_sequences_contain_chunk_token_ids(spark, rows):
    vocab_name = "word_bpe_49k.json"
    sequences = pack_documents(
        documents(spark, rows), jobs.resolve_vocabulary_path(vocab_name), 1, 4
    )
    actual = [
        (p["doc_id"], p["piece"], 4 * p["piece"], p["length"], ids[: 4 * p["length"]])
        for sequence in to_records(sequences)
        for p in sequence["pieces"]
        for ids in [sequence["ids"][4 * p["offset"] :]]
    ]
    assert sort_rows(actual) == sort_rows(reference_chunks(rows, vocab_name, 4))


def test_job_packs_every_chunk(spark, small_dir, small_corpus):
    packed = jobs.training_sequences(spark, small_dir)
    chunks = reference_chunks(small_corpus, "word_bpe_49k.json", 4096)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks]
    assert_rows(packed.drop("sequence_id", "offset"), expected)
    assert_tightly_packed(to_records(packed), 4096)
