import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings, strategies

from cohortlake.llm import jobs
from cohortlake.llm.arrays import GOLDEN_RATIO_64, mix64
from cohortlake.llm.sentencepiece_codec import PieceModel, decode, encode
from tests.compare import assert_rows, to_records, to_rows
from tests.llm.corpora import documents, edge_case_rows


@pytest.fixture(scope="module")
def model_file():
    return jobs.resolve_vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def keys_for(texts):
    return np.arange(len(texts), dtype=np.uint64)


def reference_bpe_encode(processor, text, key, dropout):
    symbols = list(enumerate("▁" + text.replace(" ", "▁"), start=1))
    while True:
        candidates = []
        for i, ((position, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = processor.piece_to_id(left + right)
            seed = np.array([position], np.uint64) * GOLDEN_RATIO_64 + np.uint64(key)
            if (
                piece_id
                and int(mix64(seed ^ np.uint64(piece_id))[0]) >= dropout * 2**64
            ):
                candidates.append((-processor.get_score(piece_id), i))
        if not candidates:
            return [processor.piece_to_id(piece) for _, piece in symbols]
        i = min(candidates)[1]
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]


def test_ids_match_sentencepiece_without_dropout(model, library, small_corpus):
    texts = [text for _, text in small_corpus] + [
        "",
        " ",
        " " * 700 + "x  y ",
        "漢字😀\x00é\n<s>",
    ]
    texts += [
        "".join(random.Random(n).choices("acgt", k=n)) for n in (511, 512, 513, 3000)
    ]
    assert model.encode(texts, keys_for(texts), 0).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_bpe_dropout_matches_reference(model, library, dropout):
    texts = ["the international  reconstruction of nothing in particular"] * 5 + [
        "ab" * 270
    ]
    expected = [
        reference_bpe_encode(library, text, n, dropout) for n, text in enumerate(texts)
    ]
    assert model.encode(texts, keys_for(texts), dropout).to_pylist() == expected


@settings(deadline=None, max_examples=60, database=None)
@given(texts=strategies.lists(strategies.text() | strategies.text(" ▁a\n"), min_size=1))
def test_any_text_decodes_losslessly(model, texts):
    assert model.decode(model.encode(texts, keys_for(texts), 0.3)) == texts


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_dataframe_round_trip(spark, model_file, rows):
    assert_rows(decode(encode(documents(spark, rows), model_file), model_file), rows)


def test_ids_depend_on_seed_but_not_partitioning(spark, model_file):
    rows = [
        (n, "the same sentence about international cooperation " * 5) for n in range(20)
    ]

    def encode_rows(seed, partitions):
        return to_rows(
            encode(documents(spark, rows, partitions), model_file, seed=seed)
        )

    baseline = encode_rows(1, 1)
    assert baseline == encode_rows(1, 5) != encode_rows(2, 1)
    assert len({tuple(token_ids) for _, token_ids, _ in baseline}) == len(rows)


def test_control_and_invalid_ids(spark, model_file, library):
    ids = [1, *library.encode("ok"), 2, -1, None, 10**6]
    encoded = spark.createDataFrame([(1, ids)], "doc_id long, ids array<int>")
    assert_rows(decode(encoded, model_file), [(1, "ok���")])


def test_job_is_lossless(spark, small_dir, small_corpus):
    rows = to_records(jobs.varied_segmentations(spark, small_dir))
    assert len(rows) == len(small_corpus) and all(row["lossless"] for row in rows)
