import random

import pytest

import corpus_pipeline
from cohortlake.scratch import materialize
from tests.compare import assert_rows, plan_of, to_records
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, random_words
from tests.llm.test_packing import assert_tightly_packed, reference_chunks


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    clean = {n: random_words(rng, 150) for n in range(30)}
    # Synthetic cases: low quality, exact and near duplicates, partly and fully copied passages.
    words = clean | {
        n: [word + "$$$" for word in random_words(rng, 60)] for n in range(30, 40)
    }
    words[40] = [word.upper() for word in clean[0][:2]] + clean[0][2:]
    words[41] = clean[1] + ["postscript"]
    words[42] = random_words(rng, 100) + clean[2][:60]
    words[43] = clean[3][:50] + clean[4][:50]
    return {n: " ".join(doc_words) for n, doc_words in words.items()}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [*texts.items(), (5, texts[5]), (44, None), (45, ""), (None, texts[6])]
    docs = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) n_chars", "1 n_words"
    )
    docs.write.parquet(str(path / "documents.parquet"))
    labels = [(n, int(n < 30)) for n in range(10, 36)] + [(45, 1), (1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_each_stage_removes_expected_documents(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes, remaining_ids = docs.dtypes, {*texts, 44, 45, None}
    removed_by_stage = [set(range(30, 40)), {0, 44, None}, {41}, {43}]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        docs, remaining_ids = (
            materialize(stage(spark, docs, folder)),
            remaining_ids - removed_ids,
        )
        rows = to_records(docs)
        assert (
            docs.dtypes == input_dtypes
            and {row["doc_id"] for row in rows} == remaining_ids
        )

    expected = texts | {42: " ".join(texts[42].split()[:100]), 45: ""}
    actual = sorted((row["doc_id"], row["text"], row["n_chars"]) for row in rows)
    assert actual == [(n, expected[n], len(expected[n])) for n in sorted(remaining_ids)]
    packed = to_records(corpus_pipeline.STAGES[-1][1](spark, docs, folder))
    assert sorted(row["doc_id"] for row in packed) == sorted(remaining_ids)


def test_output_contains_token_ids_of_deduplicated_texts(spark, folder, texts):
    expected_texts = {n: texts[n] for n in [*range(1, 30), 40]}
    expected_texts |= {42: " ".join(texts[42].split()[:100]), 45: ""}
    packed = corpus_pipeline.run(spark, folder)
    expected = reference_chunks(list(expected_texts.items()), "word_bpe_49k.json", 4096)
    assert_rows(packed.select("doc_id", "piece", "start", "length", "ids"), expected)
    assert_tightly_packed(to_records(packed), 4096)


# Synthetic texts that differ only after a very long common prefix.
LONG_TEXT = " ".join(random_words(random.Random(1), 30_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, LONG_TEXT),
    (4, LONG_TEXT + " end"),
    (5, "w1 w2"),
    (5, "w1 w2"),
    (None, "w3"),
]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_one_copy, [*EDGE_CASE_ROWS[1:5], EDGE_CASE_ROWS[6]]),
        (
            corpus_pipeline.keep_one_near_copy,
            [*EDGE_CASE_ROWS[:3], *EDGE_CASE_ROWS[5:]],
        ),
        (
            corpus_pipeline.cut_repeated_passages,
            [*EDGE_CASE_ROWS[:3], (4, "end"), *EDGE_CASE_ROWS[4:]],
        ),
    ],
)
def test_deduplication_stage_handles_edge_cases(spark, folder, stage, kept):
    assert_rows(
        stage(spark, documents(spark, EDGE_CASE_ROWS), folder),
        [(*row, *CONFLICTING_COLUMNS) for row in kept],
    )


@pytest.mark.parametrize(
    ("good", "keeps_empty"), [(range(10, 30), True), (range(10, 13), False)]
)
def test_quality_stage_handles_edge_cases(spark, folder, texts, good, keeps_empty):
    low_quality_text = f"{texts[10]} {' '.join([texts[30]] * 300)}"
    good_rows = [(n, texts[n]) for n in good] + [
        (None, " ".join([texts[11]] * 200))
    ] * 2
    empty_rows = [(100, None), (101, "")]
    docs = documents(
        spark,
        [
            *good_rows,
            *empty_rows,
            *((n, texts[n]) for n in range(30, 36)),
            (102, low_quality_text),
        ],
    )
    actual = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert_rows(
        actual,
        [(*row, *CONFLICTING_COLUMNS) for row in good_rows + empty_rows * keeps_empty],
    )


def test_packing_stage_handles_edge_cases(spark, folder):
    packed = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_ROWS), folder
    )
    expected = reference_chunks(EDGE_CASE_ROWS, "word_bpe_49k.json", 4096)
    assert_rows(packed.select("doc_id", "piece", "start", "length", "ids"), expected)
    assert_tightly_packed(to_records(packed), 4096)


def test_single_partition_scan_is_repartitioned_before_scoring(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").coalesce(1)
    plan = plan_of(corpus_pipeline.keep_good_quality(spark, docs, folder))
    assert plan.index("ArrowEvalPython") < plan.index("Exchange")


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{folder}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
