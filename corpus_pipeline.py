"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns.

Every stage processes text of any length without truncation, accepts extra columns with any name,
and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.columns import column
from cohortlake.llm.exact_dedup import drop_exact_duplicates
from cohortlake.llm.jaccard_join import drop_near_duplicates
from cohortlake.llm.jobs import (
    SEQUENCE_TOKENS,
    document_pieces,
    quality_score,
    read_table,
)
from cohortlake.llm.packing import pack_with_ids
from cohortlake.llm.substring_dedup import remove_repeated_passages
from cohortlake.operators.skew import ensure_min_partitions
from cohortlake.scratch import releasing


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``; with no labels, keep all.

    Documents scoring at least 0.5 are kept. Null or empty text has no features, so it is kept if at
    least half of the training examples are positive. Long texts are scored in full, and duplicate
    rows are kept or dropped together, with or without an ID. Other columns pass through, and empty
    input gives an empty result.
    """
    score = quality_score(docs, read_table(spark, sf_dir, "labels"))
    return ensure_min_partitions(docs).filter(score >= 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest ID.

    Null text is treated as empty, and long texts are compared in full. Duplicate rows collapse to
    one, and a row with a null ID is kept only if none of its duplicates has an ID. Other columns
    pass through, and empty input gives an empty result.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each cluster.

    Documents match if their five-word shingles have a Jaccard similarity of at least 0.8. Null or
    blank texts and rows with a null ID never match, and long texts are compared in full. Duplicate
    rows collapse to one. Other columns pass through, and empty input gives an empty result.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word passages found in an earlier document, and drop documents that this empties.

    Null and empty texts are unchanged, and long texts are searched in full. Rows that share an ID
    aren't deduplicated against each other, and null IDs sort last. ``n_chars`` is recomputed for
    modified texts. Other columns pass through, and empty input gives an empty result.
    """
    other_cols = [name for name in docs.columns if name != "text"]
    nested = docs.select(
        "doc_id", "text", F.struct(*map(column, other_cols)).alias("others")
    )
    deduped = remove_repeated_passages(nested, window=13).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    output_cols = {name: F.col("others")[name] for name in other_cols} | {
        "text": F.col("text")
    }
    if "n_chars" in output_cols:
        is_modified = F.col("n_removed") > 0
        output_cols["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            output_cols["n_chars"]
        )
    return deduped.select(*[output_cols[name].alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 4096 tokens.

    A sequence is its chunks' ``ids`` (little-endian uint32) concatenated in ``offset`` order.

    Null or empty text becomes a single end-of-text token, and only texts longer than a sequence are
    split. Duplicate rows and rows with a null ID are packed like any other. Other columns are
    dropped, and empty input gives an empty result.
    """
    return pack_with_ids(document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("jaccard_near_dedup", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with releasing(spark) as materialize_result:
        for _, stage in STAGES:
            with releasing(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_result(docs)
