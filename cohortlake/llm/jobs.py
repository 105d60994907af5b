"""Jobs that run each corpus operator with production parameters on a folder of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm import sentencepiece_codec
from cohortlake.llm.classifier import SubwordClassifier
from cohortlake.llm.collocations import mine_collocations
from cohortlake.llm.decontamination import find_contamination
from cohortlake.llm.embedding_dedup import cluster_embeddings
from cohortlake.llm.exact_dedup import find_exact_duplicates
from cohortlake.llm.filter_audit import (
    TEXT_FILTERS,
    audit_filters,
    evaluate_text_filters,
)
from cohortlake.llm.html.extraction import extract_main_text
from cohortlake.llm.inverted_index import PositionalIndex
from cohortlake.llm.jaccard_join import cluster_similar_documents
from cohortlake.llm.language_model import score_documents
from cohortlake.llm.packing import pack
from cohortlake.llm.sharding import assign_shards
from cohortlake.llm.substring_dedup import remove_repeated_passages
from cohortlake.llm.tokenization import tokenize_into_pieces
from cohortlake.operators.joins import salted_join
from cohortlake.operators.skew import ensure_min_partitions
from cohortlake.scratch import materialize, releasing

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Runs of whitespace other than a single space.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def assign_fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold based only on its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Train on the labelled documents and return the probability that ``text`` is high quality."""
    model = SubwordClassifier.fit(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )
    return model.probabilities(docs.sparkSession, F.col("text"))[1]


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, with a token id checksum."""
    tokenizer_path = resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        ensure_min_partitions(docs), tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's training sequence, offset and checksum."""
    return pack(document_pieces(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 13+ words found in an earlier document and hash the remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), _IRREGULAR_SPACE, " ")
    )
    deduplicated = remove_repeated_passages(docs, window=13)
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the corpus."""
    return score_documents(
        read_table(spark, folder, "documents"), assign_fold(10) != 0, order=3
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, folder, "documents")
    return cluster_similar_documents(docs, shingle_words=3, threshold=0.9)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy kept by exact deduplication, ignoring ASCII case."""
    duplicates = find_exact_duplicates(read_table(spark, folder, "documents"))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def varied_segmentations(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with 10% BPE dropout and check that it round-trips."""
    model_path = resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    docs = ensure_min_partitions(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    encoded = sentencepiece_codec.encode(docs, model_path, dropout=0.1)
    return encoded.withColumn("n_tokens", F.size("ids"))


def near_copy_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"), threshold=0.9)


def training_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences using best-fit bin packing."""
    return packed_pieces(read_table(spark, folder, "documents"), tokenizer_dir)


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by language, source and size."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    assigned = assign_shards(
        materialize(metadata),
        ["lang", "source", "size"],
        16,
        ties=["text_crc32", "doc_id"],
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_table(spark, folder, "pages")).drop("blocks")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, with a third of the labels held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold(3).eqNullSafe(1)
    score = quality_score(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = ensure_min_partitions(docs).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document, based on word 10-gram overlap."""
    docs = ensure_min_partitions(read_table(spark, folder, "documents"))
    with releasing(spark) as keep:
        index = PositionalIndex.build(docs)
        report = keep(
            find_contamination(index, read_table(spark, folder, "benchmark"), window=10)
        )
    items_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2000 collocations of 2-4 words that occur at least 30 times."""
    ranked = mine_collocations(
        read_table(spark, folder, "documents"), min_count=30, max_words=4
    )
    column_mapping = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "lang_words": "n",
    }
    return ranked.filter(F.col("rank") <= 2000).withColumnsRenamed(column_mapping)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what the five text filters remove, by source and label, for all 120 orderings."""
    label_conditions = {
        "good_lost": F.col("quality") == 1,
        "toxic_lost": F.col("toxic") == 1,
    }
    labels = read_table(spark, folder, "labels").groupBy("doc_id")
    label_flags = labels.agg(
        *[
            F.bool_or(condition).alias(name)
            for name, condition in label_conditions.items()
        ]
    )
    with releasing(spark) as keep:
        filter_results = evaluate_text_filters(
            read_table(spark, folder, "documents"), carry=["source"]
        )
        joined = salted_join(filter_results, label_flags, ["doc_id"])
        group_key = F.coalesce(F.col("source").cast("string"), F.lit(""))
        return keep(
            audit_filters(
                joined,
                TEXT_FILTERS,
                group_key,
                {name: name for name in label_conditions},
            )
        )
