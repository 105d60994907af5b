"""Small synthetic corpora for tests."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from tests.compare import assert_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "shard",
    "size",
    "digest",
    "salt",
    "group",
    "target",
    "rank",
    "carried_0",
    "a.b",
]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (id, text) rows, adding columns with conflicting names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).repartition(partitions, "doc_id")
    return docs.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def random_words(rng, count, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edge_case_rows(first_id=9000):
    """Return null, blank, duplicate, very long and non-ASCII rows."""
    long_text = " ".join(random_words(random.Random(0), 30_000))
    texts = [
        None,
        None,
        "",
        " \t\n",
        "Été",
        "éTé",
        "été",
        "no break x\x00y",
        "z" * 70_000,
    ]
    texts += [
        "z" * 69_999 + "y",
        long_text,
        long_text + " end",
        "漢字 😀 " * 20,
        "a\x0bb\x0cc\rd\x1ce",
    ]
    rows = list(enumerate(texts, start=first_id))
    duplicate_row = (first_id + 100, " ".join(random_words(random.Random(1), 40)))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (-5, "a negative id"),
        (None, duplicate_row[1]),
    ]


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def assert_matches_sql(actual, source_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark", "labels"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
        expected = connection.sql(query).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows(actual, expected)
