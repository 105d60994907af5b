"""Detect benchmark contamination in a training corpus using a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.llm.inverted_index import PositionalIndex, phrase_key, tokenize_terms
from cohortlake.operators.joins import fan_out_join, salted_join
from cohortlake.scratch import materialize, releasing


def find_contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Find spans in each indexed document that match a benchmark n-gram of ``window`` words.

    ``benchmark`` has ``item_id`` and ``text`` columns. An item shorter than ``window`` yields one
    n-gram, and an item with null text or no words matches nothing. ``slop`` enables approximate
    matching of lightly reworded n-grams; see :meth:`PositionalIndex.occurrences`.

    Returns one row per indexed row, with ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans``
    (0-based ``first`` and ``last`` word positions) and ``items``, the sorted, distinct ids of the
    matching items. Items with a null id can match but aren't listed. Null or empty documents have
    no words, and long documents are not truncated. Duplicate rows and rows with a null id are
    preserved. An empty benchmark matches nothing, and an empty corpus produces an empty result.
    """
    if window < 1:
        raise ValueError("A window needs a word")
    with releasing(benchmark.sparkSession) as keep:
        ngrams = materialize(_build_ngrams(benchmark, window))
        matches = index.occurrences(ngrams, slop)
        item_phrases = ngrams.select(phrase_key("terms"), "item_id").distinct()
        doc_phrases = matches.select("phrase", "row").distinct()
        doc_items = fan_out_join([doc_phrases, item_phrases], ["phrase"], "inner")
        items = doc_items.groupBy("row").agg(
            F.sort_array(F.collect_set("item_id")).alias("items")
        )
        report = (
            index.documents()
            .join(_merge_spans(matches), "row", "left")
            .join(items, "row", "left")
        )
        array_cols = [
            F.coalesce(name, F.array()).alias(name) for name in ("spans", "items")
        ]
        return keep(
            report.select("doc_id", "n_words", "n_hit", *array_cols).fillna(
                {"n_hit": 0}
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, preserving all input columns.

    Filtering is by id: rows with the same id, including null, are kept or dropped together.
    """
    with releasing(docs.sparkSession) as keep:
        report = find_contamination(
            PositionalIndex.build(docs), benchmark, window, slop
        )
        contaminated_keys = keep(
            report.filter("n_hit > 0")
            .select(F.struct("doc_id").alias("key"))
            .distinct()
        )
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"))
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    return salted_join(keyed_docs, contaminated_keys, ["key"], "left_anti").select(
        "row.*"
    )


def _build_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    items = benchmark.select("item_id", tokenize_terms("text").alias("terms"))
    exploded = items.withColumn("start", F.explode(starts))
    return exploded.select(
        "item_id", F.slice("terms", F.col("start"), window).alias("terms")
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per row and count the words they cover."""
    window_spec = Window.partitionBy("row").orderBy("first", "last")
    prev_max_end = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("row", "first", "last")
        .distinct()
        .withColumn("opens", F.col("first") > prev_max_end + 1)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("row", "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("row")
        .agg(
            F.sum(F.col("last") - F.col("first") + 1).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"),
        )
    )
