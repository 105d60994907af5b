"""Aggregate content statistics for each wrapper slot across all pages of a host.

A text is *recurring* if it appears in the same slot alongside different articles. Page counts can't
measure this, since one article may be served under many URLs. Instead, texts that appear on exactly
the same pages form a co-occurrence group (the ``company`` column). A page's article is identified
by its most distinctive group: the one with the highest ratio of text prominence to page count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.llm.html.content import WrapperTermStats
from cohortlake.operators.joins import salted_join
from cohortlake.operators.relational import union_by_name
from cohortlake.scratch import materialize

_HEADING_BONUS = 4


def compute_slot_evidence(outlines: DataFrame, slot_mappings: DataFrame) -> DataFrame:
    """Return an ``evidence`` array per ``shape``, with one ``WrapperTermStats`` struct per term.

    ``outlines`` has the distinct pages with their ``wrapper`` and ``slots``; see ``Templates``.
    """
    counts = union_by_name(
        [_count_slot_occurrences(outlines), _count_slot_characters(outlines)]
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in WrapperTermStats._fields
        if name in counts.columns
    ]
    totals = materialize(counts.groupBy("key").agg(*sum_exprs).fillna(0))
    terms = slot_mappings.select(
        "shape", "wrapper", F.posexplode("slots").alias("term", "place")
    )
    keyed_terms = terms.select(
        "shape", "term", "place.*", _slot_key(F.col("place.slot"))
    )
    indexed_stats = F.collect_list(
        F.struct("term", F.struct(*WrapperTermStats._fields).alias("found"))
    )
    evidence = F.sort_array(indexed_stats)["found"].alias("evidence")
    return (
        salted_join(keyed_terms, totals, ["key"], "inner")
        .groupBy("shape")
        .agg(evidence)
    )


def _slot_key(slot: Column) -> Column:
    return F.xxhash64("wrapper", slot).alias("key")


def _count_slot_occurrences(outlines: DataFrame) -> DataFrame:
    """Count the ``pages`` and ``elements`` for each shape and slot."""
    terms = outlines.select(
        "shape", "wrapper", F.inline(F.arrays_zip("slots", "elements"))
    )
    element_count = F.sum("elements").alias("elements")
    slot_counts = terms.groupBy("shape", _slot_key(F.col("slots.slot"))).agg(
        element_count
    )
    # Each page fills every slot of its shape, and the root once, so the minimum is the page count.
    return slot_counts.withColumn(
        "pages", F.min("elements").over(Window.partitionBy("shape"))
    )


def _count_slot_characters(outlines: DataFrame) -> DataFrame:
    """Count total, ``linked``, ``recurring`` and ``fresh`` characters for each slot and text."""

    def add_slot_key(block: Column) -> Column:
        key = _slot_key(F.col("slots")[block["term"]]["slot"])
        return block.withField("key", key).withField(
            "text", F.xxhash64(key, block["text"])
        )

    hashed_cols = {
        "page": F.xxhash64("page"),
        "blocks": F.transform("blocks", add_slot_key),
    }
    pages = outlines.withColumns(hashed_cols)
    blocks = pages.select("page", F.inline("blocks")).drop("term")
    distinct_text = F.explode(F.array_distinct("blocks.text")).alias("text")
    pages_by_text = pages.select("page", distinct_text).groupBy("text")
    page_sets = pages_by_text.agg(
        F.count("*").alias("spread"), F.bit_xor("page").alias("company")
    )
    joined = salted_join(blocks, materialize(page_sets.filter("spread > 1")), ["text"])
    enriched = joined.fillna({"spread": 1}).withColumn(
        "company", F.coalesce("company", "page")
    )

    group_window = Window.partitionBy("page", "company")
    bonus = F.when(
        F.bool_or("is_heading").over(group_window), _HEADING_BONUS
    ).otherwise(1)
    weight = F.sum("prominence").over(group_window) * bonus / F.col("spread")
    article = F.max(F.struct("weight", "company")).over(Window.partitionBy("page"))[
        "company"
    ]
    text_stats = (
        enriched.repartition("page")
        .withColumn("weight", weight)
        .withColumn("article", article)
        .groupBy("key", "text")
        .agg(
            (F.min("article") != F.max("article")).alias("recurs"),
            *[F.sum(name).alias(name) for name in ("chars", "linked")],
        )
    )
    count_exprs = [
        "if(recurs, chars, 0) AS recurring",
        "if(recurs, 0, chars - linked) AS fresh",
    ]
    return text_stats.selectExpr("key", "chars", "linked", *count_exprs)
