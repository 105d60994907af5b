"""Collocation mining: find frequent phrases whose parts rarely occur independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.frequent_phrases import SamplingConfig, find_frequent_phrases
from cohortlake.operators.joins import lookup_join, salted_join
from cohortlake.operators.ordered import with_row_number
from cohortlake.operators.skew import find_heavy_keys
from cohortlake.scratch import materialize, releasing

# The score of a phrase whose parts only occur together.
MAX_SCORE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    nested_percent: int = 80,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Rank each language's frequent phrases of two or more words; see :func:`rank_collocations`.

    Tokenization and edge cases follow :func:`find_frequent_phrases`: null ``lang`` becomes ``und``,
    null ``text`` is treated as empty, long texts and duplicate rows are counted in full, and empty
    input produces an empty result.
    """
    with releasing(docs.sparkSession) as keep:
        counts = find_frequent_phrases(docs, min_count, max_words, sampling).counts
        return keep(rank_collocations(counts, nested_percent))


def rank_collocations(counts: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Rank phrases from :func:`find_frequent_phrases` by minimum Dice coefficient over all splits.

    Each two-way split has a ``left_count`` and a ``right_count``. Its ``score`` is
    ``2 * count / (left_count + right_count)`` in integer parts per million. The lowest-scoring
    split is used, with ties broken by earliest position. A phrase is dropped if a longer phrase
    containing it accounts for at least ``nested_percent`` of its occurrences. The remaining phrases
    get a 1-based ``rank`` per ``lang``, ordered by descending score, descending count, then
    ``phrase`` in byte order. ``lang_words`` is the total word count for the language.
    """
    words = F.split("phrase", " ")
    candidates = _drop_nested_phrases(counts.filter(F.size(words) > 1), nested_percent)
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    ).withColumns(
        {
            "left": _prefix_or_suffix(F.col("cut")),
            "right": _prefix_or_suffix(F.col("cut") - F.size(words)),
        }
    )
    splits = with_counts = materialize(splits)
    for side in ("left", "right"):
        join_keys = ["lang", side]
        side_counts = counts.toDF("lang", side, f"{side}_count")
        with_counts = salted_join(
            with_counts,
            side_counts,
            join_keys,
            "inner",
            find_heavy_keys(splits, join_keys),
        )

    denominator = _widen_count("left_count") + _widen_count("right_count")
    score = F.call_function(
        "div", _widen_count("count") * (2 * MAX_SCORE), denominator
    ).alias("score")
    min_split = F.min(F.struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    scored = with_counts.groupBy("lang", "phrase", "count").agg(min_split)
    scored = materialize(
        scored.select("lang", "phrase", "count", "weakest.*").drop("cut")
    )
    ranked = with_row_number(
        scored, ["lang"], [F.desc("score"), F.desc("count"), "phrase"], "rank"
    )
    totals = counts.filter("phrase = ''").select(
        "lang", F.col("count").alias("lang_words")
    )
    return lookup_join(ranked, totals, ["lang"], "inner").select(
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "lang_words",
        "score",
    )


def _widen_count(name: str) -> Column:
    """Cast a count column to decimal to avoid overflow in multiplication."""
    return F.col(name).cast("decimal(19, 0)")


def _prefix_or_suffix(num_words: Column) -> Column:
    """Return the first ``num_words`` words of the phrase, counting from the end if negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), num_words)


def _drop_nested_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases with at least ``percent`` of their occurrences inside one longer phrase.

    A phrase is never more frequent than its subphrases, so only one-word extensions need checking.
    """
    subphrase_size = F.size(F.split("phrase", " ")) - 1
    subphrases = F.explode(
        F.array(_prefix_or_suffix(subphrase_size), _prefix_or_suffix(-subphrase_size))
    ).alias("phrase")
    extensions = phrases.filter(subphrase_size > 1).select("lang", subphrases, "count")
    max_extension_counts = extensions.groupBy("lang", "phrase").agg(
        F.max("count").alias("around")
    )
    is_nested = _widen_count("around") * 100 >= _widen_count("count") * percent
    joined = phrases.join(max_extension_counts, ["lang", "phrase"], "left")
    return joined.filter(~is_nested.eqNullSafe(True)).drop("around")
