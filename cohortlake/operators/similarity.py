"""An exact edit-distance self-join that avoids all-pairs comparison within a group.

Each string is split into segments. Two edits affect at most two of them, so a similar string
contains all the others, slightly shifted. Each way of omitting two segments gives a signature, and
only strings that share a signature are compared. With three segments this is the scheme of Li,
Deng, Wang and Feng, "Pass-Join", 2011.

Strings with the same signature form a bucket, and oversized buckets are refined separately. The
bucket's common prefix and suffix are stripped, which preserves edit distances, and the remainder is
split into twice as many segments. A bucket that is still oversized after two refinements consists
mostly of matches, so its strings are compared directly, in blocks distributed across tasks.
"""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import explode_rows, evaluate_once
from cohortlake.operators.joins import fan_out_join, lookup_join
from cohortlake.operators.relational import union_by_name
from cohortlake.operators.skew import ensure_min_partitions
from cohortlake.scratch import materialize

MAX_EDITS = 2

# (length difference between the strings, offset of the substring between the two edits)
_ALIGNMENTS = ((0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 1))
_UNSHIFTED_ALIGNMENTS = ((0, 0),)
_SEGMENTS = (3, 6, 12)
# Characters consumed from each string by a substitution, a deletion and an insertion.
_EDITS = ((1, 1), (1, 0), (0, 1))
_SHORT_TEXT = 64


def find_similar_texts(
    texts: DataFrame, keys: Sequence[str], text_col: str, max_bucket_size: int = 32
) -> DataFrame:
    """Find all pairs of different strings with equal ``keys`` and an edit distance of at most two.

    ``texts`` must be deduplicated and is read several times. Returns the keys, ``text_a`` (which
    sorts first), ``text_b`` and ``distance``. ``max_bucket_size`` is the number of strings per
    signature above which finer segments are used; it doesn't change the result.
    """
    pending = texts.select(*keys, F.lit(0), text_col, text_col).toDF(
        *keys, "_crowd", "_text", "_core"
    )
    candidates = []
    for num_segments in _SEGMENTS:
        pending = ensure_min_partitions(pending)
        index = _compute_signatures(pending, keys, num_segments, _UNSHIFTED_ALIGNMENTS)
        probes = _compute_signatures(pending, keys, num_segments, _ALIGNMENTS)
        oversized = (
            _find_oversized_buckets(index, num_segments, max_bucket_size)
            if num_segments != _SEGMENTS[-1]
            else None
        )
        if oversized is not None:
            pending = _strip_common_affixes(
                lookup_join(probes, oversized, ["_signature"], "left_semi"), keys
            )
            index = lookup_join(index, oversized, ["_signature"], "left_anti")
            probes = lookup_join(probes, oversized, ["_signature"], "left_anti")
        renamed_index = index.withColumnsRenamed(
            {"_text": "_other", "_core": "_other_core"}
        )
        # Size estimates ignore the many signatures per string, so prevent a broadcast join.
        join_inputs = [probes, renamed_index.hint("merge")]
        candidates.append(fan_out_join(join_inputs, ["_signature", *keys], "inner"))
        if oversized is None:
            break

    pairs = union_by_name(candidates).filter(F.col("_core") != F.col("_other_core"))
    return (
        pairs.select(
            *keys,
            F.least("_text", "_other").alias("text_a"),
            F.greatest("_text", "_other").alias("text_b"),
            _bounded_edit_distance(F.col("_core"), F.col("_other_core")).alias(
                "distance"
            ),
        )
        .filter(F.col("distance") > 0)
        .distinct()
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Find the common prefix length by binary search. For equal strings it exceeds their length."""

    def extend_prefix(length: Column, step: Column) -> Column:
        prefixes_match = F.left(left, length + step) == F.left(right, length + step)
        return F.when(prefixes_match, length + step).otherwise(length)

    return F.aggregate(
        F.expr("transform(sequence(29, 0), n -> shiftleft(1, n))"),
        F.lit(0),
        extend_prefix,
    )


def _bounded_edit_distance(left: Column, right: Column) -> Column:
    """Return the edit distance, or -1 if it exceeds two.

    Spark's ``levenshtein`` takes quadratic time, so it is only used for short strings.
    """

    def strip_prefix_and_reverse(
        pair: Column, callback: Callable[[Column], Column]
    ) -> Column:
        def reverse_remainders(prefix_length: Column) -> Column:
            return F.transform(
                pair, lambda text: F.reverse(F.substr(text, prefix_length + 1))
            )

        return evaluate_once(
            evaluate_once(_common_prefix_length(pair[0], pair[1]), reverse_remainders),
            callback,
        )

    def trimmed_distance(trimmed: Column) -> Column:
        def trim_ends(side: int, start: int, end: int) -> Column:
            return F.substring(
                trimmed[side], start + 1, F.length(trimmed[side]) - start - end
            )

        # Trimmed strings differ at both ends, so long ones need an edit at each and none between.
        matches = [
            trim_ends(0, a, c) == trim_ends(1, b, d)
            for (a, b), (c, d) in product(_EDITS, _EDITS)
        ]
        return (
            levenshtein_if_short(trimmed)
            .when(F.array_max(F.array(*matches)), MAX_EDITS)
            .otherwise(-1)
        )

    def levenshtein_if_short(pair: Column) -> Column:
        return F.when(
            F.length(pair[0]) <= _SHORT_TEXT, F.levenshtein(pair[0], pair[1], MAX_EDITS)
        )

    pair = F.array(left, right)
    distance = strip_prefix_and_reverse(
        pair,
        lambda reversed_pair: strip_prefix_and_reverse(reversed_pair, trimmed_distance),
    )
    return levenshtein_if_short(pair).otherwise(distance)


def _find_oversized_buckets(
    index: DataFrame, num_segments: int, max_bucket_size: int
) -> DataFrame | None:
    # Once segments are single characters, all strings with the same signature match each other.
    counts = (
        index.filter(F.length("_core") > num_segments).groupBy("_signature").count()
    )
    oversized = materialize(
        counts.filter(F.col("count") > max_bucket_size).drop("count")
    )
    return None if oversized.isEmpty() else oversized


def _strip_common_affixes(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Strip the prefix and suffix shared by all strings in each bucket."""
    members = materialize(members.distinct())
    core = F.col("_core")
    affix_lengths = members.groupBy("_signature").agg(
        # The common prefix of the lexicographic min and max is shared by the whole bucket.
        _common_prefix_length(F.min(core), F.max(core)).alias("_start"),
        _common_prefix_length(F.min(F.reverse(core)), F.max(F.reverse(core))).alias(
            "_end"
        ),
        F.min(F.length(core)).alias("_shortest"),
    )
    prefix_length = F.least("_start", "_shortest")
    strip_length = F.least(prefix_length + F.col("_end"), F.col("_shortest"))
    trimmed = lookup_join(
        members, materialize(affix_lengths), ["_signature"], "inner"
    ).select(
        *keys,
        "_signature",
        "_text",
        F.substring(core, prefix_length + 1, F.length(core) - strip_length),
    )
    return materialize(trimmed.toDF(*keys, "_crowd", "_text", "_core"))


def _compute_signatures(
    texts: DataFrame,
    keys: Sequence[str],
    num_segments: int,
    alignments: Sequence[tuple[int, int]],
) -> DataFrame:
    """Hash the remaining substrings for each string, alignment and pair of omitted segments."""
    text = F.col("_core")
    first = F.col("_first")
    second = F.col("_second")
    length_diff = F.col("_growth")
    shift = F.col("_shift")
    length = F.length(text) - length_diff

    def segment_start(segment: Column) -> Column:
        return F.floor(segment.cast("bigint") * length / num_segments).cast("int")

    def slice_text(start: Column, end: Column, offset: Column | int) -> Column:
        return F.substring(text, start + offset + 1, end - start)

    substrings = [
        slice_text(F.lit(0), segment_start(first), 0),
        slice_text(segment_start(first + 1), segment_start(second), shift),
        slice_text(segment_start(second + 1), length, length_diff),
    ]
    signature = F.xxhash64(*keys, "_crowd", length, first, second, *substrings)
    return (
        texts.withColumn(
            "_first", F.explode(F.sequence(F.lit(0), F.lit(num_segments - 2)))
        )
        .withColumn(
            "_second", F.explode(F.sequence(first + 1, F.lit(num_segments - 1)))
        )
        .select(
            "*",
            explode_rows(
                {"_growth": diff, "_shift": offset} for diff, offset in alignments
            ),
        )
        # Adjacent segments have nothing between them, so one shift per length difference is enough.
        .filter((second > first + 1) | (shift == F.floor(length_diff / 2)))
        .filter(length >= 0)
        .select(*keys, "_text", "_core", signature.alias("_signature"))
    )
