"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Shingles are sorted by ascending document frequency. Two sets can only meet the threshold if their
prefixes in that order share a shingle. Documents with the same set size and prefix pass or fail
every filter together, so they are collapsed into one group. Pairs of groups are filtered, and only
the remaining candidates are expanded to members and verified (Bouros, Ge and Mamoulis,
"Spatio-textual similarity joins", 2012). Shingles are identified by 64-bit hashes.

A large cluster of near-duplicates has quadratically many edges, but few are needed to connect it.
:func:`cluster_similar_documents` first compares each group with one likely match per shingle, then
joins only groups that are still in different components, so the final components are exact.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.arrays import (
    Groups,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)
from cohortlake.llm.components import find_connected_components
from cohortlake.llm.selection import filter_documents
from cohortlake.llm.shards import Shard, Shards
from cohortlake.llm.words import Words, rolling_hashes
from cohortlake.operators.joins import fan_out_join, salted_join
from cohortlake.operators.skew import find_heavy_keys
from cohortlake.scratch import materialize, materialize_with_count, releasing

_SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, digest binary, prefix array<long>, shared array<long>"
)


def cluster_similar_documents(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the minimum
    id in its connected component. The threshold is inclusive. A-Z are lowercased first.

    A text shorter than ``shingle_words`` is a single shingle; a null or blank text has no shingles
    and matches nothing. Long texts are not truncated. Rows that share an id form one node with the
    union of their edges. A row with a null id has no edges and a null ``component_id``. Empty input
    returns an empty result.
    """
    with releasing(docs.sparkSession) as keep:
        join = _GroupedPrefixJoin.of(docs, shingle_words, threshold)
        labels = find_connected_components(
            join.verify(join.likely_pairs()).select("a", "b").union(join.copies())
        )
        cross_edges = join.verify(join.pairs_between(labels)).select(
            "label_a", "label_b"
        )
        cross_edges, cross_edge_count = materialize_with_count(cross_edges)
        if cross_edge_count:
            labels = join.relabel(labels, find_connected_components(cross_edges))
        sizes = join.sets.select("doc_id", "size")
        labelled = salted_join(sizes, labels.toDF("doc_id", "component"), ["doc_id"])
        component = F.coalesce("component", "doc_id").alias("component_id")
        return keep(
            labelled.select("doc_id", F.col("size").alias("n_shingles"), component)
        )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents with duplicate sets.

    Each set is represented by its minimum id. The first DataFrame has ``a`` < ``b`` and
    ``similarity``; the second maps each duplicate's ``doc_id`` to its ``representative``. Edge
    cases are handled as in :func:`cluster_similar_documents`.
    """
    spark = docs.sparkSession
    with releasing(spark) as keep:
        join = _GroupedPrefixJoin.of(docs, shingle_words, threshold)
        edges = join.verify(
            join.pairs_between(spark.createDataFrame([], "node long, label long"))
        )
        ordered = edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
        )
        return keep(ordered), keep(join.copies().toDF("doc_id", "representative"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are not clustered and are
    kept.
    """
    clusters = cluster_similar_documents(docs, shingle_words, threshold)
    duplicate_ids = (
        clusters.filter("doc_id != component_id").select("doc_id").distinct()
    )
    key = F.col("doc_id").cast("long")
    return filter_documents(
        docs, key, duplicate_ids.withColumn("key", key), "left_anti"
    )


@dataclass(frozen=True)
class _GroupedPrefixJoin:
    """Intermediate DataFrames for a grouped prefix join.

    ``sets`` has one row per document, ``members`` one per distinct candidate set, and ``postings``
    one per group and prefix shingle, where ``rest`` counts the shingles from that position onward.
    ``contents`` holds the shared shingles of each id's distinct sets. ``live_count`` is the number
    of candidate documents, an upper bound on the rows per shingle, group or component.
    """

    threshold: Fraction
    sets: DataFrame
    members: DataFrame
    postings: DataFrame
    contents: DataFrame
    live_count: int

    @classmethod
    def of(
        cls, docs: DataFrame, shingle_words: int, threshold: float
    ) -> "_GroupedPrefixJoin":
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]"
            )
        ratio = Fraction(threshold).limit_denominator(10**6)
        shards = Shards.of(docs.select("doc_id", "text"))
        count_fn = partial(_count_shingles, shingle_words)
        frequencies = materialize(
            shards.exchange("frequency", count_fn, _sum_shingle_counts, short_keys=True)
        )
        sets = shards.apply(
            partial(_build_ordered_sets, shingle_words, ratio),
            _SHINGLE_SET_SCHEMA,
            [frequencies],
        )
        sets, candidate_count = materialize_with_count(sets, "digest IS NOT NULL")

        # A group hash collision is harmless: it only adds candidate pairs to verify.
        group_cols = ["size", "n_shared", "prefix"]
        candidates = sets.dropna(subset=["doc_id", "digest"]).withColumn(
            "n_shared", F.size("shared")
        )
        candidates = candidates.withColumn("group", F.xxhash64(*group_cols))
        members = candidates.groupBy("digest", "group").agg(
            F.min("doc_id").alias("member")
        )
        groups = candidates.groupBy("group", *group_cols).agg(
            F.min("doc_id").alias("head")
        )
        postings = groups.select(
            "*", F.posexplode("prefix").alias("position", "shingle")
        ).select(
            "shingle",
            "group",
            "head",
            "size",
            F.expr("n_shared - position").alias("rest"),
        )
        tables = (
            materialize(members),
            materialize(postings),
            _deduplicate_sets(candidates),
        )
        return cls(ratio, sets, *tables, candidate_count)

    def _join(
        self, df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted join, skipping skew detection when there are few candidate documents."""
        return salted_join(
            df, lookup, [key], how, find_heavy_keys(df, [key], self.live_count)
        )

    def _reaches_threshold(self, overlap: Column) -> Column:
        union = F.col("size_a") + F.col("size_b") - overlap
        return (
            overlap.cast("long") * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def _may_link(self) -> Column:
        """Return the positional filter predicate, which subsumes the size filter."""
        return self._reaches_threshold(F.least("rest_a", "rest_b"))

    def copies(self) -> DataFrame:
        """Map each document with a duplicate shingle set to that set's representative member."""
        doc_digests = self.sets.select("doc_id", "digest").dropna()
        matched = self._join(doc_digests, self.members, "digest")
        return matched.select("doc_id", "member").filter("doc_id != member")

    def likely_pairs(self) -> DataFrame:
        """Generate the first-pass candidate pairs.

        Each member is paired with its group's head (minimum id). For each prefix shingle, each
        head is paired with the head in which that shingle has the earliest position.
        """
        sort_key = F.struct(F.expr("size - rest AS position"), "head", "size", "rest")
        leaders = self.postings.groupBy("shingle").agg(F.min(sort_key).alias("leader"))
        leaders = leaders.select("shingle", "leader.*")
        leader_pairs = self._join(
            _with_side_suffix(self.postings, "a"),
            _with_side_suffix(leaders, "b"),
            "shingle",
        )
        heads = self.members.groupBy("group").agg(F.min("member").alias("head"))
        member_pairs = self._join(self.members, heads, "group").select("member", "head")
        pairs = (
            leader_pairs.filter(self._may_link())
            .select("head_a", "head_b")
            .union(member_pairs)
        )
        return pairs.toDF("a", "b").filter("a != b").distinct()

    def pairs_between(self, components: DataFrame) -> DataFrame:
        """Generate all candidate member pairs not already connected in ``components`` (id, label).

        Returns columns ``a``, ``b``, ``label_a`` and ``label_b``.
        """
        members = self.members.join(
            components.toDF("member", "label"), "member", "left"
        )
        members = materialize(
            members.select(
                "group", F.coalesce("label", "member").alias("label"), "member"
            )
        )
        group_labels = members.select("group", "label").distinct()
        postings = materialize(
            fan_out_join([self.postings.drop("head"), group_labels], ["group"], "inner")
        )

        # For each shingle, join the largest component with the others but never with itself.
        sizes = postings.groupBy("shingle", "label").count()
        shingle_stats = sizes.groupBy("shingle").agg(
            F.max(F.struct("count", "label"))["label"].alias("largest"),
            F.count("*").alias("n"),
        )
        postings = materialize(
            self._join(postings, shingle_stats.filter("n > 1").drop("n"), "shingle")
        )
        non_largest = postings.filter("label != largest")
        joined = fan_out_join(
            [_with_side_suffix(non_largest, "a"), _with_side_suffix(postings, "b")],
            ["shingle"],
            "inner",
        )
        joined = joined.filter("label_b = largest_b OR label_a < label_b").filter(
            self._may_link()
        )

        pairs = joined.select("group_a", "label_a", "group_b", "label_b").distinct()
        for side in "ab":
            keys = [f"group_{side}", f"label_{side}"]
            pairs = fan_out_join(
                [materialize(pairs), _with_side_suffix(members, side)], keys, "inner"
            )
        return pairs.selectExpr("member_a AS a", "member_b AS b", "label_a", "label_b")

    def relabel(self, labels: DataFrame, merged: DataFrame) -> DataFrame:
        """Update node labels from ``merged``, the connected components of the label graph."""
        non_roots = labels.filter("node != component")
        label_mapping = merged.toDF("component", "least")
        remapped = self._join(non_roots, label_mapping, "component", "left")
        return remapped.select("node", F.coalesce("least", "component")).union(merged)

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs (``a``, ``b``) that meet the threshold and add their ``similarity``."""
        pairs, pair_count = materialize_with_count(pairs)
        joined = pairs
        for side in "ab":
            sets = self.contents.toDF(side, f"size_{side}", f"shared_{side}")
            heavy_keys = find_heavy_keys(pairs, [side], pair_count)
            joined = salted_join(joined, sets, [side], "inner", heavy_keys)
        overlap = F.size(F.array_intersect("shared_a", "shared_b"))
        similarity = overlap / (F.col("size_a") + F.col("size_b") - overlap)
        matches = joined.filter(self._reaches_threshold(overlap))
        return matches.select(*pairs.columns, similarity.alias("similarity"))


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Drop duplicate rows, which would fan out the verification joins. Most corpora have none."""
    dedup_keys = ["doc_id", "digest"]
    contents = sets.select(*dedup_keys, "size", "shared")
    if not contents.groupBy(*dedup_keys).count().filter("count > 1").isEmpty():
        contents = materialize(contents.dropDuplicates(dedup_keys))
    return contents.drop("digest")


def _with_side_suffix(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(
        *[name if name == "shingle" else f"{name}_{side}" for name in df.columns]
    )


def _build_shingle_sets(
    shard: Shard, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard's distinct shingle hashes and distinct (text index, shingle index) pairs."""
    words = Words([text.lower() for text in shard.texts])
    starts = words.window_starts(shingle_words)
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    hashes = [rolling_hashes(words.hashes, shingle_words)[starts]]
    for offset, count in zip(words.bounds[short_texts], words.counts[short_texts]):
        hashes.append(rolling_hashes(words.hashes[offset : offset + count], count))
    shingles = Groups(np.concatenate(hashes))
    pairs = sorted_distinct(
        np.append(words.text_of[starts], short_texts) << 32 | shingles.of
    )
    return shingles.keys, pairs >> 32, pairs & 0xFFFFFFFF


def _count_shingles(shingle_words: int, shard: Shard) -> list[np.ndarray]:
    hashes, _, shingle_idx = _build_shingle_sets(shard, shingle_words)
    return [hashes, np.bincount(shingle_idx)]


def _sum_shingle_counts(shingles: Groups, counts: np.ndarray) -> list[np.ndarray]:
    return [shingles.sum(counts)[shingles.of]]


def _build_ordered_sets(
    shingle_words: int, threshold: Fraction, shard: Shard
) -> pa.Table:
    """Compute each text's set size and, for candidates, its digest, prefix and shared shingles.

    A shingle unique to one document can't contribute to an overlap. Unique shingles occupy the
    first prefix positions but aren't stored; if they fill the prefix, the text is not a candidate.
    """
    hashes, text_idx, shingle_idx = _build_shingle_sets(shard, shingle_words)
    (frequency,) = shard.answers("frequency") or [shingle_idx]
    rarest_first = np.argsort(frequency, kind="stable")
    rank = np.empty_like(rarest_first)
    rank[rarest_first] = np.arange(len(rank))
    ordered = hashes[
        rarest_first[np.sort(text_idx << 32 | rank[shingle_idx]) & 0xFFFFFFFF]
    ].view(np.int64)

    size = np.bincount(text_idx, minlength=len(shard.texts))
    n_singletons = np.bincount(
        text_idx[frequency[shingle_idx] == 1], minlength=len(size)
    )
    prefix_length = size + (-size * threshold.numerator) // threshold.denominator + 1
    candidate_mask = (n_singletons < prefix_length) & (size > 0)
    offsets = lengths_to_offsets(size)

    def slice_shared_shingles(stop: np.ndarray) -> pa.ListArray:
        lengths = np.where(candidate_mask, stop - n_singletons, 0)
        return to_list_array(
            ordered[concat_ranges(offsets[:-1] + n_singletons, lengths)],
            lengths_to_offsets(lengths),
        )

    digests = [
        hashlib.sha256(ordered[start:end]).digest() if is_candidate else None
        for is_candidate, (start, end) in zip(candidate_mask, pairwise(offsets))
    ]
    return pa.table(
        {
            "doc_id": shard.rows["doc_id"],
            "size": size,
            "digest": pa.array(digests, pa.binary()),
            "prefix": slice_shared_shingles(prefix_length),
            "shared": slice_shared_shingles(size),
        }
    )
