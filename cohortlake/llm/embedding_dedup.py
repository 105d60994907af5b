"""Embedding deduplication using p-stable LSH, verified by exact cosine similarity.

For unit vectors, a cosine threshold is equivalent to a Euclidean distance bound. Each hash table
projects the unit vectors onto a few Gaussian directions and quantizes the results; similar vectors
tend to collide in at least one table (Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive
hashing scheme based on p-stable distributions", 2004).

Candidate pairs are never materialized as rows. Each bucket is compared by matrix multiplication and
emits only link counts and a spanning forest. Skewed buckets are split into tiles that run in
separate tasks. A pair is counted only in the first table where it collides, which each tile checks
by rehashing its linked vectors. Large groups of near-duplicates skip pairwise comparison: vectors
within half the threshold angle of a pivot form a clique, so their links only need to be counted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.arrays import GOLDEN_RATIO_64, to_list_array, mix64
from cohortlake.llm.components import find_connected_components, union_edges
from cohortlake.operators.joins import lookup_join, salted_join
from cohortlake.operators.relational import union_by_name
from cohortlake.scratch import materialize, releasing

# Bucket width as a multiple of the maximum match distance, as recommended in the paper.
_CELL_WIDTH = 4.0
_MIN_PROJECTIONS = 4
_STRIP_ROWS = 128
# Quantizing vectors and directions makes their products exact, regardless of batching or order.
_QUANTIZATION_STEP = 2.0**-20
# Only the largest skewed buckets get a pivot; the rest fall back to tiled comparison.
_MAX_PIVOTS = 1024
_POINTS_SCHEMA = "point long, copies long, vector array<{}>, buckets array<long>"


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    seed: int = 0,
    tile_rows: int = 4096,
    tables_per_pass: int = 3,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows linked by cosine similarity >= ``threshold``.

    Returns one row per input row, with ``vec_id``, ``n_links``, ``component_id`` (the smallest id
    in its component) and ``kept``. Pairs below the threshold are never linked. Pairs at the
    threshold are found with probability ``recall``, more similar pairs with higher probability, and
    exact duplicates always. Vectors are shuffled once per hash table, ``tables_per_pass`` tables
    at a time.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked.
    Rows with a null id are also unlinked and get a null ``component_id``. Vectors of different
    dimensions never link. Repeated rows count as exact duplicates. Empty input produces an empty
    result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold and the recall must lie strictly between 0 and 1"
        )
    dtype = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{dtype}>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        is_finite & F.exists("vector", lambda value: value != 0) & F.isnotnull("vec_id")
    )
    valid_rows = rows.filter(is_valid)
    invalid_rows = rows.filter(~is_valid.eqNullSafe(True))

    with releasing(embeddings.sparkSession) as keep:
        tables = HashTables.for_corpus(
            rows.count(), threshold, recall, tile_rows // 4, seed
        )
        points = valid_rows.groupBy("vector").agg(F.min("vec_id"), F.count("*"))
        points = points.toDF("vector", "point", "copies")
        points = materialize(
            points.mapInArrow(tables.hash_batches, _POINTS_SCHEMA.format(dtype))
        )
        points = _with_cliques(points, threshold, tile_rows)
        pass_results = []
        for first_table in range(0, tables.count, tables_per_pass):
            tiles = _assign_tiles(points, first_table, tables_per_pass, tile_rows)
            pass_results.append(materialize(_find_tile_links(tiles, tables, threshold)))
        edges = union_by_name([*pass_results, _count_clique_links(points)])
        link_counts = edges.groupBy("point").agg(F.sum("links").alias("links"))
        components = find_connected_components(edges.select("point", "root")).toDF(
            "point", "component"
        )
        assignments = points.join(link_counts, "point", "left").join(
            components, "point", "left"
        )
        assignments = assignments.selectExpr(
            "vector",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, point) AS component_id",
        )
        clustered = salted_join(valid_rows, assignments, ["vector"], "inner").drop(
            "vector"
        )
        singletons = invalid_rows.selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        return keep(
            union_by_name([clustered, singletons]).withColumn(
                "kept", F.expr("vec_id <=> component_id")
            )
        )


@dataclass(frozen=True)
class HashTables:
    """``count`` LSH tables, each keyed by ``projections`` quantized unit vector projections."""

    count: int
    projections: int
    width: float
    seed: int

    @classmethod
    def for_corpus(
        cls, num_rows: int, threshold: float, recall: float, bucket_size: int, seed: int
    ) -> "HashTables":
        """Size the tables to reach ``recall`` with about ``bucket_size`` vectors per bucket."""
        radius = math.sqrt(2 - 2 * threshold)
        random_collision_prob = _collision_probability(
            _CELL_WIDTH * radius / math.sqrt(2)
        )
        required_projections = math.log(
            max(bucket_size, 1) / max(num_rows, 1)
        ) / math.log(random_collision_prob)
        projections = max(_MIN_PROJECTIONS, math.ceil(required_projections))
        num_tables = math.log(1 - recall) / math.log1p(
            -(_collision_probability(_CELL_WIDTH) ** projections)
        )
        return cls(math.ceil(num_tables), projections, _CELL_WIDTH * radius, seed)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket per table. Different dimensions hash to different buckets."""
        dim = vectors.shape[1]
        total_projections = self.count * self.projections
        rng = np.random.default_rng([self.seed, dim])
        directions = rng.standard_normal((dim, total_projections))
        offsets = rng.random(total_projections)
        projected = (
            _quantize(_l2_normalize(vectors)) @ _quantize(directions) / self.width
            + offsets
        )
        cells = np.floor(projected).astype(np.int64).view(np.uint64)
        keys = mix64(np.arange(self.count, dtype=np.uint64) << 32 | np.uint64(dim))
        for cell in np.split(cells, self.projections, axis=1):
            keys = mix64(keys + cell * GOLDEN_RATIO_64)
        return keys.view(np.int64)

    def hash_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add a ``buckets`` column to batches of points."""
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                points = batch.filter(dims == dim).select(["point", "copies", "vector"])
                keys = self.buckets(_to_scaled_vectors(points["vector"])).ravel()
                offsets = np.arange(len(points) + 1) * self.count
                yield points.append_column("buckets", to_list_array(keys, offsets))


def _collision_probability(ratio: float) -> float:
    """Return one projection's collision probability, where ``ratio`` is cell width / distance."""
    tail = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - tail


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _to_scaled_vectors(list_array: pa.ListArray) -> np.ndarray:
    """Convert vectors to float64, scaled by powers of two to avoid overflow when squared."""
    vectors = (
        list_array.flatten().to_numpy().reshape(len(list_array), -1).astype(np.float64)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _with_cliques(
    points: DataFrame, threshold: float, skew_threshold: int
) -> DataFrame:
    """Add ``clique``: the id of the first pivot within half the threshold angle, or null.

    Pivots are sampled from buckets with more than ``skew_threshold`` points.
    """
    entries = points.select("point", F.explode("buckets").alias("bucket"))
    sampled_point = F.min_by("point", F.xxhash64("point")).alias("point")
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), sampled_point
    )
    candidates = (
        bucket_stats.filter(F.col("size") > skew_threshold)
        .groupBy("point")
        .agg(F.sum("size").alias("size"))
    )
    pivot_ids = [
        row.point
        for row in candidates.orderBy(F.desc("size"), "point").take(_MAX_PIVOTS)
    ]
    if not pivot_ids:
        return points.withColumn("clique", F.lit(None).cast("long"))
    pivot_rows = (
        points.filter(F.col("point").isin(pivot_ids))
        .groupBy("point")
        .agg(F.min("vector"))
    )
    pivots = sorted(
        map(tuple, pivot_rows.collect()), key=lambda pivot: pivot_ids.index(pivot[0])
    )
    # The epsilon prevents rounding errors from linking a pair just below the threshold.
    min_similarity = math.cos(math.acos(threshold) / 2) + 1e-9

    @F.arrow_udf("long")
    def find_first_pivot(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        clique = np.zeros(len(vectors), np.int64)
        is_unmatched = np.ones(len(vectors), bool)
        for dim in {len(vector) for _, vector in pivots} & set(dims):
            ids, pivot_vectors = zip(
                *[pivot for pivot in pivots if len(pivot[1]) == dim]
            )
            rows = np.flatnonzero(dims == dim)
            is_match = (
                _l2_normalize(_to_scaled_vectors(vectors.take(rows)))
                @ _l2_normalize(_to_scaled_vectors(pa.array(pivot_vectors))).T
                >= min_similarity
            )
            clique[rows], is_unmatched[rows] = np.take(
                ids, is_match.argmax(1)
            ), ~is_match.any(1)
        return pa.array(clique, mask=is_unmatched)

    return materialize(points.withColumn("clique", find_first_pivot("vector")))


def _count_clique_links(points: DataFrame) -> DataFrame:
    members = points.select("point", "copies", "clique").dropna(subset="clique")
    # Safe to broadcast: one row per pivot.
    sizes = F.broadcast(members.groupBy("clique").agg(F.sum("copies").alias("size")))
    return members.join(sizes, "clique").selectExpr(
        "point", "size - copies links", "clique root"
    )


def _assign_tiles(
    points: DataFrame, first_table: int, num_tables: int, tile_rows: int
) -> DataFrame:
    """Return one row per (point, tile) for ``num_tables`` tables starting at ``first_table``."""
    exploded_buckets = F.posexplode(
        F.slice("buckets", first_table + 1, num_tables)
    ).alias("table", "bucket")
    entries = points.select("*", exploded_buckets).drop("buckets")
    # Assign a bucket's largest clique to the first blocks, which are never compared to each other.
    clique_counts = entries.groupBy("bucket", "clique").count()
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    )
    clique_size = F.coalesce(largest_clique["count"], F.lit(0))
    block_counts = clique_counts.groupBy("bucket").agg(
        largest_clique["clique"].alias("largest"),
        F.ceil(clique_size / tile_rows).alias("inner_blocks"),
        F.ceil((F.sum("count") - clique_size) / tile_rows).alias("outer_blocks"),
    )
    block_counts = materialize(
        block_counts.filter("inner_blocks > 0 OR outer_blocks > 1")
    )
    default_blocks = {"inner_blocks": 0, "outer_blocks": 1}
    entries = lookup_join(entries, block_counts, ["bucket"]).fillna(default_blocks)
    tiles = entries.filter("outer_blocks > 0").selectExpr(
        "bucket",
        "point",
        "copies",
        "clique",
        "vector",
        f"{first_table} + table AS table",
        """if(clique = largest, pmod(xxhash64(point), inner_blocks),
              inner_blocks + pmod(xxhash64(point), outer_blocks)) AS block""",
        """explode(sequence(if(clique = largest, inner_blocks, 0),
                            inner_blocks + outer_blocks - 1)) AS partner""",
    )
    return tiles.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _find_tile_links(
    tiles: DataFrame, tables: HashTables, threshold: float
) -> DataFrame:
    """Find the links in each tile, excluding those already counted in earlier hash tables."""
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        lambda tile: _compare_tile(tables, threshold, tile),
        "point long, links long, root long",
    )


def _compare_tile(tables: HashTables, threshold: float, tile: pa.Table) -> pa.Table:
    """Compare vectors pairwise within one block of a bucket or between two of its blocks."""
    tile = tile.sort_by("point").combine_chunks().to_batches()[0]
    ids, copies, block = (
        tile[name].to_numpy() for name in ("point", "copies", "block")
    )
    vectors = _to_scaled_vectors(tile["vector"])
    table_index = tile["table"][0].as_py()
    previous_buckets = np.zeros((table_index, len(ids)), np.int64)
    is_hashed = np.zeros(len(ids), bool)
    norms = np.linalg.norm(vectors, axis=1)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    candidates = vectors[right]
    clique = tile["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    clique = np.where(clique < 0, -1 - np.arange(len(ids)), clique)

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start in range(0, len(left), _STRIP_ROWS):
        chunk = left[start : start + _STRIP_ROWS]
        offset = start if low == high else 0
        similarities = (
            vectors[chunk]
            @ candidates[offset:].T
            / np.outer(norms[chunk], norms[right[offset:]])
        )
        is_match = similarities >= threshold
        rows, columns = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
        src, dst = chunk[rows], right[offset + columns]
        has_match = np.bincount(np.append(src, dst), minlength=len(ids)) > 0
        if table_index and (needs_hash := has_match & ~is_hashed).any():
            previous_buckets[:, needs_hash] = tables.buckets(vectors[needs_hash]).T[
                :table_index
            ]
            is_hashed |= needs_hash
        for buckets in [clique, *previous_buckets]:
            is_new = buckets[src] != buckets[dst]
            src, dst = src[is_new], dst[is_new]
        np.add.at(link_counts, np.append(src, dst), copies[np.append(dst, src)])
        roots = union_edges(roots, src, dst)
    return pa.table({"point": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )
