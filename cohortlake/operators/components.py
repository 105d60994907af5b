"""Connected components by randomised contraction.

Each pass merges every node into its leader: the first of its neighbours, itself included, under
some ordering. With a random ordering, each pass removes a constant fraction of the nodes regardless
of graph shape, and fully contracted components drop out immediately (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Each ordering is used for two passes, enough to
contract any star graph. The first ordering is by node ID, since edges commonly point to a group's
smallest ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import explode_rows
from cohortlake.operators.joins import salted_join
from cohortlake.operators.skew import find_heavy_keys
from cohortlake.scratch import materialize, materialize_with_count

_PASSES_PER_ORDER = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns ``node``, ``component`` (the component's smallest node ID) and ``component_size`` for
    every node that has an edge to another node.
    """
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    passes = []
    is_uncontracted = "leader_a != leader_b"
    while edge_count or not passes:
        leader_edges = _with_leaders(
            edges, edge_count, seed=len(passes) // _PASSES_PER_ORDER
        )
        leader_edges, remaining_count = materialize_with_count(
            leader_edges, is_uncontracted
        )
        passes.append((_map_nodes_to_leaders(leader_edges), 2 * edge_count))
        edges = _normalize_edges(
            leader_edges.filter(is_uncontracted).select("leader_a", "leader_b")
        )
        edge_count = remaining_count

    # Propagate labels in reverse so the small tables are joined first and the largest only once.
    labels, max_nodes = passes.pop()
    for leaders, max_nodes in reversed(passes):
        propagated = _join(leaders, labels.toDF("leader", "label"), "leader", max_nodes)
        labels = propagated.select("node", F.coalesce("label", "leader"))
    labels = materialize(labels.toDF("node", "label"))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return _join(labels, components, "label", max_nodes).drop("label")


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    max_rows: int,
    keys_in: DataFrame | None = None,
) -> DataFrame:
    heavy = find_heavy_keys(rows if keys_in is None else keys_in, [key], max_rows)
    # Force a sort-merge join, or Spark would broadcast every small table in the later passes.
    return salted_join(rows, lookup.hint("merge"), [key], "left", heavy)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    ordered = edges.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _with_leaders(edges: DataFrame, max_rows: int, seed: int) -> DataFrame:
    def priority(node: str) -> Column:
        sort_key = F.xxhash64(F.lit(seed), node) if seed else F.lit(0)
        return F.struct(sort_key.alias("draw"), F.col(node).alias("node"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(priority("a"), priority("b")).alias("offer"),
    )
    leaders = candidates.groupBy("node").agg(F.min("offer")["node"])
    with_leader_a = _join(edges, leaders.toDF("a", "leader_a"), "a", max_rows)
    return _join(
        with_leader_a, leaders.toDF("b", "leader_b"), "b", max_rows, keys_in=edges
    )


def _map_nodes_to_leaders(leader_edges: DataFrame) -> DataFrame:
    endpoints = [
        {"node": F.col(side), "leader": F.col(f"leader_{side}")} for side in ("a", "b")
    ]
    return leader_edges.select(explode_rows(endpoints)).distinct()
