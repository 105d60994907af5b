"""Connected components and union-find over graphs of ids."""

import numpy as np
from pyspark.sql import DataFrame

from cohortlake.operators.components import connected_components
from cohortlake.scratch import releasing


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list with its ``component``, the smallest reachable id.

    Nodes with only self-loops or edges to null are omitted.
    """
    with releasing(edges.sparkSession) as keep:
        return keep(connected_components(edges).select("node", "component"))


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where each node points to the smallest node in its tree."""
    roots = roots.copy()
    while len(src):
        src, dst = roots[src], roots[dst]
        needs_merge = src != dst
        src, dst = src[needs_merge], dst[needs_merge]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
