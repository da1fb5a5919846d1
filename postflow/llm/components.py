"""Connected components of a document graph, given as an edge list."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.graphs import connected_components

EDGES_PER_TASK = 500_000


def _local_components(links: pa.Table) -> pa.Table:
    """Label each vertex with the minimum id in its component, using hooking and pointer jumping."""
    doc_ids, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(doc_ids))
    a, b = endpoints.reshape(2, -1)
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    return pa.table({"doc_id": doc_ids, "component": doc_ids[parent]})


def link_components(links: DataFrame, n_links: int) -> DataFrame:
    """Return ``doc_id, component`` for each vertex, given at most ``n_links`` edges ``a, b``.

    Edges are hash-partitioned and each partition is contracted into star graphs, which shrinks dense
    clusters the most. Joins then merge the stars across partitions, unless there is only one.
    """
    n_partitions = max(1, math.ceil(n_links / EDGES_PER_TASK))
    partitioned_links = links.withColumn(
        "share", F.pmod(F.xxhash64("a", "b"), F.lit(n_partitions))
    )
    stars = partitioned_links.groupBy("share").applyInArrow(
        _local_components, "doc_id long, component long"
    )
    return (
        stars if n_partitions == 1 else connected_components(stars).toDF(*stars.columns)
    )
