"""Connected components of a graph of any size and topology.

The algorithm alternates two steps, like the large-star and small-star algorithm of Kiveris et al.
(2014): contract each bounded-size block of edges into stars, then point every node at its
grandparent (pointer jumping). The number of iterations is logarithmic in the longest path.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordvote.operators.checkpoints import materialize, measure
from wordvote.operators.lookup import Lookup
from wordvote.tasks import Columns, map_groups

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return node and component_id for a graph with edges between ``node`` and ``other``.

    ``component_id`` is the smallest node in the component. That node itself has no output row.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("parent")
    parent_edges = edges.where(F.col("node") != F.col("other")).select(*endpoints)
    parent_edges, metrics = measure(parent_edges, n_links=F.count("*"))
    # A node can have any number of parents initially, but at most one per block after that.
    partition_cols = ["node", "parent"]
    while True:
        n_blocks = max(1, math.ceil(metrics["n_links"] / edges_per_block))
        blocks = parent_edges.withColumn(
            "block", F.pmod(F.xxhash64(*partition_cols), n_blocks)
        )
        stars = map_groups(blocks, ["block"], _contract_block, "node long, parent long")
        if n_blocks == 1:
            return stars.toDF("node", "component_id")

        stars = materialize(stars, as_table=True)
        parents = stars.groupBy(F.col("node").alias("parent")).agg(
            F.min(stars["parent"]).alias("above"),
            F.max(stars["parent"]).alias("highest"),
        )
        parents = Lookup.of(parents, "parent")
        reparented = parents.join(stars, "left").groupBy(
            "node", F.coalesce("above", "parent").alias("parent")
        )
        parent_edges, metrics = measure(
            reparented.agg(F.count("above").alias("n_moved")),
            n_links=F.count("*"),
            n_moved=F.sum("n_moved"),
        )
        if not metrics["n_moved"] and parents.frame.where("above < highest").isEmpty():
            return parent_edges.select("node", F.col("parent").alias("component_id"))
        partition_cols = ["node"]


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for a zero-indexed in-memory graph."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _contract_block(block: pa.Table) -> Columns:
    endpoints = np.concatenate([block["node"].to_numpy(), block["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
    return {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
