"""Distributed connected components.

Small-star and large-star steps alternate until every component is a star around its smallest node
(Kiveris et al., 2014). Each task merges its edges locally, which avoids most iterations.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set

from offblock.llm.tasks import map_rows
from offblock.operators.joins import salted_lookup_join
from offblock.sources.folders import StagingDir, shared_folder
from offblock.sources.tables import checkpoint_dataframe, write_table

# Each edge points from a node to a parent with a smaller id.
EDGE_SCHEMA = "node long, parent long"


class UnionFind:
    """Disjoint sets over `range(size)`. `roots` maps each element to the minimum of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair."""
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return edges with the same connectivity as the input pairs and at most one parent per node."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.unite(indices[: len(left)], indices[len(left) :])
    parents = nodes[union_find.roots]
    has_parent = parents != nodes
    return pa.record_batch({"node": nodes[has_parent], "parent": parents[has_parent]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row.

    `edges` must match `EDGE_SCHEMA`. Any number of nodes may share a parent, but all parents of a
    node are collected in one task, so the edges should come from `build_star_edges`.
    """
    spark = edges.sparkSession
    with StagingDir(spark, shared_folder(spark)) as staging:
        for step in count():
            stars = write_table(_small_star(edges), f"{staging.path}/small-{step}")
            edges = write_table(_large_star(stars), f"{staging.path}/large-{step}")
            nodes = edges.groupBy("node").agg(
                (F.max("moved") | (F.min("parent") < F.max("parent"))).alias(
                    "unsettled"
                )
            )
            if nodes.where("unsettled").isEmpty():
                break
        return checkpoint_dataframe(
            edges.groupBy("node").agg(F.min("parent").alias("root"))
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its parents to the smallest node reachable within the task."""

    def merge_local_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        parents = batch["parents"]
        nodes = np.repeat(
            batch["node"].to_numpy(), pc.list_value_length(parents).to_numpy()
        )
        return build_star_edges(nodes, parents.flatten().to_numpy())

    nodes = edges.groupBy("node").agg(collect_set("parent").alias("parents"))
    return map_rows(nodes, merge_local_edges, EDGE_SCHEMA)


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, flagging changed edges as `moved`."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return salted_lookup_join(edges, grandparents, "parent", how="left").select(
        "node",
        coalesce("grandparent", "parent").alias("parent"),
        col("grandparent").isNotNull().alias("moved"),
    )
