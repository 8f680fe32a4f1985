"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penprint.runtime import broadcast_if_small, materialize

EDGES_PER_TASK = 500_000
BATCHES_PER_CONTRACTION = 100


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of a partition's edges into star graphs with the same connectivity."""
    for chunk in batched(batches, BATCHES_PER_CONTRACTION):
        ids, edges = np.unique(
            [col.to_numpy() for col in pa.Table.from_batches(chunk).columns],
            return_inverse=True,
        )
        roots = np.arange(len(ids))
        while (roots[edges[0]] != roots[edges[1]]).any():
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
        is_child = ids != ids[roots]
        yield pa.record_batch(
            [ids[is_child], ids[roots][is_child]], names=["id", "root"]
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, root) for every non-root node, where ``root`` is the smallest id in the node's component.

    ``edges`` must have two id columns. In each iteration, a node selects its smallest neighbour as its parent and
    shortcuts to its grandparent, while its other edges are relinked to the parents (Liu and Tarjan, 2019). The edge
    count never grows, path lengths halve, and each iteration is materialized.
    """
    edges = materialize(edges, "edges")
    n_partitions = edges.count() // EDGES_PER_TASK + 1
    edges = edges.coalesce(n_partitions)
    while True:
        edges = materialize(
            edges.mapInArrow(_contract_edges, "id bigint, root bigint"), "edges"
        )
        # Converged when every component is a star: no node has two parents, or both a parent and a child.
        nodes = edges.select(
            F.stack(F.lit(2), "id", F.lit(1), "root", F.lit(0)).alias(
                "node", "is_child"
            )
        )
        nodes = nodes.groupBy("node").agg(
            F.sum("is_child").alias("n_parents"), F.min("is_child").alias("is_leaf")
        )
        if not nodes.filter(F.col("n_parents") > F.col("is_leaf")).count():
            return edges
        parents = broadcast_if_small(
            materialize(
                edges.groupBy("id").agg(F.min("root").alias("parent")), "parents"
            )
        )
        joined = materialize(edges.join(parents, "id"), "edges").join(
            parents.toDF("root", "above"), "root", "left"
        )
        src = F.when(F.col("root") == F.col("parent"), F.col("id")).otherwise(
            F.col("parent")
        )
        edges = (
            joined.select(src.alias("id"), F.coalesce("above", "root").alias("root"))
            .distinct()
            .coalesce(n_partitions)
        )
