"""Connected components of an undirected graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from plantlake.operators.joins import lookup_join
from plantlake.operators.trees import traverse_ancestors
from plantlake.staging import stage


def connected_components(
    edges: DataFrame, edges_in_memory: int = 1_000_000
) -> DataFrame:
    """Label each non-isolated ``node`` with ``component``, the minimum node id in its component.

    ``edges`` has the columns ``one`` and ``other``. In each iteration, every task first contracts
    its partition locally, ``edges_in_memory`` edges at a time. Each node is then linked to its
    minimum neighbour, and the resulting trees are contracted to their roots. The node count at
    least halves every two iterations, until a single local contraction can finish the rest. No step
    collects a node's adjacency list.
    """
    labels = None
    while True:
        distinct_edges = (
            edges.filter(col("one") != col("other"))
            .select(
                greatest("one", "other").alias("one"),
                least("one", "other").alias("other"),
            )
            .distinct()
        )
        edges, metrics = stage(_contract_to_stars(distinct_edges, edges_in_memory))
        fits_in_memory = metrics["rows"] < edges_in_memory
        if fits_in_memory:
            stars = stage(_contract_to_stars(edges.coalesce(1), edges_in_memory)).rows
            roots = stars.selectExpr(
                "stack(2, one, other, other, other) AS (node, top)"
            ).distinct()
        else:
            endpoints = edges.selectExpr(
                "stack(2, one, other, other, null) AS (node, parent)"
            )
            roots = traverse_ancestors(
                endpoints.groupBy("node").agg(F.min("parent").alias("parent"))
            )

        if labels is None:
            labels = roots.select("node", col("top").alias("component"))
        else:
            labels = _relabel(labels, "component", roots).select("node", "component")
        if fits_in_memory:
            return labels
        edges = _relabel(_relabel(edges, "one", roots), "other", roots)


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its component's root, the minimum node id."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    pairs = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (pairs[0] != pairs[1]).any():
        np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        pairs = parents[pairs]
    is_non_root = parents != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parents[is_non_root]]


def _contract_to_stars(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    def contract_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        endpoints = compute_star_edges(*(column.to_numpy() for column in table.columns))
        return pa.record_batch(list(endpoints), schema=table.schema)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_in_memory:
                yield contract_batches(buffer)
                buffer = []
        if buffer:
            yield contract_batches(buffer)

    return edges.mapInArrow(contract_partition, edges.schema)


def _relabel(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(rows, roots.select(col("node").alias(column), "top"), column)
    return joined.withColumn(column, coalesce("top", column)).drop("top")
