"""Distributed connected components for graphs that do not fit on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.storage.scratch import materialize

# Number of edges a task buffers for each local merge before the shuffle.
LINKS_PER_MERGE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` in edges ``(a, b)`` to its ``component``, the smallest reachable id. Roots are omitted.

    Edges point from the larger id to the smaller. In each iteration a node picks its smallest neighbour
    as parent, moves its other edges to that parent, and jumps to its grandparent (path halving), until
    only star graphs remain. Neighbours are aggregated with ``min`` rather than collected. Every
    iteration is materialized, including the join inputs, so Spark can split skewed high-degree nodes.
    """
    while True:
        edges = materialize(_merge_within_partitions(edges))
        endpoints = edges.select(F.expr("stack(2, a, b, b, null) as (id, neighbour)"))
        nodes = endpoints.groupBy("id").agg(
            F.min("neighbour").alias("parent"), F.count("*").alias("links")
        )
        active_nodes = materialize(
            nodes.filter("parent is not null and links > 1").drop("links")
        )
        if active_nodes.isEmpty():
            return edges.toDF("id", "component")
        with_parents = edges.join(active_nodes.toDF("a", "a_parent"), "a", "left")
        with_parents = with_parents.join(
            active_nodes.toDF("b", "b_parent"), "b", "left"
        )
        a = F.when(F.col("a_parent") != F.col("b"), F.col("a_parent")).otherwise(
            F.col("a")
        )
        edges = with_parents.select(
            a.alias("a"), F.coalesce("b_parent", "b").alias("b")
        )


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union edges ``(a, b)`` and return the smallest reachable node for nodes ``0..n``. Clobbers ``roots``."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(chunk.shape[1] for chunk in buffer) >= LINKS_PER_MERGE:
                yield _to_star_edges(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(np.hstack(buffer))

    directed = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return (
        directed.filter("a > b")
        .distinct()
        .mapInArrow(merge_partition, "a long, b long")
    )


def _to_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    ids, indices = np.unique(endpoints.astype(np.int64), return_inverse=True)
    root_ids = ids[
        union_components(np.arange(len(ids)), *indices.reshape(endpoints.shape))
    ]
    return pa.record_batch({"a": ids[root_ids < ids], "b": root_ids[root_ids < ids]})
