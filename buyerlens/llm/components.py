"""Distributed connected components for graphs that need not fit on a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode

from buyerlens.operators.joins import Lookup
from buyerlens.sources.scratch import materialize, materialize_with_metrics

LINK_SCHEMA = "node bigint, root bigint"

_LINKS_PER_MERGE = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its connected component.

    Each input edge connects a ``node`` to a smaller ``root``. The algorithm alternates two steps,
    following Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): each task
    converts its partition's edges to star graphs, and then every edge is redirected to its root's
    root. The number of iterations is logarithmic in the longest path. Each iteration is
    materialized, so losing an executor only reruns that executor's tasks.
    """
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        stars = materialize(
            partitioned.mapInArrow(_merge_batches, LINK_SCHEMA), "stars"
        )
        labels = stars.select(explode(array("node", "root")).alias("node"), "root")
        root_bounds, metrics = materialize_with_metrics(
            labels.groupBy("node").agg(
                F.min("root").alias("least"), F.max("root").alias("most")
            ),
            "roots",
            nodes=F.count("*"),
            unsettled=count_if(col("least") < col("most")),
        )
        if not metrics["unsettled"]:
            return root_bounds.select("node", col("least").alias("root"))
        next_roots = root_bounds.select(col("node").alias("root"), "least")
        joined = Lookup.of_numbers(next_roots, metrics["nodes"]).join(stars, ["root"])
        edges = joined.select("node", col("least").alias("root"))


def to_star_links(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce arrays of node pairs to star edges with the same connectivity, within one task."""
    buffer, count = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        count += len(edges)
        if count >= _LINKS_PER_MERGE:
            yield _build_star_links(np.concatenate(buffer))
            # Carry over the last edge so that a node's edges stay connected across flushes.
            buffer, count = [edges[-1:]], 0
    if count:
        yield _build_star_links(np.concatenate(buffer))


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_star_links(
        np.column_stack([batch["node"], batch["root"]]) for batch in batches
    )


def _build_star_links(edges: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its local component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})
