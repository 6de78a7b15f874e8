"""Connected components of a graph stored as an edge list with BIGINT node columns ``a`` and ``b``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from fitloom.cluster import checkpoint
from fitloom.functions.arrays import map_batches, to_vector
from fitloom.operators.joins import salted_join

MAX_TASK_EDGES = 2_000_000


def label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its component. Node IDs are zero-based."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots


def _contract_to_stars(batches):
    """Contract each bounded chunk of edges into star graphs, with one edge from each node to its root."""

    def contract(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(pending)
        nodes, endpoints = np.unique(
            [to_vector(edges["a"]), to_vector(edges["b"])], return_inverse=True
        )
        return pa.record_batch(
            {
                "a": nodes,
                "b": nodes[label_components(len(nodes), *endpoints.reshape(2, -1))],
            }
        )

    pending = []
    for batch in batches:
        if pending and sum(map(len, pending)) + len(batch) > MAX_TASK_EDGES:
            yield contract(pending)
            pending = []
        pending.append(batch)
    if pending:
        yield contract(pending)


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge to another. A component's ID is one of its nodes.

    Each task first contracts its edges locally. While too many edges remain, each node is merged into its first
    neighbour in a random order (Lacki et al., 2018), which shrinks even a long chain by a constant factor.
    """
    stars = map_batches(
        edges.select("a", "b"), _contract_to_stars, "a BIGINT, b BIGINT"
    )
    edges = checkpoint(stars.filter(col("a") != col("b")))
    if edges.count() <= MAX_TASK_EDGES:
        return map_batches(
            edges.coalesce(1), _contract_to_stars, "a BIGINT, b BIGINT"
        ).toDF("node", "component")

    pairs = array(
        *(
            struct(col(src).alias("node"), col(dst).alias("near"))
            for src in "ab"
            for dst in "ab"
        )
    )
    representative = min_by("near", xxhash64(lit(level), "near"))
    groups = checkpoint(
        edges.select(inline(pairs)).groupBy("node").agg(representative.alias("group"))
    )
    for endpoint, other in ("ab", "ba"):
        joined = salted_join(
            edges, groups.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = joined.select(other, col("group").alias(endpoint))
    labels = connected_components(edges.distinct(), level + 1).withColumnRenamed(
        "node", "group"
    )
    return salted_join(groups, labels, ["group"]).select(
        "node", coalesce("component", "group").alias("component")
    )
