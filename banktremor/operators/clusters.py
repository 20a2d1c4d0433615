"""Clusters of contiguous areas: connected components of the adjacency graph, computed per period.

Uses randomised contraction (Boegeholz, Brand and Todor 2020). Each iteration merges every node into a nearby
representative (``leader``), removing a constant fraction of the nodes, so even a path spanning the whole map takes
a logarithmic number of iterations. Each task contracts the components of its local edges, so most maps need two.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banktremor.operators.joins import lookup
from banktremor.workspace import materialize, stage_as_parquet

EDGES_PER_CHUNK = 1_000_000


def contiguous_clusters(
    members: DataFrame, borders: DataFrame, amount: str, period: str = "year"
) -> DataFrame:
    """Label each member with its cluster's minimum geoid (``cluster_id``), size and total ``amount``."""
    nodes = materialize(
        members.select(
            F.col(period).alias("period"), F.col("geoid").alias("node"), amount
        )
    )
    neighbor_pairs = (
        borders.select("geoid", "neighbor_geoid")
        .toDF("a", "b")
        .where(F.col("a") < F.col("b"))
    )
    edges = lookup(
        neighbor_pairs, nodes.select("period", F.col("node").alias("a")), ["a"], "inner"
    )
    edges = lookup(
        edges,
        nodes.select("period", F.col("node").alias("b")),
        ["period", "b"],
        "inner",
    )

    labeled = nodes.join(connected_components(edges), ["period", "node"], "left")
    labeled = materialize(labeled.withColumn("leader", F.coalesce("leader", "node")))
    cluster_stats = labeled.groupBy("period", "leader").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.sum(amount).alias(f"cluster_{amount}"),
    )
    enriched = lookup(labeled.drop(amount), cluster_stats, ["period", "leader"]).drop(
        "leader"
    )
    return enriched.withColumnsRenamed({"period": period, "node": "geoid"})


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` in the edge list ``(period, a, b)`` to its component's representative, ``leader``."""
    mappings = []
    edges = materialize(edges.select("period", "a", "b"))
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_choose_representatives(edges, len(mappings), edges_per_chunk))
        )
        edges = stage_as_parquet(_contract_edges(edges, mappings[-1]))

    components = mappings.pop()
    for representatives in reversed(mappings):
        roots = components.toDF("period", "leader", "final")
        components = lookup(representatives, roots, ["period", "leader"]).select(
            "period", "node", F.coalesce("final", "leader").alias("leader")
        )
    return components


def _choose_representatives(
    edges: DataFrame, iteration: int, edges_per_chunk: int
) -> DataFrame:
    """Map each node to the node with the lowest hash (``lot``) among those connected to it within any chunk."""

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield _local_components(pd.concat(chunk))
                chunk = []
        if chunk:
            yield _local_components(pd.concat(chunk))

    hashes = {f"lot_{end}": F.xxhash64(F.lit(iteration), end) for end in "ab"}
    partitioned = (
        edges.repartitionByRange("period", "a", "b")
        .sortWithinPartitions("period", "a")
        .withColumns(hashes)
    )
    schema = f"period {dict(edges.dtypes)['period']}, node long, leader long, lot long"
    candidates = partitioned.mapInPandas(process_partition, schema)
    return candidates.groupBy("period", "node").agg(
        F.min_by("leader", "lot").alias("leader")
    )


def _local_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Find the connected components of one chunk, using vectorised union-find with path compression."""
    endpoints = pd.concat(
        [
            pd.DataFrame(
                {
                    "lot": edges[f"lot_{end}"],
                    "period": edges["period"],
                    "node": edges[end],
                }
            )
            for end in "ab"
        ]
    )
    by_node = endpoints.groupby(["lot", "period", "node"])
    a, b = by_node.ngroup().to_numpy().reshape(2, -1)
    nodes = by_node.size().index.to_frame(index=False)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return nodes.assign(
        leader=nodes["node"].to_numpy()[root], lot=nodes["lot"].to_numpy()[root]
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, then drop self-loops and duplicate edges."""
    for end in "ab":
        joined = lookup(
            edges,
            representatives.withColumnRenamed("node", end),
            ["period", end],
            "inner",
        )
        edges = joined.withColumn(end, F.col("leader")).drop("leader")
    cross_edges = edges.where(F.col("a") != F.col("b"))
    return cross_edges.select(
        "period", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
