"""Iterative graph operators. Each iteration is materialized, so executor loss costs at most one iteration."""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.workspace import materialize

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges each task holds in memory (about 50 MB of arrays).
EDGES_PER_TASK = 500_000


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the root of its local component: the node with the lowest random rank."""
    edge_arrays = [
        np.stack([batch["source"].to_numpy(), batch["target"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    edges = np.concatenate(edge_arrays, axis=1)
    # Multiplying by an odd number, with overflow, permutes the ids identically in every task.
    multiplier = np.random.default_rng(seed).integers(2**62, 2**63) | 1
    ranks, first_indices, endpoints = np.unique(
        edges.ravel() * multiplier, return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    endpoints = endpoints.reshape(2, -1)
    # Vectorized union-find: attach each root to its lowest-ranked adjacent root, then compress paths.
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        endpoint_roots = roots[endpoints]
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[roots], "root_rank": ranks[roots]}
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return materialize(normalized.filter("source != target").distinct(), "links")


def _replace_with_parent(df: DataFrame, node_col: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if it has one."""
    joined = df.join(
        parents.selectExpr(f"node AS {node_col}", "root AS parent"), node_col, "left"
    )
    return joined.withColumn(node_col, F.coalesce("parent", node_col)).select(
        *df.columns
    )


def attach_component(
    df: DataFrame, node_col: str, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component``, the connected component id of each row's node.

    Each iteration partitions the edges evenly by ``source, target``, so high-degree nodes do not
    cause skew. Every node is then contracted into the node with the lowest random rank that any
    task found it connected to. The graph shrinks by an expected constant factor per iteration
    (Bögeholz, Brand and Todor, *In-database connected component analysis*, 2020).
    """
    edges = _deduplicate_edges(edges)
    root_maps = []
    for seed in itertools.count():
        num_partitions = math.ceil(edges.count() / edges_per_task)
        if num_partitions == 0:
            break
        partitioned = (
            edges.coalesce(1)
            if num_partitions == 1
            else edges.repartition(num_partitions, "source", "target")
        )
        local_roots = partitioned.mapInArrow(
            partial(_find_local_roots, seed=seed),
            "node bigint, root bigint, root_rank bigint",
        )
        root_maps.append(
            materialize(
                local_roots.groupBy("node").agg(
                    F.min_by("root", "root_rank").alias("root")
                ),
                "roots",
            )
        )
        if num_partitions == 1:
            break
        edges = _deduplicate_edges(
            _replace_with_parent(
                _replace_with_parent(edges, "source", root_maps[-1]),
                "target",
                root_maps[-1],
            )
        )

    # Compose the root mappings in reverse order to keep all but the final join small.
    labelled = df.withColumn("component", F.col(node_col))
    if not root_maps:
        return labelled
    roots = root_maps.pop()
    for previous_roots in reversed(root_maps):
        roots = materialize(
            _replace_with_parent(previous_roots, "root", roots), "roots"
        )
    return _replace_with_parent(labelled, "component", roots)


def compute_shortest_path_costs(
    spark: SparkSession,
    start_id: int,
    start_cost: int,
    expand_frontier: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the minimum ``cost`` from ``start_id`` to each reachable ``location_id``, with no hop limit.

    ``expand_frontier`` takes the zones whose cost improved in the last iteration and returns their
    neighbors, with the total cost of reaching each. Iteration stops when no cost improves.
    """
    start = spark.sql(
        "SELECT bigint(?) AS location_id, bigint(?) AS cost, true AS improved",
        [start_id, start_cost],
    )
    best_costs = materialize(start, "costs")
    while True:
        candidate_costs = expand_frontier(
            best_costs.filter("improved").drop("improved")
        )
        previous_costs = best_costs.selectExpr("location_id", "cost", "cost AS known")
        merged = (
            previous_costs.unionByName(candidate_costs, allowMissingColumns=True)
            .groupBy("location_id")
            .agg(
                F.min("cost").alias("cost"),
                F.expr("NOT min(cost) <=> min(known)").alias("improved"),
            )
        )
        best_costs = materialize(merged, "costs")
        if best_costs.filter("improved").isEmpty():
            return best_costs.drop("improved")
