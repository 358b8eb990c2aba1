"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.texts import mix64
from flowsieve.operators.joins import lookup_join
from flowsieve.workspace import materialize

EDGES_PER_TASK = 500_000


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a`` and ``b`` pairwise. On entry and exit, ``roots`` maps each node to its set's minimum."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_local_leaders(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to its leader: the node with the lowest random rank reachable through this partition's edges."""
    if batches := list(batches):
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in "ab" for batch in batches]
        )
        hashes = mix64(endpoints.view(np.uint64) + seed).view(np.int64)
        ranks, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = np.arange(len(ranks))
        union_sets(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )


def _replace_with_leaders(
    df: DataFrame, column: str, leaders_df: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined_df = lookup_join(df, leaders_df.toDF(column, "leader"), [column])
    return joined_df.withColumn(column, F.coalesce("leader", column)).select(df.columns)


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its component's ``root``, given edges between the non-null longs ``a`` and ``b``.

    Uses randomised contraction: each node is merged into the lowest-ranked node reachable within any one
    partition, and the remaining edges feed the next iteration. The graph shrinks geometrically regardless
    of its shape. Edges are partitioned round-robin rather than by node, so high-degree nodes cause no skew.
    """
    links = materialize(links.select("a", "b"))
    leader_dfs = []
    while num_edges := links.count():
        partitioned_df = links.repartition(ceil(num_edges / links_per_task))
        local_leaders_df = partitioned_df.mapInArrow(
            partial(_find_local_leaders, len(leader_dfs)),
            "node long, root long, rank long",
        )
        leader_dfs.append(
            materialize(
                local_leaders_df.groupBy("node").agg(
                    F.min_by("root", "rank").alias("root")
                )
            )
        )
        contracted_df = _replace_with_leaders(
            _replace_with_leaders(links, "a", leader_dfs[-1]), "b", leader_dfs[-1]
        ).where("a != b")
        links = materialize(
            contracted_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
    roots_df = leader_dfs.pop() if leader_dfs else links.toDF("node", "root")
    for leaders_df in reversed(leader_dfs):
        roots_df = materialize(_replace_with_leaders(leaders_df, "root", roots_df))
    return roots_df
