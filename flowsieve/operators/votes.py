"""Score a batch of preprocessed flows by traversing fitted trees inside an Arrow task.

Spark ML's ``transform`` serializes a forest as an object graph that every task and micro-batch must
deserialize, which takes longer than scoring. Flat arrays are sent to each worker once. They also allow
truncating trees to enforce a minimum split size, which Spark ML does not support.

A ``grove`` is a ``TreeBatch``: a subset of a forest's trees stored as a dictionary of flat arrays. Votes are
integers and sum exactly, so scores do not depend on how flows or trees are batched.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from flowsieve.operators.splitting import take_unchecked

VOTES_PER_TREE = 1 << 30

# Sized so that a block of rows, a few trees and their traversal state fit in the CPU cache.
CELLS_PER_BLOCK = 400_000
TRAVERSAL_BATCH_SIZE = 16_000

# Depths at which traversals that have reached a leaf are dropped from the active set.
SWEEP_DEPTHS = (9, 13, 17, 22)

TreeBatch = dict[str, np.ndarray | int]


def bytes_per_node(classes: int) -> int:
    return 24 + 4 * max(classes, 2)


def as_grove(nodes: pa.Table, width: int) -> TreeBatch:
    """Convert a node table of complete trees over ``width`` feature slots to a ``TreeBatch``."""
    sort_keys = (
        nodes["tree"].to_numpy().astype(np.int64) << 32 | nodes["node"].to_numpy()
    )
    table = (
        nodes
        if (sort_keys[1:] > sort_keys[:-1]).all()
        else nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    )
    tree, node, row_counts, feature, threshold, left, right, left_out = (
        table[name].to_numpy()
        for name in (
            "tree",
            "node",
            "rows",
            "feature",
            "threshold",
            "left",
            "right",
            "left_out",
        )
    )
    weights = (
        table["weights"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    position = np.arange(len(table))
    is_used = np.bincount(feature.clip(0)) > 0
    slots = np.flatnonzero(is_used)
    column = take_unchecked(is_used.cumsum() - 1, feature.clip(0))
    children = [
        np.where(child < 0, position, position - node + child)
        for child in (left, right)
    ]
    return {
        "width": width,
        "slots": slots,
        "trees": tree[node == 0],
        "roots": position[node == 0],
        "left_out": left_out[node == 0],
        "rows": row_counts.astype(np.min_scalar_type(row_counts.max())),
        "column": column.astype(np.min_scalar_type(len(slots))),
        "threshold": threshold,
        "children": np.column_stack(children).astype(np.int32),
        "votes": np.rint(
            weights / weights.sum(axis=1, keepdims=True) * VOTES_PER_TREE
        ).astype(np.int32),
    }


def only(grove: TreeBatch, selection: np.ndarray) -> TreeBatch:
    return grove | {
        name: grove[name][selection] for name in ("trees", "roots", "left_out")
    }


def truncate_trees(
    grove: TreeBatch, count: int, max_depth: int, min_split: int
) -> TreeBatch:
    """Return the trees with IDs below ``count``, truncated as if trained with stricter stopping criteria."""
    node_idx = np.arange(len(grove["rows"]), dtype=np.int32)[:, None]
    children = np.where(
        grove["rows"][:, None] >= min_split, grove["children"], node_idx
    )
    return only(grove, grove["trees"] < count) | {
        "depth": max_depth,
        "children": children,
    }


def with_truncated_votes(
    grove: TreeBatch, configs: Sequence[tuple[int, int, int]]
) -> TreeBatch:
    """Stack the votes for each ``truncate_trees`` configuration column-wise, so one traversal scores them all.

    Under each configuration, a node takes the votes of the ancestor where traversal would have stopped.
    """
    children = grove["children"]
    num_nodes = len(grove["rows"])
    leaf_maps = {config[1:]: np.arange(num_nodes, dtype=np.int32) for config in configs}
    level = grove["roots"]
    depth = 0
    while len(level := level[children[level, 0] != level]):
        row_counts = grove["rows"][level]
        for (max_depth, min_split), leaf_map in leaf_maps.items():
            truncated = level if depth >= max_depth else level[row_counts < min_split]
            leaf_map[children[truncated]] = leaf_map[truncated, None]
        level, depth = children[level].ravel(), depth + 1
    votes = np.zeros((num_nodes, len(configs), grove["votes"].shape[1]), np.int32)
    offsets = [*grove["roots"], num_nodes]
    for i, config in enumerate(configs):
        end = offsets[grove["trees"].searchsorted(config[0])]
        votes[:end, i] = grove["votes"].take(leaf_maps[config[1:]][:end], axis=0)
    return grove | {"votes": votes.reshape(num_nodes, -1)}


def _iter_dense_blocks(
    grove: TreeBatch, hot: pa.ListArray, scaled: pa.ListArray
) -> Iterator[np.ndarray]:
    """Yield blocks of flows as dense matrices containing only the slots that the trees split on."""
    slots = grove["slots"]
    block_size = max(1, CELLS_PER_BLOCK // len(slots))
    for start in range(0, len(hot), block_size):
        one_hot = hot.slice(start, block_size)
        numeric = (
            scaled.slice(start, block_size)
            .flatten()
            .to_numpy()
            .reshape(len(one_hot), -1)
        )
        vocab_size = grove["width"] - numeric.shape[1]
        active_slots = one_hot.flatten().to_numpy()
        columns = slots.searchsorted(active_slots)
        numeric_start = slots.searchsorted(vocab_size)
        is_used = slots.take(columns, mode="clip") == active_slots
        matrix = np.zeros((len(one_hot), len(slots)))
        matrix[
            np.repeat(np.arange(len(one_hot)), one_hot.value_lengths())[is_used],
            columns[is_used],
        ] = 1
        matrix[:, numeric_start:] = numeric[:, slots[numeric_start:] - vocab_size]
        yield matrix


def _find_leaves(grove: TreeBatch, matrix: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return the leaf each row reaches from each root. Leaves point to themselves, so extra steps are no-ops."""
    column = grove["column"]
    threshold = grove["threshold"]
    children = grove["children"].ravel()
    (num_rows, width), values = matrix.shape, matrix.ravel()
    leaves = np.repeat(roots, num_rows)
    active_idx = np.arange(len(leaves))
    node_idx = leaves
    row_offsets = np.tile(np.arange(num_rows) * width, len(roots))
    for depth in range(1, grove["depth"] + 1):
        goes_right = take_unchecked(
            values, row_offsets + take_unchecked(column, node_idx)
        ) > take_unchecked(threshold, node_idx)
        node_idx = take_unchecked(children, node_idx + node_idx + goes_right).astype(
            np.intp
        )
        if depth in SWEEP_DEPTHS:
            leaves[active_idx] = node_idx
            pending = np.flatnonzero(children.take(node_idx + node_idx) != node_idx)
            active_idx = active_idx.take(pending)
            node_idx = node_idx.take(pending)
            row_offsets = row_offsets.take(pending)
    leaves[active_idx] = node_idx
    return leaves.reshape(len(roots), num_rows)


def _tally(grove: TreeBatch, matrix: np.ndarray) -> np.ndarray:
    roots = grove["roots"]
    trees_per_pass = max(1, TRAVERSAL_BATCH_SIZE // len(matrix))
    total = np.zeros((len(matrix), grove["votes"].shape[1]), np.int64)
    for start in range(0, len(roots), trees_per_pass):
        leaves = _find_leaves(grove, matrix, roots[start : start + trees_per_pass])
        total += grove["votes"].take(leaves, axis=0).sum(axis=0, dtype=np.int64)
    return total


def total_votes(
    tree_batches: Iterable[TreeBatch], hot: pa.ListArray, scaled: pa.ListArray
) -> np.ndarray:
    return sum(
        np.concatenate(
            [_tally(batch, block) for block in _iter_dense_blocks(batch, hot, scaled)]
        )
        for batch in tree_batches
    )


def mean_votes(
    tree_batches: Iterable[TreeBatch], hot: pa.ListArray, scaled: pa.ListArray
) -> np.ndarray:
    """Return each flow's class probabilities, averaged over all trees in ``tree_batches``."""
    total = total_votes(tree_batches, hot, scaled)
    return total / total.sum(axis=1, keepdims=True)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
