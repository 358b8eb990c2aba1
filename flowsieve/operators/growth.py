"""Distributed tree training: upper levels from histograms aggregated across partitions, the rest subtree by subtree.

Spark ML stores an integer per row and feature slot, and scans every row for every tree at every level, even
after the row has reached a leaf. Here a row stores one byte per numeric feature and only its active one-hot
indices. Once a node is small enough, its rows are shuffled to a single task, which grows its entire subtree.

Random draws are hashes of a flow ID or node name, so the trees are independent of both the partitioning
of the examples and the node size at which training switches to a single task.
"""

import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil, exp, factorial
from threading import BoundedSemaphore

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.operators import packing
from flowsieve.operators.examples import ROWS_PER_TASK, Examples
from flowsieve.operators.sampling import ticket
from flowsieve.operators.splitting import (
    BINS,
    Block,
    Splitter,
    enable_malloc_reuse,
    names,
    take_unchecked,
    prune_tree,
    splitmix64,
    with_group_ids,
)
from flowsieve.operators.votes import to_list_array
from flowsieve.schema import TEXT_FEATURES
from flowsieve.sources.files import Location
from flowsieve.workspace import (
    run_concurrently,
    create_temp_path,
    create_small_dataframe,
    stage,
)

# Approximate sample size for candidate threshold quantiles, as in Spark ML. Split selection still uses all rows.
THRESHOLD_SAMPLE_ROWS = 10_000

BLOCK_ROWS = 150_000

# A node with at most this many rows goes to a single task, in a batch of fewer than twice as many rows.
SUBTREE_ROWS = 250_000

# Each tree shuffles its own copy of the rows, so subtrees run in waves of this many batches per core.
LOADS_PER_CORE = 4

# Waves overlap to keep all cores busy. This caps the waves on disk at once, across all forests being trained.
MAX_CONCURRENT_WAVES = 3
_wave_semaphore = BoundedSemaphore(MAX_CONCURRENT_WAVES)

# Probability that a bootstrap sample draws a row at most 0, 1, 2, ... times.
POISSON_CDF = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
DRAW_BITS = 16

FRAGMENT_SCHEMA = "tree int, size bigint, nodes binary"


def _unpack_features(
    batch: pa.RecordBatch, splitter: Splitter
) -> tuple[np.ndarray, np.ndarray]:
    """Extract one-hot indices and numeric features from ``inputs`` or vectors, with one array column per input row.

    An index of ``splitter.words`` means that no category is active.
    """
    if "inputs" in batch.schema.names:
        values = np.frombuffer(
            b"".join(batch["inputs"].to_numpy(zero_copy_only=False))
        ).reshape(len(batch), -1)
        hot, numbers = np.split(np.ascontiguousarray(values.T), [len(TEXT_FEATURES)])
        return hot.astype(np.min_scalar_type(splitter.words)), numbers

    lengths, values = (
        batch["values"].value_lengths().to_numpy(),
        batch["values"].flatten().to_numpy(),
    )
    row = np.repeat(np.arange(len(batch)), lengths)
    slot = np.arange(len(row)) - (lengths.cumsum() - lengths)[row]
    slot[batch["indices"].is_valid().to_numpy(zero_copy_only=False)[row]] = (
        batch["indices"].flatten().to_numpy()
    )

    numbers = np.zeros((splitter.width - splitter.words, len(batch)))
    is_numeric = slot >= splitter.words
    numbers[slot[is_numeric] - splitter.words, row[is_numeric]] = values[is_numeric]
    hot = np.full(
        (len(TEXT_FEATURES), len(batch)),
        splitter.words,
        np.min_scalar_type(splitter.words),
    )
    row, slot = (indices[~is_numeric & (values != 0)] for indices in (row, slot))
    hot[np.arange(len(row)) - row.searchsorted(row), row] = slot
    return hot, numbers


def _compute_bin_thresholds(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints that split the values into bins of roughly equal weight, padded with infinity."""
    distinct, inverse = np.unique(values, return_inverse=True)
    cuts = np.arange(len(distinct) - 1)
    steps = np.arange(BINS - 1)
    if len(distinct) > BINS:
        value_weights = np.bincount(inverse, weights)
        nearest = (value_weights.cumsum() - value_weights / 2)[1:].searchsorted(
            (steps + 1) * value_weights.sum() / BINS, "right"
        )
        cuts = np.intersect1d(cuts, np.maximum.accumulate(nearest - steps) + steps)
    return np.pad(
        (distinct[cuts] + distinct[cuts + 1]) / 2,
        (0, BINS - len(cuts)),
        constant_values=np.inf,
    )


def _assign_bins(numbers: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Bin each value by how many of its feature's thresholds it exceeds. With so few, a scan beats binary search."""
    bins = np.empty(numbers.shape, np.uint8)
    for values, feature_thresholds, counts in zip(numbers, thresholds, bins):
        np.add.reduce(
            (values <= feature_thresholds[:, None]).view(np.uint8),
            axis=0,
            dtype=np.uint8,
            out=counts,
        )
    return BINS - bins


def _joined(blocks: list[Block]) -> Block:
    return {
        name: np.concatenate([block[name] for block in blocks], axis=-1)
        for name in blocks[0]
    }


def _pack_bins(bins: np.ndarray) -> np.ndarray:
    """Pack every three bin indices into two bytes to reduce shuffle size."""
    padded = np.pad(bins, ((0, -len(bins) % 3), (0, 0))).astype(np.uint16)
    return padded[0::3] | padded[1::3] << 5 | padded[2::3] << 10


def _unpack_bins(packed_bins: np.ndarray) -> np.ndarray:
    bins = np.empty((len(packed_bins), 3, packed_bins.shape[1]), np.uint8)
    for packed, triplet in zip(packed_bins, bins):
        for feature_bins, shift in zip(triplet, (0, 5, 10)):
            np.bitwise_and(
                (packed >> shift).astype(np.uint8), BINS - 1, out=feature_bins
            )
    return bins.reshape(-1, packed_bins.shape[1])


def _cluster_rows(block: Block) -> Block:
    """Sort similar rows together so that each node's rows are close in memory and form few homogeneous runs."""
    order = np.lexsort([*block["bins"][::-1], block["target"], *block["hot"]])
    return {name: take_unchecked(column, order) for name, column in block.items()}


def _build_blocks(
    rows: DataFrame, splitter: Splitter, thresholds: np.ndarray, num_partitions: int
) -> RDD:
    """Convert the examples to an RDD of blocks, replacing each numeric value with its bin index."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hot, numbers = _unpack_features(batch, splitter)
            bins = _assign_bins(numbers, thresholds)
            block = {name: batch[name].to_numpy() for name in ("ticket", "target")}
            yield pa.record_batch(
                {"block": [pickle.dumps(block | {"hot": hot, "bins": bins})]}
            )

    def merge_blocks(serialized_blocks: Iterable[tuple[bytes]]) -> Iterator[Block]:
        buffer = []
        for (payload,) in serialized_blocks:
            buffer.append(pickle.loads(payload))
            if sum(len(part["target"]) for part in buffer) >= BLOCK_ROWS:
                yield _cluster_rows(_joined(buffer))
                buffer = []
        if buffer:
            yield _cluster_rows(_joined(buffer))

    return (
        rows.mapInArrow(serialize_batches, "block binary")
        .repartition(num_partitions)
        .rdd.mapPartitions(merge_blocks)
    )


def _iter_bootstrap_samples(
    block: Block, splitter: Splitter, trees: np.ndarray
) -> Iterator[tuple[int, Block]]:
    """Yield the block once per tree, with each row's bootstrap count in ``drawn``."""
    enable_malloc_reuse()
    poisson_lookup = POISSON_CDF.searchsorted(
        (np.arange(1 << DRAW_BITS) + 0.5) / (1 << DRAW_BITS)
    ).astype(np.uint8)
    rows = {name: block[name] for name in block if name != "ticket"}
    row_hashes = block["ticket"].view(np.uint64)
    for tree, multiplier in zip(trees, splitmix64(trees) | 1):
        draw_counts = poisson_lookup.take(
            (row_hashes * multiplier >> 64 - DRAW_BITS).view(np.int64)
        )
        yield tree, rows | {
            "drawn": draw_counts if splitter.random else np.ones_like(draw_counts)
        }


def _split_level(
    blocks: RDD, splitter: Splitter, upper_nodes: np.ndarray, level: np.ndarray
) -> list[np.ndarray]:
    """Split large nodes using histograms aggregated across all blocks. Return the nodes and their children."""
    trees = np.unique(level["tree"])
    nodes_by_tree = [level[level["tree"] == tree] for tree in trees]
    node_batches = [
        nodes[span] for nodes in nodes_by_tree for span in splitter.runs(len(nodes))
    ]
    batch_tree_ids = np.array([nodes["tree"][0] for nodes in node_batches])

    def compute_histograms(block: Block) -> Iterator[tuple]:
        for tree, sample in _iter_bootstrap_samples(
            with_group_ids(block), splitter, trees
        ):
            rows = splitter.with_cells(sample)
            for i in np.flatnonzero(batch_tree_ids == tree).tolist():
                members = splitter.members(
                    rows, upper_nodes[upper_nodes["tree"] == tree], node_batches[i]
                )
                yield i, splitter.count(
                    rows, members, splitter.candidates(node_batches[i])
                )

    num_partitions = min(len(node_batches), blocks.getNumPartitions())
    histograms = blocks.flatMap(compute_histograms).reduceByKey(
        lambda acc, x: tuple(map(np.add, acc, x)), num_partitions
    )
    splits = histograms.map(
        lambda kv: splitter.split(
            node_batches[kv[0]], splitter.candidates(node_batches[kv[0]]), kv[1]
        )
    )
    return [np.concatenate(parts) for parts in zip(*splits.collect())]


def _serialize_fragments(nodes: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Serialize the nodes into one compressed ``FRAGMENT_SCHEMA`` row per tree."""
    for tree in np.unique(nodes["tree"]).tolist():
        payload = nodes.compress(nodes["tree"] == tree).tobytes()
        yield tree, len(payload), pa.compress(payload, packing.CODEC, asbytes=True)


def _grow_subtrees(
    blocks: RDD,
    splitter: Splitter,
    upper_nodes: np.ndarray,
    roots: np.ndarray,
    max_tasks: int,
) -> RDD:
    """Grow the roots' subtrees in at most ``max_tasks`` tasks, balanced by row count, and return serialized fragments."""
    sizes = roots["tally"][:, -1]
    partition_ids = np.unique(
        (sizes.cumsum() - sizes / 2) * max_tasks // sizes.sum(), return_inverse=True
    )[1]
    local_indices = np.arange(len(partition_ids)) - partition_ids.searchsorted(
        partition_ids
    )
    local_indices = local_indices.astype(np.min_scalar_type(local_indices.max()))

    def partition_block(block: Block) -> Iterator[tuple[int, Block]]:
        packed_bins = _pack_bins(block["bins"])
        for tree, rows in _iter_bootstrap_samples(
            block, splitter, np.unique(roots["tree"])
        ):
            root_indices = np.flatnonzero(roots["tree"] == tree)
            members = dict(
                zip(
                    root_indices,
                    splitter.members(
                        rows,
                        upper_nodes[upper_nodes["tree"] == tree],
                        roots[root_indices],
                    ),
                )
            )
            for partition_id in np.unique(partition_ids[root_indices]).tolist():
                assigned_roots = root_indices[
                    partition_ids[root_indices] == partition_id
                ]
                row_indices = np.concatenate([members[i] for i in assigned_roots])
                part = {
                    name: take_unchecked(column, row_indices)
                    for name, column in (rows | {"bins": packed_bins}).items()
                }
                yield partition_id, part | {
                    "root": local_indices[assigned_roots].repeat(
                        [len(members[i]) for i in assigned_roots]
                    )
                }

    def grow_partition_subtrees(
        records: Iterable[tuple[int, Block]],
    ) -> Iterator[tuple[int, int, bytes]]:
        if parts := list(records):
            partition_roots = roots[partition_ids == parts[0][0]]
            block = _joined([part for _, part in parts])
            parts.clear()
            block["bins"] = _unpack_bins(block["bins"])
            yield from _serialize_fragments(splitter.finish(block, partition_roots))

    return (
        blocks.flatMap(partition_block)
        .partitionBy(int(partition_ids[-1]) + 1, int)
        .mapPartitions(grow_partition_subtrees)
    )


def _grow_subtrees_in_waves(
    folder: Location,
    blocks: RDD,
    splitter: Splitter,
    upper_nodes: np.ndarray,
    roots: np.ndarray,
) -> DataFrame:
    """Grow all subtrees and return their fragments, staged in ``folder``. Each wave cleans up its shuffle files."""
    spark = folder.spark
    cores = blocks.context.defaultParallelism
    if not len(roots):
        return create_small_dataframe(spark, [], FRAGMENT_SCHEMA)
    roots = roots[np.argsort(names(roots))]
    batch_ids = np.unique(
        roots["tally"][:, -1].cumsum() // SUBTREE_ROWS, return_inverse=True
    )[1]
    wave_ids = batch_ids // (LOADS_PER_CORE * cores)
    paths = [f"{folder.uri}/{wave}" for wave in range(wave_ids[-1] + 1)]

    def run_waves(first_wave: int) -> None:
        for wave in range(first_wave, len(paths), MAX_CONCURRENT_WAVES):
            in_wave = wave_ids == wave
            with _wave_semaphore:
                fragments = _grow_subtrees(
                    blocks,
                    splitter,
                    upper_nodes,
                    roots[in_wave],
                    min(len(np.unique(batch_ids[in_wave])), cores),
                )
                spark.createDataFrame(fragments, FRAGMENT_SCHEMA).write.parquet(
                    paths[wave]
                )
                fragments.cleanShuffleDependencies(blocking=True)

    run_concurrently(
        spark,
        *[partial(run_waves, first_wave) for first_wave in range(MAX_CONCURRENT_WAVES)],
    )
    return spark.read.schema(FRAGMENT_SCHEMA).parquet(*paths)


def _assemble_tree(
    fragments: pa.Table, splitter: Splitter, thresholds: np.ndarray, left_out: int
) -> pa.Table:
    """Assemble one tree's nodes, pruned and numbered in level order. The n-th split has children 2n - 1 and 2n."""
    buffers = [
        pa.decompress(fragment["nodes"], fragment["size"], packing.CODEC)
        for fragment in fragments.to_pylist()
    ]
    nodes = prune_tree(np.frombuffer(b"".join(buffers), splitter.node_type))
    tree, slot, gain, node_stats = (
        nodes[name].copy() for name in ("tree", "slot", "gain", "tally")
    )
    numeric_threshold = thresholds[(slot - splitter.words).clip(0), nodes["bin"]]
    right = 2 * np.cumsum(slot >= 0, dtype=np.int32)
    return pa.table(
        {
            "tree": tree,
            "left_out": np.full_like(tree, left_out),
            "node": np.arange(len(nodes), dtype=np.int32),
            "rows": node_stats[:, -1].astype(np.int64),
            "weights": to_list_array(node_stats[:, :-1]),
            "gain": gain,
            "feature": slot,
            "threshold": np.select(
                [slot < 0, slot < splitter.words], [0.0, 0.5], numeric_threshold
            ),
            "left": np.where(slot >= 0, right - 1, -1),
            "right": np.where(slot >= 0, right, -1),
        }
    )


def grow_trees(
    examples: Examples,
    trees: range,
    depth: int,
    min_leaf: int,
    random: bool,
    left_out: int,
) -> DataFrame:
    """Train and serialize the trees with the given IDs. ``random`` enables bootstrapping and feature subsampling.

    Each node records ``left_out``, the fold already excluded from ``examples``.
    """
    spark = examples.rows.sparkSession
    input_cols = ["inputs"]
    if "features" in examples.rows.columns:
        input_cols = [
            F.unwrap_udt("features")[name].alias(name) for name in ("indices", "values")
        ]
    prepared_df = examples.rows.select(
        *input_cols, ticket("bootstrap").alias("ticket"), F.col("target").cast("short")
    )
    class_weights = np.zeros(max(len(examples.classes), 2))
    num_rows = 0
    for target, weight, count in (
        examples.rows.groupBy("target").agg(F.max("weight"), F.count("*")).collect()
    ):
        class_weights[int(target)], num_rows = weight, num_rows + count
    splitter = Splitter(
        tuple(class_weights), examples.words, examples.width, depth, min_leaf, random
    )

    sample = (
        prepared_df.where(F.pmod("ticket", F.lit(num_rows)) < THRESHOLD_SAMPLE_ROWS)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    sample_weights = class_weights[sample["target"].to_numpy()]
    thresholds = np.array(
        [
            _compute_bin_thresholds(values, sample_weights)
            for values in _unpack_features(sample, splitter)[1]
        ]
    )

    temp_folder = Location(spark, create_temp_path(spark, "subtrees"))
    blocks = _build_blocks(
        prepared_df, splitter, thresholds, ceil(num_rows / ROWS_PER_TASK)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        level = splitter.leaves(np.array(trees), 1, 0)
        upper_nodes, roots = level[:0], level[:0]
        while len(level):
            nodes, children = _split_level(blocks, splitter, upper_nodes, level)
            can_split, is_small = (
                splitter.may_split(children),
                children["tally"][:, -1] <= SUBTREE_ROWS,
            )
            upper_nodes, level = (
                np.concatenate([upper_nodes, nodes, children[~can_split]]),
                children[can_split & ~is_small],
            )
            roots = np.concatenate([roots, children[can_split & is_small]])
        subtrees_df = _grow_subtrees_in_waves(
            temp_folder, blocks, splitter, upper_nodes, roots
        )
    finally:
        blocks.unpersist()

    def assemble(fragments: pa.Table) -> pa.Table:
        return packing.serialize_tree(
            _assemble_tree(fragments, splitter, thresholds, left_out)
        )

    fragments_by_tree = subtrees_df.union(
        create_small_dataframe(
            spark, _serialize_fragments(upper_nodes), FRAGMENT_SCHEMA
        )
    ).groupBy("tree")
    trees_df = stage(
        fragments_by_tree.applyInArrow(assemble, packing.TREE_SCHEMA), "trees"
    )
    temp_folder.remove()
    return trees_df
