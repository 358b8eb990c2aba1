"""Build per-node histograms of binned rows and select Gini splits within a single task.

A *block* is a dictionary of arrays whose last axis indexes rows. A node's ``tally`` holds the weight of
each class followed by the row count. Histogram counts are integer-valued, so their sums are exact. A node
is identified by its ``tree`` and its ``path``: 1 for the root, and 2n and 2n + 1 for the children of n.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise
from math import ceil, sqrt

import numpy as np

from flowsieve.schema import SEED

# As in Spark ML, a numeric feature has at most 31 candidate thresholds.
BINS = 32

# Limits the total histogram size for one batch of nodes.
CELLS = 4_000_000

# Nodes with at least this many rows are cheaper to process individually than in a batch.
LARGE_NODE = 1_000

# Small nodes are processed in batches of about this many rows so the working set fits in the CPU cache.
ROWS_PER_BATCH = 30_000

Block = dict[str, np.ndarray]
Histograms = tuple[np.ndarray, np.ndarray, np.ndarray]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return a seeded 64-bit hash of each value (SplitMix64)."""
    bits = (values.astype(np.uint64) + SEED) * 0x9E3779B97F4A7C15
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


def enable_malloc_reuse() -> None:
    """Allocate and free a large array so glibc reuses memory for smaller ones instead of faulting in new pages."""
    np.empty(24 << 20, np.uint8)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values along the last axis, skipping the bounds check. The indices must be in range."""
    return values.take(indices, axis=-1, mode="clip")


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first is always marked."""
    differs = np.ones(values.shape, bool)
    np.not_equal(values[..., 1:], values[..., :-1], out=differs[..., 1:])
    return differs


def with_group_ids(block: Block) -> Block:
    """Add ``kind``, a group ID shared by consecutive rows with the same class and one-hot features."""
    group_ids = (
        _changes(block["hot"]).any(axis=0) | _changes(block["target"])
    ).cumsum()
    return block | {"kind": group_ids.astype(np.min_scalar_type(group_ids[-1]))}


def _gini(weights: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.subtract.reduce(np.square(weights / total), axis=0, initial=1.0)


@dataclass(frozen=True)
class Splitter:
    """Splits tree nodes on ``width`` feature slots, of which the first ``words`` are one-hot encoded.

    ``weights`` holds the per-row weight of each class. With ``random``, each node considers its own
    random sample of ``ceil(sqrt(width))`` slots.
    """

    weights: tuple[float, ...]
    words: int
    width: int
    depth: int
    min_leaf: int
    random: bool

    @property
    def classes(self) -> int:
        return len(self.weights)

    @property
    def node_type(self) -> np.dtype:
        fields = [
            ("tree", "i4"),
            ("path", "i8"),
            ("slot", "i4"),
            ("bin", "u1"),
            ("gain", "f8"),
        ]
        return np.dtype([*fields, ("tally", "f8", self.classes + 1)])

    @property
    def choices(self) -> int:
        return ceil(sqrt(self.width)) if self.random else self.width

    def leaves(
        self, trees: np.ndarray, paths: np.ndarray | int, stats: np.ndarray | int
    ) -> np.ndarray:
        nodes = np.zeros(len(trees), self.node_type)
        nodes["tree"], nodes["path"], nodes["tally"], nodes["slot"], nodes["gain"] = (
            trees,
            paths,
            stats,
            -1,
            -1,
        )
        return nodes

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of nodes within the size and depth limits that could yield a leaf predicting another class.

        If a minimum-size leaf holding all rows of the other classes would still predict the node's class,
        ``prune_tree`` would undo every split.
        """
        weights = nodes["tally"][:, :-1]
        row_counts = nodes["tally"][:, -1]
        majority_weight = weights.max(axis=1)
        row_weight = np.take(self.weights, weights.argmax(axis=1))
        minority_counts = row_counts - np.rint(majority_weight / row_weight)
        can_change_class = (
            self.min_leaf - minority_counts
        ) * row_weight <= weights.sum(axis=1) - majority_weight
        return (
            can_change_class
            & (row_counts >= 2 * self.min_leaf)
            & (nodes["path"] < 1 << self.depth)
        )

    def runs(self, num_nodes: int) -> list[slice]:
        """Slice ``num_nodes`` nodes into batches whose histograms are small enough to build at once."""
        batch_size = max(
            1, CELLS // max(self.choices * BINS * (self.classes + 1), self.words)
        )
        return [
            slice(start, min(start + batch_size, num_nodes))
            for start in range(0, num_nodes, batch_size)
        ]

    def candidates(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's sorted candidate slots. Sampling uses Floyd's algorithm, seeded by the node ID."""
        if not self.random:
            return np.tile(np.arange(self.width), (len(nodes), 1))
        upper_bounds = np.arange(
            self.width - self.choices, self.width, dtype=np.uint64
        )[:, None]
        sampled = splitmix64(splitmix64(names(nodes)) + upper_bounds) % (
            upper_bounds + 1
        )
        for i in range(1, len(upper_bounds)):
            sampled[i, (sampled[:i] == sampled[i]).any(axis=0)] = upper_bounds[i, 0]
        return np.sort(sampled.T.astype(np.intp), axis=1)

    def with_cells(self, block: Block) -> Block:
        """Add ``cell``, each row's base offset in a flat histogram indexed by sample count, class and bin."""
        sample_counts = block["drawn"].astype(
            np.min_scalar_type((int(block["drawn"].max()) + 1) * self.classes * BINS)
        )
        return block | {
            "cell": (
                sample_counts * self.classes
                + block["target"].astype(sample_counts.dtype)
            )
            * BINS
        }

    def count(
        self, block: Block, node_rows: list[np.ndarray], slots: np.ndarray
    ) -> Histograms:
        """Count sampled rows per class by node, by one-hot candidate and by bin of each numeric candidate.

        ``node_rows`` holds each node's row indices into a block prepared by ``with_group_ids`` and ``with_cells``.
        One-hot features are looked up once per run of rows with the same group ID.
        """
        multiplicities = np.arange(block["drawn"].max() + 1, dtype=float)
        first_rows = []
        group_counts = []
        numeric_hist = np.empty(((slots >= self.words).sum(), self.classes * BINS))
        histograms = iter(numeric_hist)
        num_cells = len(multiplicities) * self.classes * BINS
        for rows, features in zip(node_rows, (slots - self.words).tolist()):
            starts = _changes(take_unchecked(block["kind"], rows)).nonzero()[0]
            offsets = take_unchecked(block["cell"], rows)
            first_rows.append(rows[starts])
            group_counts.append(
                np.add.reduceat(
                    offsets // (self.classes * BINS), starts, dtype=np.int32
                )
            )
            for feature in features:
                if feature >= 0:
                    counts = np.bincount(
                        offsets + take_unchecked(block["bins"][feature], rows),
                        minlength=num_cells,
                    )
                    np.dot(
                        multiplicities,
                        counts.reshape(len(multiplicities), -1),
                        out=next(histograms),
                    )
        node_idx = np.repeat(np.arange(len(node_rows)), list(map(len, first_rows)))
        totals, one_hot_hist = self._count_words(
            block,
            np.concatenate(first_rows),
            node_idx,
            np.concatenate(group_counts),
            slots,
        )
        return (
            totals,
            one_hot_hist,
            numeric_hist.reshape(-1, self.classes, BINS)
            .swapaxes(0, 1)
            .reshape(self.classes, -1),
        )

    def _histogram(
        self, cell_idx: np.ndarray, counts: np.ndarray, num_cols: int
    ) -> np.ndarray:
        return (
            np.bincount(cell_idx, counts, self.classes * num_cols)
            .astype(float, copy=False)
            .reshape(self.classes, num_cols)
        )

    def _count_words(
        self,
        block: Block,
        rows: np.ndarray,
        node_idx: np.ndarray,
        sample_counts: np.ndarray,
        slots: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build histograms by node and by one-hot candidate. Each row adds ``sample_counts`` to node ``node_idx``."""
        target = take_unchecked(block["target"], rows).astype(np.intp)
        is_one_hot = slots < self.words
        col_lookup = np.full((len(slots), self.words + 1), -1, np.int32)
        num_cols = is_one_hot.sum()
        col_lookup[is_one_hot.nonzero()[0], slots[is_one_hot]] = np.arange(num_cols)
        col_idx = take_unchecked(
            col_lookup.ravel(),
            node_idx * (self.words + 1) + take_unchecked(block["hot"], rows),
        ).ravel()
        matches = np.flatnonzero(col_idx >= 0)
        row_idx = matches % max(len(rows), 1)
        one_hot_hist = self._histogram(
            target[row_idx] * num_cols + col_idx[matches],
            sample_counts[row_idx],
            num_cols,
        )
        return (
            self._histogram(target * len(slots) + node_idx, sample_counts, len(slots)),
            one_hot_hist,
        )

    def _count_together(
        self, block: Block, node_rows: np.ndarray, sizes: np.ndarray, slots: np.ndarray
    ) -> Histograms:
        """Vectorize ``count`` over many small nodes. ``node_rows`` is grouped by node, with group lengths ``sizes``."""
        sample_counts = take_unchecked(block["drawn"], node_rows).astype(float)
        ends = sizes.cumsum()
        is_group_start = _changes(take_unchecked(block["kind"], node_rows))
        is_group_start[ends - sizes] = True
        starts = np.flatnonzero(is_group_start)
        node_idx = np.repeat(
            np.arange(len(sizes)), np.diff(starts.searchsorted(ends), prepend=0)
        )
        totals, one_hot_hist = self._count_words(
            block,
            node_rows[starts],
            node_idx,
            np.add.reduceat(sample_counts, starts),
            slots,
        )

        is_numeric = slots >= self.words
        feature_nodes = is_numeric.nonzero()[0]
        features = slots[is_numeric] - self.words
        lengths = sizes[feature_nodes]
        num_cols = len(feature_nodes) * BINS
        row_idx = np.repeat(ends[feature_nodes] - lengths.cumsum(), lengths)
        row_idx += np.arange(len(row_idx))
        flat_idx = take_unchecked(node_rows, row_idx)
        flat_idx += np.repeat(features * block["bins"].shape[1], lengths)
        cell_idx = take_unchecked(
            take_unchecked(block["target"], node_rows).astype(np.int32) * num_cols,
            row_idx,
        )
        cell_idx += np.repeat(np.arange(0, num_cols, BINS, dtype=np.int32), lengths)
        cell_idx += take_unchecked(block["bins"].ravel(), flat_idx)
        return (
            totals,
            one_hot_hist,
            self._histogram(cell_idx, take_unchecked(sample_counts, row_idx), num_cols),
        )

    def _tallies(self, counts: np.ndarray) -> np.ndarray:
        return np.column_stack([counts.T * self.weights, counts.sum(axis=0)])

    def split(
        self, nodes: np.ndarray, slots: np.ndarray, histograms: Histograms
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes with their best splits, and their children (all left, then all right).

        Ties go to the lowest slot and bin.
        """
        (totals, one_hot_hist, numeric_hist), is_one_hot, weights = (
            histograms,
            slots < self.words,
            np.array(self.weights)[:, None],
        )
        nonempty_cols = np.flatnonzero(one_hot_hist.sum(axis=0) > 0)
        nonempty_bins = np.flatnonzero(numeric_hist.sum(axis=0) > 0)
        one_hot_idx = np.flatnonzero(is_one_hot)[nonempty_cols]
        numeric_idx = np.flatnonzero(~is_one_hot)
        hist_idx = nonempty_bins // BINS
        # Each histogram sums to its node's totals, so a single cumulative sum covers all of them.
        sums = totals.take(numeric_idx // self.choices, axis=1)
        cumulative = numeric_hist.take(nonempty_bins, axis=1).cumsum(axis=1) - (
            sums.cumsum(axis=1) - sums
        ).take(hist_idx, axis=1)
        candidate_idx = np.concatenate([one_hot_idx, numeric_idx[hist_idx]])
        node_idx = candidate_idx // self.choices
        slot = slots.take(candidate_idx)
        split_bin = np.concatenate(
            [np.zeros_like(nonempty_cols), nonempty_bins - hist_idx * BINS]
        )
        left = np.hstack(
            [
                totals.take(node_idx[: len(nonempty_cols)], axis=1)
                - one_hot_hist.take(nonempty_cols, axis=1),
                cumulative,
            ]
        )

        left_sizes = left.sum(axis=0)
        valid_idx = np.flatnonzero(
            np.minimum(left_sizes, totals.sum(axis=0)[node_idx] - left_sizes)
            >= self.min_leaf
        )
        node_idx = node_idx[valid_idx]
        left = left.take(valid_idx, axis=1)
        right = totals.take(node_idx, axis=1) - left
        node_weight = (totals * weights).sum(axis=0)
        gain = _gini(totals * weights, node_weight)[node_idx]
        for weighted_counts in (left * weights, right * weights):
            child_weight = weighted_counts.sum(axis=0)
            gain -= (
                child_weight
                / node_weight[node_idx]
                * _gini(weighted_counts, child_weight)
            )

        max_gain = np.zeros(len(nodes))
        np.maximum.at(max_gain, node_idx, gain)
        tied = np.flatnonzero((gain == max_gain[node_idx]) & (gain > 0))
        parents, first = np.unique(node_idx[tied], return_index=True)
        best, nodes = tied[first], nodes.copy()
        nodes["slot"][parents], nodes["bin"][parents] = (
            slot[valid_idx[best]],
            split_bin[valid_idx[best]],
        )
        nodes["gain"][parents], nodes["tally"] = gain[best], self._tallies(totals)
        paths = 2 * nodes["path"][parents]
        child_stats = self._tallies(np.hstack([left[:, best], right[:, best]]))
        return nodes, self.leaves(
            np.tile(nodes["tree"][parents], 2),
            np.concatenate([paths, paths + 1]),
            child_stats,
        )

    def members(
        self, block: Block, ancestors: np.ndarray, nodes: np.ndarray
    ) -> list[np.ndarray]:
        """Return the sampled row indices for a few nodes of one tree by applying the splits in ``ancestors``."""
        splits = {
            path: rule for path, *rule in ancestors[["path", "slot", "bin"]].tolist()
        }
        masks = {1: block["drawn"] > 0}
        paths = nodes["path"].tolist()
        for parent in sorted(
            {path >> shift for path in paths for shift in range(1, path.bit_length())}
        ):
            (slot, split_bin), parent_mask = splits[parent], masks.pop(parent)
            goes_right = (
                (block["hot"] == slot).any(0)
                if slot < self.words
                else block["bins"][slot - self.words] > split_bin
            )
            masks[2 * parent], masks[2 * parent + 1] = (
                parent_mask & ~goes_right,
                parent_mask & goes_right,
            )
        return [np.flatnonzero(masks[path]) for path in paths]

    def finish(self, block: Block, roots: np.ndarray) -> np.ndarray:
        """Grow the subtrees under ``roots`` and return all their nodes.

        The block must contain all of their rows, with ``root`` identifying each row's subtree.
        """
        enable_malloc_reuse()
        block, ends = (
            self.with_cells(with_group_ids(block)),
            np.bincount(block["root"], minlength=len(roots)).cumsum(),
        )
        stack = [(roots, np.split(np.argsort(block["root"], kind="stable"), ends[:-1]))]
        completed = []
        small_nodes = []
        small_node_rows = []
        while stack:
            level, node_rows = stack.pop()
            is_small = np.array([len(rows) < LARGE_NODE for rows in node_rows], bool)
            small_nodes.append(level[is_small])
            small_node_rows += compress(node_rows, is_small)
            level, node_rows = level[~is_small], list(compress(node_rows, ~is_small))
            for batch in self.runs(len(level)):
                slots = self.candidates(level[batch])
                nodes, children = self.split(
                    level[batch], slots, self.count(block, node_rows[batch], slots)
                )
                is_splittable = self.may_split(children)
                completed += [nodes, children[~is_splittable]]
                stack.append(
                    (
                        children[is_splittable],
                        self._divide(block, node_rows[batch], nodes, is_splittable),
                    )
                )
        if small_node_rows:
            sizes = np.array(list(map(len, small_node_rows)))
            completed += self._finish_together(
                block, self._joined(small_nodes), np.concatenate(small_node_rows), sizes
            )
        return self._joined(completed)

    def _joined(self, parts: list[np.ndarray]) -> np.ndarray:
        """Concatenate node arrays as raw bytes, since ``np.concatenate`` would otherwise copy field by field."""
        return np.concatenate([nodes.view(np.uint8) for nodes in parts]).view(
            self.node_type
        )

    def _divide(
        self,
        block: Block,
        node_rows: list[np.ndarray],
        nodes: np.ndarray,
        is_splittable: np.ndarray,
    ) -> list[np.ndarray]:
        """Partition the rows of a few large nodes and return the row indices of each splittable child."""
        lefts, rights = [], []
        for rows, slot, split_bin in zip(
            node_rows, nodes["slot"].tolist(), nodes["bin"].tolist()
        ):
            if slot >= self.words:
                goes_right = (
                    take_unchecked(block["bins"][slot - self.words], rows) > split_bin
                )
            elif slot >= 0:
                goes_right = (take_unchecked(block["hot"], rows) == slot).any(axis=0)
            else:
                continue
            lefts.append((rows, ~goes_right))
            rights.append((rows, goes_right))
        return [
            take_unchecked(rows, mask.nonzero()[0])
            for rows, mask in compress(lefts + rights, is_splittable)
        ]

    def _finish_together(
        self, block: Block, level: np.ndarray, node_rows: np.ndarray, sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Grow many small nodes breadth-first, yielding them and all their descendants in batches."""
        while len(level):
            offsets = np.concatenate([[0], sizes.cumsum()])
            next_level = []
            is_batch_start = _changes(offsets[:-1] // ROWS_PER_BATCH)
            is_batch_start[[batch.start for batch in self.runs(len(level))]] = True
            for start, stop in pairwise([*np.flatnonzero(is_batch_start), len(level)]):
                nodes = level[start:stop]
                rows = node_rows[offsets[start] : offsets[stop]]
                lengths = sizes[start:stop]
                slots = self.candidates(nodes)
                nodes, children = self.split(
                    nodes, slots, self._count_together(block, rows, lengths, slots)
                )
                is_splittable = self.may_split(children)
                yield from (nodes, children.compress(~is_splittable))
                next_level.append(
                    (
                        children.compress(is_splittable),
                        *self._descend(block, rows, lengths, nodes, is_splittable),
                    )
                )
            child_batches, node_rows, sizes = zip(*next_level)
            level, node_rows, sizes = (
                self._joined(child_batches),
                np.concatenate(node_rows),
                np.concatenate(sizes),
            )

    def _descend(
        self,
        block: Block,
        node_rows: np.ndarray,
        sizes: np.ndarray,
        nodes: np.ndarray,
        is_splittable: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Partition the rows of many small nodes and return the row indices and sizes of their splittable children."""
        slot = nodes["slot"].astype(np.intp)
        flat_idx = (
            np.repeat((slot - self.words).clip(0) * block["bins"].shape[1], sizes)
            + node_rows
        )
        goes_right = take_unchecked(block["bins"].ravel(), flat_idx) > np.repeat(
            nodes["bin"], sizes
        )
        is_one_hot = (slot >= 0) & (slot < self.words)
        one_hot_idx = np.flatnonzero(np.repeat(is_one_hot, sizes))
        goes_right[one_hot_idx] = (
            take_unchecked(block["hot"], node_rows[one_hot_idx])
            == np.repeat(slot[is_one_hot], sizes[is_one_hot])
        ).any(0)

        keep_child = np.zeros((2, len(nodes)), bool)
        keep_child[:, slot >= 0] = is_splittable.reshape(2, -1)
        right_sizes = np.add.reduceat(goes_right, sizes.cumsum() - sizes, dtype=np.intp)
        selected_idx = [
            np.flatnonzero(mask & np.repeat(keep, sizes))
            for mask, keep in zip((~goes_right, goes_right), keep_child)
        ]
        return (
            take_unchecked(node_rows, np.concatenate(selected_idx)),
            np.stack([sizes - right_sizes, right_sizes])[keep_child],
        )


def names(nodes: np.ndarray) -> np.ndarray:
    return nodes["tree"].astype(np.int64) << 32 | nodes["path"]


def prune_tree(nodes: np.ndarray) -> np.ndarray:
    """Merge sibling leaves that predict the same class, bottom-up as in Spark ML, and return the remaining nodes."""
    nodes = nodes.take(np.argsort(names(nodes)))
    node_ids = names(nodes)
    predictions = nodes["tally"][:, :-1].argmax(axis=1)
    keep_mask = np.ones(len(nodes), bool)
    left_idx = node_ids.searchsorted(node_ids + nodes["path"]).clip(max=len(nodes) - 1)
    parents = np.flatnonzero(node_ids[left_idx] == node_ids + nodes["path"])
    left_idx, slot = left_idx[parents], nodes["slot"]
    same_class = predictions[left_idx] == predictions[left_idx + 1]
    while (
        can_merge := same_class
        & keep_mask[left_idx]
        & (slot[left_idx] < 0)
        & (slot[left_idx + 1] < 0)
    ).any():
        slot[parents[can_merge]] = nodes["gain"][parents[can_merge]] = -1
        keep_mask[left_idx[can_merge]] = keep_mask[left_idx[can_merge] + 1] = False
    return nodes.compress(keep_mask)
