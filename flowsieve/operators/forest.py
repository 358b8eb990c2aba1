"""Random forests, trained with Spark ML or, on large datasets, subtree by subtree, and stored as a node table."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import cached_property, partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.numbers import collection_literal
from flowsieve.operators import packing, votes
from flowsieve.operators.examples import VECTOR_ROWS, Examples
from flowsieve.operators.growth import grow_trees
from flowsieve.operators.sampling import ticket
from flowsieve.schema import SEED
from flowsieve.session import get_max_broadcast_bytes
from flowsieve.sources.files import Location
from flowsieve.workspace import (
    run_concurrently,
    create_temp_path,
    materialize,
    broadcast_groups_via_disk,
    broadcast_via_disk,
)

# Maximum tree depth supported by Spark ML.
MAX_SUPPORTED_DEPTH = 30

# Training is split into concurrent fits, one per WORK_PER_FIT (trees x rows). The number of fits determines
# their seeds, so it depends only on the data and settings, never on cluster size. A forest that would need
# more than MAX_FITS, or whose examples span several tasks, is trained with ``grow_trees`` instead.
WORK_PER_FIT = 500_000
MAX_FITS = 8

HELD_OUT_FOLDS = 3

# Building a tree batch (grove) takes several times its size in memory, which allocators retain per thread.
# A single thread therefore builds all batches, regardless of how many forests are being broadcast.
GROVE_BYTES = 10 << 20
_ensemble_executor = ThreadPoolExecutor(1, "groves")

NODE_SCHEMA = (
    "tree int, left_out int, node int, rows bigint, weights array<double>, gain double, feature int, "
    "threshold double, left int, right int"
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. A ``max_depth`` of 0 uses the maximum depth Spark ML supports.

    A single-tree forest is a plain decision tree, with no bootstrapping or feature subsampling.
    """

    trees: int = 150
    max_depth: int = 0
    min_split: int = 5
    min_leaf: int = 2

    @property
    def depth(self) -> int:
        return self.max_depth or MAX_SUPPORTED_DEPTH


def held_out_fold() -> Column:
    return F.pmod(ticket("forest"), F.lit(HELD_OUT_FOLDS)).cast("int")


def _grow(
    examples: Examples, settings: ForestSettings, trees: range, left_out: int | None
) -> DataFrame:
    """Train the trees with the given IDs, excluding fold ``left_out`` if set, and return their nodes."""
    train_df = (
        examples.rows
        if left_out is None
        else examples.rows.where(held_out_fold() != left_out)
    )
    model = RandomForestClassifier(
        labelCol="target",
        weightCol="weight",
        numTrees=len(trees),
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf,
        featureSubsetStrategy="sqrt" if settings.trees > 1 else "all",
        bootstrap=settings.trees > 1,
        cacheNodeIds=True,
        # Spark ML adds the partition index to the seed, so space the seeds far apart to avoid overlap.
        seed=SEED + (trees.start << 32),
    ).fit(train_df)
    model_path = create_temp_path(train_df.sparkSession, "trees")
    model.save(model_path)
    return train_df.sparkSession.read.parquet(f"{model_path}/data").selectExpr(
        f"{trees.start} + {trees.step} * treeID AS tree",
        f"{-1 if left_out is None else left_out} AS left_out",
        "nodeData.id AS node",
        "nodeData.rawCount AS rows",
        "nodeData.impurityStats AS weights",
        "nodeData.gain AS gain",
        "nodeData.split.featureIndex AS feature",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
    )


def _grow_distributed(
    examples: Examples, settings: ForestSettings, trees: range, left_out: int | None
) -> DataFrame:
    """Train by the same rules as ``_grow``, but with different random draws, and return serialized trees."""
    train_examples = (
        examples if left_out is None else examples.where(held_out_fold() != left_out)
    )
    fold = -1 if left_out is None else left_out
    return grow_trees(
        train_examples,
        trees,
        settings.depth,
        settings.min_leaf,
        random=settings.trees > 1,
        left_out=fold,
    )


def _build_ensemble(
    rows: pa.Table, width: int, settings: ForestSettings
) -> votes.TreeBatch:
    """Build a tree batch from node rows or serialized trees."""
    if "nodes" in rows.column_names:
        rows = pa.Table.from_batches(packing.unpack(rows.sort_by("tree").to_batches()))
    return votes.truncate_trees(
        votes.as_grove(rows, width), settings.trees, settings.depth, settings.min_split
    )


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. Scoring reads the ``hot`` and ``scaled`` columns from ``Preparation.transform``.

    ``stored`` has one row per node or, for a large forest, one row per serialized tree.
    """

    stored: DataFrame
    classes: Sequence
    width: int
    settings: ForestSettings
    sample: Mapping[str, int] | None = None

    @classmethod
    def fit(
        cls,
        examples: Examples,
        settings: ForestSettings = ForestSettings(),
        fits: int = MAX_FITS,
    ) -> "Forest":
        """Train a forest in which every tree samples from all examples, using at most ``fits`` concurrent fits."""
        return cls._grown(examples, settings, [None], fits)

    @classmethod
    def fit_holding_out(
        cls, examples: Examples, settings: ForestSettings = ForestSettings()
    ) -> "Forest":
        """Train a forest that supports ``held_out_score``.

        Spark ML does not expose which rows a tree sampled. Each tree therefore holds out a known third of
        the rows, so every row is unseen by a third of the trees, about the same share as in out-of-bag scoring.
        """
        if settings.trees < HELD_OUT_FOLDS:
            raise ValueError(f"Held-out scores need at least {HELD_OUT_FOLDS} trees.")
        return cls._grown(examples, settings, range(HELD_OUT_FOLDS), MAX_FITS)

    @classmethod
    def _grown(
        cls,
        examples: Examples,
        settings: ForestSettings,
        folds: Sequence[int | None],
        max_fits: int,
    ) -> "Forest":
        required_fits = ceil(settings.trees * examples.sample["rows"] / WORK_PER_FIT)
        is_large = required_fits > MAX_FITS or examples.sample["rows"] > VECTOR_ROWS
        train_fn, target_fits = (
            (_grow_distributed, 1)
            if is_large
            else (_grow, min(required_fits, settings.trees, max_fits))
        )
        num_fits = max(target_fits // len(folds), 1) * len(folds)
        fit_jobs = [
            partial(
                train_fn,
                examples,
                settings,
                range(i, settings.trees, num_fits),
                folds[i % len(folds)],
            )
            for i in range(num_fits)
        ]
        stored = reduce(
            DataFrame.union, run_concurrently(examples.rows.sparkSession, *fit_jobs)
        )
        return cls(stored, examples.classes, examples.width, settings, examples.sample)

    @property
    def _is_packed(self) -> bool:
        return "nodes" in self.stored.columns

    @property
    def nodes(self) -> DataFrame:
        """The node table, with one ``NODE_SCHEMA`` row per node."""
        return (
            self.stored.mapInArrow(packing.unpack, NODE_SCHEMA)
            if self._is_packed
            else self.stored
        )

    def _grove(self, trees: range) -> votes.TreeBatch:
        rows = (
            self.stored.where(F.col("tree").between(trees[0], trees[-1]))
            .drop("gain")
            .toArrow()
        )
        return _ensemble_executor.submit(
            _build_ensemble, rows, self.width, self.settings
        ).result()

    @cached_property
    def _tree_bytes(self) -> list[int]:
        counts_df = (
            self.stored.select("tree", "count")
            if self._is_packed
            else self.stored.groupBy("tree").count()
        )
        return [
            count * votes.bytes_per_node(len(self.classes))
            for _, count in sorted(counts_df.collect())
        ]

    def _grove_starts(self) -> list[int]:
        """Return the ID of the first tree in each batch."""
        sizes = self._tree_bytes
        starts = [0]
        max_bytes = min(get_max_broadcast_bytes(self.stored.sparkSession), GROVE_BYTES)
        for tree in range(1, len(sizes)):
            if sum(sizes[starts[-1] : tree + 1]) > max_bytes:
                starts.append(tree)
        return starts

    def _each_grove(self) -> Iterator[votes.TreeBatch]:
        starts = self._grove_starts()
        return map(
            self._grove, map(range, starts, [*starts[1:], len(self._tree_bytes)])
        )

    @cached_property
    def _grove_folder(self) -> Location | None:
        """The folder where executors build tree batches, if the forest is large and shared storage is mounted."""
        if not self._is_packed or len(self._grove_starts()) == 1:
            return None
        folder = Location(
            self.stored.sparkSession,
            create_temp_path(self.stored.sparkSession, "groves"),
        )
        return folder if folder.mounted_path() else None

    def _build_in_tasks(self, folder: Location) -> list[Callable[[], votes.TreeBatch]]:
        batch_id = F.size(
            F.filter(
                collection_literal(self._grove_starts(), "array<int>"),
                lambda start: start <= F.col("tree"),
            )
        )
        build_fn = partial(_build_ensemble, width=self.width, settings=self.settings)
        return broadcast_groups_via_disk(
            self.stored.withColumn("grove", batch_id).groupBy("grove"),
            build_fn,
            folder.mounted_path(),
        )

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        spark = self.stored.sparkSession
        if self._grove_folder or sum(self._tree_bytes) > get_max_broadcast_bytes(spark):
            return None
        return spark.sparkContext.broadcast(list(self._each_grove()))

    @cached_property
    def groves(self) -> Callable[[], list[votes.TreeBatch]]:
        """A callable that loads the tree batches inside a task.

        The forest is broadcast if its size is within the broadcast limit. Otherwise it is sent to executor
        disks in batches of at most that size (or a single tree), so no process ever holds the whole forest.
        A forest with a ``_grove_folder`` is never collected to the driver.
        """
        if broadcast := self._broadcast:
            return lambda: broadcast.value
        if self._grove_folder:
            loaders = self._build_in_tasks(self._grove_folder)
        else:
            loaders = [
                broadcast_via_disk(self.stored.sparkSession, batch)
                for batch in self._each_grove()
            ]
        return lambda: [loader() for loader in loaders]

    def release(self) -> None:
        """Release the executors' copies of the trees. They are sent again the next time the forest scores."""
        if self._broadcast:
            self._broadcast.unpersist()
        elif self._grove_folder and vars(self).pop("groves", None):
            self._grove_folder.remove()

    def shape(self) -> dict[str, int]:
        """Return the maximum tree ``depth`` and the total number of ``leaves``."""
        max_depth, num_leaves = 0, self.settings.trees
        for batch in self.groves():
            children = batch["children"]
            level = batch["roots"]
            depth = 0
            while len(split_nodes := level[children[level, 0] != level]):
                level = children[split_nodes].ravel()
                depth = depth + 1
                num_leaves = num_leaves + len(split_nodes)
            max_depth = max(max_depth, depth)
        return {"depth": max_depth, "leaves": num_leaves}

    def probabilities(self) -> Column:
        """Return an array column with the probability of each class in ``classes``."""
        load_batches = self.groves

        @F.arrow_udf("array<double>")
        def forest_probabilities(hot: pa.Array, scaled: pa.Array) -> pa.Array:
            return votes.to_list_array(votes.mean_votes(load_batches(), hot, scaled))

        return forest_probabilities("hot", "scaled")

    def held_out_score(self) -> Column:
        """Return each training flow's attack score from the trees that held it out, rounded to six decimals."""
        if not self.stored.where("left_out < 0").isEmpty():
            raise ValueError("Held-out scores need a forest from fit_holding_out.")
        load_batches = self.groves

        @F.arrow_udf("double")
        def held_out_score(
            hot: pa.Array, scaled: pa.Array, folds: pa.Array
        ) -> pa.Array:
            folds, scores = folds.to_numpy(), np.empty(len(folds))
            for fold in np.unique(folds):
                in_fold = folds == fold
                fold_batches = [
                    votes.only(batch, batch["left_out"] == fold)
                    for batch in load_batches()
                ]
                scores[in_fold] = votes.mean_votes(
                    fold_batches, hot.filter(in_fold), scaled.filter(in_fold)
                )[:, 1]
            return pa.array(scores.round(6))

        return held_out_score("hot", "scaled", held_out_fold())

    def scores_when_cut_short(self, variants: Sequence[ForestSettings]) -> Column:
        """Return an array of attack scores, one per truncated variant (fewer trees, lower depth or higher ``min_split``)."""
        load_batches = self.groves
        limits = [
            (variant.trees, variant.depth, variant.min_split) for variant in variants
        ]

        @F.arrow_udf("array<double>")
        def variant_scores(hot: pa.Array, scaled: pa.Array) -> pa.Array:
            unique_limits = sorted(set(limits))
            totals = votes.total_votes(
                (
                    votes.with_truncated_votes(batch, unique_limits)
                    for batch in load_batches()
                ),
                hot,
                scaled,
            )
            variant_votes = totals.reshape(len(hot), len(unique_limits), -1)[
                :, list(map(unique_limits.index, limits))
            ]
            return votes.to_list_array(
                variant_votes[:, :, 1] / variant_votes.sum(axis=2)
            )

        return variant_scores("hot", "scaled")

    def importances(self) -> DataFrame:
        """Return the mean decrease in Gini impurity for each prepared feature ``slot`` used in a split."""
        min_split = self.settings.min_split
        if self._is_packed:
            gains_df = self.stored.mapInArrow(
                partial(packing.gains, min_split), packing.GAIN_SCHEMA
            )
        else:
            splits_df = self.stored.where(
                (F.col("left") >= 0) & (F.col("rows") >= min_split)
            )
            weighted_gain = F.col("gain") * F.aggregate(
                "weights", F.lit(0.0), lambda acc, x: acc + x
            )
            gains_df = splits_df.groupBy("tree", F.col("feature").alias("slot")).agg(
                F.sum(weighted_gain).alias("gain")
            )
        gains_df = materialize(gains_df)
        normalized_df = gains_df.withColumn(
            "share", F.col("gain") / F.sum("gain").over(Window.partitionBy("tree"))
        )
        num_trees_with_splits = gains_df.select("tree").distinct().count()
        return normalized_df.groupBy("slot").agg(
            (F.sum("share") / num_trees_with_splits).alias("importance")
        )

    def save(self, folder: Location) -> None:
        self.stored.write.parquet(
            (folder / ("trees" if self._is_packed else "nodes")).uri
        )
        metadata = {"classes": self.classes, "width": self.width, "sample": self.sample}
        (folder / "forest.json").create_json(
            metadata | {"settings": asdict(self.settings)}
        )

    @classmethod
    def load(cls, folder: Location) -> "Forest":
        metadata = (folder / "forest.json").read_json()
        name, schema = (
            ("trees", packing.TREE_SCHEMA)
            if (folder / "trees").exists()
            else ("nodes", NODE_SCHEMA)
        )
        stored = folder.spark.read.schema(schema).parquet((folder / name).uri)
        return cls(
            stored, **metadata | {"settings": ForestSettings(**metadata["settings"])}
        )
