"""Class-balanced training examples for tree-based models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.operators.joins import lookup_join
from flowsieve.operators.preparation import Preparation
from flowsieve.operators.sampling import class_sizes, draw, lookup_by_class
from flowsieve.schema import FEATURES, NORMAL, TARGETS
from flowsieve.session import fit_rows
from flowsieve.workspace import (
    collect_bounded,
    run_concurrently,
    materialize,
    create_small_dataframe,
    stage,
)

LABELS = (0, 1)

# Each tree node stores a weight per class, so the number of classes must be bounded.
MAX_CLASSES = 10_000

# Use large partitions: each training task returns statistics for every active node, regardless of its row count.
ROWS_PER_TASK = 125_000

# Spark ML is only used to train forests up to this row count, so larger datasets are not stored as ML vectors.
VECTOR_ROWS = ROWS_PER_TASK

# Multiples of a power of two sum exactly in floating point, so task completion order cannot affect tree splits.
WEIGHT_STEP = 2.0**-22


def filter_attack_flows(flows: DataFrame) -> DataFrame:
    return flows.where(F.col("attack_cat") != NORMAL)


def fingerprint_dataset(flows: DataFrame) -> str:
    """Return an order-independent fingerprint of labelled flows, built from the row count and a content hash."""
    row_count, digest = flows.agg(
        F.count("*"), F.bit_xor(F.xxhash64("id", *FEATURES, *TARGETS))
    ).first()
    return f"{row_count} flows, digest {(digest or 0) % (1 << 64):016x}"


def _compute_class_weights(
    flows: DataFrame, class_col: str, weight_col: str
) -> DataFrame:
    """Compute balanced class weights, so each class has equal total weight and row weights sum to the row count."""
    sizes = class_sizes(flows, class_col)
    num_classes, row_count = sizes.agg(F.count("*"), F.sum("class_flows")).first()
    return sizes.select(
        class_col,
        (F.lit(row_count) / (num_classes * F.col("class_flows"))).alias(weight_col),
    )


def with_class_weights(flows: DataFrame) -> DataFrame:
    """Add ``label_weight`` and, for attack flows, ``family_weight``."""
    label_weights, family_weights = run_concurrently(
        flows.sparkSession,
        lambda: _compute_class_weights(flows, "label", "label_weight"),
        lambda: _compute_class_weights(
            filter_attack_flows(flows), "attack_cat", "family_weight"
        ),
    )
    return lookup_join(
        lookup_join(flows, label_weights, ["label"]), family_weights, ["attack_cat"]
    )


def allocate_class_quotas(sizes: Mapping, limit: int) -> dict:
    """Allocate up to ``limit`` rows evenly across classes. Small classes keep all rows; unused quota is redistributed."""
    if limit < len(sizes):
        raise ValueError(f"{limit} rows are too few to fit {len(sizes)} classes.")
    quotas = {}
    for label in sorted(sizes, key=lambda label: (sizes[label], label)):
        quotas[label] = min(sizes[label], limit // (len(sizes) - len(quotas)))
        limit -= quotas[label]
    return quotas


@dataclass(frozen=True)
class Examples:
    """Training rows with ``id``, ``features``, ``weight`` and ``target`` (an index into ``classes``).

    ``sample`` records the sampled row count, available row count and row limit. ``features`` has ``width``
    dimensions, of which the first ``words`` are one-hot encoded. Datasets larger than ``VECTOR_ROWS`` have
    the ``inputs`` column from ``Preparation.tabulate`` instead of ``features``.
    """

    rows: DataFrame
    classes: Sequence
    width: int
    sample: Mapping[str, int]
    words: int

    @classmethod
    def of(
        cls,
        flows: DataFrame,
        preparation: Preparation,
        target_col: str = "label",
        passthrough_cols: Sequence[str] = (),
        as_vectors: bool = False,
    ) -> "Examples":
        """Preprocess the flows once and persist them in the shared folder, since training reads them repeatedly.

        Inputs larger than ``spark.flowsieve.fitRows`` are downsampled with a fixed seed, using the quotas from
        ``allocate_class_quotas``. The data layout depends only on the IDs and row count, so random sampling during
        training is reproducible across runs and cluster sizes. ``as_vectors`` forces ``features`` at any row count.
        """
        spark = flows.sparkSession
        limit = fit_rows(flows.sparkSession)
        counts_df = flows.groupBy(target_col).agg(F.count("*").alias("quota"))
        class_counts = dict(
            collect_bounded(counts_df, f"values of {target_col}", MAX_CLASSES)
        )
        if not class_counts:
            raise ValueError(f"There are no flows to learn {target_col} from.")
        quotas = allocate_class_quotas(class_counts, limit)
        if quotas != class_counts:
            flows = draw(
                flows,
                create_small_dataframe(spark, quotas.items(), counts_df.schema.toDDL()),
                "fit",
            ).where("chosen")
        classes = list(LABELS) if target_col == "label" else sorted(quotas)
        row_count = sum(quotas.values())

        class_index = lookup_by_class(
            {label: i for i, label in enumerate(classes)}, target_col, "double"
        )
        weights = {
            label: round(row_count / (len(quotas) * quota) / WEIGHT_STEP) * WEIGHT_STEP
            for label, quota in quotas.items()
        }
        target_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}
        }
        base_cols = [
            "id",
            *passthrough_cols,
            class_index.alias("target", metadata=target_metadata),
        ]
        base_cols.append(lookup_by_class(weights, target_col, "double").alias("weight"))
        if as_vectors or row_count <= VECTOR_ROWS:
            # Vectorization benefits from full parallelism even when training does not.
            repartitioned = flows.repartition(
                spark.sparkContext.defaultParallelism, "id"
            )
            vectorized = preparation.vectorize(repartitioned).select(
                *base_cols, "features"
            )
            examples_df = materialize(
                vectorized.repartition(
                    ceil(row_count / ROWS_PER_TASK), "id"
                ).sortWithinPartitions("id")
            )
        else:
            examples_df = stage(
                preparation.tabulate(flows).select(*base_cols, "inputs"), "examples"
            )
        sample_stats = {
            "rows": row_count,
            "available_rows": sum(class_counts.values()),
            "row_limit": limit,
        }
        return cls(
            examples_df, classes, preparation.width, sample_stats, preparation.words
        )

    def where(self, condition: Column) -> "Examples":
        return replace(self, rows=self.rows.where(condition))
