"""Evaluation metrics for scored flows with ``y_true`` (1 = attack), a valid ``p_attack`` and, where needed, ``tau``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.alerts import outcome
from flowsieve.functions.metrics import (
    COUNT_COLUMNS,
    RATE_METRICS,
    confusion_counts,
    is_flagged,
    compute_rates,
)
from flowsieve.functions.numbers import divide_or_zero
from flowsieve.operators.ordering import with_running_totals
from flowsieve.schema import NORMAL
from flowsieve.workspace import materialize

# Scores have six decimal places, so each bucket holds at most about 1,000 distinct values.
SCORE_BUCKETS = 1024
AUC_TOLERANCE = 0.002


def is_attack() -> Column:
    return F.col("y_true") == 1


def class_counts() -> list[Column]:
    return [
        F.count_if(is_attack()).alias("attacks"),
        F.count_if(~is_attack()).alias("normals"),
    ]


def _score_bucket() -> Column:
    return F.floor(F.col("p_attack") * SCORE_BUCKETS)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _concordant_pairs(partition_cols: Sequence[str], order_col: str) -> Column:
    """Count the pairs between a row's attacks and the normal flows in preceding rows."""
    preceding_normals = F.sum("normals").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - F.col("normals")
    return F.col("attacks").cast("double") * preceding_normals


def _within_row_pairs() -> Column:
    return F.col("attacks").cast("double") * F.col("normals")


def compute_metrics_with_auc(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, rates and exact ROC AUC per group and ``tau`` in a single scan.

    Concordant pairs are counted within each score bucket and then across buckets,
    so no task has to sort an entire group.
    """
    keys = [*keys, "tau"]
    sum_cols = ("attacks", "normals", *COUNT_COLUMNS, "won")
    per_score = scored.groupBy(*keys, "p_attack").agg(
        *class_counts(), *confusion_counts(is_attack(), is_flagged())
    )
    per_bucket = (
        per_score.withColumn("slice", _score_bucket())
        .withColumn(
            "won",
            _concordant_pairs([*keys, "slice"], "p_attack") + _within_row_pairs() / 2,
        )
        .groupBy(*keys, "slice")
        .agg(*_sum_columns(*sum_cols))
    )
    totals = (
        per_bucket.withColumn("won", F.col("won") + _concordant_pairs(keys, "slice"))
        .groupBy(*keys)
        .agg(*_sum_columns(*sum_cols))
    )
    return totals.withColumns(
        {
            **compute_rates(*RATE_METRICS, "fnr"),
            "roc_auc": F.try_divide("won", _within_row_pairs()),
        }
    ).drop("attacks", "normals", "won")


def estimate_auc(
    scored: DataFrame, keys: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Estimate ROC AUC from a fixed-bin score histogram, with an error of at most ``tolerance``.

    Only pairs with different scores in the same bin contribute error. Groups whose error bound exceeds
    the tolerance, for example because their scores are tightly clustered, fall back to the exact AUC.
    """
    histogram = scored.groupBy(*keys, _score_bucket().alias("slice")).agg(
        *class_counts(), (F.min("p_attack") < F.max("p_attack")).alias("mixed")
    )
    pair_counts = histogram.withColumns(
        {
            "won": _concordant_pairs(keys, "slice") + _within_row_pairs() / 2,
            "doubt": F.col("mixed").cast("int") * _within_row_pairs() / 2,
        }
    )
    totals = pair_counts.groupBy(*keys).agg(
        *_sum_columns("attacks", "normals", "won", "doubt")
    )
    estimates = materialize(
        totals.withColumn("roc_auc", F.try_divide("won", _within_row_pairs()))
    )
    output_cols = [*keys, "attacks", "normals", "roc_auc"]
    exceeds_tolerance = F.col("doubt") > tolerance * _within_row_pairs()
    fallback_groups = estimates.where(exceeds_tolerance).drop("roc_auc")
    if fallback_groups.isEmpty():
        return estimates.select(*output_cols)
    fallback_scores = scored.join(fallback_groups, list(keys), "left_semi").withColumn(
        "tau", F.lit(0.5)
    )
    exact_metrics = fallback_groups.join(
        compute_metrics_with_auc(fallback_scores, keys), list(keys)
    )
    return (
        estimates.where(~exceeds_tolerance)
        .select(*output_cols)
        .unionByName(exact_metrics.select(*output_cols))
    )


def compute_confusion_matrix(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return four rows per group, one for each combination of actual and predicted label."""
    counts = scored.groupBy(*keys).agg(*confusion_counts(is_attack(), is_flagged()))
    cells = counts.selectExpr(
        *keys,
        "stack(4, 0, 0, tn, tn + fp, 0, 1, fp, tn + fp, 1, 0, fn, fn + tp, 1, 1, tp, fn + tp)"
        " AS (y_true, pred, flows, actual)",
    )
    return cells.select(
        *keys,
        "y_true",
        "pred",
        outcome(is_attack(), F.col("pred") == 1).alias("outcome"),
        "flows",
        F.try_divide("flows", "actual").alias("share_of_actual"),
    )


def compute_roc_points(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute true and false positive counts and rates using each distinct score as the threshold."""
    per_score = scored.groupBy(*keys, "p_attack").agg(*class_counts())
    increments = {"tp": F.col("attacks"), "fp": F.col("normals")}
    return with_running_totals(
        per_score, keys, [F.desc("p_attack")], increments, slice_by=-_score_bucket()
    ).select(
        *keys,
        F.col("p_attack").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "tp_overall").alias("recall"),
        F.try_divide("fp", "fp_overall").alias("fpr"),
        F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"),
    )


def recall_by_family(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute support, detections and recall per attack family in the data, including those unknown to the library."""
    detected = F.count_if(is_flagged())
    return (
        scored.where(F.col("attack_cat") != NORMAL)
        .groupBy(*keys, F.col("attack_cat").alias("family"))
        .agg(
            F.count("*").alias("support"),
            detected.alias("detected"),
            (detected / F.count("*")).alias("recall"),
        )
    )


def multiclass_report(predictions: DataFrame) -> DataFrame:
    """Build a per-family classification report of ``guess`` against ``truth``, with overall accuracy and macro F1."""
    actual, predicted, family, count = map(F.col, ("truth", "guess", "family", "count"))
    pair_counts = predictions.groupBy("truth", "guess").count()

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    is_misclassified = (actual == family) & (predicted != family)
    per_family = (
        pair_counts.withColumn(
            "family", F.explode(F.array_distinct(F.array(actual, predicted)))
        )
        .groupBy("family")
        .agg(
            count_where(actual == family).alias("support"),
            count_where(predicted == family).alias("guessed"),
            count_where(actual == predicted).alias("correct"),
            F.min_by(
                predicted, F.when(is_misclassified, F.struct(-count, predicted))
            ).alias("confused_with"),
        )
    )
    f1 = 2 * F.col("correct") / (F.col("support") + F.col("guessed"))
    # The unpartitioned window only processes one row per family.
    global_window = Window.partitionBy()
    return per_family.select(
        "family",
        "support",
        "guessed",
        "correct",
        divide_or_zero("correct", "support").alias("recall"),
        divide_or_zero("correct", "guessed").alias("precision"),
        f1.alias("f1"),
        "confused_with",
        (
            F.sum("correct").over(global_window) / F.sum("support").over(global_window)
        ).alias("accuracy"),
        F.avg(f1).over(global_window).alias("macro_f1"),
    )
