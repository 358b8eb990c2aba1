"""Detection metrics. An attack is the positive class, and a score equal to the threshold is flagged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.numbers import divide_or_zero

# Acceptance targets: the minimum accuracy, recall and F1, and the false positive rate limit.
QUALITY_TARGET = 0.95
MAX_FPR = 0.05

# The z-score for a 95% confidence interval.
WILSON_Z = 1.96

COUNT_COLUMNS = ("tp", "fp", "tn", "fn")
RATE_METRICS = ("accuracy", "precision", "recall", "f1", "fpr")


def has_score() -> Column:
    return F.col("p_attack").isNotNull() & ~F.isnan("p_attack")


def is_flagged() -> Column:
    return F.col("p_attack") >= F.col("tau")


def confusion_counts(is_attack: Column, flagged: Column) -> list[Column]:
    """Return the aggregates ``tp``, ``fp``, ``tn`` and ``fn``. Rows with a null input are not counted."""
    return [
        F.count_if(is_attack & flagged).alias("tp"),
        F.count_if(~is_attack & flagged).alias("fp"),
        F.count_if(~is_attack & ~flagged).alias("tn"),
        F.count_if(is_attack & ~flagged).alias("fn"),
    ]


def compute_rates(*names: str) -> dict[str, Column]:
    """Compute the named rates (default ``RATE_METRICS``) from the columns ``tp``, ``fp``, ``tn`` and ``fn``.

    With a zero denominator, precision, recall and F1 are 0, while accuracy and the error rates are null.
    """
    tp, fp, tn, fn = map(F.col, COUNT_COLUMNS)
    rate_exprs = {
        "accuracy": F.try_divide(tp + tn, tp + fp + tn + fn),
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
        "fpr": F.try_divide(fp, fp + tn),
        "fnr": F.try_divide(fn, fn + tp),
    }
    return {name: rate_exprs[name] for name in names or RATE_METRICS}


def within_budget() -> Column:
    """Return whether ``fpr`` is below ``MAX_FPR``. A null rate returns false."""
    return F.coalesce(F.col("fpr") < MAX_FPR, F.lit(False))


def acceptance_gates() -> dict[str, Column]:
    """Return one flag per acceptance target, plus ``gates_met``, which is true when all four pass."""
    accuracy_ok, recall_ok, f1_ok = (
        F.col(name) >= QUALITY_TARGET for name in ("accuracy", "recall", "f1")
    )
    return {
        "accuracy_ok": accuracy_ok,
        "recall_ok": recall_ok,
        "f1_ok": f1_ok,
        "fpr_ok": within_budget(),
        "gates_met": accuracy_ok & recall_ok & f1_ok & within_budget(),
    }


def recall_with_interval() -> dict[str, Column]:
    """Compute recall, its Wilson score interval and ``below_target`` from ``detected`` and ``support``.

    All results are null when ``support`` is zero.
    """
    successes = F.col("detected")
    trials = F.nullif(F.col("support"), F.lit(0))
    recall = successes / trials
    center = successes + WILSON_Z**2 / 2
    margin = WILSON_Z * F.sqrt(successes * (1 - recall) + WILSON_Z**2 / 4)
    denominator = trials + WILSON_Z**2
    return {
        "recall": recall,
        "ci_lo": F.when(recall == 0, 0.0).otherwise((center - margin) / denominator),
        "ci_hi": F.when(recall == 1, 1.0).otherwise((center + margin) / denominator),
        "below_target": recall < QUALITY_TARGET,
    }
