"""Sweep and select decision thresholds in steps of 0.01.

Rows are aggregated once into 101 score buckets. All later steps use those counts, so evaluating
91 thresholds costs one small shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.metrics import (
    QUALITY_TARGET,
    RATE_METRICS,
    compute_rates,
    within_budget,
)
from flowsieve.operators.evaluation import class_counts
from flowsieve.schema import NORMAL

DEFAULT_TAU = 0.5

# In hundredths: the full sweep range, and the window allowed for an operating threshold.
SWEEP_RANGE = (5, 95)
WINDOW = (30, 70)

# Labels for the rule that selected a threshold.
BUDGET_RULE = "max-recall s.t. FPR<5%"
FALLBACK_RULE = "fallback: max-F1 (no tau met FPR<5%)"


def _threshold_index() -> Column:
    """Return the largest k with k/100 <= score. Flooring is unsafe: 0.57 * 100 is 56.99... in floating point."""
    nearest = F.rint(F.col("p_attack") * 100)
    return F.when(nearest / 100 <= F.col("p_attack"), nearest).otherwise(nearest - 1)


def sweep(
    scored_df: DataFrame,
    keys: Sequence[str] = (),
    bounds: tuple[int, int] = SWEEP_RANGE,
) -> DataFrame:
    """Compute confusion counts and rates per group at every threshold ``tau`` within ``bounds`` (in hundredths)."""
    buckets_df = scored_df.groupBy(*keys, _threshold_index().alias("step")).agg(
        *class_counts()
    )
    is_flagged = F.col("step") >= F.col("hundredths")

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    return (
        buckets_df.withColumn("hundredths", F.explode(F.sequence(*map(F.lit, bounds))))
        .groupBy(*keys, (F.col("hundredths") / 100).alias("tau"))
        .agg(
            sum_if("attacks", is_flagged).alias("tp"),
            sum_if("normals", is_flagged).alias("fp"),
            sum_if("normals", ~is_flagged).alias("tn"),
            sum_if("attacks", ~is_flagged).alias("fn"),
        )
        .withColumns(compute_rates())
    )


def _in_window() -> Column:
    return F.col("tau").between(WINDOW[0] / 100, WINDOW[1] / 100)


def choose_threshold(sweep_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select, per group, the threshold in ``WINDOW`` with the highest recall within the FPR budget.

    Ties go to the higher F1, then the lower threshold. If none meets the budget, fall back to the highest F1.
    """
    sort_key = F.struct(
        within_budget(), F.when(within_budget(), F.col("recall")), "f1", -F.col("tau")
    )
    rule = F.when(within_budget(), BUDGET_RULE).otherwise(FALLBACK_RULE).alias("rule")
    best = F.max_by(F.struct("tau", rule, *RATE_METRICS), sort_key).alias("best")
    return sweep_df.where(_in_window()).groupBy(*keys).agg(best).select(*keys, "best.*")


def best_recall_within_budget(
    sweep_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return, per group, the lowest threshold with the highest recall within the FPR budget, or nulls if none exists.

    Each group has two rows: ``search`` 'full' covers the whole sweep and 'window' covers only ``WINDOW``.
    """
    search_ranges = F.array_compact(
        F.array(F.lit("full"), F.when(_in_window(), "window"))
    )
    sort_key = F.when(
        within_budget() & (F.col("tp") + F.col("fn") > 0),
        F.struct("recall", -F.col("tau")),
    )
    best = F.max_by(F.struct("tau", "recall", "fpr", "accuracy", "f1"), sort_key).alias(
        "best"
    )
    candidates_df = sweep_df.withColumn("search", F.explode(search_ranges))
    return (
        candidates_df.groupBy(*keys, "search")
        .agg(best)
        .select(*keys, "search", "best.*")
    )


def strictest_threshold_per_family(
    scored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return, per attack family, the highest threshold with at least 95% recall and the FPR at that threshold."""
    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))
    threshold_window = Window.partitionBy(*keys, "tau")
    candidates_df = sweep(scored_df, [*keys, "attack_cat"]).select(
        *keys,
        F.col("attack_cat").alias("family"),
        "tau",
        (tp + fp + tn + fn).alias("support"),
        ((tp + fp) / (tp + fp + tn + fn)).alias("recall"),
        F.try_divide(
            F.sum(fp).over(threshold_window), F.sum(fp + tn).over(threshold_window)
        ).alias("fpr"),
    )
    strictest = F.max(
        F.when(F.col("recall") >= QUALITY_TARGET, F.struct("tau", "recall", "fpr"))
    )
    return (
        candidates_df.where(F.col("family") != NORMAL)
        .groupBy(*keys, "family", "support")
        .agg(strictest.alias("best"))
        .select(*keys, "family", "support", "best.*")
        .withColumn("within_budget", within_budget())
    )
