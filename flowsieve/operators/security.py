"""Detection metrics per attack family, operational cost and consistency checks.

All metrics derive from ``tally``, which aggregates predictions to one row per run in a single scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.metrics import (
    COUNT_COLUMNS,
    QUALITY_TARGET,
    confusion_counts,
    has_score,
    is_flagged,
    recall_with_interval,
)
from flowsieve.functions.numbers import collection_literal
from flowsieve.operators.evaluation import is_attack
from flowsieve.schema import FAMILIES

RATE_BASE_FLOWS = 10_000


def tally(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate predictions to one row per run, including runs without predictions.

    Each row has the ``rows``, ``scored`` and confusion counts, plus a ``families`` array with the support,
    detections, misses and score sum of each of the nine attack families.
    """
    joined_df = predictions.withColumn(
        "p_attack", F.when(has_score(), F.col("p_attack"))
    ).join(runs.select("run_id", "tau"), "run_id")
    family = F.when(F.col("attack_cat").isin(*FAMILIES), F.col("attack_cat")).otherwise(
        ""
    )
    family_counts = joined_df.groupBy("run_id", "tau", family.alias("family")).agg(
        F.count("*").alias("rows"),
        F.count("p_attack").alias("scored"),
        F.sum("p_attack").alias("score_sum"),
        *confusion_counts(is_attack(), is_flagged()),
    )
    entry = F.struct(
        "family",
        F.struct("scored", (F.col("tp") + F.col("fp")).alias("detected"), "score_sum"),
    )
    run_counts = (
        family_counts.unionByName(
            runs.select("run_id", "tau"), allowMissingColumns=True
        )
        .groupBy("run_id", "tau")
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("rows", "scored", *COUNT_COLUMNS)
            ],
            F.map_from_entries(
                F.collect_list(F.when(F.col("family").isNotNull(), entry))
            ).alias("seen"),
        )
    )

    def build_stats(name: Column) -> Column:
        counts = F.col("seen")[name]
        support = F.coalesce(counts["scored"], F.lit(0))
        detected = F.coalesce(counts["detected"], F.lit(0))
        return F.struct(
            name.alias("family"),
            support.alias("support"),
            detected.alias("detected"),
            (support - detected).alias("missed"),
            counts["score_sum"].alias("score_sum"),
        )

    return run_counts.withColumn(
        "families",
        F.transform(collection_literal(FAMILIES, "array<string>"), build_stats),
    ).drop("seen")


def _sum_over_families(field: str) -> Column:
    return F.aggregate(
        f"families.{field}", F.lit(0).cast("long"), lambda total, count: total + count
    )


def family_recall(run_counts: DataFrame) -> DataFrame:
    """Compute each family's recall, Wilson confidence interval and share of misses (nine rows per scored run)."""
    family_counts = run_counts.where(F.col("scored") > 0).select(
        "run_id", _sum_over_families("missed").alias("all_missed"), F.inline("families")
    )
    return family_counts.withColumns(recall_with_interval()).select(
        *(
            "run_id",
            "family",
            "support",
            "detected",
            "missed",
            "recall",
            "ci_lo",
            "ci_hi",
        ),
        F.try_divide("score_sum", "support").alias("mean_attack_proba"),
        "below_target",
        F.try_divide("missed", "all_missed").alias("share_of_all_misses"),
    )


def compute_operational_cost(
    run_counts: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute each scored run's false alarms and misses per 10,000 flows, and the families below the recall target."""
    below_target = F.filter(
        "families",
        lambda family: F.try_divide(family["detected"], family["support"])
        < QUALITY_TARGET,
    )
    with_misses = F.filter("families", lambda family: family["missed"] > 0)
    most_missed = F.array_min(
        F.transform(
            with_misses, lambda family: F.struct(-family["missed"], family.alias("of"))
        )
    )["of"]
    return run_counts.where(F.col("scored") > 0).select(
        "run_id",
        *keep,
        F.col("scored").alias("flows"),
        (F.col("fp") / F.col("scored") * RATE_BASE_FLOWS).alias("false_alarms_per_10k"),
        (F.col("fn") / F.col("scored") * RATE_BASE_FLOWS).alias("missed_per_10k"),
        (F.try_divide("fp", F.col("fp") + F.col("tn")) * 100).alias(
            "normal_misclassified_pct"
        ),
        below_target["family"].alias("families_below_target"),
        most_missed["family"].alias("worst_family"),
        F.try_divide(most_missed["missed"], _sum_over_families("missed")).alias(
            "worst_share"
        ),
    )


def consistency_checks(run_counts: DataFrame) -> DataFrame:
    """Check that each run scored all rows, covers all families, and has support and miss totals matching its confusion counts."""
    num_families = F.size(F.filter("families", lambda family: family["support"] > 0))
    checks = {
        "all_scored": (F.col("rows"), F.col("scored")),
        "supports_sum": (F.col("tp") + F.col("fn"), _sum_over_families("support")),
        "misses_sum": (F.col("fn"), _sum_over_families("missed")),
        "families_present": (
            F.lit(len(FAMILIES)).cast("long"),
            num_families.cast("long"),
        ),
    }
    rows = [
        F.struct(
            F.lit(name).alias("check_name"),
            expected.alias("expected"),
            actual.alias("actual"),
        )
        for name, (expected, actual) in checks.items()
    ]
    return run_counts.select("run_id", F.inline(F.array(*rows))).withColumn(
        "passed", F.col("expected") == F.col("actual")
    )
