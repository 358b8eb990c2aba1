"""Transform scored events into analyst-facing responses, counters, chart data and examples.

Redelivered events must be deduplicated upstream.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.alerts import alert_family, outcome, is_actual_attack
from flowsieve.functions.metrics import is_flagged
from flowsieve.functions.text import signature
from flowsieve.operators.ordering import with_running_totals
from flowsieve.schema import NORMAL
from flowsieve.workspace import create_small_dataframe

TOP_FAMILIES = 4
CHART_POINTS = 60

# Inspector presets as (display name, class, feature, preferred value).
PRESETS = (
    ("Legitimate Web Traffic (HTTP)", "Normal", "service", "http"),
    ("SYN Flood (DoS)", "DoS", "proto", "tcp"),
    ("Buffer Overflow (Exploit)", "Exploits", "proto", "tcp"),
    ("Port Scan (Reconnaissance)", "Reconnaissance", "proto", "tcp"),
)


def newest_first() -> list[Column]:
    return [F.desc("ts"), F.desc("event_id")]


def with_severity(df: DataFrame, policy: DataFrame) -> DataFrame:
    """Look up ``severity`` and ``action`` in the policy by ``family``, defaulting to 'INFO' and null."""
    return df.join(policy, "family", "left").withColumn(
        "severity", F.coalesce("severity", F.lit("INFO"))
    )


def with_response(scored: DataFrame, policy: DataFrame) -> DataFrame:
    """Add verdict, confidence, family, severity and action from ``p_attack``, ``tau`` and ``family_guess``.

    All five are null for a row without a score.
    """
    is_alert, score = is_flagged(), F.col("p_attack")
    return with_severity(
        scored.withColumn("family", F.when(is_alert, F.col("family_guess"))), policy
    ).withColumns(
        {
            "verdict": F.when(is_alert, "ATTACK").when(~is_alert, "NORMAL"),
            "confidence": F.when(is_alert, score).otherwise(1 - score),
            "severity": F.when(score.isNotNull(), F.col("severity")),
            "action": F.when(~is_alert, "Flow Allowed").otherwise(F.col("action")),
        }
    )


def enrich(events: DataFrame, policy: DataFrame) -> DataFrame:
    """Add the response columns and, where ``truth`` is known, ``outcome`` and ``family_match``."""
    return with_response(events, policy).withColumns(
        {
            "outcome": outcome(is_actual_attack(), is_flagged()),
            "family_match": F.col("family") == F.col("truth"),
        }
    )


def traffic_breakdown(scored: DataFrame, key: str) -> DataFrame:
    """Count events per key by category: normal traffic (``place`` 0), the top alert families, then the rest combined."""
    family, rank = F.col("family"), F.col("place")
    counts = scored.groupBy(
        key, F.when(is_flagged(), alert_family()).alias("family")
    ).count()
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(family.isNull(), F.desc("count"), family)
    )
    ranked = counts.withColumn(
        "place",
        F.when(family.isNull(), 0).otherwise(
            F.least(row_number, F.lit(TOP_FAMILIES + 1))
        ),
    )
    category = (
        F.when(rank == 0, NORMAL)
        .when(rank > TOP_FAMILIES, "Other attacks")
        .otherwise(family)
    )
    # Each row also emits a zero count for place 0, which must appear even without normal traffic.
    return (
        ranked.selectExpr(
            key, "family", "stack(2, place, count, 0, 0L) AS (place, count)"
        )
        .groupBy(key, "place", category.alias("category"))
        .agg(F.sum("count").alias("events"))
        .withColumn(
            "share", F.col("events") / F.sum("events").over(Window.partitionBy(key))
        )
    )


def compute_running_counters(events: DataFrame) -> DataFrame:
    """Compute the cumulative dashboard counters at each event, ordered by ``ts`` and ``event_id``."""
    increments = {
        "total": F.lit(1),
        "alerts": is_flagged().cast("int"),
        "missed": F.when(~is_flagged() & is_actual_attack(), 1).otherwise(0),
        "timed": F.col("latency_us").isNotNull().cast("int"),
        "latency_sum": F.col("latency_us"),
    }
    increments_df = events.select(
        "event_id", "ts", *[expr.alias(name) for name, expr in increments.items()]
    )
    return with_running_totals(
        increments_df,
        [],
        ["ts", "event_id"],
        {name: F.col(name) for name in increments},
    ).select(
        "event_id",
        "ts",
        "total",
        "alerts",
        (F.col("total") - F.col("alerts")).alias("allowed"),
        "missed",
        (F.try_divide("latency_sum", "timed") / 1000).alias("mean_latency_ms"),
    )


def get_latest_per_sensor(events: DataFrame, limit: int = CHART_POINTS) -> DataFrame:
    """Return the latest ``limit`` events per sensor. Spark also applies the limit in each task before the shuffle."""
    sensor_window = Window.partitionBy("sensor_id").orderBy(*newest_first())
    return events.withColumn("place", F.row_number().over(sensor_window)).where(
        F.col("place") <= limit
    )


def select_preset_examples(scored: DataFrame, id_col: str) -> DataFrame:
    """Select the median-score row of each preset's class, preferring rows that match its feature value.

    ``id_col`` names the unique column that breaks ties between equal scores.
    """
    is_preferred = F.coalesce(
        *[
            F.when(F.col("truth") == label, F.col(feature).eqNullSafe(value))
            for _, label, feature, value in PRESETS
        ]
    )
    classes = [label for _, label, _, _ in PRESETS]
    eligible = scored.where(F.col("truth").isin(classes)).withColumn(
        "fallback", ~is_preferred
    )
    fallback_by_class = dict(
        eligible.groupBy("truth").agg(F.bool_and("fallback")).collect()
    )
    preset_rows = [
        (name, label, fallback_by_class[label])
        for name, label, _, _ in PRESETS
        if label in fallback_by_class
    ]
    # Safe to broadcast: at most one row per preset.
    presets = create_small_dataframe(
        scored.sparkSession,
        preset_rows,
        "preset string, truth string, fallback boolean",
    )
    candidates = eligible.join(F.broadcast(presets), ["truth", "fallback"])
    return (
        with_running_totals(
            candidates, ["preset"], ["p_attack", id_col], {"position": F.lit(1)}
        )
        .withColumnRenamed("position_overall", "candidates")
        .where(F.col("position") - 1 == F.floor(F.col("candidates") / 2))
        .withColumn("signature", signature())
    )
