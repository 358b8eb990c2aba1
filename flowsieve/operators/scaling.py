"""Robust scaling statistics (median and IQR) for numeric features, and their drift between sets of flows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.numbers import collection_literal, clipped_log1p
from flowsieve.operators.cells import unpivot_finite_features, reindex_by_feature
from flowsieve.operators.quantiles import QUARTILES, order_statistics, quantile
from flowsieve.schema import HEAVY_TAILED_FEATURES, NUMERIC_FEATURES
from flowsieve.workspace import run_concurrently, materialize

# The sketch's relative rank error is 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000


def _to_model_scale(value: Column) -> Column:
    return F.when(
        F.col("feature").isin(*HEAVY_TAILED_FEATURES), clipped_log1p(value)
    ).otherwise(value)


def _with_spread(features: Sequence[str], stats: DataFrame) -> DataFrame:
    """Add ``spread`` and ``logged``, with one row per feature. Features without values get ``n`` = 0 and null statistics."""
    iqr = F.col("q75") - F.col("q25")
    # A feature that is almost always 0 has an IQR of 0. Fall back to 1 to preserve its rare nonzero values.
    spread = F.when(iqr == 0, 1.0).otherwise(iqr)
    is_log_scaled = F.col("feature").isin(*HEAVY_TAILED_FEATURES)
    return (
        reindex_by_feature(features, stats)
        .fillna(0, ["n"])
        .withColumns({"logged": is_log_scaled, "spread": spread})
    )


def _to_scale_statistics(features: Sequence[str], order_stats: DataFrame) -> DataFrame:
    q25, median, q75 = (
        quantile(probability, _to_model_scale) for probability in QUARTILES
    )
    quartiles = (q25.alias("q25"), median.alias("centre"), q75.alias("q75"))
    return _with_spread(
        features,
        order_stats.select(
            "feature", "n", *quartiles, quantile(0.5).alias("raw_median")
        ),
    )


def scale_statistics(
    flows: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    training: Column | None = None,
) -> DataFrame:
    """Compute exact quartiles (log-transformed if heavy-tailed) and the ``raw_median`` of each feature's finite values.

    Given a ``training`` predicate, the same scans produce two sets of rows: ``scope`` 'train' uses only the
    training flows, while 'pooled' uses all flows and excludes heavy-tailed features.
    """
    if training is None:
        return _to_scale_statistics(
            features,
            order_statistics(
                unpivot_finite_features(flows, features), ["feature"], QUARTILES
            ),
        )
    features_by_scope = {
        "train": features,
        "pooled": [name for name in features if name not in HEAVY_TAILED_FEATURES],
    }
    unpivoted_df = unpivot_finite_features(
        flows.withColumn("train", training), features, ["train"]
    )
    unpivoted_df = unpivoted_df.withColumn(
        "pooled", ~F.col("feature").isin(*HEAVY_TAILED_FEATURES)
    )
    order_stats = materialize(
        order_statistics(unpivoted_df, ["feature"], QUARTILES, list(features_by_scope))
    )
    train_stats, pooled_stats = (
        _to_scale_statistics(
            names, order_stats.where(F.col("scope") == scope)
        ).withColumn("scope", F.lit(scope))
        for scope, names in features_by_scope.items()
    )
    return train_stats.unionByName(pooled_stats)


def estimate_scale_statistics(
    flows: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Approximate the quartiles of ``scale_statistics`` in one scan using mergeable sketches."""
    sketch = F.percentile_approx("value", QUARTILES, SKETCH_ACCURACY).alias("quartiles")
    stats = (
        unpivot_finite_features(flows, features)
        .groupBy("feature")
        .agg(F.count("*").alias("n"), sketch)
    )
    quartiles = {
        name: _to_model_scale(F.col("quartiles")[i])
        for i, name in enumerate(("q25", "centre", "q75"))
    }
    return _with_spread(features, stats.withColumns(quartiles).drop("quartiles"))


def compare_statistics(train_stats: DataFrame, pooled_stats: DataFrame) -> DataFrame:
    """Flag features whose ``centre`` or ``spread`` differs between the training flows and all flows."""

    def add_prefix(stats: DataFrame, prefix: str) -> DataFrame:
        return stats.selectExpr(
            "feature", f"centre AS {prefix}_centre", f"spread AS {prefix}_spread"
        )

    def exceeds_tolerance(name: str) -> Column:
        return F.abs(
            F.col(f"train_{name}") - F.col(f"pooled_{name}")
        ) > 1e-8 + 1e-5 * F.abs(f"pooled_{name}")

    return (
        add_prefix(train_stats, "train")
        .join(add_prefix(pooled_stats, "pooled"), "feature")
        .withColumn(
            "differs",
            F.coalesce(
                exceeds_tolerance("centre") | exceeds_tolerance("spread"), F.lit(False)
            ),
        )
        .withColumn("any_differs", F.bool_or("differs").over(Window.partitionBy()))
    )


def daily_drift(feed: DataFrame, training: DataFrame) -> DataFrame:
    """Compute median drift per ``event_date`` and numeric feature, in units of the training spread."""
    keys = ["event_date", "feature"]
    daily_stats, train_stats = run_concurrently(
        feed.sparkSession,
        lambda: order_statistics(
            unpivot_finite_features(feed, NUMERIC_FEATURES, ["event_date"]), keys, [0.5]
        ),
        lambda: scale_statistics(training),
    )
    exploded_features = F.explode(collection_literal(NUMERIC_FEATURES, "array<string>"))
    daily_counts = (
        feed.groupBy("event_date").count().withColumn("feature", exploded_features)
    )
    # One row per feature, so it is small enough to broadcast.
    baseline = train_stats.select(
        "feature",
        F.col("centre").alias("train_median"),
        F.col("spread").alias("train_spread"),
    )
    n = F.coalesce("n", F.lit(0))
    return (
        daily_counts.join(
            daily_stats.select(
                *keys, "n", quantile(0.5, _to_model_scale).alias("feed_median")
            ),
            keys,
            "left",
        )
        .join(F.broadcast(baseline), "feature")
        .withColumns({"n": n, "missing": F.col("count") - n})
        .select(*keys, "n", "missing", "feed_median", "train_median", "train_spread")
        .withColumn(
            "shift",
            (F.col("feed_median") - F.col("train_median")) / F.col("train_spread"),
        )
    )
