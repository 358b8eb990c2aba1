"""Data quality and distribution profiling for the labelled dataset. Text columns must already be trimmed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.numbers import finite_or_null, is_finite, clipped_log1p
from flowsieve.operators.cells import (
    to_wide_format,
    unpivot_features,
    unpivot_finite_features,
    reindex_by_feature,
    count_categorical_values,
)
from flowsieve.operators.duplicates import (
    is_conflict,
    group_by_feature_vector,
    canonicalize_features,
)
from flowsieve.operators.ordering import top_n
from flowsieve.operators.quantiles import order_statistics, quantile
from flowsieve.schema import (
    FEATURES,
    HEAVY_TAILED_FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    VOLUME_FEATURES,
)
from flowsieve.workspace import materialize

MAX_SUMMARY_ITEMS = 1000
ITEMISED_METRICS = ("source_rows", "label_counts", "attack_cat_counts", "n_unique")
TOP_PROTOCOLS = 10
MIN_MAGNITUDE = 1e-12

# 2**15 registers give the distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15


def _sum_or_zero(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _integrity_counts() -> list[Column]:
    """Build aggregates over ``group_by_feature_vector`` output, checking each distinct vector once for all its flows."""
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in FEATURES))
    inf_count = F.expr(
        " + ".join(f"int(abs({name}) <=> double('inf'))" for name in NUMERIC_FEATURES)
    )
    flow_count = F.col("flows")
    return [
        _sum_or_zero(null_count * flow_count).alias("null_cells"),
        _sum_or_zero(inf_count * flow_count).alias("inf_cells"),
        _sum_or_zero(flow_count - 1).alias("duplicate_feature_rows"),
        F.count_if(is_conflict()).alias("conflicting_groups"),
    ]


def integrity_profile(flows: DataFrame) -> DataFrame:
    """Return the dataset's integrity metrics as rows of ``metric``, ``item`` and ``value``."""
    totals = group_by_feature_vector(flows).agg(
        _sum_or_zero(F.col("flows")).alias("rows_total"), *_integrity_counts()
    )
    totals = totals.withColumn(
        "integrity_passed", (F.col("null_cells") + F.col("inf_cells") == 0).cast("long")
    )
    overall_metrics = totals.unpivot([], totals.columns, "metric", "value").withColumn(
        "item", F.lit("")
    )

    categorical_df = flows.select(
        F.col("source_set").alias("source_rows"),
        F.col("label").cast("string").alias("label_counts"),
        F.col("attack_cat").alias("attack_cat_counts"),
        *TEXT_FEATURES,
    )
    # Count values for all these columns in one scan. Nulls count for the source set and targets, but not text features.
    is_text = F.col("feature").isin(*TEXT_FEATURES)
    unpivoted_df = unpivot_features(categorical_df, categorical_df.columns).where(
        F.col("value").isNotNull() | ~is_text
    )
    value_counts = materialize(unpivoted_df.groupBy("feature", "value").count())
    count_metrics = value_counts.where(~is_text).toDF("metric", "item", "count")
    text_counts = count_categorical_values(to_wide_format(value_counts, TEXT_FEATURES))
    distinct_counts = reindex_by_feature(
        TEXT_FEATURES, text_counts.groupBy("feature").count()
    ).fillna(0)
    cardinality_metrics = distinct_counts.selectExpr(
        "'n_unique' AS metric", "feature AS item", "count"
    )
    return (
        count_metrics.unionByName(cardinality_metrics)
        .withColumnRenamed("count", "value")
        .unionByName(overall_metrics)
    )


def integrity_by_sensor(flows: DataFrame) -> DataFrame:
    """Compute the integrity counts, attack rate and median ``sbytes`` per sensor."""
    integrity_df = (
        group_by_feature_vector(flows, within=["sensor_id"])
        .groupBy("sensor_id")
        .agg(
            F.sum("flows").alias("flows"),
            (F.sum("attacks") / F.sum("flows")).alias("attack_rate"),
            *_integrity_counts(),
        )
    )
    sbytes_stats = order_statistics(
        unpivot_finite_features(flows, ["sbytes"], ["sensor_id"]), ["sensor_id"], [0.5]
    )
    return integrity_df.join(
        sbytes_stats.select("sensor_id", quantile(0.5).alias("median_sbytes")),
        "sensor_id",
        "left",
    )


def quality_by_feature(flows: DataFrame) -> DataFrame:
    """Compute each feature's missing, infinite and negative value counts, exact distinct count and range."""
    value, count = F.col("value"), F.col("count")

    def count_cells_where(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, count)).alias(name)

    def aggregate_by_feature(features: Sequence[str], *aggs: Column) -> DataFrame:
        value_counts = (
            unpivot_features(flows, features).groupBy("feature", "value").count()
        )
        return value_counts.groupBy("feature").agg(
            count_cells_where(value.isNull(), "null_cells"), *aggs
        )

    numeric_stats = aggregate_by_feature(
        NUMERIC_FEATURES,
        count_cells_where(F.isnan(value), "nan_cells"),
        count_cells_where(~F.isnan(value) & ~is_finite(value), "inf_cells"),
        count_cells_where(finite_or_null(value) < 0, "negative_cells"),
        F.count(finite_or_null(value)).alias("distinct_values"),
        F.min(finite_or_null(value)).alias("min_value"),
        F.max(finite_or_null(value)).alias("max_value"),
    )
    text_stats = aggregate_by_feature(
        TEXT_FEATURES, F.count(value).alias("distinct_values")
    )
    feature = F.col("feature")
    kind = (
        F.when(feature.isin(*TEXT_FEATURES), "text")
        .when(feature.isin(*HEAVY_TAILED_FEATURES), "heavy")
        .otherwise("plain")
    )
    count_cols = [
        "null_cells",
        "nan_cells",
        "inf_cells",
        "negative_cells",
        "distinct_values",
    ]
    is_constant = (F.col("distinct_values") < 2).alias("is_constant")
    stats = reindex_by_feature(
        FEATURES, numeric_stats.unionByName(text_stats, allowMissingColumns=True)
    ).fillna(0, count_cols)
    return stats.select(
        "feature",
        kind.alias("kind"),
        *count_cols,
        is_constant,
        "min_value",
        "max_value",
    )


def estimate_distinct(flows: DataFrame) -> DataFrame:
    """Estimate distinct counts for each feature and for the full feature vector with HyperLogLog, in one scan."""
    # A null hashes to the seed, so hashing the per-column hashes preserves null positions.
    hashes = [f"xxhash64({name})" for name in FEATURES]
    validity_checks = [
        (
            f"{name} IS NOT NULL"
            if name in TEXT_FEATURES
            else f"abs({name}) < double('inf')"
        )
        for name in FEATURES
    ]
    hashed_df = canonicalize_features(flows).selectExpr(
        *[
            f"if({is_valid}, {hash_}, NULL) AS {name}"
            for name, hash_, is_valid in zip(FEATURES, hashes, validity_checks)
        ],
        f"xxhash64({', '.join(hashes)}) AS vector",
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("value", SKETCH_BITS))
    estimates_df = (
        hashed_df.unpivot([], hashed_df.columns, "subject", "value")
        .groupBy("subject")
        .agg(
            F.count("value").alias("n"),
            F.least(estimate, F.count("value")).alias("distinct_estimate"),
        )
    )
    duplicate_rate = 1 - F.try_divide("distinct_estimate", "n")
    return (
        reindex_by_feature(hashed_df.columns, estimates_df, "subject")
        .fillna(0)
        .withColumn("repeat_share", duplicate_rate)
    )


def class_shares(flows: DataFrame) -> DataFrame:
    """Compute the class distribution of both targets, overall and per source set."""
    counts = flows.groupBy("source_set", "label", "attack_cat").count()
    scopes = F.array(
        F.lit("all"),
        F.when(F.col("source_set").isin("training", "testing"), F.col("source_set")),
    )
    scoped_counts = counts.withColumns(
        {
            "scope": F.explode(F.array_compact(scopes)),
            "label": F.col("label").cast("string"),
        }
    )
    return (
        scoped_counts.unpivot(
            ["scope", "count"], ["label", "attack_cat"], "target", "value"
        )
        .groupBy("scope", "target", "value")
        .agg(F.sum("count").alias("flows"))
        .withColumn(
            "share",
            F.col("flows") / F.sum("flows").over(Window.partitionBy("scope", "target")),
        )
    )


def compute_skewness_stats(
    flows: DataFrame, features: Sequence[str] = VOLUME_FEATURES
) -> DataFrame:
    """Compute each feature's population skewness before and after a log transform, and the orders of magnitude it spans."""
    value = F.col("value")

    def skewness_or_null(column: Column) -> Column:
        # Merging partial moments can leave a tiny nonzero variance even when all values are equal.
        return F.when(F.min(column) < F.max(column), F.skewness(column))

    min_positive = F.min(F.when(value > 0, F.greatest(value, F.lit(MIN_MAGNITUDE))))
    stats = (
        unpivot_finite_features(flows, features)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n"),
            skewness_or_null(value).alias("skew_raw"),
            skewness_or_null(clipped_log1p(value)).alias("skew_log"),
            F.log10(F.max(value) / min_positive).alias("orders_of_magnitude"),
        )
    )
    return reindex_by_feature(features, stats).fillna(0, ["n"])


def protocol_shares(flows: DataFrame, limit: int = TOP_PROTOCOLS) -> DataFrame:
    """Return the most frequent protocols with their percentages of normal and attack traffic."""
    label = F.col("label")
    protocol_counts = (
        flows.where(F.col("proto").isNotNull())
        .groupBy("proto")
        .agg(
            F.count("*").alias("flows"),
            F.count_if(label == 0).alias("normals"),
            F.count_if(label == 1).alias("attacks"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("flows", "normals", "attacks")]
    totals = protocol_counts.agg(
        F.struct(F.count("*").alias("protocols"), *sums)
    ).scalar()
    top_protocols = top_n(
        protocol_counts, limit, [F.desc("flows"), "proto"]
    ).withColumn("overall", totals)
    tail_count = F.col("overall.flows") - F.sum("flows").over(Window.partitionBy())
    return top_protocols.select(
        "proto",
        "place",
        "flows",
        (100 * F.try_divide("normals", "overall.normals")).alias("normal_pct"),
        (100 * F.try_divide("attacks", "overall.attacks")).alias("attack_pct"),
        F.col("overall.protocols").alias("distinct_protocols"),
        (100 * (tail_count / F.col("overall.flows"))).alias("tail_pct"),
    )


def find_attack_only_protocols(flows: DataFrame) -> DataFrame:
    """Return the protocols that never occur with label 0, and the attack families that use them."""
    class_counts = (
        flows.where(F.col("proto").isNotNull())
        .groupBy("proto", "attack_cat")
        .agg(
            F.count("*").alias("flows"),
            F.count_if(F.col("label") == 0).alias("normals"),
        )
    )
    protocol_counts = class_counts.groupBy("proto").agg(
        F.sum("flows").alias("flows"),
        F.sort_array(F.collect_list("attack_cat")).alias("families"),
        F.sum("normals").alias("normals"),
    )
    attack_only_df = protocol_counts.where(F.col("normals") == 0).drop("normals")
    return attack_only_df.withColumn(
        "attack_only_count", attack_only_df.agg(F.count("*")).scalar()
    )


def top_items_per_group(
    counts: DataFrame, group_col: str, item_col: str, count_col: str
) -> DataFrame:
    """Return each group's top ``MAX_SUMMARY_ITEMS`` items by count, the limit for human-readable summaries."""
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(F.desc(count_col), item_col)
    )
    return (
        counts.withColumn("place", rank)
        .where(F.col("place") <= MAX_SUMMARY_ITEMS)
        .select(group_col, item_col, count_col)
    )
