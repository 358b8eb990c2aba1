"""Jobs that fit feature preparation on training flows, apply it, and check for data leakage and drift."""

from collections.abc import Callable
from functools import cache
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.numbers import is_finite
from flowsieve.operators import scaling
from flowsieve.operators.cells import to_wide_format, unpivot_features
from flowsieve.operators.defaults import compute_default_values
from flowsieve.operators.examples import with_class_weights
from flowsieve.operators.preparation import RATIO_FEATURES, Preparation, with_ratios
from flowsieve.operators.profile import top_items_per_group
from flowsieve.operators.sampling import TEST_FRACTION, split_train_test, with_fold
from flowsieve.operators.vocabulary import (
    describe_columns,
    fit_vocabulary,
    find_unseen_categories,
)
from flowsieve.schema import NUMERIC_FEATURES, LINEAR_SCALE_FEATURES, TEXT_FEATURES
from flowsieve.sources.store import Store
from flowsieve.sources.tables import (
    in_source_set,
    read_flows,
    read_table,
    deduplicate_by_key,
)
from flowsieve.workspace import run_concurrently, materialize, stage

SCALE_COLUMNS = ("feature", "logged", "n", "q25", "centre", "q75", "spread")
UNSEEN_PROTOCOL = "zz-unseen-proto"


def training_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imputation values for scoring: the mode of categorical features and the median of numeric ones."""
    return compute_default_values(read_flows(spark, data_dir, "training"))


def robust_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's exact median and interquartile range on the training flows."""
    return scaling.scale_statistics(read_flows(spark, data_dir, "training")).select(
        *SCALE_COLUMNS
    )


def approx_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training quartiles in one scan, with a rank error of at most 0.1%."""
    training_flows = read_flows(spark, data_dir, "training", spread=True)
    return scaling.estimate_scale_statistics(training_flows).select(*SCALE_COLUMNS)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prepared feature columns with their index, internal name and display name."""
    vocabulary = fit_vocabulary(read_flows(spark, data_dir, "training"))
    return describe_columns(vocabulary, vocabulary.count())


def publish_preparation(
    training_flows: DataFrame,
    store: Store,
    statistics: Callable[[], DataFrame] | None = None,
) -> Preparation:
    """Fit a ``Preparation`` and publish it as ``preparation``. See ``Preparation.fit`` for ``statistics``."""
    preparation = Preparation.fit(training_flows, statistics=statistics)
    with store.publishing("preparation") as output_dir:
        preparation.save(output_dir)
    return preparation


def feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a ``Preparation`` on the training set, publish it, and use it to encode and scale all flows."""
    preparation = publish_preparation(
        read_flows(spark, data_dir, "training"), Store(spark, out_dir)
    )
    prepared = preparation.transform(read_flows(spark, data_dir, spread=True))
    return prepared.select(
        "id", "hot", "scaled", F.lit(preparation.width).alias("width")
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find protocols, services and states that appear in the testing set but not in the training set."""
    return find_unseen_categories(
        read_flows(spark, data_dir), in_source_set("training"), in_source_set("testing")
    )


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for test data leakage by comparing training-only scaling statistics with pooled statistics."""
    train_stats, pooled_stats = run_concurrently(
        spark,
        lambda: scaling.scale_statistics(
            read_flows(spark, data_dir, "training"), LINEAR_SCALE_FEATURES
        ),
        lambda: scaling.scale_statistics(
            read_flows(spark, data_dir), LINEAR_SCALE_FEATURES
        ),
    )
    return scaling.compare_statistics(train_stats, pooled_stats)


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the five optional source/destination ratio features for candidate models."""
    return with_ratios(read_flows(spark, data_dir)).select("id", *RATIO_FEATURES)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the training flows, by label and by attack family."""
    weighted = with_class_weights(read_flows(spark, data_dir, "training"))
    return weighted.select("id", "label", "attack_cat", "label_weight", "family_weight")


def feed_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of the live feed's numeric features relative to the training flows."""
    dated_feed = read_table(spark, data_dir, "flow_feed").withColumn(
        "event_date", F.col("ts").cast("date")
    )
    deduplicated_feed = stage(
        deduplicate_by_key(dated_feed, "flow_id", "event_date", *NUMERIC_FEATURES),
        "feed",
    )
    return scaling.daily_drift(
        deduplicated_feed, read_flows(spark, data_dir, "training")
    )


def _count_by_fold(flows: DataFrame, preparation: Preparation) -> DataFrame:
    """Count prepared flows per fold for each value of ``attack_cat`` and the categorical features, in one scan."""
    has_invalid_shape = (F.size("scaled") != len(preparation.numeric)) | (
        F.array_max("hot") >= preparation.words
    )
    has_non_finite = ~(
        is_finite(F.array_min("scaled")) & is_finite(F.array_max("scaled"))
    )
    prepared = preparation.transform(flows).withColumns(
        {"misshapen": has_invalid_shape, "not_finite": has_non_finite}
    )
    return materialize(
        unpivot_features(
            prepared,
            ["attack_cat", *TEXT_FEATURES],
            ["fold", "label", "misshapen", "not_finite"],
        )
        .where("feature = 'attack_cat' OR value IS NOT NULL")
        .groupBy("fold", "feature", "value")
        .agg(
            F.count("*").alias("rows"),
            F.sum("label").alias("attacks"),
            F.count_if("misshapen").alias("misshapen"),
            F.count_if("not_finite").alias("not_finite"),
        )
    )


def _describe_folds(value_counts: DataFrame, store: Store) -> dict[str, dict]:
    """Summarize each fold: row count, attack rate, top classes, and counts of invalid-shape and non-finite rows."""
    counts = (
        value_counts.where("feature = 'attack_cat'")
        .drop("feature")
        .withColumnRenamed("value", "attack_cat")
    )
    counts, summaries = store.write_table("fold_class_counts", counts), {}
    top_classes = sorted(
        top_items_per_group(counts, "fold", "attack_cat", "rows").collect()
    )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns[2:]
    ]
    for fold in ("train", "test"):
        totals = counts.where(F.col("fold") == fold).agg(*sum_exprs).first().asDict()
        attack_rate = (
            round(totals["attacks"] / totals["rows"], 4) if totals["rows"] else None
        )
        class_counts = {
            row.attack_cat: row.rows for row in top_classes if row.fold == fold
        }
        summaries[fold] = totals | {
            "attack_rate": attack_rate,
            "class_counts": class_counts,
        }
    return summaries


def _find_unseen_test_categories(value_counts: DataFrame) -> DataFrame:
    categories = to_wide_format(value_counts, TEXT_FEATURES, ["fold", "rows"])
    fold = F.col("fold")
    return find_unseen_categories(
        categories, fold == "train", fold == "test", weight=F.col("rows")
    )


def _handles_unseen_protocol(flows: DataFrame, preparation: Preparation) -> bool:
    """Return whether a flow with an unseen protocol omits that one-hot index and keeps all numeric features."""
    prepared = preparation.transform(
        flows.limit(1).withColumn("proto", F.lit(UNSEEN_PROTOCOL))
    )
    sizes = prepared.select(F.size("hot"), F.size("scaled")).collect()
    return all(
        hot_size < len(TEXT_FEATURES) and scaled_size == len(preparation.numeric)
        for hot_size, scaled_size in sizes
    )


def _features_differing_from_pooled(
    pooled_stats: DataFrame, preparation: Preparation
) -> list[str]:
    comparison = scaling.compare_statistics(preparation.statistics(), pooled_stats)
    return sorted(
        row.feature for row in comparison.where("differs").select("feature").collect()
    )


def validate_preparation(
    flows: DataFrame, preparation: Preparation, store: Store, pooled_stats: DataFrame
) -> None:
    """Publish ``preparation_report``, and raise ``ValueError`` if the split or prepared features are invalid.

    ``pooled_stats`` holds the scaling statistics of the linear-scale features across both folds.
    """
    value_counts, unseen_protocol_ok, differing_features = run_concurrently(
        flows.sparkSession,
        lambda: _count_by_fold(flows, preparation),
        lambda: _handles_unseen_protocol(flows, preparation),
        lambda: _features_differing_from_pooled(pooled_stats, preparation),
    )
    folds, unseen_count = run_concurrently(
        flows.sparkSession,
        lambda: _describe_folds(value_counts, store),
        lambda: store.write_table(
            "unseen_test_values", _find_unseen_test_categories(value_counts)
        ).count(),
    )
    checks = {
        "fold_sizes": folds["test"]["rows"]
        == ceil((folds["train"]["rows"] + folds["test"]["rows"]) * TEST_FRACTION),
        "equal_widths": not any(fold["misshapen"] for fold in folds.values()),
        "all_finite": not any(fold["not_finite"] for fold in folds.values()),
        "unseen_protocol_passes": unseen_protocol_ok,
    }
    report = {
        "folds": folds,
        "width": preparation.width,
        "one_hot_columns": preparation.words,
        "unseen_test_values": unseen_count,
        "statistics_unlike_pooled": differing_features,
        "checks": checks,
    }
    store.write_document("preparation_report", report)
    if failed_checks := [name for name, passed in checks.items() if not passed]:
        raise ValueError(
            f"Feature preparation failed its checks: {', '.join(failed_checks)}."
        )


def split_and_prepare_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the dataset, fit a ``Preparation`` on the train fold, apply it to both folds and validate it.

    Publishes ``preparation``, ``preparation_report``, ``fold_class_counts`` and ``unseen_test_values``.
    """
    store = Store(spark, out_dir)
    flows = with_fold(read_flows(spark, data_dir))
    # Compute the quantiles once for the fit and the leakage check. The fit runs this alongside its vocabulary scan.
    get_statistics = cache(
        lambda: scaling.scale_statistics(flows, training=F.col("fold") == "train")
    )
    preparation = publish_preparation(
        split_train_test(flows)[0],
        store,
        lambda: get_statistics().where("scope = 'train'"),
    )
    validate_preparation(
        flows, preparation, store, get_statistics().where("scope = 'pooled'")
    )
    width = F.lit(preparation.width).alias("width")
    return preparation.transform(flows).select(
        "id", "attack_cat", "label", "fold", "hot", "scaled", width
    )
