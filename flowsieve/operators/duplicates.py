"""Analysis of duplicate flows and the irreducible error caused by their conflicting labels.

Flows share a *feature vector* when all 42 features are equal, treating null and NaN as the same missing
value. Grouping uses the feature values rather than a hash, so collisions cannot merge distinct vectors.
Partial aggregation collapses heavily duplicated vectors before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.operators.joins import build_hot_key_predicate, build_bloom_filter
from flowsieve.operators.ordering import top_n
from flowsieve.schema import FEATURES, NUMERIC_FEATURES, TARGETS, TEXT_FEATURES

TOP_CONFLICTS = 8


def canonicalize_features(flows: DataFrame) -> DataFrame:
    """Normalize NaN to null and -0.0 to 0.0 so that equal feature vectors have the same hash."""
    return flows.selectExpr(
        *[
            (
                f"nanvl({name} + 0D, NULL) AS {name}"
                if name in NUMERIC_FEATURES
                else f"`{name}`"
            )
            for name in flows.columns
        ]
    )


def _is_attack() -> Column:
    return F.col("label") == 1


def group_by_feature_vector(
    flows: DataFrame, *agg_exprs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Group by ``within`` and the feature vector, computing ``flows`` and ``attacks`` counts plus ``agg_exprs``."""
    return (
        canonicalize_features(flows)
        .groupBy(*within, *FEATURES)
        .agg(
            F.count("*").alias("flows"),
            F.count_if(_is_attack()).alias("attacks"),
            *agg_exprs,
        )
    )


def is_conflict() -> Column:
    """Return whether a group contains both attack and normal labels."""
    return (F.col("attacks") > 0) & (F.col("attacks") < F.col("flows"))


def majority_is_attack() -> Column:
    """Return whether a group's majority label is attack. Ties conservatively count as attack."""
    return 2 * F.col("attacks") >= F.col("flows")


def _sum_where(condition: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def compute_irreducible_error(flows: DataFrame) -> DataFrame:
    """Return a one-row summary of the errors that remain when predicting each feature vector's majority label."""
    group_size = F.col("flows")
    attacks = F.col("attacks")
    total = F.coalesce(F.sum(group_size), F.lit(0))
    false_positives = _sum_where(majority_is_attack(), group_size - attacks)
    false_negatives = _sum_where(~majority_is_attack(), attacks)
    return group_by_feature_vector(flows).agg(
        total.alias("flows"),
        F.count("*").alias("vectors"),
        F.count_if(is_conflict()).alias("conflicting_groups"),
        _sum_where(is_conflict(), group_size).alias("conflict_rows"),
        false_positives.alias("irreducible_fp"),
        false_negatives.alias("irreducible_fn"),
        (false_positives + false_negatives).alias("irreducible_errors"),
        (1 - F.try_divide(false_positives + false_negatives, total)).alias(
            "max_accuracy"
        ),
        F.try_divide(false_positives, F.sum(group_size - attacks)).alias("min_fpr"),
        F.try_divide(false_negatives, F.sum(attacks)).alias("min_fnr"),
    )


def evaluate_majority_oracle(flows: DataFrame, is_test: Column) -> DataFrame:
    """Return one row of test metrics for predicting each feature vector's majority label over the full dataset."""
    groups = group_by_feature_vector(
        flows,
        F.count_if(is_test & _is_attack()).alias("test_attacks"),
        F.count_if(is_test & ~_is_attack()).alias("test_normals"),
    )
    attacks = F.col("test_attacks")
    normals = F.col("test_normals")
    total = F.coalesce(F.sum(attacks + normals), F.lit(0))
    false_positives = _sum_where(majority_is_attack(), normals)
    errors = false_positives + _sum_where(~majority_is_attack(), attacks)
    return groups.agg(
        total.alias("test_flows"),
        errors.alias("errors"),
        (1 - F.try_divide(errors, total)).alias("accuracy"),
        F.try_divide(false_positives, F.sum(normals)).alias("fpr"),
        F.try_divide(_sum_where(majority_is_attack(), attacks), F.sum(attacks)).alias(
            "recall"
        ),
    )


def get_largest_conflicts(flows: DataFrame, limit: int = TOP_CONFLICTS) -> DataFrame:
    """Return the top ``limit`` feature vectors with conflicting labels, ranked by flow count."""
    conflicts = group_by_feature_vector(flows, F.min("id").alias("first_id")).where(
        is_conflict()
    )
    minority_count = F.least("attacks", F.col("flows") - F.col("attacks")).alias(
        "minority"
    )
    summary = conflicts.select(
        "first_id", "flows", "attacks", minority_count, *TEXT_FEATURES
    )
    return top_n(summary, limit, [F.desc("flows"), "first_id"]).select(
        "place", *summary.columns
    )


def _flag_conflict_candidates(flows: DataFrame) -> DataFrame:
    """Return each flow's targets and a ``suspect`` flag for possible label conflicts. Unflagged rows get null features.

    A vector can only have both labels if its hash does. A narrow shuffle finds those hashes, which are joined
    back as a Bloom filter. The filter has a bounded size and allows false positives but no false negatives.
    """
    hashed_flows = canonicalize_features(flows).withColumn(
        "fingerprint", F.xxhash64(*FEATURES)
    )
    hash_counts = hashed_flows.groupBy("fingerprint").agg(
        F.count("*").alias("flows"), F.count_if(_is_attack()).alias("attacks")
    )
    bloom_filter, join_condition = build_bloom_filter(
        hashed_flows, hash_counts.where(is_conflict()), ["fingerprint"]
    )
    is_candidate = bloom_filter["_bits"].isNotNull()
    features = [F.when(is_candidate, F.col(name)).alias(name) for name in FEATURES]
    return hashed_flows.join(bloom_filter, join_condition, "left").select(
        *TARGETS, is_candidate.alias("suspect"), *features
    )


def count_conflicts_by_class(flows: DataFrame) -> DataFrame:
    """Count the flows and feature vectors with conflicting labels in each class.

    Only conflict candidates are shuffled with their features. Other flows are pre-aggregated to one row per class.
    """
    # Each window partition has one row per class, regardless of the vector's flow count.
    vector_window = Window.partitionBy(*FEATURES, "suspect")
    groups = group_by_feature_vector(
        _flag_conflict_candidates(flows), within=["suspect", "attack_cat"]
    ).select(
        "suspect",
        "attack_cat",
        F.col("flows").alias("class_flows"),
        F.sum("flows").over(vector_window).alias("flows"),
        F.sum("attacks").over(vector_window).alias("attacks"),
    )
    in_conflict = F.col("suspect") & is_conflict()
    conflict_flows = F.sum(F.when(in_conflict, F.col("class_flows")))
    return (
        groups.groupBy("attack_cat")
        .agg(
            conflict_flows.alias("conflict_flows"),
            F.count_if(in_conflict).alias("conflict_vectors"),
            (conflict_flows / F.sum("class_flows")).alias("share_of_class"),
        )
        .where(F.col("conflict_vectors") > 0)
    )


def count_train_test_overlap(
    flows: DataFrame, is_train: Column, is_test: Column
) -> DataFrame:
    """Count the test flows in each class whose feature vector also appears in the training set."""
    groups = group_by_feature_vector(
        flows,
        F.bool_or(is_train).alias("trained"),
        F.count_if(is_test).alias("test_flows"),
        within=["attack_cat"],
    )
    test_count = F.col("test_flows")
    per_class = (
        groups.withColumn(
            "seen", F.bool_or("trained").over(Window.partitionBy(*FEATURES))
        )
        .where(test_count > 0)
        .groupBy("attack_cat")
        .agg(
            F.sum(test_count).alias("test_flows"),
            _sum_where(F.col("seen"), test_count).alias("seen_flows"),
        )
    )
    # The unpartitioned window only processes one row per class.
    global_window = Window.partitionBy()
    return per_class.withColumns(
        {
            "seen_share": F.col("seen_flows") / F.col("test_flows"),
            "overall_share": F.sum("seen_flows").over(global_window)
            / F.sum("test_flows").over(global_window),
        }
    )


def with_majority_labels(flows: DataFrame) -> DataFrame:
    """Return one row per flow with the size, lowest ID and majority label of its feature vector group.

    Most vectors use a single shuffle and a window. Hot keys would skew the window's partitions, so they
    are aggregated separately and broadcast-joined back, which avoids shuffling their flows.
    """
    df = canonicalize_features(flows).select(
        "id", "label", F.struct(*FEATURES).alias("vector")
    )
    agg_exprs = {
        "flows": F.count("*"),
        "attacks": F.count_if(_is_attack()),
        "first_id": F.min("id"),
    }
    is_hot_key = build_hot_key_predicate(df, ["vector"])

    # Put the hash first so the window's sort resolves most comparisons on a single number.
    vector_window = Window.partitionBy("fingerprint", "vector")
    non_skewed_df = (
        df.where(~is_hot_key)
        .withColumn("fingerprint", F.xxhash64("vector"))
        .withColumns(
            {name: expr.over(vector_window) for name, expr in agg_exprs.items()}
        )
        .drop("fingerprint")
    )
    # Safe to broadcast: one row per hot key, with a fixed number of hot keys per shuffle partition.
    hot_key_stats = (
        df.where(is_hot_key)
        .groupBy("vector")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    majority_label = majority_is_attack().cast("int")
    return non_skewed_df.unionByName(
        df.where(is_hot_key).join(F.broadcast(hot_key_stats), "vector")
    ).select(
        "id",
        "label",
        F.col("flows").alias("group_size"),
        F.col("attacks").alias("group_attacks"),
        "first_id",
        (F.col("id") != F.col("first_id")).alias("is_repeat"),
        majority_label.alias("majority"),
        (F.col("label") != majority_label).alias("is_minority"),
    )
