"""Duplicate flow analysis: how label conflicts limit detector metrics and train/test leakage inflates them."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import duplicates
from flowsieve.sources.tables import in_source_set, read_flows


def error_ceiling_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the irreducible errors caused by identical flows with conflicting labels."""
    return duplicates.compute_irreducible_error(read_flows(spark, data_dir))


def holdout_error_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound test set performance using an oracle that predicts each feature vector's majority label."""
    return duplicates.evaluate_majority_oracle(
        read_flows(spark, data_dir), in_source_set("testing")
    )


def majority_label_per_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each flow as the first occurrence or a duplicate of its feature vector, and flag minority labels."""
    return duplicates.with_majority_labels(read_flows(spark, data_dir))


def largest_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight largest groups of identical flows with conflicting labels, as priorities for relabelling."""
    return duplicates.get_largest_conflicts(read_flows(spark, data_dir))


def conflict_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the classes with label conflicts and the share of each class affected."""
    return duplicates.count_conflicts_by_class(read_flows(spark, data_dir))


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per class, the test flows that have an exact duplicate in the training set."""
    return duplicates.count_train_test_overlap(
        read_flows(spark, data_dir), in_source_set("training"), in_source_set("testing")
    )
