"""Exact splits and samples of the corpus. Results are deterministic and independent of input row order."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import sampling
from flowsieve.schema import FEATURES, TARGETS
from flowsieve.sources.store import Store
from flowsieve.sources.tables import read_flows
from flowsieve.workspace import materialize

SAMPLE_SIZE = 2_000


def stratified_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split all flows 80/20 with exact stratification by class, so rare families appear in both folds.

    Publishes the flows as ``folds``, partitioned by fold.
    """
    folds = Store(spark, out_dir).write_table(
        "folds", sampling.with_fold(read_flows(spark, data_dir)), ["fold"]
    )
    return folds.select("id", "attack_cat", "class_flows", "class_test_flows", "fold")


def tuning_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a stratified 30% sample of the training flows for hyperparameter tuning."""
    train_df = sampling.with_tuning_sample_flag(read_flows(spark, data_dir, "training"))
    return train_df.select("id", "attack_cat", "class_quota", "chosen")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training flows to three equal-sized cross-validation folds, stratified by label."""
    return sampling.with_cv_fold(read_flows(spark, data_dir, "training")).select(
        "id", "label", "cv_fold"
    )


def class_quota_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a shuffled review set of twenty test flows, using per-class quotas to include rare families."""
    return sampling.quota_sample(read_flows(spark, data_dir, "testing")).select(
        "attack_cat", "draw_no", "id", "place"
    )


def shuffle_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all test flows a reproducible random order for replay through the detector."""
    return sampling.with_random_rank(
        read_flows(spark, data_dir, "testing").select("id")
    )


def export_labelled_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Export ``size`` random test flows (2,000 by default) with both targets as sample input for batch scoring.

    Publishes the CSV file as ``labelled_sample``.
    """
    columns = (*FEATURES, *TARGETS)
    sampled_flows = sampling.uniform_sample(
        read_flows(spark, data_dir, "testing"), size
    )
    sample = materialize(sampled_flows.select("row_no", "id", *columns))
    Store(spark, out_dir).write_csv(
        "labelled_sample", sample, ["row_no"], decimals=None, columns=columns
    )
    return sample
