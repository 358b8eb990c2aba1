"""Map categorical training values to one-hot slots and detect unseen categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import collection_literal
from flowsieve.operators.cells import unpivot_features, count_categorical_values
from flowsieve.operators.ordering import with_row_number
from flowsieve.schema import HEAVY_TAILED_FEATURES, SCALED_FEATURES, TEXT_FEATURES
from flowsieve.workspace import materialize, create_small_dataframe

VOCABULARY_SCHEMA = "feature string, value string, training_flows bigint, slot int"


def fit_vocabulary(training_df: DataFrame) -> DataFrame:
    """Assign each training category a zero-based ``slot``, ordered by feature (proto, service, state), then value."""
    counts_df = count_categorical_values(training_df).withColumnRenamed(
        "flows", "training_flows"
    )
    sort_keys = [
        F.array_position(
            collection_literal(TEXT_FEATURES, "array<string>"), F.col("feature")
        ),
        "value",
    ]
    return materialize(
        with_row_number(counts_df, sort_keys, "slot").withColumn(
            "slot", (F.col("slot") - 1).cast("int")
        )
    )


def describe_columns(
    vocabulary_df: DataFrame,
    vocab_size: int,
    numeric_features: Sequence[str] = SCALED_FEATURES,
) -> DataFrame:
    """Return the slot, internal name and display name of every preprocessed column."""
    feature, value = F.col("feature"), F.col("value")
    one_hot_df = vocabulary_df.select(
        "slot",
        F.format_string("cat__%s_%s", feature, value).alias("name"),
        F.format_string("%s = %s", feature, value).alias("pretty"),
        "feature",
        "training_flows",
    )
    numeric_rows = [
        (
            (slot, f"log__{name}", f"{name} (log1p)", name)
            if name in HEAVY_TAILED_FEATURES
            else (slot, f"num__{name}", name, name)
        )
        for slot, name in enumerate(numeric_features, vocab_size)
    ]
    numeric_df = create_small_dataframe(
        vocabulary_df.sparkSession,
        numeric_rows,
        "slot int, name string, pretty string, feature string",
    )
    return one_hot_df.unionByName(numeric_df, allowMissingColumns=True)


def find_unseen_categories(
    flows_df: DataFrame,
    is_training: Column,
    is_holdout: Column,
    weight: Column | int = 1,
) -> DataFrame:
    """Find categorical values present in holdout flows but absent from training flows, in a single scan.

    Each input row counts as ``weight`` flows.
    """
    tagged_df = flows_df.withColumns(
        {"training": is_training, "held_out": F.when(is_holdout, weight)}
    )
    return (
        unpivot_features(tagged_df, TEXT_FEATURES, ["training", "held_out"])
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.sum("held_out").alias("flows"), F.bool_or("training").alias("seen"))
        .where(~F.col("seen") & (F.col("flows") > 0))
        .drop("seen")
    )
