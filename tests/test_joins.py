"""Tests for joins against lookup tables that are too large to broadcast."""

from pyspark.sql import functions as F

from flowsieve.operators.joins import (
    build_hot_key_predicate,
    salted_skew_join,
    build_bloom_filter,
    bloom_lookup_join,
)
from tests.support import settings


def create_sparse_lookup_df(spark):
    return spark.range(0, 20_000, 100).selectExpr(
        "id AS key", "named_struct('twice', 2 * id) AS entry"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, nothing_fits
):
    df = spark.range(20_000).toDF("key")
    lookup_df = spark.range(0, 20_000, 10).toDF("key")
    candidate_keys = [
        row.key
        for row in df.join(*build_bloom_filter(df, lookup_df, ["key"])).collect()
    ]
    assert (
        set(candidate_keys) >= set(range(0, 20_000, 10))
        and len(candidate_keys) == len(set(candidate_keys)) < 2100
    )


def test_bloom_lookup_join_matches_left_join(spark, nothing_fits):
    key_expr = "CASE id % 3 WHEN 0 THEN 500 WHEN 1 THEN id END AS key"
    df = spark.range(9000).selectExpr(key_expr, "id AS _word", "'own' AS _bits")
    lookup_df = create_sparse_lookup_df(spark)
    actual_df = bloom_lookup_join(df, lookup_df, ["key"])
    expected_df = df.join(lookup_df, "key", "left")
    assert (
        actual_df.dtypes == expected_df.dtypes
        and actual_df.sort("_word").collect() == expected_df.sort("_word").collect()
    )


def test_unique_keys_are_not_hot(spark):
    df = spark.range(1000).selectExpr("greatest(id, 4) AS key")
    assert df.where(build_hot_key_predicate(df, ["key"], at_least=2)).groupBy(
        "key"
    ).count().collect() == [(4, 5)]


def test_salted_join_spreads_skewed_unmatched_key_across_partitions(
    spark, nothing_fits
):
    skewed_df = spark.range(8000).selectExpr("id", "if(id < 10, 100 * id, 7) AS key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_skew_join(
            F.lit(False),
            skewed_df,
            create_sparse_lookup_df(spark).hint("merge"),
            ["key"],
        )
        result_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        len(result_pdf) == 8000
        and result_pdf.entry.count() == 10
        and result_pdf.task.value_counts().max() < 2000
    )
