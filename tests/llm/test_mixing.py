import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from flowsieve.llm import jobs
from flowsieve.llm.mixing import MixConfig, mix_sources, plan_mix, compute_source_rates
from flowsieve.workspace import create_small_dataframe
from tests.llm.support import to_pandas_by_doc_id, table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle((5, 2, 1)),
        )
    )
    remaining_budget, targets = Fraction(3, 2) * sum(sizes.values()), {}
    while capped_sources := [
        source
        for source in weights
        if remaining_budget * weights[source] / sum(weights.values())
        > 2 * sizes[source]
    ]:
        for source in capped_sources:
            targets[source], remaining_budget = (
                2 * sizes[source],
                remaining_budget - 2 * sizes[source],
            )
            del weights[source]
    return targets | {
        source: float(remaining_budget * weight / sum(weights.values()))
        for source, weight in weights.items()
    }


def corpus(spark, sizes: dict):
    return create_small_dataframe(
        spark,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
        DOCUMENTS_SCHEMA,
    )


def test_excess_budget_from_capped_sources_is_redistributed(spark):
    # The 300-word budget is split 5:2:1. "B" is capped at 20; of the remaining 280, "a" would get 187 but is capped at 120.
    rates = compute_source_rates(corpus(spark, {"a": 60, None: 130, "B": 10})).collect()
    assert {row.source: (row.weight, row.target) for row in rates} == {
        "B": (5, 20),
        "a": (2, 120),
        None: (1, 160),
    }


def test_weights_are_assigned_to_sources_in_code_point_order(spark):
    sizes = {
        "src2": 40,
        "src10": 7,
        "": 90,
        "é": 300,
        "￿": 55,
        "😀": 61,
        None: 12,
        "Z": 0,
    }
    targets = {
        row.source: row.target
        for row in compute_source_rates(corpus(spark, sizes)).collect()
    }
    assert targets == pytest.approx(reference_targets(sizes))


def test_named_weights_exclude_unlisted_sources(spark):
    config = MixConfig({"a": 3, None: 1}, budget=1, max_repeats=10)
    rates = compute_source_rates(
        corpus(spark, {"a": 10, "b": 20, None: 10}), config
    ).collect()
    assert {row.source: row.rate for row in rates} == {"a": 3, "b": 0, None: 1}


def test_fractional_sampling_is_unbiased_and_deterministic(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "if(id % 3 = 0, 'cold', 'hot') AS source"
    )
    config = MixConfig({"cold": 5, "hot": 1}, budget=0.5)
    plan = to_pandas_by_doc_id(plan_mix(docs, config))
    assert plan.groupby("source").copies.agg(set).to_dict() == {
        "cold": {1, 2},
        "hot": {0, 1},
    }
    assert plan.groupby("source").copies.mean().to_dict() == pytest.approx(
        {"cold": 1.25, "hot": 0.125}, abs=0.015
    )

    mixed = mix_sources(docs.repartition(7), config).select("doc_id", "copy").collect()
    assert sorted(mixed) == [
        (doc_id, copy + 1)
        for doc_id, copies in plan.copies.items()
        for copy in range(copies)
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark, nothing_fits):
    rows = [
        (1, None, "empty"),
        (2, " ", "empty"),
        (3, "a\tb\xa0c", None),
        (3, "a\tb\xa0c", None),
        (None, "", None),
    ]
    docs = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["plan", "source_key", "rate"], F.lit("own"))
    )
    row_counts = Counter(
        plan_mix(docs)
        .select("size", "source_size", "target", "rate", "plan", "source_key")
        .collect()
    )
    expected = {(0, 0, 0.0, 0.0): 2, (2, 4, 6.0, 1.5): 2, (0, 4, 6.0, 1.5): 1}
    assert row_counts == {
        (*values, "own", "own"): count for values, count in expected.items()
    }
    mixed = mix_sources(docs)
    assert mixed.columns == [*docs.columns, "copy"] and {
        row.rate for row in mixed.collect()
    } == {"own"}


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig((1, -1))


def test_job_meets_source_targets(spark, medium_dir):
    docs = table(medium_dir, "documents")
    result = to_pandas_by_doc_id(jobs.source_mix(spark, medium_dir))
    sizes = docs.text.map(lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text)))
    source_sizes = sizes.groupby(docs.source).sum()
    assert list(result["size"]) == list(sizes) and list(result.source_size) == list(
        docs.source.map(source_sizes)
    )
    assert list(result.target) == pytest.approx(
        list(docs.source.map(reference_targets(source_sizes.to_dict())))
    )
    assert (result.taken <= 2 * sizes).all()

    abs_error = (
        result.groupby("source").taken.sum() - result.groupby("source").target.first()
    ).abs()
    max_stddev = (sizes**2).groupby(docs.source).sum() ** 0.5 / 2
    assert (abs_error <= 3.5 * max_stddev).all()
