"""Tests for metric expressions against hand-calculated values."""

import pytest

from flowsieve.functions.metrics import (
    RATE_METRICS,
    acceptance_gates,
    compute_rates,
    recall_with_interval,
)
from flowsieve.operators.thresholds import (
    BUDGET_RULE,
    FALLBACK_RULE,
    choose_threshold,
    sweep,
)
from flowsieve.workspace import create_small_dataframe


def test_rates_and_gates_from_confusion_counts(spark):
    counts_df = create_small_dataframe(
        spark,
        [(190, 4, 96, 10), (0, 0, 5, 0)],
        "tp bigint, fp bigint, tn bigint, fn bigint",
    )
    passing, all_negative = (
        counts_df.withColumns(compute_rates(*RATE_METRICS, "fnr"))
        .withColumns(acceptance_gates())
        .collect()
    )
    assert (
        passing[4:10]
        == pytest.approx((286 / 300, 190 / 194, 0.95, 380 / 394, 0.04, 0.05))
        and passing.gates_met
    )
    assert (
        all_negative[4:10] == (1, 0, 0, 0, 0, None)
        and all_negative.fpr_ok
        and not all_negative.gates_met
    )


def test_acceptance_gates_fail_when_targets_are_narrowly_missed(spark):
    counts_df = create_small_dataframe(
        spark,
        [(31_155, 947, 17_653, 1780)],
        "tp bigint, fp bigint, tn bigint, fn bigint",
    )
    row = (
        counts_df.withColumns(compute_rates(*RATE_METRICS, "fnr"))
        .withColumns(acceptance_gates())
        .first()
    )
    assert row[4:10] == pytest.approx(
        (0.947085, 0.9705, 0.945954, 0.95807, 0.050914, 0.054046), abs=5e-7
    )
    assert (row.accuracy_ok, row.recall_ok, row.f1_ok, row.fpr_ok) == (
        False,
        False,
        True,
        False,
    )


def test_wilson_bounds(spark):
    families_df = create_small_dataframe(
        spark, [(35, 35), (46, 37), (10, 0), (0, 0)], "support bigint, detected bigint"
    )
    bounds = (
        families_df.withColumns(recall_with_interval())
        .select("ci_lo", "ci_hi")
        .collect()
    )
    assert bounds[0] == (pytest.approx(0.901096, abs=1e-6), 1)
    assert tuple(bounds[1]) == pytest.approx((0.668285, 0.893495), abs=1e-6)
    assert bounds[2:] == [(0, pytest.approx(0.277540, abs=1e-6)), (None, None)]


def test_score_equal_to_threshold_is_flagged(spark):
    scored_df = create_small_dataframe(
        spark,
        [(1, score_pct / 100) for score_pct in range(101)],
        "y_true int, p_attack double",
    )
    assert {row.tau: row.fn for row in sweep(scored_df).collect()} == {
        tau_pct / 100: tau_pct for tau_pct in range(5, 96)
    }


@pytest.mark.parametrize(
    "high_normals, expected", [(0, (0.41, BUDGET_RULE)), (1, (0.41, FALLBACK_RULE))]
)
def test_five_percent_false_positive_rate_exceeds_budget(spark, high_normals, expected):
    rows = (
        [(1, 0.6)] * 10 + [(0, 0.4)] * (20 - high_normals) + [(0, 0.99)] * high_normals
    )
    assert (
        choose_threshold(
            sweep(create_small_dataframe(spark, rows, "y_true int, p_attack double"))
        ).first()[:2]
        == expected
    )
