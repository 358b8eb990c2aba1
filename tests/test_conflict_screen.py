"""Tests that classes with label conflicts are identified exactly, even though most flows are prefiltered by hash."""

import math
import random

import pytest

from flowsieve.plans.conflicts import conflict_families
from flowsieve.schema import FEATURES, NUMERIC_FEATURES
from tests.support import assert_same_rows, effort, make_flow, write_tables


def test_features_of_non_conflicting_flows_are_not_shuffled(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        make_flow(i, **{name: rng.random() for name in NUMERIC_FEATURES})
        for i in range(1999)
    ]
    data_dir = write_tables(
        tmp_path, flows=[*rows, make_flow(2000), make_flow(2001, "DoS")]
    )
    with effort(spark) as metrics:
        actual = conflict_families(spark, data_dir).collect()
    assert_same_rows(actual, [("Normal", 1, 1, 1 / 2000), ("DoS", 1, 1, 1.0)])
    feature_bytes = 8 * len(NUMERIC_FEATURES) * len(rows)
    assert 0 < metrics["bytes_shuffled"] < feature_bytes / 4


@pytest.fixture
def odd_dir(tmp_path):
    # Synthetic malformed flows.
    null_features = dict.fromkeys(FEATURES)
    rows = [
        # All features are null, as they are for flows excluded by the prefilter.
        make_flow(1, **null_features),
        make_flow(2, "DoS", **null_features),
        # Two representations of the same feature vector.
        make_flow(3, dur=-0.0, rate=math.nan, proto=" udp"),
        make_flow(4, "Worms", dur=0.0, rate=None, proto="udp"),
        # Distinct vectors whose hashes collide because hashing skips nulls.
        make_flow(5, spkts=None, dpkts=5.0),
        make_flow(6, "Generic", spkts=5.0, dpkts=None),
        # A null label counts as non-attack, a null class forms its own group, and a duplicate row counts twice.
        make_flow(7, sttl=7.0) | {"label": None, "attack_cat": None},
        *2 * [make_flow(8, "DoS", sttl=7.0)],
        *[make_flow(i, ("Normal", "DoS")[i % 2], sttl=float(i)) for i in range(10, 24)],
    ]
    return write_tables(tmp_path, flows=rows)


def test_edge_case_flows_conflict_only_when_features_are_equal(spark, odd_dir):
    expected = [
        ("Normal", 2, 2, 2 / 10),
        ("DoS", 3, 2, 3 / 10),
        ("Worms", 1, 1, 1.0),
        (None, 1, 1, 1.0),
    ]
    assert_same_rows(conflict_families(spark, odd_dir).collect(), expected)


def test_saturated_filter_does_not_change_results(
    spark, tmp_path, nothing_fits, monkeypatch
):
    monkeypatch.setattr("flowsieve.operators.joins.FEWEST_FILTER_WORDS", 1)
    rows = [
        make_flow(i, "Normal" if i < 400 else "DoS", dur=float(i % 400))
        for i in range(600)
    ]
    actual = conflict_families(spark, write_tables(tmp_path, flows=rows)).collect()
    assert_same_rows(actual, [("Normal", 200, 200, 0.5), ("DoS", 200, 200, 1.0)])


@pytest.mark.parametrize(
    "rows",
    [[], [make_flow(1), make_flow(2, "DoS", dur=2.0)]],
    ids=["no flows", "no conflicts"],
)
def test_returns_no_rows_without_conflicts(spark, tmp_path, rows):
    assert conflict_families(spark, write_tables(tmp_path, flows=rows)).collect() == []
