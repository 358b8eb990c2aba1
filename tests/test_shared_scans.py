"""Tests that steps reading the same flows share a scan and return the same results as when run separately."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowsieve.operators.profile import integrity_profile
from flowsieve.operators.scaling import scale_statistics
from flowsieve.plans import features, profiling
from flowsieve.schema import TEXT_FEATURES
from flowsieve.sources.store import Store
from flowsieve.sources.tables import read_flows
from tests.support import (
    NO_BROADCAST_SMALL_TASKS_CONF,
    effort,
    make_flow,
    settings,
    write_tables,
)

NUM_FLOWS = 2000
CLASSES = ("Normal", "DoS")


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    rng = random.Random(1)
    rows = [
        make_flow(i, CLASSES[i % 2], dur=rng.random(), rate=rng.random())
        for i in range(NUM_FLOWS)
    ]
    return write_tables(tmp_path_factory.mktemp("varied"), flows=rows)


@pytest.fixture(scope="module")
def odd_flows():
    # Synthetic dirty data: null and empty strings, null targets, missing or non-finite numbers, and duplicate rows.
    rows = [
        make_flow(
            i, CLASSES[i % 2], proto=f"p{i % 37}", service=(None, "", "dns")[i % 3]
        )
        for i in range(46)
    ]
    rows += [
        make_flow(46, rate=math.nan, dur=None),
        make_flow(47, "DoS", rate=math.inf),
    ]
    rows += [
        make_flow(48) | {"source_set": None},
        make_flow(49, "DoS") | {"label": None},
        make_flow(50) | {"attack_cat": None},
    ]
    return [row | {"state": None} for row in 2 * rows]


def test_feature_preparation_checks_share_one_scan(spark, varied_dir):
    with effort(spark) as metrics:
        features.split_and_prepare_features(spark, varied_dir)
    # Three scans for splitting, three for fitting and one for validation. The probe reads one batch (all rows here).
    assert NUM_FLOWS <= metrics["rows_read"] < 9 * NUM_FLOWS


@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCAST_SMALL_TASKS_CONF], ids=["sorted at once", "narrowed"]
)
def test_combined_train_and_pooled_statistics_match_separate_runs(
    spark, tmp_path, limits
):
    rng = random.Random(2)
    missing_values = (None, math.nan, -math.inf)
    rows = [
        make_flow(
            i, dur=rng.random(), rate=1e6 + rng.random() * i, dttl=missing_values[i % 3]
        )
        for i in range(300)
    ]
    rows = [row | {"sttl": None} for row in rows[:200]] + rows[200:]
    flows_df = read_flows(spark, write_tables(tmp_path, flows=rows + rows[::7]))
    is_train = F.col("id") < 200
    pooled_cols = ["rate", "sttl", "dttl"]
    with settings(spark, limits):
        combined_stats = scale_statistics(
            flows_df, ["dur", *pooled_cols], is_train
        ).collect()
    train_stats_df = scale_statistics(flows_df.where(is_train), ["dur", *pooled_cols])
    pooled_stats_df = scale_statistics(flows_df, pooled_cols)
    assert Counter(
        row[:-1] for row in combined_stats if row.scope == "train"
    ) == Counter(train_stats_df.collect())
    assert Counter(
        row[:-1] for row in combined_stats if row.scope == "pooled"
    ) == Counter(pooled_stats_df.collect())


def test_fold_counts_and_unseen_values_handle_dirty_data(
    spark, odd_flows, tmp_path, out_dir
):
    rows = [row for row in odd_flows if row["attack_cat"] is not None]
    prepared_rows = features.split_and_prepare_features(
        spark, write_tables(tmp_path, flows=rows), out_dir
    ).collect()
    fold_by_id = {row.id: row.fold for row in prepared_rows}
    store = Store(spark, out_dir)
    expected_counts = Counter(
        (fold_by_id[row["id"]], row["attack_cat"]) for row in rows
    )
    counts_df = store.read_table("fold_class_counts")
    assert counts_df.columns == [
        "fold",
        "attack_cat",
        "rows",
        "attacks",
        "misshapen",
        "not_finite",
    ]
    assert Counter(row[:3] for row in counts_df.collect()) == Counter(
        (*key, count) for key, count in expected_counts.items()
    )

    train_counts, test_counts = (
        Counter(
            (name, row[name])
            for row in rows
            if fold_by_id[row["id"]] == fold
            for name in TEXT_FEATURES
        )
        for fold in ("train", "test")
    )
    unseen = sorted(
        (*key, count)
        for key, count in test_counts.items()
        if key not in train_counts and key[1] is not None
    )
    assert unseen and sorted(store.read_table("unseen_test_values").collect()) == unseen


def test_profile_counts_source_sets_targets_and_categoricals_in_one_scan(
    spark, varied_dir
):
    with effort(spark) as metrics:
        profiling.profile_flows(spark, varied_dir)
    # The remaining scans are one for the feature vectors, one for the distribution tails and two for the correlations.
    assert NUM_FLOWS <= metrics["rows_read"] < 6 * NUM_FLOWS


def test_profile_counts_null_targets_but_excludes_null_categoricals(
    spark, odd_flows, tmp_path
):
    rows = integrity_profile(
        read_flows(spark, write_tables(tmp_path, flows=odd_flows))
    ).collect()
    expected = {
        "rows_total": {"": 102},
        "source_rows": {"training": 100, None: 2},
        "label_counts": {"0": 52, "1": 48, None: 2},
        "attack_cat_counts": {"Normal": 50, "DoS": 50, None: 2},
        "n_unique": {"proto": 38, "service": 3, "state": 0},
    }
    for metric, counts in expected.items():
        assert Counter(
            (row.item, row.value) for row in rows if row.metric == metric
        ) == Counter(counts.items())


def test_profile_returns_fixed_metrics_for_empty_input(spark, tmp_path):
    rows = profiling.profile_flows(spark, write_tables(tmp_path, flows=[])).collect()
    assert len(rows) == 9 and [row.metric for row in rows if row.value != 0] == [
        "integrity_passed"
    ]
