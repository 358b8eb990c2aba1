"""Tests for splits and samples: exact sizes, uniform distribution, and determinism regardless of row order."""

import random
from collections import Counter
from fractions import Fraction
from math import ceil

import pandas as pd
import pyarrow.parquet as pq
import pytest

from flowsieve.operators.sampling import REVIEW_QUOTAS, proportional_quotas
from flowsieve.plans import features, profiling, splits
from flowsieve.schema import FAMILIES, FEATURES, NORMAL, TARGETS
from flowsieve.sources.store import Store
from flowsieve.workspace import create_small_dataframe
from tests.support import make_flow, read_flows_as_pandas, write_tables

SAMPLE_FRACTION = Fraction(1, 5)


@pytest.fixture(scope="module")
def flows(medium_dir):
    return read_flows_as_pandas(medium_dir)


@pytest.fixture(scope="module")
def rearranged_dir(small_dir, tmp_path_factory):
    """Return a data directory with the small dataset split across three files in reverse row order."""
    table_dir = tmp_path_factory.mktemp("rearranged") / "flows.parquet"
    table_dir.mkdir()
    table = pq.read_table(f"{small_dir}/flows.parquet")
    for part in range(3):
        pq.write_table(
            table.take(list(range(part, len(table), 3))[::-1]),
            table_dir / f"{part}.parquet",
        )
    return str(table_dir.parent)


def to_pandas_by_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("id", verify_integrity=True).sort_index()


def compute_rates_by_decile(mask: pd.Series) -> pd.Series:
    return mask.groupby([i * 10 // len(mask) for i in range(len(mask))]).mean()


def compute_quotas(spark, class_sizes: dict[str, int]) -> dict[str, int]:
    class_sizes_df = create_small_dataframe(
        spark, class_sizes.items(), "attack_cat string, class_flows bigint"
    )
    return dict(
        proportional_quotas(class_sizes_df, SAMPLE_FRACTION, ceil)
        .drop("class_flows")
        .collect()
    )


def test_quotas_sum_to_total_and_stay_within_one_of_proportional_share(spark):
    rng = random.Random(1)
    sizes = {str(i): rng.randint(1, 10 ** (i % 14)) for i in range(500)}
    quotas = compute_quotas(spark, sizes)
    assert sum(quotas.values()) == ceil(sum(sizes.values()) * SAMPLE_FRACTION)
    assert all(
        abs(quotas[name] - size * SAMPLE_FRACTION) < 1 for name, size in sizes.items()
    )


def test_quota_ties_break_by_size_descending_then_name_ascending(spark):
    assert compute_quotas(spark, {"b": 2, "a": 2, "c": 7, "d": 1}) == {
        "c": 2,
        "a": 1,
        "b": 0,
        "d": 0,
    }


def test_quotas_for_quarter_million_flow_dataset(spark):
    sizes = [93_000, 58_871, 44_525, 24_246, 16_353, 13_987, 2677, 2329, 1511, 174]
    expected = [18_600, 11_774, 8905, 4849, 3271, 2798, 535, 466, 302, 35]
    assert compute_quotas(spark, dict(zip((NORMAL, *FAMILIES), sizes))) == dict(
        zip((NORMAL, *FAMILIES), expected)
    )


def test_split_weights_and_profile_handle_high_class_cardinality(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path, flows=[make_flow(i, f"class {i % 12_000}") for i in range(12_500)]
    )
    split = to_pandas_by_id(splits.stratified_split(spark, data_dir))
    assert (split.fold == "test").sum() == 2500 and set(
        split.class_test_flows[split.class_flows == 2]
    ) == {1}
    assert to_pandas_by_id(
        features.class_weights(spark, data_dir)
    ).family_weight.sum() == pytest.approx(12_500)
    assert (
        profiling.profile_flows(spark, data_dir, out_dir)
        .where("metric = 'attack_cat_counts'")
        .count()
        == 12_000
    )
    assert Counter(
        Store(spark, out_dir).read_document("profile")["attack_cat_counts"].values()
    ) == {2: 500, 1: 500}


def test_split_samples_each_quota_uniformly_and_publishes_both_folds(
    spark, medium_dir, flows, out_dir
):
    split = to_pandas_by_id(splits.stratified_split(spark, medium_dir, out_dir))
    assert split.attack_cat.equals(flows.attack_cat)
    sizes = flows.attack_cat.value_counts().to_dict()
    is_test = split.fold == "test"
    quotas = compute_quotas(spark, sizes)
    assert is_test.groupby(split.attack_cat).sum().to_dict() == quotas
    assert split.class_flows.equals(split.attack_cat.map(sizes))
    assert split.class_test_flows.equals(split.attack_cat.map(quotas))
    assert compute_rates_by_decile(is_test).between(0.14, 0.26).all()
    assert {*FEATURES, *TARGETS, "fold"} <= set(
        Store(spark, out_dir).read_table("folds").columns
    )


@pytest.mark.parametrize(
    "classes, tested",
    [([], {}), (["DoS"], {"DoS": 1}), (["b", "a", " c", "c "], {"c": 1})],
)
def test_split_handles_empty_and_tiny_inputs(spark, tmp_path, classes, tested):
    data_dir = write_tables(
        tmp_path, flows=[make_flow(i, name) for i, name in enumerate(classes)]
    )
    rows = splits.stratified_split(spark, data_dir).collect()
    assert len(rows) == len(classes)
    assert Counter(row.attack_cat for row in rows if row.fold == "test") == tested


def test_tuning_subsample_is_exactly_30_percent(spark, medium_dir, flows, nothing_fits):
    sample = to_pandas_by_id(splits.tuning_subsample(spark, medium_dir))
    assert sample.index.equals(flows.index[flows.source_set == "training"])
    assert sample.chosen.sum() == 3 * len(sample) // 10
    for _, class_rows in sample.groupby("attack_cat"):
        assert set(class_rows.class_quota) == {class_rows.chosen.sum()}
        assert class_rows.chosen.sum() - 3 * len(class_rows) // 10 in (0, 1)
    assert compute_rates_by_decile(sample.chosen).between(0.2, 0.4).all()


def test_cross_validation_folds_are_shuffled(spark, medium_dir):
    folds = to_pandas_by_id(splits.stratified_folds(spark, medium_dir)).cv_fold
    assert all(
        compute_rates_by_decile(folds == fold).between(0.23, 0.44).all()
        for fold in range(3)
    )
    assert 0.28 < (folds.diff() == 0).mean() < 0.39


@pytest.mark.parametrize("normals, attacks", [(1, 1), (5, 8), (7, 4), (9, 2)])
def test_cross_validation_fold_sizes_differ_by_at_most_one(
    spark, tmp_path, normals, attacks
):
    classes = ["Normal"] * normals + ["DoS"] * attacks
    data_dir = write_tables(
        tmp_path, flows=[make_flow(i, name) for i, name in enumerate(classes)]
    )
    assignments = to_pandas_by_id(splits.stratified_folds(spark, data_dir))
    for rows in (
        assignments,
        assignments[assignments.label == 0],
        assignments[assignments.label == 1],
    ):
        sizes = [(rows.cv_fold == fold).sum() for fold in range(3)]
        assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_review_set_samples_up_to_each_class_quota(spark, awkward_dir):
    test_flows = read_flows_as_pandas(awkward_dir).query("source_set == 'testing'")
    sample = to_pandas_by_id(splits.class_quota_sample(spark, awkward_dir)).sort_values(
        "place"
    )
    assert sample.attack_cat.equals(test_flows.attack_cat[sample.index])
    assert Counter(sample.attack_cat) == Counter(test_flows.attack_cat) & Counter(
        REVIEW_QUOTAS
    )
    assert list(sample.place) == list(range(1, len(sample) + 1))
    assert list(sample.draw_no) == list(sample.groupby("attack_cat").cumcount() + 1)


def test_shuffle_is_a_permutation_uncorrelated_with_id_and_label(
    spark, medium_dir, flows
):
    test_flows = flows.query("source_set == 'testing'")
    positions = to_pandas_by_id(splits.shuffle_holdout(spark, medium_dir)).place
    assert positions.index.equals(test_flows.index)
    assert sorted(positions) == list(range(1, len(test_flows) + 1))
    assert (
        abs(positions.corr(positions.index.to_series().rank())) < 0.1
        and abs(positions.corr(test_flows.label)) < 0.1
    )
    assert (positions.diff().abs() == 1).mean() < 0.01


@pytest.mark.parametrize(
    "job",
    [
        splits.stratified_split,
        splits.tuning_subsample,
        splits.stratified_folds,
        splits.class_quota_sample,
        splits.shuffle_holdout,
    ],
)
def test_sampling_is_independent_of_row_order_and_file_layout(
    spark, small_dir, rearranged_dir, job
):
    assert sorted(job(spark, small_dir).collect()) == sorted(
        job(spark, rearranged_dir).collect()
    )
