"""The deployable detector: preprocessing, attack classifier, threshold and second-stage family classifier."""

import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from weakref import WeakValueDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.metrics import is_flagged
from flowsieve.functions.numbers import collection_literal
from flowsieve.operators import votes
from flowsieve.operators.examples import (
    Examples,
    filter_attack_flows,
    fingerprint_dataset,
)
from flowsieve.operators.forest import Forest, ForestSettings
from flowsieve.operators.ordering import with_row_number
from flowsieve.operators.preparation import Preparation
from flowsieve.operators.thresholds import DEFAULT_TAU, choose_threshold, sweep
from flowsieve.session import get_max_broadcast_bytes
from flowsieve.sources.store import Store
from flowsieve.workspace import run_concurrently, materialize

BUNDLE_NAME = "detector"
FAMILY_SETTINGS = ForestSettings(trees=100, min_split=2, min_leaf=2)
TOP_FEATURES = 15

# Published versions are immutable, so concurrent jobs share a single copy on the executors.
_detector_cache: WeakValueDictionary[tuple, "Detector"] = WeakValueDictionary()


def fit_family_forest(train_df: DataFrame, preparation: Preparation) -> Forest:
    """Fit the second-stage attack family classifier on attack flows only."""
    return Forest.fit(
        Examples.of(filter_attack_flows(train_df), preparation, "attack_cat"),
        FAMILY_SETTINGS,
    )


def rank_families(probabilities: Column | str, families: Sequence[str]) -> Column:
    """Return an array of (``family``, ``p``) structs sorted by descending probability, then by name."""

    def with_sort_key(family: Column, p: Column) -> Column:
        return F.struct(
            (-p).alias("order"),
            F.struct(family.alias("family"), p.alias("p")).alias("entry"),
        )

    entries = F.zip_with(
        collection_literal(families, "array<string>"),
        F.slice(probabilities, 1, len(families)),
        with_sort_key,
    )
    return F.sort_array(entries)["entry"]


@dataclass(frozen=True)
class Detector:
    """A trained detector. ``population`` is the fingerprint of its training set, which it must not be evaluated on."""

    preparation: Preparation
    forest: Forest
    tau: float = DEFAULT_TAU
    families: Forest | None = None
    name: str = "random forest"
    population: str | None = None

    def score(self, flows: DataFrame) -> DataFrame:
        """Score a batch or streaming DataFrame without a shuffle. Text columns must already be trimmed.

        Adds ``p_attack``, ``tau`` and ``latency_us`` (the batch's inference time divided by its size).
        With a family classifier, flagged flows also get ``family_proba`` and ``family_guess``.
        """
        tasks = (
            lambda: self.forest.groves,
            lambda: self.families and self.families.groves,
        )
        (get_attack_model, get_family_model), tau = (
            run_concurrently(self.forest.stored.sparkSession, *tasks),
            self.tau,
        )

        @F.arrow_udf("p_attack double, families array<double>, latency_us double")
        def detect(one_hot: pa.Array, scaled: pa.Array) -> pa.Array:
            start_time = time.perf_counter()
            scores = votes.mean_votes(get_attack_model(), one_hot, scaled)[:, 1].round(
                6
            )
            flagged = scores >= tau
            family_probs = pa.nulls(len(one_hot), pa.list_(pa.float64()))
            if get_family_model and flagged.any():
                flagged_probs = votes.to_list_array(
                    votes.mean_votes(
                        get_family_model(),
                        one_hot.filter(flagged),
                        scaled.filter(flagged),
                    )
                )
                family_probs = flagged_probs.take(
                    pa.array(np.cumsum(flagged) - 1, mask=~flagged)
                )
            latency_us = pa.repeat(
                (time.perf_counter() - start_time) * 1e6 / len(one_hot), len(one_hot)
            )
            fields = [pa.array(scores), family_probs, latency_us]
            return pa.StructArray.from_arrays(
                fields, ["p_attack", "families", "latency_us"]
            )

        scored = (
            self.preparation.transform(flows)
            .withColumn("detected", detect.asNondeterministic()("hot", "scaled"))
            .withColumns(
                {name: F.col("detected")[name] for name in ("p_attack", "latency_us")}
            )
            .withColumn("tau", F.lit(self.tau))
        )
        if self.families:
            ranked_families = F.when(
                is_flagged(), rank_families("detected.families", self.families.classes)
            )
            top_family = F.col("family_proba")[0]["family"]
            scored = scored.withColumn("family_proba", ranked_families).withColumn(
                "family_guess", top_family
            )
        return scored.drop("hot", "scaled", "detected")

    def ranked_features(self) -> DataFrame:
        """Rank all preprocessed features by descending importance and add the combined share of the top 15."""
        features = self.preparation.catalog().join(
            self.forest.importances(), "slot", "left"
        )
        importances = features.select("name", "pretty", "importance").fillna(0.0)
        ranked = materialize(
            with_row_number(importances, [F.desc("importance"), "name"], "place")
        )
        top_share = (
            ranked.where(F.col("place") <= TOP_FEATURES)
            .agg(F.sum("importance"))
            .scalar()
        )
        return ranked.withColumns(
            {"place": F.col("place").cast("int"), "top15_share": top_share}
        )

    def publish(self, store: Store, bundle: str = BUNDLE_NAME) -> None:
        """Save all scoring artifacts as a single bundle, replacing any previous version."""
        artifacts = {
            "preparation": self.preparation,
            "forest": self.forest,
            "families": self.families,
        }
        with store.publishing(bundle) as folder:
            run_concurrently(
                store.spark,
                *[
                    partial(artifact.save, folder / name)
                    for name, artifact in artifacts.items()
                    if artifact
                ],
            )
            (folder / "detector.json").create_json(
                {"name": self.name, "tau": self.tau, "population": self.population}
            )

    @classmethod
    def load(cls, store: Store, bundle: str = BUNDLE_NAME) -> "Detector":
        if not store.has(bundle):
            raise FileNotFoundError(
                f"No bundle '{bundle}' in {store.root.uri}. Train and publish a detector first."
            )
        folder = store.current(bundle)
        cache_key = (
            store.spark,
            (folder / "detector.json").identity(),
            get_max_broadcast_bytes(store.spark),
        )
        detector = _detector_cache.get(cache_key) or cls(
            preparation=Preparation.load(folder / "preparation"),
            forest=Forest.load(folder / "forest"),
            families=(
                Forest.load(folder / "families")
                if (folder / "families").exists()
                else None
            ),
            **(folder / "detector.json").read_json(),
        )
        return _detector_cache.setdefault(cache_key, detector)


@dataclass(frozen=True)
class Calibration:
    """A detector with the held-out training scores and threshold sweep used to select its threshold."""

    detector: Detector
    scores: DataFrame
    sweep: DataFrame
    choice: dict


def score_held_out_fold(
    train_df: DataFrame, preparation: Preparation, forest: Forest
) -> DataFrame:
    score = forest.held_out_score().alias("p_attack")
    return preparation.transform(train_df).select("id", "attack_cat", "label", score)


def fit_calibrated(
    train_df: DataFrame,
    preparation: Preparation,
    settings: ForestSettings = ForestSettings(),
    examples: Examples | None = None,
) -> Calibration:
    """Fit the attack classifier and select its threshold using only the training set.

    A separate forest produces the held-out scores, so the published forest can train on all examples.
    Pass precomputed ``examples`` for ``train_df`` to share them with another model.
    """
    examples = examples or Examples.of(train_df, preparation)

    def calibrate_threshold() -> tuple[DataFrame, DataFrame, dict]:
        holdout_forest = Forest.fit_holding_out(examples, settings)
        scores = materialize(score_held_out_fold(train_df, preparation, holdout_forest))
        holdout_forest.release()
        sweep_df = sweep(scores.withColumnRenamed("label", "y_true"))
        return scores, sweep_df, choose_threshold(sweep_df).first().asDict()

    (scores, sweep_df, choice), forest, fingerprint = run_concurrently(
        train_df.sparkSession,
        calibrate_threshold,
        lambda: Forest.fit(examples, settings),
        lambda: fingerprint_dataset(train_df),
    )
    return Calibration(
        Detector(preparation, forest, choice["tau"], population=fingerprint),
        scores,
        sweep_df,
        choice,
    )


def fit_two_stage_detector(
    train_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> Detector:
    """Fit a calibrated detector and its family classifier with shared preprocessing."""
    preparation = Preparation.fit(train_df)
    calibration, family_forest = run_concurrently(
        train_df.sparkSession,
        lambda: fit_calibrated(train_df, preparation, settings),
        lambda: fit_family_forest(train_df, preparation),
    )
    return replace(calibration.detector, families=family_forest)


def load_if_fitted_on(
    train_df: DataFrame, store: Store, bundle: str = BUNDLE_NAME
) -> Detector | None:
    """Return the published detector if it exists and was trained on exactly ``train_df``, otherwise None."""
    detector = Detector.load(store, bundle) if store.has(bundle) else None
    return (
        detector
        if detector and detector.population == fingerprint_dataset(train_df)
        else None
    )
