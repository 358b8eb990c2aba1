"""End-to-end pipeline from raw capture files to alerts. Stages exchange data through published outputs."""

import logging
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import replace
from graphlib import TopologicalSorter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.metrics import is_flagged
from flowsieve.operators import security
from flowsieve.operators.comparison import RECONCILE_TOLERANCE
from flowsieve.operators.detector import Detector
from flowsieve.operators.events import enrich
from flowsieve.operators.forest import Forest, ForestSettings
from flowsieve.operators.preparation import Preparation
from flowsieve.operators.sampling import split_train_test, with_fold
from flowsieve.plans import training
from flowsieve.plans.evaluation import publish_security_report
from flowsieve.plans.features import publish_preparation
from flowsieve.plans.ingest import ingest_capture_files
from flowsieve.plans.profiling import publish_profile
from flowsieve.schema import TEXT_FEATURES
from flowsieve.session import configure_codegen
from flowsieve.sources.captures import to_corpus, read_captured_flows
from flowsieve.sources.store import Store
from flowsieve.sources.tables import read_policy, table_location
from flowsieve.workspace import create_small_dataframe

log = logging.getLogger(__name__)

# Maps each stage to its upstream dependencies.
STAGES = {
    "ingest": (),
    "profile": ("ingest",),
    "split": ("ingest",),
    "baseline": ("split",),
    "champion": ("split",),
    "families": ("split",),
    "evaluate": ("baseline", "champion"),
    "alerts": ("champion", "families"),
    "verify": ("champion",),
}
INPUT_TABLES = {"ingest": "capture_lines", "alerts": "response_policy"}


class FullRun:
    """Pipeline with one method per stage. Each stage reads only input tables and published upstream outputs."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        configure_codegen(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.store = Store(spark, out_dir)

    def ingest(self) -> None:
        ingest_capture_files(self.spark, self.data_dir, self.store.root.uri)

    def profile(self) -> None:
        publish_profile(self._flows(), self.store)

    def split(self) -> None:
        folds = self.store.write_table("folds", with_fold(self._flows()), ["fold"])
        publish_preparation(split_train_test(folds)[0], self.store)

    def baseline(self) -> None:
        training.publish_baseline(self._folds(), self._preparation(), self.store)

    def champion(self) -> None:
        training.publish_champion(
            self._folds(), self._preparation(), ForestSettings(), self.store
        )

    def families(self) -> None:
        training.publish_family_model(
            *split_train_test(self._folds()), self._preparation(), self.store
        )

    def evaluate(self) -> None:
        """Compare the champion with the baseline and report its recall per attack family."""
        training.publish_comparison(self.store)
        scores = self.store.read_table("champion_scores")
        predictions = scores.selectExpr(
            "1L AS run_id", "label AS y_true", "attack_cat", "p_attack"
        )
        runs = create_small_dataframe(
            self.spark, [(1, self._tau())], "run_id bigint, tau double"
        )
        publish_security_report(
            security.tally(predictions, F.broadcast(runs)), self.store
        )

    def alerts(self) -> None:
        """Bundle the champion with the family model, score the test fold and publish ``alerts``."""
        family_model = Forest.load(self.store.current("family_model") / "forest")
        detector = replace(Detector.load(self.store), families=family_model)
        detector.publish(self.store)
        flagged = detector.score(
            self._test_fold().withColumnRenamed("attack_cat", "truth")
        ).where(is_flagged())
        alerts = enrich(flagged, read_policy(self.spark, self.data_dir)).select(
            *("id", "file_name", "line_no", *TEXT_FEATURES, "p_attack", "tau"),
            *("family", "severity", "action", "truth", "outcome", "family_match"),
        )
        self.store.write_table("alerts", alerts)

    def verify(self) -> None:
        """Rescore the test fold with the saved bundle and raise if it does not reproduce the saved metrics."""
        saved = self.store.read_document("champion_metrics")["calibrated"]
        recomputed = training.build_metrics_record(
            Detector.load(self.store).score(self._test_fold())
        )

        def is_close(expected, actual) -> bool:
            return (
                expected == actual
                if None in (expected, actual)
                else abs(expected - actual) <= RECONCILE_TOLERANCE
            )

        if mismatched := [
            name for name in saved if not is_close(saved[name], recomputed.get(name))
        ]:
            raise ValueError(
                f"The saved champion does not reproduce its metrics: {', '.join(mismatched)}."
            )

    def run_stage(self, stage: str) -> None:
        if stage not in STAGES:
            raise ValueError(
                f"Unknown stage '{stage}'. The stages are {', '.join(STAGES)}."
            )
        inputs = self._inputs(stage)
        getattr(self, stage)()
        self.store.write_document(f"finished/{stage}", inputs)

    def is_current(self, stage: str) -> bool:
        """Return whether the stage has completed and its inputs are unchanged since that run."""
        marker = f"finished/{stage}"
        return self.store.has(marker) and self.store.read_document(
            marker
        ) == self._inputs(stage)

    def resume(self) -> None:
        """Run each incomplete or stale stage as soon as its dependencies have completed.

        After a failure, no new stages start, but running stages are allowed to finish.
        """
        sorter, running = TopologicalSorter(STAGES), {}
        sorter.prepare()
        with ThreadPoolExecutor(len(STAGES)) as pool:
            while sorter.is_active():
                for stage in sorter.get_ready():
                    running[
                        pool.submit(
                            inheritable_thread_target(self.spark)(self._catch_up), stage
                        )
                    ] = stage
                for future in wait(running, return_when=FIRST_COMPLETED).done:
                    future.result()
                    sorter.done(running.pop(future))

    def summary(self) -> DataFrame:
        """Return per-class counts of flows, test flows, test flows flagged by each model, and family matches."""
        flows = self._folds().selectExpr(
            "attack_cat", "true AS flows", "fold = 'test' AS test_flows"
        )
        baseline = self.store.read_table("baseline_scores").selectExpr(
            "attack_cat", "fold = 'test' AND pred = 1 AS baseline_flagged"
        )
        champion = self.store.read_table("alerts").selectExpr(
            "truth AS attack_cat",
            "true AS champion_flagged",
            "family_match AS family_matched",
        )
        flags = flows.unionByName(baseline, allowMissingColumns=True).unionByName(
            champion, allowMissingColumns=True
        )
        counts = flags.groupBy("attack_cat").agg(
            *[F.count_if(name).alias(name) for name in flags.columns[1:]]
        )
        return counts.withColumn("tau", F.lit(self._tau()))

    def _catch_up(self, stage: str) -> None:
        if not self.is_current(stage):
            log.info("Running %s", stage)
            self.run_stage(stage)

    def _inputs(self, stage: str) -> dict[str, str | None]:
        """Return the latest version of each upstream stage and the file fingerprint of the input table, if any."""
        markers = {
            upstream: next(self.store.versions(f"finished/{upstream}"), None)
            for upstream in STAGES[stage]
        }
        inputs = {
            upstream: marker and marker.name for upstream, marker in markers.items()
        }
        if table := INPUT_TABLES.get(stage):
            inputs[table] = table_location(self.spark, self.data_dir, table).identity()
        return inputs

    def _flows(self) -> DataFrame:
        return to_corpus(read_captured_flows(self.store))

    def _folds(self) -> DataFrame:
        return self.store.read_table("folds")

    def _test_fold(self) -> DataFrame:
        return split_train_test(self._folds())[1]

    def _preparation(self) -> Preparation:
        return Preparation.load(self.store.current("preparation"))

    def _tau(self) -> float:
        return self.store.read_document("champion_metrics")["threshold"]["tau"]


def full_run_from_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: ingest captures, profile, split, train three models, evaluate and generate alerts.

    Pass the ``out_dir`` of an interrupted run to resume it and skip completed stages. If an input
    table has changed or a stage was rerun individually, all downstream stages are rerun.
    """
    pipeline = FullRun(spark, data_dir, out_dir)
    pipeline.resume()
    return pipeline.summary()
