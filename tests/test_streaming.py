"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import os
import random
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from flowsieve.streaming import monitors
from flowsieve.streaming.run import Intake
from tests.support import to_arrow_table, features, settings


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class MicroBatchSource:
    """File source that writes a table's shuffled rows to a data directory in three batches."""

    def __init__(self, source_dir: str, data_dir: Path, table: str):
        self.data_dir = str(data_dir)
        self.directory = data_dir / f"{table}.parquet"
        self.directory.mkdir()
        for name in ("flows", "response_policy"):
            pq.write_table(
                pq.read_table(f"{source_dir}/{name}.parquet"),
                data_dir / f"{name}.parquet",
            )
        self.rows = pq.read_table(f"{source_dir}/{table}.parquet")
        self.order = random.Random(3).sample(range(len(self.rows)), len(self.rows))

    def deliver(self, *batch_ids: int) -> None:
        for batch_id in batch_ids:
            pq.write_table(
                self.rows.take(self.order[batch_id::3]),
                self.directory / f"{batch_id}.parquet",
            )


def test_interrupted_job_writes_complete_messages_exactly_once_after_restart(
    spark, awkward_dir, tmp_path, out_dir
):
    source = MicroBatchSource(awkward_dir, tmp_path, "detector_events")
    source.deliver(0, 1, 2)
    monitors.stream_alert_log(
        spark,
        source.data_dir,
        out_dir,
        Intake(max_files=1, interval="1 second", stop_after=2),
    )
    assert not spark.streams.active
    messages = [
        row.message
        for row in monitors.stream_alert_log(spark, source.data_dir, out_dir).collect()
    ]
    log_text = "".join(
        row.value
        for row in spark.read.text(f"{out_dir}/alert_log", wholetext=True).collect()
    )
    assert sorted(log_text.rstrip("\n").replace("\n[", "\0[").split("\0")) == sorted(
        messages
    )


def test_counts_very_late_events_but_drops_late_duplicates(spark, tmp_path, out_dir):
    def make_event(event_id: int, day_offset: int) -> dict:
        return {
            "event_id": event_id,
            "sensor_id": 1,
            "ts": datetime(2025, 5, 1 + day_offset),
            "p_attack": 1.0,
            "tau": 0.5,
        }

    (tmp_path / "detector_events.parquet").mkdir()
    for batch_id, events in enumerate(
        [
            [make_event(1, 10), make_event(1, 10)],
            [make_event(1, 10), make_event(2, 9), make_event(3, 0)],
        ]
    ):
        pq.write_table(
            to_arrow_table("detector_events", events),
            tmp_path / f"detector_events.parquet/{batch_id}.parquet",
        )
        counters_df = monitors.stream_counters(spark, str(tmp_path), out_dir)
    assert counters_df.first().total == 3
