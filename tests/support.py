"""Helpers for building small test tables and comparing results."""

import csv
import json
import math
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from flowsieve.schema import NUMERIC_FEATURES, TABLE_SCHEMAS, TEXT_FEATURES
from flowsieve.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from flowsieve.sources.store import Store

# Force small tables through the large-table code paths: disable broadcasts and allow only tiny sorts.
NO_BROADCAST_SMALL_TASKS_CONF = {
    BROADCAST_BYTES_KEY: "0",
    TASK_ROWS_KEY: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def features(**changes) -> dict:
    return (
        dict.fromkeys(NUMERIC_FEATURES, 1.0)
        | {"proto": "tcp", "service": "-", "state": "FIN"}
        | changes
    )


def make_flow(flow_id: int, attack_cat: str = "Normal", **changes) -> dict:
    label = int(attack_cat.strip() != "Normal")
    metadata = {
        "id": flow_id,
        "sensor_id": 1,
        "source_set": "training",
        "attack_cat": attack_cat,
        "label": label,
    }
    return metadata | features(**changes)


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_flows_as_pandas(data_dir: str) -> pd.DataFrame:
    """Read flows indexed by id, trimming text columns and replacing non-finite values with NaN."""
    flows = pd.read_parquet(f"{data_dir}/flows.parquet").set_index("id").sort_index()
    for name in (*TEXT_FEATURES, "attack_cat"):
        flows[name] = flows[name].str.strip()
    return flows.assign(
        **{
            name: flows[name].where(np.isfinite(flows[name]))
            for name in NUMERIC_FEATURES
        }
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def _values_match(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that rows match in any order, allowing for floating-point rounding error."""

    def sort_key(row) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [
            f"{value + 0:.6e}" for value in row if isinstance(value, float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _values_match(
            list(actual_row), list(expected_row)
        ), f"\n{tuple(actual_row)}\n{tuple(expected_row)}"


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC by brute force over all positive/negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def f1_score(labels, predictions) -> float:
    labels = np.asarray(labels, dtype=bool)
    predictions = np.asarray(predictions, dtype=bool)
    return 2 * (labels & predictions).sum() / (labels.sum() + predictions.sum())


def list_published_files(store: Store, name: str, pattern: str) -> list[Path]:
    return sorted(Path(store.current(name).uri).glob(pattern))


def published_csv(store: Store, name: str) -> list[dict]:
    (path,) = list_published_files(store, name, "part-*.csv")
    return list(csv.DictReader(path.read_text(encoding="utf-8").split("\n")))


def published_json(store: Store, name: str) -> list[dict]:
    files = list_published_files(store, name, "part-*.json")
    return [
        json.loads(line)
        for path in files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def effort(spark):
    """Yield a counter that is populated on exit with the input rows and shuffle write bytes of the block's stages."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )


@contextmanager
def side_by_side(request, parameter: str, run: Callable):
    """Submit ``run`` for each ``parameter`` value of the selected tests using this fixture; yield futures by value.

    On small tables a job mostly waits on short sequential stages, so running several concurrently saves time.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        values = dict.fromkeys(test.callspec.params[parameter] for test in tests)
        yield {value: pool.submit(run, value) for value in values}
    finally:
        pool.shutdown(cancel_futures=True)
