"""Utilities for shared temporary storage, checkpointing and size-limited collection to the driver."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve.session import is_local
from flowsieve.sources.files import Location

MAX_SUMMARY_ROWS = 100_000


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="flowsieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/flowsieve/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but write Parquet for compression and column pruning on later reads."""
    staging_dir = create_temp_path(df.sparkSession, prefix)
    df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


def _pack_arrays(values: dict) -> tuple[bytearray, dict, dict]:
    """Pack a dictionary's arrays into one buffer. Return the buffer, its layout and the non-array entries."""
    buffer, layout = bytearray(), {}
    for key, array in values.items():
        if isinstance(array, np.ndarray):
            layout[key] = (array.shape, array.dtype, len(buffer))
            buffer += array.tobytes() + bytes(-array.nbytes % 8)
    return (
        buffer,
        layout,
        {key: value for key, value in values.items() if key not in layout},
    )


def _memory_map_arrays(path: str, layout: dict, scalars: dict) -> dict:
    buffer = np.memmap(path, mode="r")
    return scalars | {
        key: np.ndarray(shape, dtype, buffer, offset)
        for key, (shape, dtype, offset) in layout.items()
    }


def broadcast_via_disk(spark: SparkSession, values: dict) -> Callable[[], dict]:
    """Distribute a dictionary of arrays to executors as a file, and return a loader that memory-maps it.

    Unlike a broadcast variable, the arrays use no private worker memory: workers share the OS page cache.
    If the shared directory is mounted, tasks map the file in place and nothing is copied.
    """
    (buffer, layout, scalars), file_name = (
        _pack_arrays(values),
        f"{uuid.uuid4().hex}.bin",
    )
    file = Location(spark, create_temp_path(spark, "arrays")) / file_name
    file.create(buffer)
    if not (path := file.mounted_path()):
        spark.sparkContext.addFile(file.qualified_uri())
    return lambda: _memory_map_arrays(
        path or SparkFiles.get(file_name), layout, scalars
    )


def broadcast_groups_via_disk(
    groups: GroupedData, build_arrays: Callable[[pa.Table], dict], mounted_dir: str
) -> list[Callable[[], dict]]:
    """Like ``broadcast_via_disk``, but tasks write each group's ``build_arrays`` result directly to ``mounted_dir``."""

    def write_group(group: pa.Table) -> pa.Table:
        # Each task attempt writes its own file, and only fully written files are returned to the driver.
        (buffer, layout, scalars), file = _pack_arrays(build_arrays(group)), Path(
            mounted_dir, f"{uuid.uuid4().hex}.bin"
        )
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(buffer)
        return pa.table({"written": [pickle.dumps((str(file), layout, scalars))]})

    metadata_rows = groups.applyInArrow(write_group, "written binary").collect()
    return [
        partial(_memory_map_arrays, *pickle.loads(row.written)) for row in metadata_rows
    ]


def collect_bounded(
    summary: DataFrame, description: str, limit: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a small summary to the driver, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = summary.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return rows


def round_double_columns(df: DataFrame, decimals: int | None) -> DataFrame:
    """Round every double column, or return ``df`` unchanged if ``decimals`` is None."""
    if decimals is None:
        return df
    return df.withColumns(
        {
            name: F.round(name, decimals)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def records(
    summary: DataFrame, description: str, decimals: int | None = None
) -> list[dict]:
    """Collect a small summary as plain dictionaries for a JSON report."""
    return [
        row.asDict(recursive=True)
        for row in collect_bounded(round_double_columns(summary, decimals), description)
    ]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Submit independent steps to the cluster concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
