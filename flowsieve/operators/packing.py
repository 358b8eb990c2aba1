"""Tree serialization: one row per tree, with its node table stored as a compressed Arrow IPC stream.

A large forest has millions of nodes. This format lets Spark write, copy and fetch them without per-node overhead.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TREE_SCHEMA = "tree int, left_out int, count bigint, nodes binary"
GAIN_SCHEMA = "tree int, slot int, gain double"
CODEC = "zstd"


def serialize_tree(nodes: pa.Table) -> pa.Table:
    """Serialize one tree's nodes into a single ``TREE_SCHEMA`` row."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=CODEC, use_threads=False)
    with pa.ipc.new_stream(sink, nodes.schema, options=options) as writer:
        writer.write_table(nodes)
    columns = {"count": [len(nodes)], "nodes": [sink.getvalue().to_pybytes()]}
    return pa.table({name: nodes[name][:1] for name in ("tree", "left_out")} | columns)


def unpack(trees: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize trees into record batches of nodes."""
    for batch in trees:
        for payload in batch["nodes"]:
            yield from pa.ipc.open_stream(
                payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
            )


def gains(min_split: int, trees: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the weighted gain per serialized tree and feature slot, over splits with at least ``min_split`` rows."""
    for nodes in unpack(trees):
        splits = nodes.filter(
            (nodes["left"].to_numpy() >= 0) & (nodes["rows"].to_numpy() >= min_split)
        )
        if len(splits):
            weights = (
                splits["weights"]
                .flatten()
                .to_numpy()
                .reshape(len(splits), -1)
                .sum(axis=1)
            )
            slots, inverse = np.unique(
                splits["feature"].to_numpy(), return_inverse=True
            )
            slot_gains = np.bincount(inverse, splits["gain"].to_numpy() * weights)
            yield pa.record_batch(
                {
                    "tree": splits["tree"][: len(slots)],
                    "slot": slots,
                    "gain": slot_gains,
                }
            )
