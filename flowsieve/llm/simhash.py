"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

Identical fingerprints are deduplicated first. Two fingerprints within Hamming distance ``k`` agree on at
least one of ``k + 1`` disjoint sets of bits, so the fingerprints are inserted into ``k + 1`` tries, each
using one set as its prefix. The subtrie under each prefix can then be self-joined in its own task without
missing any pair. Oversized subtries are partitioned recursively on their remaining bits.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.components import connected_components, union_sets
from flowsieve.llm.frames import annotate, unique_column_name
from flowsieve.llm.texts import BLOCK_BYTES
from flowsieve.operators.joins import lookup_join, bloom_lookup_join
from flowsieve.workspace import materialize

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Very long texts are split into words one chunk at a time.
CHUNK_PATTERN = re.compile(rb"(?s).{1,%d}\S*" % BLOCK_BYTES)

# Limits on the fingerprints per subtrie and on the node pairs expanded per step.
MAX_TRIE_SIZE = 1 << 17
MAX_FRONTIER_SIZE = 1 << 14


def _count_bit_votes(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Return the count of ones minus the count of zeros at each bit of the shingles' XXH64 hashes."""
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    return 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS).sum(
        axis=0, dtype=np.int32
    ) - len(hashes)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed long: the bits set in more than half of its shingle hashes."""
    chunk_votes, words = [], []
    for chunk in CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= shingle_words:
            chunk_votes.append(_count_bit_votes(words, shingle_words))
            words = words[len(words) - shingle_words + 1 :]
    votes = sum(chunk_votes) if chunk_votes else _count_bit_votes(words, len(words))
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column, computed after lowercasing A-Z and splitting on ASCII whitespace.

    A text shorter than one shingle is treated as a single shingle. A text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        }

    return annotate(docs, fingerprint_batch, "fingerprint long")


def trie_join(
    keys: np.ndarray, bounds: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all keys in the same trie within Hamming distance ``budget``.

    Each trie is a run of distinct, ascending keys between consecutive ``bounds``, so a node is an index
    range. Node pairs are traversed together, one bit per step. Taking different branches adds one to
    the distance, and a pair is pruned once its distance exceeds ``budget``.
    """
    zero_counts_by_bit = {}
    start, stop = bounds[:-1], bounds[1:]
    stack = [
        (
            FINGERPRINT_BITS - 1,
            np.array([start, stop, start, stop, 0 * start], np.int32)[
                :, stop - start > 1
            ],
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        if bit not in zero_counts_by_bit:
            zero_counts_by_bit[bit] = np.concatenate(
                [[0], np.cumsum((keys >> bit) & 1 == 0)]
            ).astype(np.int32)
        zeros, (a, a_stop, b, b_stop, distance) = zero_counts_by_bit[bit], pairs
        a_split = a + zeros[a_stop] - zeros[a]
        b_split = b + zeros[b_stop] - zeros[b]
        branches = [
            [a, a_split, b, b_split, distance],
            [a_split, a_stop, b_split, b_stop, distance],
            [a, a_split, b_split, b_stop, distance + 1],
            [a_split, a_stop, b, b_split, distance + 1],
        ]
        a, a_stop, b, b_stop, distance = pairs = np.concatenate(branches, axis=1)
        is_valid = (distance <= budget) & (a < a_stop) & (b < b_stop) & (a <= b)

        # When both nodes hold a single key, compare the keys directly instead of descending further.
        is_leaf_pair = (a_stop - a == 1) & (b_stop - b == 1)
        a = a[is_valid & is_leaf_pair]
        b = b[is_valid & is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= budget)
        yield a[is_match], b[is_match]

        pairs = pairs[:, is_valid & ~is_leaf_pair]
        stack += [
            (bit - 1, pairs[:, i : i + MAX_FRONTIER_SIZE])
            for i in range(0, pairs.shape[1], MAX_FRONTIER_SIZE)
        ]


def _regroup_subtries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted (trie, path, fingerprint) rows into the fingerprints and bounds of complete subtries."""
    rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([rows, [column.to_numpy() for column in batch.columns]])
        starts = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        if len(starts):
            yield rows[2, : starts[-1]], np.concatenate([[0], starts])
            rows = rows[:, starts[-1] :]
    yield rows[2], np.array([0, rows.shape[1]])


def _find_spanning_edges(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join each subtrie and yield a spanning forest: at most one edge per fingerprint, preserving connectivity."""
    for fingerprints, bounds in _regroup_subtries(batches):
        roots = np.arange(len(fingerprints))
        # Flip the sign bit to convert Spark's signed sort order to unsigned order.
        for a, b in trie_join(
            fingerprints.view(np.uint64) ^ (1 << FINGERPRINT_BITS - 1), bounds, budget
        ):
            union_sets(roots, a, b)
        non_root = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {"a": fingerprints[non_root], "b": fingerprints[roots[non_root]]}
        )


def _extend_prefix_masks(prefix_mask: int, n_parts: int) -> list[int]:
    """Return signed bit masks that each extend ``prefix_mask`` with one of ``n_parts`` disjoint sets of unused bits."""
    unused_bits = [
        bit
        for bit in (
            -1 << FINGERPRINT_BITS - 1,
            *(1 << i for i in range(FINGERPRINT_BITS - 1)),
        )
        if not prefix_mask & bit
    ]
    return [prefix_mask | sum(unused_bits[part::n_parts]) for part in range(n_parts)]


def partition_into_subtries(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    trie_size: int = MAX_TRIE_SIZE,
) -> DataFrame:
    """Assign distinct fingerprints to subtries (``trie``, ``path``) of at most ``trie_size`` rows.

    Any two fingerprints within ``max_distance`` share at least one subtrie.
    """
    if not 0 <= max_distance < trie_size.bit_length():
        raise ValueError(
            "max_distance must not be negative, and trie_size must be at least 2 ** max_distance."
        )
    n_parts = max_distance + 1
    df, prefix_masks, completed = (
        fingerprints.select(F.lit(0).cast("long").alias("trie"), "fingerprint"),
        {0: 0},
        [],
    )
    while True:
        prefix_masks = {
            trie * n_parts + part: extended_mask
            for trie, mask in prefix_masks.items()
            for part, extended_mask in enumerate(_extend_prefix_masks(mask, n_parts), 1)
        }
        mask_map = F.expr(
            f"map({', '.join(f'{trie}L, {mask}L' for trie, mask in prefix_masks.items())})"
        )
        children = F.sequence(
            F.col("trie") * n_parts + 1, F.col("trie") * n_parts + n_parts
        )
        path = F.col("fingerprint").bitwiseAND(mask_map[F.col("trie")])
        df = df.withColumn("trie", F.explode(children)).select(
            "trie", path.alias("path"), "fingerprint"
        )
        oversized = materialize(
            df.groupBy("trie", "path").count().where(F.col("count") > trie_size)
        )
        if not oversized.count():
            return reduce(DataFrame.unionByName, completed, df)
        prefix_masks = {
            row.trie: prefix_masks[row.trie]
            for row in oversized.select("trie").distinct().collect()
        }
        with_counts = materialize(lookup_join(df, oversized, ["trie", "path"]))
        completed.append(with_counts.where(F.col("count").isNull()).drop("count"))
        df = with_counts.where(F.col("count").isNotNull())


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    trie_size: int = MAX_TRIE_SIZE,
) -> DataFrame:
    """Return each distinct ``fingerprint`` that has a near duplicate, with the ``root`` of its connected component."""
    subtries = partition_into_subtries(
        fingerprints, max_distance, trie_size
    ).repartition("trie", "path")
    subtries = subtries.sortWithinPartitions("trie", "path", "fingerprint")
    edges = subtries.mapInArrow(
        partial(_find_spanning_edges, max_distance), "a long, b long"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _member_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null IDs and sorts by ID, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("nameless"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, trie_size: int
) -> DataFrame:
    """Return each row's ``member`` key and ``fingerprint``, with its group's ``first`` member and ``size``."""
    members = with_fingerprints(
        docs.select(_member_key().alias("member"), "text"), shingle_words
    )
    members = materialize(members.drop("text"))
    fingerprints = members.groupBy("fingerprint").agg(
        F.min("member").alias("first"), F.count("*").alias("size")
    )
    fingerprints = materialize(fingerprints)
    roots = cluster_fingerprints(fingerprints, max_distance, trie_size)

    # Most documents have no duplicates, so they can be left out of the lookup table that is joined back.
    duplicates = fingerprints.join(roots, "fingerprint", "left").where(
        "root IS NOT NULL OR size > 1"
    )
    duplicates = materialize(
        duplicates.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    totals = materialize(
        duplicates.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("size").alias("size")
        )
    )
    groups = materialize(
        lookup_join(duplicates.select("fingerprint", "root"), totals, ["root"]).drop(
            "root"
        )
    )
    singleton_defaults = {
        "first": F.coalesce("first", "member"),
        "size": F.coalesce("size", F.lit(1)),
    }
    return lookup_join(members, groups, ["fingerprint"]).withColumns(singleton_defaults)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    trie_size: int = MAX_TRIE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long), ``component_id`` and ``component_size`` for every row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. The ID of a
    connected component is its smallest ``doc_id`` (null only if all its IDs are null). Null and empty
    texts have fingerprint 0, so they form one component. Duplicate input rows are preserved.
    Texts are read once and never shuffled. ``trie_size`` affects only the plan, never the result.
    """
    members = _assign_groups(docs, shingle_words, max_distance, trie_size)
    return members.selectExpr(
        "member.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "size AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    trie_size: int = MAX_TRIE_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls sorted last. Ties are broken by a hash of
    the text. Among rows with the same ID and text, an arbitrary one is kept.
    """
    duplicates = _assign_groups(docs, shingle_words, max_distance, trie_size).where(
        "size > 1"
    )
    member_counts = duplicates.groupBy(
        "member", (F.col("member") == F.col("first")).alias("stays")
    ).count()
    member_col = unique_column_name(docs, "member")
    keep_col = unique_column_name(docs, "stays")
    keep_flags = materialize(
        member_counts.where("NOT stays OR count > 1")
        .select("member", "stays")
        .toDF(member_col, keep_col)
    )

    flagged = bloom_lookup_join(
        docs.withColumn(member_col, _member_key()), keep_flags, [member_col]
    )
    deduplicated = flagged.where(F.col(keep_col).isNull())
    if keep_flags.where(keep_col).count():
        deduplicated = deduplicated.union(
            flagged.where(keep_col).dropDuplicates([member_col])
        )
    return deduplicated.drop(member_col, keep_col)
