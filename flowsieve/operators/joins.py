"""Lookup joins against tables with one row per key, with support for large tables and skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from flowsieve.session import get_max_broadcast_bytes, get_shuffle_partitions
from flowsieve.workspace import materialize

HOT_KEYS_PER_PARTITION = 4
WORD_BYTES = 8
VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

# Bloom filter sizing: bits set per key and minimum number of words.
BLOOM_NUM_HASHES = 4
FEWEST_FILTER_WORDS = 1024


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the number of bytes a value occupies in a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + WORD_BYTES
    if isinstance(data_type, ArrayType):
        element_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return F.coalesce(element_bytes, F.lit(0)) + WORD_BYTES
    if isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        return _estimate_size_bytes(
            F.map_keys(value), keys_type
        ) + _estimate_size_bytes(F.map_values(value), values_type)
    if isinstance(data_type, StructType):
        variable_fields = [
            field
            for field in data_type
            if isinstance(field.dataType, VARIABLE_WIDTH_TYPES)
        ]
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in variable_fields
            ),
            WORD_BYTES * (len(data_type) + 1),
        )
    return WORD_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the broadcast limit. This evaluates ``df``."""
    size_bytes = df.agg(
        F.sum(F.lit(_estimate_size_bytes(F.struct("*"), df.schema)))
    ).first()[0]
    return (size_bytes or 0) <= get_max_broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], weight: Column | int = 1, at_least: int = 1
) -> Column:
    """Build a predicate matching the most frequent keys in ``df``, counting each row ``weight`` times.

    The number of hot keys is capped at a fixed multiple of the shuffle partition count, so they are few
    enough to broadcast and every other key fills only a fraction of an average partition. If no key's count
    reaches ``at_least``, the predicate is a constant false and Spark skips the scan for hot rows.
    """
    max_hot_keys = HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    hash_expr = f"xxhash64({', '.join(keys)})"
    counts_df = df.groupBy(F.expr(hash_expr).alias("fingerprint")).agg(
        F.sum(F.lit(weight)).alias("count")
    )
    hot_keys_df = (
        counts_df.where(F.col("count") >= at_least)
        .orderBy(F.desc("count"))
        .limit(max_hot_keys)
    )
    hot_hashes = [f"{row.fingerprint}L" for row in hot_keys_df.collect()]
    return (
        F.expr(f"{hash_expr} IN ({', '.join(hot_hashes)})")
        if hot_hashes
        else F.lit(False)
    )


def build_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of the keys in ``lookup_df`` and the condition for joining ``df`` to it.

    Each key sets a few bits in a single word, and the filter is sized to the broadcast limit. A row whose
    key is in ``lookup_df`` matches exactly one word. False positives are rare until the filter saturates.
    """
    num_words = max(
        get_max_broadcast_bytes(lookup_df.sparkSession) // (3 * WORD_BYTES),
        FEWEST_FILTER_WORDS,
    )

    def get_word_and_mask(source_df: DataFrame) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*[source_df[key] for key in keys])
        probes = (
            F.call_function("shiftleft", F.expr("1L"), F.hash(key_hash, F.lit(i)))
            for i in range(BLOOM_NUM_HASHES)
        )
        return F.pmod(key_hash, F.lit(num_words)), reduce(Column.bitwiseOR, probes)

    word, mask = get_word_and_mask(lookup_df)
    bloom_df = materialize(
        lookup_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    word, mask = get_word_and_mask(df)
    return F.broadcast(bloom_df), (word == bloom_df["_word"]) & (
        mask.bitwiseAND(bloom_df["_bits"]) == mask
    )


def skew_join(
    is_hot_key: Column, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join using a broadcast join for hot keys, so that only the remaining rows are shuffled."""
    hot_joined_df = df.where(is_hot_key).join(
        F.broadcast(lookup_df.where(is_hot_key)), list(keys), "left"
    )
    return hot_joined_df.unionByName(
        df.where(~is_hot_key).join(lookup_df, list(keys), "left")
    )


def salted_skew_join(
    is_hot_key: Column, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join with salting to avoid skew, reading ``df`` only once as streaming requires.

    Hot keys are resolved by a broadcast join. In the shuffle join for the remaining keys, hot rows are
    salted across all partitions and match nothing. The same applies to rows whose key is null or is
    rejected by the lookup table's Bloom filter (see ``build_bloom_filter``).
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    # Derive the lookup table's salt from its key, since Spark would not partition by a constant salt.
    entries_df = lookup_df.select(
        *keys, F.struct(*value_cols).alias("_entry"), F.xxhash64(*keys).alias("_salt")
    )
    hot_entries_df = entries_df.where(is_hot_key).select(
        *keys, F.col("_entry").alias("_early")
    )
    is_resolved = reduce(or_, map(F.isnull, [*keys, "_bits"]), is_hot_key)
    salt = F.when(is_resolved, F.xxhash64(*df.columns)).otherwise(F.xxhash64(*keys))
    probed_df = df.join(*build_bloom_filter(df, lookup_df, keys), "left")
    salted_df = probed_df.join(
        F.broadcast(hot_entries_df), list(keys), "left"
    ).withColumn("_salt", salt)
    joined_df = salted_df.join(entries_df, [*keys, "_salt"], "left")
    return joined_df.select(
        *df.columns,
        *[F.coalesce("_early", "_entry")[name].alias(name) for name in value_cols],
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    small: bool | None = None,
    frequency_col: str | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have at most one row per key.

    A small lookup table is broadcast in full; for a large one, only the hot keys are broadcast.
    Pass ``small`` to skip the size check if the result is already known. Streaming keys cannot be counted in
    advance, so for a streaming ``df``, ``frequency_col`` names the lookup column holding each key's frequency.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df) if small is None else small:
        return df.join(F.broadcast(lookup_df), keys, "left")
    if df.isStreaming:
        return salted_skew_join(
            build_hot_key_predicate(lookup_df, keys, F.col(frequency_col)),
            df,
            lookup_df,
            keys,
        )
    return skew_join(build_hot_key_predicate(df, keys, at_least=2), df, lookup_df, keys)


def bloom_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a ``lookup_join`` for wide rows with few matches. Rows rejected by the Bloom filter are not shuffled."""
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, keys, small=True)
    bloom_df, might_contain = build_bloom_filter(df, lookup_df, keys)
    candidates_df = lookup_join(
        df.join(bloom_df, might_contain, "left_semi"), lookup_df, keys, small=False
    )
    return candidates_df.unionByName(
        df.join(bloom_df, might_contain, "left_anti"), allowMissingColumns=True
    )
