"""Mix sources to target weights by upsampling small sources and downsampling large ones."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.frames import unique_column_name
from flowsieve.operators.joins import lookup_join
from flowsieve.operators.ordering import with_row_number
from flowsieve.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a sequence cycled over the sources in code point order (nulls last), or a
    mapping from source name to weight, where unlisted sources default to 0. The total target is ``budget``
    times the corpus word count, and each source is capped at ``max_repeats`` times its own word count.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (5, 2, 1)
    budget: float = 1.5
    max_repeats: float = 2.0
    seed: int = 42

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _with_weights(
    sources_df: DataFrame, weights: Sequence[float] | Mapping
) -> DataFrame:
    if isinstance(weights, Mapping):
        map_args = [
            F.lit(item)
            for source, weight in weights.items()
            if source is not None
            for item in (source, float(weight))
        ]
        mapped_weight = F.create_map(*map_args).cast("map<string,double>")[
            F.col("source")
        ]
        weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(mapped_weight)
        return sources_df.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in weights])
    ranked_df = with_row_number(sources_df, [F.asc_nulls_last("source")], "place")
    return ranked_df.withColumn(
        "weight", weight_array[(F.col("place") - 1) % len(weights)]
    ).drop("place")


def compute_source_rates(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` in words, ``weight`` and sampling ``rate``.

    The budget is allocated in proportion to weight. Any excess over a source's cap is redistributed to the
    others until none exceeds its cap. A source with no words has rate 0. The number of sources is unbounded.
    """
    sizes_df = materialize(
        docs.groupBy("source").agg(F.sum(word_count()).alias("source_size"))
    )
    sources_df = materialize(_with_weights(sizes_df, config.weights))
    word_cap = F.col("source_size") * float(config.max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= word_cap
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.col("source_size") * is_capped.cast("int")),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (config.budget * total_words - config.max_repeats * capped_words)
            / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    targets_df = sources_df.withColumn(
        "target", F.least(F.col("weight") * words_per_weight, word_cap)
    )
    return targets_df.withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )


def _with_plan(docs: DataFrame, config: MixConfig, plan_col: str) -> DataFrame:
    """Add a struct column with each document's source statistics and number of ``copies``."""
    join_key = unique_column_name(docs, "source_key")
    source_stats = F.struct("source_size", "target", "rate").alias(plan_col)
    rates_df = compute_source_rates(docs, config).select(
        F.struct("source").alias(join_key), source_stats
    )
    joined_df = lookup_join(
        docs.withColumn(join_key, F.struct("source")), rates_df, [join_key]
    ).drop(join_key)

    rate = F.col(plan_col)["rate"]
    uniform_sample = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 11
    ) / float(1 << 53)
    num_copies = F.floor(rate) + (uniform_sample < rate - F.floor(rate)).cast("long")
    return joined_df.withColumn(
        plan_col, F.col(plan_col).withField("copies", num_copies)
    )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size``, ``target`` and ``rate``, and ``copies``.

    Each document gets ``floor(rate)`` copies, plus one with probability equal to the fractional part of ``rate``.
    Sampling uses a hash of the seed, ID and text, so it is deterministic across reruns, task retries and
    duplicate rows. A null source is treated as its own source, and a null text has size 0.
    """
    plan_col = unique_column_name(docs, "plan")
    plan_fields = {
        field: F.col(plan_col)[field]
        for field in ("source_size", "target", "rate", "copies")
    }
    return (
        _with_plan(docs, config, plan_col)
        .withColumns({"size": word_count(), **plan_fields})
        .drop(plan_col)
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus, replicating each row according to ``plan_mix`` with a 1-based ``copy`` index."""
    plan_col = unique_column_name(docs, "plan")
    num_copies = F.col(plan_col)["copies"]
    copy_indices = F.when(num_copies > 0, F.sequence(F.lit(1), num_copies))
    return (
        _with_plan(docs, config, plan_col)
        .withColumn("copy", F.explode(copy_indices))
        .drop(plan_col)
    )
