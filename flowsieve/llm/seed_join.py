"""Shuffle join of corpus seeds to benchmark seeds, for benchmarks that are too large to broadcast.

A single corpus scan keeps the seeds that pass a Bloom filter built from the benchmark. These are joined
to the benchmark's seeds and counted per text and item. Only texts that could cover an item are then
fetched, deduplicated and tiled. The number of scans does not depend on the benchmark's size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve.llm.frames import annotate, share
from flowsieve.llm.seed_index import (
    COMMON_SEED_THRESHOLD,
    FINDING_SCHEMA,
    ContaminationRule,
    SeedIndex,
    Tokenised,
)
from flowsieve.operators.joins import lookup_join
from flowsieve.session import get_max_broadcast_bytes, get_shuffle_partitions
from flowsieve.workspace import materialize, stage

# The six seed bits at each of these offsets select a bit within a filter word; the higher bits select the word.
PROBE_SHIFTS = (0, 6, 12, 18)
WORD_OFFSET = 24

# Approximate number of items collected into one row for a seed or a text.
PAGE_ITEMS = 64


@dataclass(frozen=True)
class SeedFilter:
    """A Bloom filter capped at the broadcast limit. Saturation adds false positives, but never false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> "SeedFilter":
        max_words = get_max_broadcast_bytes(seeds.sparkSession) // np.int64().nbytes
        words = np.zeros(max(min(seeds.count(), max_words), 1), np.int64)
        word_index = (F.shiftrightunsigned("seed", WORD_OFFSET) % len(words)).cast(
            "int"
        )
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
                for shift in PROBE_SHIFTS
            )
        )
        word_bits = (
            seeds.groupBy(word_index.alias("word"))
            .agg(F.bit_or(mask).alias("bits"))
            .toArrow()
        )
        words[word_bits["word"].to_numpy()] = word_bits["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def may_have(self, seeds: np.ndarray) -> np.ndarray:
        masks = reduce(
            np.bitwise_or, (1 << (seeds >> shift & 63) for shift in PROBE_SHIFTS)
        )
        return self.words[(seeds >> WORD_OFFSET) % len(self.words)] & masks == masks


def _extract_item_seeds(rule: ContaminationRule, texts: pa.Array) -> dict:
    tokenised = Tokenised.of(texts)
    positions, seeds = tokenised.seeds(rule.min_match)
    seed_lists = pa.ListArray.from_arrays(
        positions.searchsorted(tokenised.bounds), seeds.view(np.int64)
    )
    return {
        "needed": rule.tokens_needed(np.diff(tokenised.bounds)),
        "seeds": seed_lists,
    }


def _extract_candidate_seeds(
    rule: ContaminationRule, sieve: Callable[[], SeedFilter], texts: pa.Array
) -> dict:
    tokenised = Tokenised.of(texts)
    positions, seeds = tokenised.seeds(rule.min_match)
    mask = sieve().may_have(seeds)
    return {
        "seeds": pa.ListArray.from_arrays(
            positions[mask].searchsorted(tokenised.bounds), seeds[mask].view("i8")
        )
    }


def _build_postings(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return the occurrence count (``places``) of each ``seed`` in each ``item``, with the item's ``shortfall``.

    As in ``SeedIndex``, common seeds are excluded and assumed to match every text.
    """
    with_seeds = annotate(
        items, partial(_extract_item_seeds, rule), "needed long, seeds array<long>"
    )
    occurrences = stage(
        with_seeds.select("item", "needed", F.posexplode("seeds").alias("at", "seed")),
        "item-seeds",
    )
    seed_flags = occurrences.groupBy("seed").agg(
        (F.count("*") > COMMON_SEED_THRESHOLD).alias("stock")
    )
    occurrences = lookup_join(
        occurrences, materialize(seed_flags.where("stock")), ["seed"]
    )

    common_positions = occurrences.where("stock").withColumn(
        "at", F.explode(F.sequence("at", F.col("at") + rule.min_match - 1))
    )
    common_coverage = common_positions.groupBy("item", "needed").agg(
        F.count_distinct("at").alias("credit")
    )
    with_coverage = lookup_join(
        occurrences,
        materialize(common_coverage.where("credit < needed").drop("needed")),
        ["item"],
    )
    indexed = with_coverage.where("stock IS NULL OR credit IS NULL").fillna(
        {"credit": 0}
    )
    shortfall = (F.col("needed") - F.col("credit")).alias("shortfall")
    return stage(
        indexed.groupBy("seed", "item", shortfall).agg(F.count("*").alias("places")),
        "postings",
    )


def _join_in_pages(texts: DataFrame, items: DataFrame, key: str) -> DataFrame:
    """Join deduplicated ``texts`` to ``items`` on ``key``, returning one row per page of matching items.

    Paging handles skew on either side: no row collects all of a hot key's items, and no task gets all its texts.
    """
    page_counts = materialize(
        items.groupBy(key).agg(F.ceil(F.count("*") / PAGE_ITEMS).alias("pages"))
    )
    grouped = lookup_join(items, page_counts, [key]).groupBy(
        key, F.pmod(F.xxhash64("item"), "pages").alias("page")
    )
    item_pages = stage(
        grouped.agg(F.collect_list(F.struct(*items.drop(key).columns)).alias("items")),
        "pages",
    )
    text_pages = lookup_join(texts, page_counts, [key]).withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.col("pages") - 1))
    )
    text_pages = stage(
        text_pages.drop("pages").dropDuplicates([*texts.drop("text").columns, "page"]),
        "page-readers",
    )
    return lookup_join(text_pages, item_pages, [key, "page"]).where("items IS NOT NULL")


def _tile_batches(
    rule: ContaminationRule, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexes = (
            SeedIndex.of(pa.Table.from_struct_array(page.values), rule)
            for page in batch["items"]
        )
        findings = [
            next(index.search(batch["text"].slice(i, 1)))
            for i, index in enumerate(indexes)
        ]
        yield pa.RecordBatch.from_pydict(
            {"digest": batch["digest"], "found": findings}, schema
        )


def find_leaks(
    texts: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the ``digest`` and a ``FINDING_SCHEMA`` struct for each text that contains a benchmark item.

    ``texts`` has the columns ``digest`` and ``text``, and ``items`` must be distinct.
    """
    spark = texts.sparkSession
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    items = stage(
        items.repartition(n_partitions, "text").withColumn(
            "item", F.monotonically_increasing_id()
        ),
        "items",
    )
    postings = _build_postings(items, rule)
    get_seed_filter = share(spark, SeedFilter.of(postings))

    with_seeds = annotate(
        texts,
        partial(_extract_candidate_seeds, rule, get_seed_filter),
        "seeds array<long>",
    )
    seeds = stage(
        with_seeds.select("digest", F.explode(F.array_distinct("seeds")).alias("seed")),
        "text-seeds",
    )
    hits = _join_in_pages(seeds, postings, "seed").select("digest", F.inline("items"))
    max_coverage = hits.groupBy("digest", "item", "shortfall").agg(
        (F.sum("places") * rule.min_match).alias("reach")
    )
    pairs = materialize(
        max_coverage.where("reach >= shortfall").select("digest", "item")
    )

    candidates = _join_in_pages(
        texts, stage(lookup_join(pairs, items, ["item"]), "suspected-items"), "digest"
    )
    schema = StructType.fromDDL(f"digest binary, found {FINDING_SCHEMA}")
    tile_fn = partial(_tile_batches, rule, to_arrow_schema(schema))
    findings = candidates.repartition(n_partitions, "digest", "page").mapInArrow(
        tile_fn, schema
    )
    best = F.expr(
        "min_by(found, struct(-found.coverage, found.item_id IS NULL, found.item_id, found.tiles))"
    )
    return (
        findings.where("found IS NOT NULL")
        .groupBy("digest")
        .agg(best.withField("n_items", F.sum("found.n_items")))
    )
