import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsieve.llm import jobs, simhash
from flowsieve.llm.components import connected_components
from flowsieve.workspace import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_pandas_by_doc_id,
    prose,
    table,
    create_texts_df,
)

UINT64_MASK = (1 << 64) - 1


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def partition(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(components.values())


def group_nodes_by_component(pairs) -> set[frozenset]:
    pairs = list(pairs)
    return {
        frozenset(node for node, label in pairs if label == component_id)
        for component_id in {label for _, label in pairs}
    }


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int = 3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count()
        <= max_distance
    ]


def generate_similar_fingerprints(
    rng: random.Random, count: int, bits, max_flips: int
) -> set[int]:
    """Generate signed fingerprints by flipping up to ``max_flips`` of the given bits in a random base value."""
    base = rng.getrandbits(64)
    unsigned = {
        base ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips)))
        for _ in range(count)
    }
    return {value - (value >> 63 << 64) for value in unsigned}


@given(st.text(alphabet="abAB É\t\n\x0b\x1c\xa0😀", max_size=40))
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.fingerprint(text.encode()) & UINT64_MASK == plain_fingerprint(text)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        simhash.fingerprint("Ünï  code".encode())
        == spark.range(1).select(F.xxhash64(F.lit("Ünï code"))).first()[0]
    )


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 1000), st.integers(0, 5))
def test_trie_join_returns_each_near_duplicate_pair_once(seed, max_distance):
    rng = random.Random(seed)
    tries = [
        sorted(
            value & UINT64_MASK
            for value in generate_similar_fingerprints(rng, size, range(64), 4)
        )
        for size in (1, 60, 2, 25)
    ]
    keys = np.array(sum(tries, []), np.uint64)
    offsets = np.cumsum([0, *map(len, tries)])
    actual = [
        pair
        for a, b in simhash.trie_join(keys, offsets, max_distance)
        for pair in zip(a.tolist(), b.tolist())
    ]
    expected = [
        pair
        for trie, offset in zip(tries, offsets)
        for pair in find_near_duplicate_pairs(
            dict(enumerate(trie, offset)), max_distance
        )
    ]
    assert sorted(actual) == expected


def test_oversized_subtrie_is_split_without_losing_edges(spark):
    rng = random.Random(1)
    fingerprints = (
        generate_similar_fingerprints(rng, 300, range(64), 5)
        | generate_similar_fingerprints(rng, 60, range(50, 64), 6)
        | {0, 7, -1, -1 << 63}
    )
    df = create_small_dataframe(spark, zip(fingerprints), "fingerprint long")

    sizes = Counter(
        (row.trie, row.path)
        for row in simhash.partition_into_subtries(df, trie_size=64).collect()
    )
    assert max(sizes.values()) <= 64 and max(trie for trie, _ in sizes) > 4
    expected = {
        group
        for group in partition(
            fingerprints,
            find_near_duplicate_pairs(dict(zip(fingerprints, fingerprints))),
        )
        if len(group) > 1
    }
    assert (
        group_nodes_by_component(
            simhash.cluster_fingerprints(df, trie_size=64).collect()
        )
        == expected
    )


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    edges = (
        [(i, i + 1) for i in range(120)]
        + [(-5, i) for i in range(200, 280)]
        + [(500, 501), (501, 500)]
    )
    actual = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), links_per_task=40
    )
    assert group_nodes_by_component(actual.collect()) == partition(
        {node for edge in edges for node in edge}, edges
    )


def test_near_duplicates_job_matches_brute_force(spark, medium_dir):
    fingerprints = table(medium_dir, "documents").text.map(
        lambda text: f"{plain_fingerprint(text):016x}"
    )
    groups = partition(
        fingerprints.index,
        find_near_duplicate_pairs(
            {doc_id: int(value, 16) for doc_id, value in fingerprints.items()}
        ),
    )
    actual = to_pandas_by_doc_id(jobs.near_duplicates(spark, medium_dir))
    assert actual.fingerprint.to_dict() == fingerprints.to_dict()
    assert actual.component_id.to_dict() == {
        doc_id: min(group) for group in groups for doc_id in group
    }
    assert actual.component_size.to_dict() == {
        doc_id: len(group) for group in groups for doc_id in group
    }


def test_texts_without_words_form_one_group(spark):
    actual = to_pandas_by_doc_id(
        simhash.find_near_duplicate_groups(create_texts_df(spark, EDGE_CASE_TEXTS))
    )
    assert [value & UINT64_MASK for value in actual.fingerprint] == list(
        map(plain_fingerprint, EDGE_CASE_TEXTS)
    )
    assert list(actual.component_id) == [0, 0, 0, 3, 4, 4, 6, 7, 8, 9]


def test_drop_near_duplicates_keeps_one_row_per_group(spark, nothing_fits):
    long_text = prose(0, 3000)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (None, long_text),
        (1, prose(1)),
        (1, prose(1)),
        (9, prose(2)),
    ]
    rows += [(None, prose(3)), (None, prose(3)), (None, prose(4)), (6, None), (7, "")]
    docs = create_small_dataframe(spark, rows, "doc_id long, text string").withColumns(
        {"member": F.lit(1), "stays": F.lit("x")}
    )
    expected = [
        (4, long_text + " more"),
        (1, prose(1)),
        (9, prose(2)),
        (None, prose(3)),
        (None, prose(4)),
        (6, None),
    ]
    assert Counter(map(tuple, simhash.drop_near_duplicates(docs).collect())) == Counter(
        (*row, 1, "x") for row in expected
    )


def test_rejects_trie_size_below_minimum(spark):
    with pytest.raises(ValueError, match="trie_size"):
        simhash.partition_into_subtries(
            spark.range(0).toDF("fingerprint"), max_distance=3, trie_size=7
        )
