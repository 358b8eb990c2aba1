import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsieve.llm import jobs, seed_join
from flowsieve.llm.decontamination import decontaminate, find_contamination
from flowsieve.llm.seed_index import ContaminationRule, SeedIndex
from flowsieve.llm.tiling import greedy_string_tiling
from flowsieve.session import BROADCAST_BYTES_KEY
from flowsieve.workspace import create_small_dataframe
from tests import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_pandas_by_doc_id,
    prose,
    table,
    create_texts_df,
)

ITEM = [f"q{i}" for i in range(40)]
OTHER = [f"r{i}" for i in range(20)]
BENCHMARK_ITEMS = [
    (7, ITEM),
    (8, ITEM),
    (3, OTHER),
    (4, ["too", "short"]),
    (5, ITEM[:2] + OTHER[:4]),
    (6, []),
]


def surround_with_filler_text(*passages: list[str]) -> str:
    return prose(1, 30, "cc").join(
        f" {' '.join(passage)} " for passage in [[], *passages, []]
    )


# Each case is (text, number of leaked items, ID of the item with the highest coverage, its coverage).
CASES = {
    "verbatim": (surround_with_filler_text(ITEM), 1, 7, 1.0),
    "other case and punctuation": (
        surround_with_filler_text([f"{word.upper()},\n" for word in ITEM]),
        1,
        7,
        1.0,
    ),
    "reordered and scattered": (
        surround_with_filler_text(ITEM[35:], ITEM[10:20], ITEM[:10], ITEM[20:24]),
        1,
        7,
        29 / 40,
    ),
    "exactly half": (surround_with_filler_text(ITEM[5:25]), 1, 7, 0.5),
    "just under half": (surround_with_filler_text(ITEM[5:24]), 0, None, 0),
    "one passage many times": (surround_with_filler_text(*[ITEM[:12]] * 5), 0, None, 0),
    "pieces too short for a tile": (
        surround_with_filler_text(*[ITEM[i : i + 3] for i in range(0, 40, 3)]),
        0,
        None,
        0,
    ),
    "two items that tie": (surround_with_filler_text(ITEM, OTHER), 2, 3, 1.0),
    "a short item in full": (
        surround_with_filler_text(ITEM[:2] + OTHER[:4]),
        1,
        5,
        1.0,
    ),
    "an item shorter than a tile": ("too short", 0, None, 0),
    "at the end of a long text": (
        f"{EDGE_CASE_TEXTS[-1]} {' '.join(OTHER)}",
        1,
        3,
        1.0,
    ),
}


def reference_greedy_tiling(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(p: int, t: int) -> int:
        pairs = [*zip(pattern[p:], text[t:]), (None, None)]
        return next(i for i, (a, b) in enumerate(pairs) if a is None or a != b)

    while True:
        matches = (
            (p, t, match_length(p, t))
            for p, a in enumerate(pattern)
            for t, b in enumerate(text)
            if a == b
        )
        p, t, size = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if size < min_match:
            return tiles
        pattern[p : p + size] = text[t : t + size] = [None] * size
        tiles.append((p, t, size))


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return create_small_dataframe(
        spark,
        [*((item_id, " ".join(item)) for item_id, item in BENCHMARK_ITEMS), (9, None)],
        "item_id long, text string",
    )


@pytest.fixture(scope="module")
def docs(spark):
    return create_texts_df(
        spark, [case[0] for case in CASES.values()] + EDGE_CASE_TEXTS
    ).withColumn("finding", F.lit("own"))


@pytest.fixture(scope="module")
def found(docs, benchmark_items):
    return sorted(find_contamination(docs, benchmark_items).collect())


@settings(deadline=None, max_examples=300)
@given(
    *[st.lists(st.sampled_from([0, 0, 1, 1, 2, None]), max_size=24)] * 2,
    st.integers(1, 4),
)
def test_greedy_tiling_matches_reference(pattern, text, min_match):
    assert greedy_string_tiling(pattern, text, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


def test_seed_joins_find_all_leaks_despite_boilerplate(
    spark, nothing_fits, monkeypatch
):
    rng = random.Random(1)
    rule = ContaminationRule(min_match=3, min_coverage=0.6, min_tokens=6)
    boilerplate = "which of these is right".split()
    items = [
        boilerplate * (1 + (i % 9 == 0)) + rng.choices("abcd", k=rng.randint(0, 12))
        for i in range(45)
    ]
    texts = [
        boilerplate * (i % 3) + rng.choices("abcd", k=rng.randint(0, 20))
        for i in range(30)
    ]
    index = SeedIndex.of(
        pa.table({"item_id": range(len(items)), "text": list(map(" ".join, items))}),
        rule,
    )

    def count_leaks(text: list[str], items: list = items) -> int:
        matched_token_counts = [
            sum(size for *_, size in reference_greedy_tiling(item, text, 3))
            for item in items
        ]
        return sum(
            size >= max(0.6 * len(item), min(len(item), 6))
            for size, item in zip(matched_token_counts, items)
        )

    assert (index.shortfall < index.needed).any() and (
        index.shortfall == index.needed
    ).any()
    counts = [
        finding["n_items"] if finding else 0
        for finding in index.search(pa.array(map(" ".join, texts)))
    ]
    assert counts == list(map(count_leaks, texts)) and 0 in counts

    monkeypatch.setattr(seed_join, "PAGE_ITEMS", 3)
    docs, benchmark = (
        create_texts_df(spark, map(" ".join, rows)) for rows in (texts, items)
    )
    shuffle_result = to_pandas_by_doc_id(
        find_contamination(docs, benchmark.withColumnRenamed("doc_id", "item_id"), rule)
    )
    distinct_items = list(set(map(tuple, items)))
    assert (
        list(shuffle_result.n_items)
        == [count_leaks(text, distinct_items) for text in texts]
        and shuffle_result.n_items.max() > 3
    )


def test_seed_filter_fits_broadcast_limit_without_false_negatives(spark):
    present_seeds, absent_seeds = np.random.default_rng(1).integers(
        0, 1 << 64, (2, 2000), np.uint64
    )
    with support.settings(spark, {BROADCAST_BYTES_KEY: "4000"}):
        seed_filter = seed_join.SeedFilter.of(
            create_small_dataframe(
                spark, zip(present_seeds.view(np.int64)), "seed long"
            )
        )
    assert (
        seed_filter.words.nbytes <= 4000
        and seed_filter.may_have(present_seeds).all()
        and seed_filter.may_have(absent_seeds).mean() < 0.02
    )


@pytest.mark.parametrize("case", CASES)
def test_item_coverage_determines_contamination(found, case):
    row, (_, count, item_id, coverage) = found[list(CASES).index(case)], CASES[case]
    assert (row.contaminated, row.n_items, row.item_id, row.coverage) == (
        count > 0,
        count,
        item_id,
        coverage,
    )


def test_tiles_locate_passages_by_code_point_offset(found):
    row = found[list(CASES).index("reordered and scattered")]
    assert [(tile.item_start, tile.tokens) for tile in row.tiles] == [
        (35, 5),
        (10, 10),
        (0, 10),
        (20, 4),
    ]
    assert all(
        row.text[start:end].split() == ITEM[item_start : item_start + size]
        for start, end, item_start, size in row.tiles
    )

    long_row = found[list(CASES).index("at the end of a long text")]
    assert [
        long_row.text[tile.start : tile.end].split() for tile in long_row.tiles
    ] == [OTHER]


def test_edge_case_texts_are_not_contaminated(found):
    assert [row[2:] for row in found[len(CASES) :]] == [
        ("own", False, 0, None, 0, [])
    ] * len(EDGE_CASE_TEXTS)


def test_result_is_unchanged_when_benchmark_exceeds_broadcast_limit(
    spark, docs, benchmark_items, found
):
    with support.settings(spark, {BROADCAST_BYTES_KEY: "3000"}):
        assert sorted(
            find_contamination(docs.union(docs), benchmark_items).collect()
        ) == sorted(found * 2)


def test_decontaminate_returns_clean_rows_unchanged(docs, benchmark_items, found):
    assert sorted(decontaminate(docs, benchmark_items).collect()) == [
        row[:3] for row in found if not row.contaminated
    ]
    assert decontaminate(docs, benchmark_items.limit(0)).count() == len(found)


def test_job_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} "

    items = list(table(medium_dir, "benchmark").text.map(normalize))
    contains_item = (
        table(medium_dir, "documents")
        .text.map(normalize)
        .map(lambda text: any(item in text for item in items))
    )
    assert contains_item.any() and list(
        to_pandas_by_doc_id(jobs.benchmark_leaks(spark, medium_dir)).contaminated
    ) == list(contains_item)
