"""Tests for secret scanning. All keys, tokens and passwords in this file are fake test values."""

import hashlib
import re
import tracemalloc
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm import jobs
from flowsieve.llm.guess_cost import CHARACTER_COST, SEGMENT_COST, GuessCostEstimator
from tests.llm.support import to_pandas_by_doc_id, table

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PLACEHOLDERS = [
    "changeme",
    "your_api_key_here",
    "x" * 40,
    "Password2024",
    "qwerty123456",
    "[REDACTED]",
]
TEXT_FRAGMENTS = [
    "token",
    "ApI_KeY",
    "ſecret",
    "toKen",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "😀",
    "AKIA",
    "0123abcd",
    "ZZ99ZZ9",
    "x",
]


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("pass word 1999 0102 qwer aa Z 7 -".split()), max_size=5
    ).map("".join)
)
def test_segmentation_has_minimum_cost(value):
    estimator = GuessCostEstimator()
    patterns = list(estimator.patterns(value))

    @cache
    def min_suffix_cost(start: int) -> float:
        candidates = [
            (end, (end - start) * CHARACTER_COST)
            for end in range(start + 1, len(value) + 1)
        ]
        candidates += [
            (pattern.end, pattern.cost)
            for pattern in patterns
            if pattern.start == start
        ]
        return min(
            (SEGMENT_COST + cost + min_suffix_cost(end) for end, cost in candidates),
            default=0,
        )

    cost, segments = estimator.cheapest(value)
    assert (
        cost
        == pytest.approx(min_suffix_cost(0))
        == pytest.approx(sum(SEGMENT_COST + segment.cost for segment in segments))
    )
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("dragon24-12-1987", ["word", "date"]),
        ("k9!k9!k9!k9!", ["repeat"]),
        ("zxcvbnm,./", ["walk"]),
        ("abcdefghij", ["walk"]),
        ("1qaz2wsx", ["walk", "walk"]),
        ("monkeyX7q%Lz2019", ["word", "brute_force", "date"]),
    ],
)
def test_minimum_cost_segmentation_identifies_patterns(value, patterns):
    assert [
        segment.pattern for segment in GuessCostEstimator().cheapest(value)[1]
    ] == patterns


def test_memory_is_bounded_for_long_value_with_overlapping_keyboard_walks():
    estimator = GuessCostEstimator()
    value = "as" * 1000
    tracemalloc.start()
    segments = estimator.cheapest(value)[1]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [segment.pattern for segment in segments] == [
        "repeat"
    ] and peak_bytes < 250 * len(value)


def test_custom_dictionary_words_have_low_guess_cost():
    assert (
        GuessCostEstimator(["zebracorn"]).cheapest("Zebracorn")[0]
        < 1
        < 8
        < GuessCostEstimator().cheapest("Zebracorn")[0]
    )


def test_job_reports_all_base_spans_and_additional_credentials(spark, medium_dir):
    result = to_pandas_by_doc_id(jobs.secret_findings(spark, medium_dir))
    for row, text in zip(
        result.itertuples(), table(medium_dir, "documents").text, strict=True
    ):
        expected_spans = [
            ":".join(map(str, span)) for span in reference_secret_spans(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("credential")
        ] == expected_spans
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
    assert result.n_credential.sum() > 0
