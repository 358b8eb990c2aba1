"""Estimate the guesses needed to crack a password from its minimum-cost pattern segmentation (after Wheeler, 2016).

All costs are base-10 logarithms of guess counts, so the costs of consecutive segments are additive.
"""

import heapq
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import inf, log10
from string import ascii_lowercase
from typing import NamedTuple

# The most common passwords, followed by words used as placeholders for secrets in examples, code and prose.
COMMON_WORDS = """
password admin welcome letmein login master monkey dragon iloveyou sunshine princess football baseball shadow
superman trustno1 hunter hello freedom whatever summer winter spring autumn love secret token key api pass
passwd passphrase access private auth credential credentials user username name root guest test testing demo
default example sample dummy fake placeholder redacted hidden removed changeme change replace insert enter paste
put your my the a an this that is not no here goes me with value string text null none nil true false undefined
empty todo required optional unknown invalid incorrect missing expired foo bar baz env environ getenv os process
config settings options params args self request input get read new old current super top very long strong
secure random database db server client app service account github aws id
""".split()

# US keyboard rows, unshifted and shifted, and leetspeak substitutions.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
LEET_SUBSTITUTIONS = ("4@31!0$57", "aaeiiosst")

KEY_POSITIONS = {
    key: (y % 4, x)
    for y, row in enumerate(KEYBOARD_ROWS + SHIFTED_KEYBOARD_ROWS)
    for x, key in enumerate(row)
}
KEY_DIRECTIONS = {
    (0, -1): "W",
    (0, 1): "E",
    (-1, 0): "NW",
    (-1, 1): "NE",
    (1, -1): "SW",
    (1, 0): "SE",
}
ALPHABET_POSITIONS = {
    key: (0, x)
    for row in (ascii_lowercase, ascii_lowercase.upper())
    for x, key in enumerate(row)
}
NORMALIZATION_TABLE = str.maketrans(
    LEET_SUBSTITUTIONS[0] + ascii_lowercase.upper(),
    LEET_SUBSTITUTIONS[1] + ascii_lowercase,
)

YEAR = "(?:19|20)[0-9]{2}"
MONTH = "(?:0[1-9]|1[0-2])"
DAY = "(?:0[1-9]|[12][0-9]|3[01])"
ANY_YEAR = f"(?:{YEAR}|[0-9]{{2}})"
DATE_ORDERS = [(YEAR, MONTH, DAY), (DAY, MONTH, ANY_YEAR), (MONTH, DAY, ANY_YEAR)]
DATE_COSTS = {re.compile(f"(?=({YEAR}))"): log10(200)} | {
    re.compile(rf"(?=({a}([-/._]?){b}\2{c}))"): log10(200 * 365)
    for a, b, c in DATE_ORDERS
}

BRUTE_FORCE = "brute_force"
CHARACTER_COST = 1.0
# Each segment doubles the guess count, since the attacker does not know which pattern comes next.
SEGMENT_COST = log10(2)
SEPARATORS = " _-."
MIN_WALK_LENGTH = 3
MAX_WALK_LENGTH = 48
MAX_REPEAT_UNIT_LENGTH = 16


class Segment(NamedTuple):
    start: int
    end: int
    pattern: str
    cost: float


class GuessCostEstimator:
    """Estimates guess costs for an attacker who tries the dictionary ``words`` in the given order."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS):
        self.ranks = {}
        for rank, word in enumerate(words, 1):
            self.ranks.setdefault(word.translate(NORMALIZATION_TABLE), rank)
        self.prefixes = {
            word[:end] for word in self.ranks for end in range(1, len(word) + 1)
        }

    def patterns(self, value: str) -> Iterator[Segment]:
        """Return all word, date, repeat and keyboard walk matches, including overlaps, ordered by start offset."""
        repeats = (
            self._repeats(value, size)
            for size in range(1, min(MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1)
        )
        dates = (_match_dates(value, pattern) for pattern in DATE_COSTS)
        walks = (
            _match_walks(value, positions)
            for positions in (KEY_POSITIONS, ALPHABET_POSITIONS)
        )
        return heapq.merge(
            self._words(value),
            *repeats,
            *dates,
            *walks,
            key=lambda segment: segment.start,
        )

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(NORMALIZATION_TABLE)
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value) and (word := normalized[start:end]) in self.prefixes
            ):
                if word in self.ranks:
                    original = value[start:end]
                    variation_bits = (original != original.lower()) + (
                        original.lower() != word
                    )
                    cost = log10(self.ranks[word] << variation_bits)
                    yield Segment(start, end, "word", cost)
                    if end < len(value) and value[end] in SEPARATORS:
                        yield Segment(start, end + 1, "word", cost)
                end += 1

    def _repeats(self, value: str, size: int) -> Iterator[Segment]:
        for match in re.finditer(rf"(?s)(.{{{size}}})\1++", value):
            unit = match[1]
            if unit not in (unit + unit)[1:-1]:
                yield Segment(
                    *match.span(),
                    "repeat",
                    self.cheapest(unit)[0] + log10(len(match[0]) // size),
                )

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum guess cost of the value and the segments that achieve it.

        Matches are evaluated as they are generated, and only the last segment of each prefix's optimal
        segmentation is stored, so even a multi-megabyte value needs only a few numbers per character.
        """
        size = len(value) + 1
        min_costs = array("d", [inf]) * size
        starts = array("q", [0]) * size
        names = [BRUTE_FORCE] * size
        costs = array("d", [0]) * size

        def update_min_cost(start: int, end: int, name: str, cost: float) -> None:
            if (total := min_costs[start] + SEGMENT_COST + cost) < min_costs[end]:
                min_costs[end], starts[end], names[end], costs[end] = (
                    total,
                    start,
                    name,
                    cost,
                )

        matches = self.patterns(value)
        min_costs[0], brute_force_start, next_match = 0, 0, next(matches, None)
        for end in range(1, size):
            while next_match and next_match.start < end:
                update_min_cost(*next_match)
                next_match = next(matches, None)
            # Brute force has a constant cost per character, so only the best start so far needs to be tracked.
            if (
                min_costs[end - 1]
                < min_costs[brute_force_start]
                + (end - 1 - brute_force_start) * CHARACTER_COST
            ):
                brute_force_start = end - 1
            update_min_cost(
                brute_force_start,
                end,
                BRUTE_FORCE,
                (end - brute_force_start) * CHARACTER_COST,
            )

        segments, end = [], len(value)
        while end:
            segments.append(Segment(starts[end], end, names[end], costs[end]))
            end = starts[end]
        return min_costs[-1], segments[::-1]


def _match_dates(value: str, pattern: re.Pattern) -> Iterator[Segment]:
    return (
        Segment(*match.span(1), "date", DATE_COSTS[pattern])
        for match in pattern.finditer(value)
    )


def _match_walks(
    value: str, positions: dict[str, tuple[int, int]]
) -> Iterator[Segment]:
    """Yield runs of adjacent keys. The cost covers guessing the first key, the length and each turn's direction."""
    moves = [
        a and b and KEY_DIRECTIONS.get((b[0] - a[0], b[1] - a[1]))
        for a, b in pairwise(map(positions.get, value))
    ]
    for start in range(len(moves)):
        i, turns = start, 0
        while i < min(len(moves), start + MAX_WALK_LENGTH - 1) and moves[i]:
            turns += i == start or moves[i] != moves[i - 1]
            i += 1
            if (length := i - start + 1) >= MIN_WALK_LENGTH:
                yield Segment(
                    start,
                    i + 1,
                    "walk",
                    log10(
                        len(positions) / 2 * length * (len(KEY_DIRECTIONS) - 2) ** turns
                    ),
                )
