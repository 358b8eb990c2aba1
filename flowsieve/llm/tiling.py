"""Greedy string tiling of two token sequences using Running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

HASH_BASE = 1_000_003
HASH_MODULUS = (1 << 61) - 1

Tokens = list[int | None]


def _iter_rolling_hashes(tokens: Tokens, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and rolling hash of every window of ``width`` unmarked tokens."""
    base_power = pow(HASH_BASE, width, HASH_MODULUS)
    digest = 0
    run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            digest = run_length = 0
            continue
        run_length += 1
        digest = (
            digest * HASH_BASE
            + token
            - (tokens[i - width] * base_power if run_length > width else 0)
        ) % HASH_MODULUS
        if run_length >= width:
            yield i - width + 1, digest


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, width: int
) -> list[tuple[int, int, int]]:
    """Return all maximal unmarked matches of at least ``width`` tokens as (-length, pattern start, text start)."""
    starts_by_hash, matches = defaultdict(list), []
    for start, digest in _iter_rolling_hashes(pattern, width):
        starts_by_hash[digest].append(start)

    def tokens_match(p: int, t: int) -> bool:
        return (
            0 <= p < len(pattern)
            and 0 <= t < len(text)
            and pattern[p] is not None
            and pattern[p] == text[t]
        )

    for t, digest in _iter_rolling_hashes(text, width) if starts_by_hash else ():
        for p in starts_by_hash.get(digest, ()):
            if (
                not tokens_match(p - 1, t - 1)
                and pattern[p : p + width] == text[t : t + width]
            ):
                length = width
                while tokens_match(p + length, t + length):
                    length += 1
                matches.append((-length, p, t))
    return matches


def greedy_string_tiling(
    pattern: Tokens, text: Tokens, min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (pattern start, text start, length), ordered longest first, then leftmost.

    Each tile is the longest match of at least ``min_match`` tokens that does not overlap an earlier tile.
    Matches may appear in any order, and None never matches. The search width starts at the pattern's
    length and is halved on each pass, so an exact copy is found in a single scan.
    """
    pattern, text, tiles = list(pattern), list(text), []
    width = max(len(pattern), min_match)
    while True:
        heap = sorted(_find_maximal_matches(pattern, text, width))
        while heap:
            neg_length, p, t = heapq.heappop(heap)
            unmarked = [
                pattern[p + i] is not None and text[t + i] is not None
                for i in range(-neg_length)
            ]
            if all(unmarked):
                pattern[p : p + len(unmarked)] = text[t : t + len(unmarked)] = [
                    None
                ] * len(unmarked)
                tiles.append((p, t, len(unmarked)))
                continue
            for is_unmarked, run in groupby(range(len(unmarked)), unmarked.__getitem__):
                if is_unmarked and len(offsets := list(run)) >= width:
                    heapq.heappush(
                        heap, (-len(offsets), p + offsets[0], t + offsets[0])
                    )
        if width == min_match:
            return tiles
        width = max(width // 2, min_match)
