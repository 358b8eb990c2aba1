"""Tokenization, seed extraction and the in-memory index a task uses to match texts to benchmark items.

Tokens are case-insensitive runs of letters and digits. A seed is an n-gram of ``min_match`` tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flowsieve.llm.texts import (
    encode_characters,
    window_coverage_mask,
    folded_alphanumeric,
    iter_chunks,
    mix64,
)
from flowsieve.llm.tiling import greedy_string_tiling

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
FILTER_BITS = 20

# A seed is considered common if it occurs more than this many times in the benchmark.
COMMON_SEED_THRESHOLD = 32

# The index uses at most 40 bytes per token, and each token takes at least two bytes of text.
INDEX_BYTES_PER_BYTE = 20

TILES_SCHEMA = "array<struct<start: long, end: long, item_start: int, tokens: int>>"
FINDING_SCHEMA = (
    f"struct<n_items: long, item_id: long, coverage: double, tiles: {TILES_SCHEMA}>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding that a benchmark item has leaked into a document.

    Tiles of at least ``min_match`` tokens must cover ``min_coverage`` of the item's tokens. They must also
    cover ``min_tokens`` tokens, or all of a shorter item, so that two common phrases do not cause a false
    positive. Items with fewer than ``min_match`` tokens are never detected.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_tokens: int = 10

    def tokens_needed(self, lengths: np.ndarray) -> np.ndarray:
        return (
            np.maximum(
                np.ceil(self.min_coverage * lengths),
                np.minimum(lengths, self.min_tokens),
            )
            .clip(1)
            .astype(int)
        )


def _hash_tokens(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each token, given the tokens' concatenated character codes and their lengths."""
    starts = np.cumsum(lengths) - lengths
    factors = mix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
    return mix64(
        np.add.reduceat(
            codes * factors.take(np.arange(len(codes)) - np.repeat(starts, lengths)),
            starts,
        )
    )


def _concat_ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[low[i], high[i])``."""
    return np.arange((high - low).sum()) + np.repeat(
        high - np.cumsum(high - low), high - low
    )


@dataclass(frozen=True)
class Tokenised:
    """A tokenized batch of texts: token hashes, code point spans and each text's token offset."""

    hashes: np.ndarray
    spans: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokenised":
        hashes = [np.empty(0, np.uint64)]
        spans = [np.empty((0, 2), np.int64)]
        counts = np.zeros(len(texts), np.int64)
        for chunk, text_slice, offset in iter_chunks(texts):
            codes, starts = encode_characters(chunk, folded_alphanumeric)
            in_token = codes != 0
            edges = np.flatnonzero(in_token[1:] != in_token[:-1]).reshape(-1, 2) + 1
            chunk_counts = np.diff(np.searchsorted(edges[:, 0], starts))
            counts[text_slice] += chunk_counts
            hashes.append(_hash_tokens(codes[in_token], edges[:, 1] - edges[:, 0]))
            spans.append(
                edges + np.repeat(offset - starts[:-1] - 1, chunk_counts)[:, None]
            )
        return cls(
            np.concatenate(hashes),
            np.concatenate(spans),
            np.concatenate([[0], np.cumsum(counts)]),
        )

    def seeds(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of every n-gram of ``width`` tokens that lies within a single text."""
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        n_tokens, hashes = len(self.hashes), self.hashes
        for offset in range(1, width):
            hashes = hashes * HASH_MULTIPLIER + padded[offset : offset + n_tokens]
        positions = np.flatnonzero(
            np.arange(n_tokens) + width
            <= np.repeat(self.bounds[1:], np.diff(self.bounds))
        )
        return positions, hashes[positions]


@dataclass(frozen=True)
class SeedIndex:
    """Tokens and seeds of benchmark items, with a sorted inverted index from seed to item.

    Common seeds would pair a document with too many items, so they are excluded from the postings.
    Every document is instead assumed to match them, which lowers an item's ``shortfall``. This causes no
    false negatives: an item that could match on common seeds alone keeps all its postings.
    """

    width: int
    item_ids: list
    tokens: np.ndarray
    seeds: np.ndarray
    bounds: np.ndarray
    needed: np.ndarray
    shortfall: np.ndarray
    listed_seeds: np.ndarray
    listed_items: np.ndarray
    may_have: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, rule: ContaminationRule) -> "SeedIndex":
        tokenised = Tokenised.of(items["text"].combine_chunks())
        lengths = np.diff(tokenised.bounds)
        width = rule.min_match
        item_indices = np.repeat(np.arange(len(items)), lengths)
        required = rule.tokens_needed(lengths)
        positions, hashes = tokenised.seeds(width)
        seeds = np.zeros(len(item_indices), np.uint64)
        prefilter = np.zeros(1 << FILTER_BITS, bool)
        seeds[positions], prefilter[hashes >> (64 - FILTER_BITS)] = hashes, True

        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_common = counts[inverse] > COMMON_SEED_THRESHOLD
        n_assumed = np.bincount(
            item_indices[
                window_coverage_mask(positions[is_common], width, len(item_indices))
            ],
            minlength=len(items),
        )
        n_assumed[n_assumed >= required] = 0
        indexed = positions[~is_common | (n_assumed[item_indices[positions]] == 0)]
        indexed = indexed[np.argsort(seeds[indexed])]
        item_fields = (
            items["item_id"].to_pylist(),
            tokenised.hashes,
            seeds,
            tokenised.bounds,
        )
        return cls(
            width,
            *item_fields,
            required,
            required - n_assumed,
            seeds[indexed],
            item_indices[indexed],
            prefilter,
        )

    def candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return the items whose coverage threshold a text with these seeds could meet."""
        unique_seeds = np.unique(seeds)
        low, high = (
            self.listed_seeds.searchsorted(unique_seeds, side)
            for side in ("left", "right")
        )
        items, hit_counts = np.unique(
            self.listed_items[_concat_ranges(low, high)], return_counts=True
        )
        items = items[hit_counts * self.width >= self.shortfall[items]]
        return (
            items[self._reach(items, unique_seeds) >= self.needed[items]]
            if len(items)
            else items
        )

    def _reach(self, items: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Count each item's tokens covered by the sorted ``seeds``, an upper bound on its tile coverage."""
        low = self.bounds[items]
        high = self.bounds[items + 1]
        item_seeds = self.seeds[_concat_ranges(low, high)]
        item_indices = np.repeat(np.arange(len(items)), high - low)
        hits = np.flatnonzero(
            seeds.take(seeds.searchsorted(item_seeds), mode="clip") == item_seeds
        )
        return np.bincount(
            item_indices[window_coverage_mask(hits, self.width, len(item_seeds))],
            minlength=len(items),
        )

    def tile(
        self, item: int, tokens: np.ndarray, positions: np.ndarray, seeds: np.ndarray
    ) -> list[tuple]:
        """Return the item's tiles in a text. Only spans covered by shared seeds can match, so the rest is skipped."""
        item_slice = slice(*self.bounds[item : item + 2])
        starts = positions[np.isin(seeds, self.seeds[item_slice])]
        covered = np.unique(starts[:, None] + np.arange(self.width))
        covered = np.insert(
            covered, np.flatnonzero(np.diff(covered) > 1) + 1, -1
        ).tolist()
        span_tokens = [
            None if pos < 0 else token
            for pos, token in zip(covered, tokens[covered].tolist())
        ]
        return [
            (p, covered[t], size)
            for p, t, size in greedy_string_tiling(
                self.tokens[item_slice].tolist(), span_tokens, self.width
            )
        ]

    def search(self, texts: pa.Array) -> Iterator[dict | None]:
        """Yield a ``FINDING_SCHEMA`` record for each text, or None if the text is not contaminated."""
        tokenised = Tokenised.of(texts)
        positions, seeds = tokenised.seeds(self.width)
        passes_filter = self.may_have[seeds >> (64 - FILTER_BITS)]
        positions = positions[passes_filter]
        seeds = seeds[passes_filter]
        offsets = positions.searchsorted(tokenised.bounds)
        is_indexed = self.listed_seeds.searchsorted(
            seeds
        ) < self.listed_seeds.searchsorted(seeds, "right")
        has_indexed_seed = (
            np.diff(positions[is_indexed].searchsorted(tokenised.bounds)) > 0
        )
        for seed_slice, has_seed in zip(
            map(slice, offsets[:-1], offsets[1:]), has_indexed_seed
        ):
            yield (
                self._finding(tokenised, positions[seed_slice], seeds[seed_slice])
                if has_seed
                else None
            )

    def _finding(
        self, tokenised: Tokenised, positions: np.ndarray, seeds: np.ndarray
    ) -> dict | None:
        leaks = []
        for item in self.candidates(seeds):
            tiles = self.tile(item, tokenised.hashes, positions, seeds)
            if (n_matched := sum(size for _, _, size in tiles)) >= self.needed[item]:
                spans = [
                    (tokenised.spans[t, 0], tokenised.spans[t + size - 1, 1], p, size)
                    for p, t, size in tiles
                ]
                coverage = n_matched / (self.bounds[item + 1] - self.bounds[item])
                leaks.append(
                    {
                        "item_id": self.item_ids[item],
                        "coverage": coverage,
                        "tiles": sorted(spans),
                    }
                )
        return (
            min(leaks, key=_leak_sort_key) | {"n_items": len(leaks)} if leaks else None
        )


def _leak_sort_key(leak: dict) -> tuple:
    return -leak["coverage"], leak["item_id"] is None, leak["item_id"], leak["tiles"]
