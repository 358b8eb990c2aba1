"""Vectorized character, word, line and n-gram operations on batches of texts, using flat arrays within a task."""

import re
from collections.abc import Callable, Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-character arrays are built for roughly this many bytes of text at a time.
BLOCK_BYTES = 1 << 18

WHITESPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
STOPS = ".,;:"
CHAR_CLASSES = SPACE, LOWER, UPPER, DIGIT, SYMBOL, STOP, OTHER = range(7)


def iter_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield blocks of consecutive whole texts, up to ``size`` bytes per block. A longer text gets its own block."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, size + (ends[start - 1] if start else 0), "right")
            ),
        )
        yield texts.slice(start, stop - start)
        start = stop


def iter_chunks(
    texts: pa.Array, size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.Array, slice, int]]:
    """Like ``iter_blocks``, but split oversized texts into chunks at whitespace.

    Each chunk is yielded with the slice of ``texts`` it came from and its code point offset within the text.
    """
    start = 0
    for block in iter_blocks(texts, size):
        text_slice = slice(start, start + len(block))
        start = start + len(block)
        if len(block) > 1 or not (text := block[0].as_py()):
            yield block, text_slice, 0
        else:
            for chunk in re.finditer(f"(?s).{{1,{size}}}[^{WHITESPACE}]*", text):
                yield pa.array([chunk[0]]), text_slice, chunk.start()


def encode_characters(
    texts: pa.Array, encoder: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode every character with ``encoder``, inserting a newline before each text and after the last.

    Returns the codes and the positions of those newlines. ``encoder`` is called once per distinct character.
    """
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    lookup = np.zeros(code_points.max() + 1, np.uint32)
    lookup[code_points] = 1
    present = np.flatnonzero(lookup)
    lookup[present] = [encoder(chr(code_point)) for code_point in present]
    return lookup.take(code_points), np.cumsum(
        [0, *(len(string) + 1 for string in strings)]
    )


def folded_letter(character: str) -> int:
    """Return the case-folded code point of a letter or combining mark, or 0 for any other character."""
    return ord(character.casefold()[0]) if category(character)[0] in "LM" else 0


def folded_alphanumeric(character: str) -> int:
    return ord(character) if category(character)[0] == "N" else folded_letter(character)


def _classify_char(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    for char_class, members in ((SPACE, WHITESPACE), (SYMBOL, SYMBOLS), (STOP, STOPS)):
        if character in members:
            return char_class
    return DIGIT if character.isdigit() else OTHER


def count_char_classes(texts: pa.Array) -> np.ndarray:
    """Return character counts with one row per class in ``CHAR_CLASSES`` and one column per text."""
    counts = np.zeros((len(CHAR_CLASSES), len(texts)), np.int64)
    for chunk, text_slice, _ in iter_chunks(texts):
        classes, starts = encode_characters(chunk, _classify_char)
        bins = (
            np.repeat(np.arange(len(chunk)) * len(CHAR_CLASSES), np.diff(starts))
            + classes[:-1]
        )
        counts[:, text_slice] += (
            np.bincount(bins, minlength=len(chunk) * len(CHAR_CLASSES))
            .reshape(-1, len(CHAR_CLASSES))
            .T
        )
        counts[SPACE, text_slice] -= 1
    return counts


def hash_ngrams(codes: np.ndarray, orders: range, bits: int) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the n-gram starting at each position, or 0 if there is none.

    Code 0 marks a word boundary. An n-gram may start or end with a boundary, but never crosses one.
    """
    padded = np.concatenate([codes, np.zeros(orders.stop, np.uint32)])
    in_word = padded != 0
    state = np.zeros(len(codes), np.uint32)
    for order in range(1, orders.stop):
        state ^= state >> 15
        state += padded[order - 1 :][: len(codes)] + 1
        state *= 0x9E3779B1
        if order == 1:
            valid = in_word[: len(codes)]
        elif order == 2:
            valid = valid | in_word[1:][: len(codes)]
        else:
            valid = valid & in_word[order - 2 :][: len(codes)]
        if order in orders:
            yield ((state >> (32 - bits)) * valid).astype(np.intp)


def _flatten_and_filter(
    lists: pa.ListArray, predicate: Callable[[pa.Array], pa.Array]
) -> tuple[pa.Array, np.ndarray]:
    values = lists.flatten()
    mask = predicate(values)
    return values.filter(mask), pc.list_parent_indices(lists).filter(mask).to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ``WHITESPACE`` and return the words with the index of each word's source text."""
    return _flatten_and_filter(
        pc.ascii_split_whitespace(texts),
        lambda words: pc.greater(pc.binary_length(words), 0),
    )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank lines with the index of each line's source text."""
    return _flatten_and_filter(
        pc.split_pattern(texts, "\n"),
        lambda lines: pc.match_substring_regex(lines, f"[^{WHITESPACE}]"),
    )


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as integer codes starting at 0, in order of first appearance."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Apply ``factorize`` to pairs of integers below 2**31."""
    return factorize(first << 32 | second)


def is_repeat(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the entries that duplicate an earlier one. ``codes`` must come from ``factorize``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by windows of ``width`` at ``starts``."""
    mask = np.zeros(length, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
