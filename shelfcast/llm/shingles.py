"""Hashes of words and of runs of words, computed over many texts at once with numpy.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
A word's 64-bit hash is a polynomial over its bytes; prefix sums give that of
every word of a block of text together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Text is hashed in blocks of about so many bytes, to bound the memory of the prefix sums.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1 << 62, 1 << 63, 256, dtype=np.uint64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(made)
    return _powers


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte's place of each word in ``data``."""
    raw = np.frombuffer(data.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(~SPACE[raw], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = powers_up_to(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * powers[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts


def text_blocks(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about BLOCK_BYTES each, or one longer text."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or b"") + 1
        if held >= BLOCK_BYTES:
            yield first, i + 1
            first, held = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """For each text the hashes of its words in order; none for a null text."""
    for first, end in text_blocks(texts):
        block = [t or b"" for t in texts[first:end]]
        hashes, starts = hash_words(b"\n".join(block))
        ends = np.cumsum([len(t) + 1 for t in block])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes, in order, of the runs of ``size`` words; of all words as one run if they are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    total = words[:runs].copy()
    for k in range(1, size):
        total *= np.uint64(_BASE)
        total += words[k : k + runs]
    return np.unique(mix(total))


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """A text column's values as UTF-8."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()
