"""Hashes of words, word runs and lines for many texts at once, in numpy.

A text's bytes are summed as a polynomial, so the hash of any span is one
subtraction and one product.  Equal spans have equal 64-bit hashes everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tiplens.llm.tokens import shared_encoder

#: Bytes of text hashed at a time; a longer text is taken alone.
CHUNK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_flags(chosen: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[np.frombuffer(chosen, np.uint8)] = True
    return flags


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = mix(np.arange(1, 257))
IS_SPACE = byte_flags(WHITE_SPACE)


def text_chunks(texts: Sequence[str | None], chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes of some texts, where each begins and the last ends).

    A line break follows every text.  A null text counts as empty.  A worker
    that encoded texts in an earlier stage forgets their words here, as hashing
    needs the memory.
    """
    shared_encoder.cache_clear()
    first, held, size = 0, [], 0
    for index, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "replace") + b"\n")
        size += len(held[-1])
        if size >= chunk_bytes or index == len(texts) - 1:
            yield first, np.frombuffer(b"".join(held), np.uint8), np.cumsum([0] + [len(x) for x in held])
            first, held, size = index + 1, [], 0


class SpanHashes:
    """Hashes of any spans of some bytes."""

    def __init__(self, data: np.ndarray):
        powers = np.cumprod(np.full(len(data), BASE, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers)])
        self.shifts = np.cumprod(np.full(len(data) + 1, BASE_INVERSE, np.uint64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shifts[starts] + (ends - starts).astype(np.uint64))


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    return edges[::2], edges[1::2]


def word_runs(words: np.ndarray, owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``length`` consecutive words of one text, and the index of each run's first word."""
    n = max(0, len(words) - length + 1)
    first = np.flatnonzero(owners[:n] == owners[length - 1:length - 1 + n])
    total = np.zeros(len(first), np.uint64)
    for place in range(length):
        total = total * np.uint64(BASE) + words[first + place]
    return mix(total), first
