"""Find and hash the words of many texts at once, as arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spokeshare.llm.common import LOWER_ASCII

#: Bytes of text that are hashed at a time.
TEXT_AT_ONCE = 1 << 20


def odd_numbers(n: int, kind: type, seed: int) -> np.ndarray:
    """Random odd numbers, the same in every process."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, np.iinfo(kind).max, n, dtype=kind, endpoint=True) | kind(1)


BYTE_VALUES = odd_numbers(256, np.uint64, 101)
BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0
BASE = odd_numbers(1, np.uint64, 102)[0]


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words(NamedTuple):
    """Words in order: the bytes of all texts, where each word starts and ends, its hash, words per
    text, and where each text starts, with one more entry for the end."""

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


class WordHasher:
    """Finds words, runs of bytes outside 0x20 and 0x09-0x0D, and hashes them to 64 bits.

    The hash of a word is the polynomial of its bytes' values, read off a running sum over the
    whole text and moved to the origin by the inverse power. `lower` first puts A-Z in lower case.
    """

    def __init__(self, lower: bool = True) -> None:
        self.lower = lower
        self.grow(TEXT_AT_ONCE * 2)

    def grow(self, n: int) -> None:
        self.up, self.down = powers(int(BASE), n), powers(pow(int(BASE), -1, 1 << 64), n)

    def find(self, texts: list[str | None]) -> Words:
        raw = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
        text = b" ".join([b"", *raw, b""])
        if self.lower:
            text = text.translate(LOWER_ASCII)
        codes = np.frombuffer(text, np.uint8)
        if len(codes) > len(self.up):
            self.grow(len(codes))
        values = BYTE_VALUES[codes]
        inside = values != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        values *= self.up[: len(codes)]
        sums = np.cumsum(values, dtype=np.uint64)
        hashes = mixed((sums[ends - 1] - sums[starts - 1]) * self.down[starts])
        bounds = np.cumsum([1, *(len(r) + 1 for r in raw)])
        return Words(text, starts, ends, hashes, np.diff(np.searchsorted(starts, bounds)), bounds)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the number of words of each text."""
        words = self.find(texts)
        return words.hashes, words.counts
