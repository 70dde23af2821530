"""Words and word n-grams of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACES = b"\t\n\x0b\x0c\r "
# Words are runs of bytes that are not white space, or runs of digits, letters and non-ASCII.
NOT_SPACE = np.array([b not in SPACES for b in range(256)])
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class WordHasher:
    """Splits texts into words and hashes every word, over whole buffers instead of word by word.

    ASCII letters are lower-cased first. A word's hash is a polynomial in its bytes, read off the
    running sum of the buffer, and then mixed.
    """

    def __init__(self, is_word: np.ndarray):
        self.is_word = is_word
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word, and where each text's words start (one more entry than texts)."""
        parts = [b"" if text is None else text.encode("utf-8", "replace") for text in texts]
        data = np.frombuffer((b" ".join(parts) + b" ").translate(LOWER), dtype=np.uint8)
        begins = np.cumsum([0, *(len(part) + 1 for part in parts)])
        if len(data) >= len(self.up):
            self.up, self.down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[1:] = self.is_word[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.up[: len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts]), np.searchsorted(starts, begins)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over the whole word (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive words, or of all words if there are fewer; none if none."""
    span = min(n, len(words))
    if span == 0:
        return words
    grams = words[: len(words) - span + 1]
    for k in range(1, span):
        grams = mixed(grams + np.uint64(k)) + words[k : len(words) - span + 1 + k]
    return mixed(grams + np.uint64(span))


def long_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive words, at a cost that doesn't grow with ``n``."""
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(_BASE, len(words))[: len(words)], out=sums[1:])
    return mixed((sums[n:] - sums[: len(sums) - n]) * _powers(_INVERSE, len(words))[: len(sums) - n])


def text_chunks(texts: list[str | None], chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Cut a batch into ranges of about ``chars`` characters, so that buffers stay small."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
