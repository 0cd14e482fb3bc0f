"""Word hashes and word shingles of many texts at once, in numpy.

Words are runs of characters other than ASCII white space and control
characters, in lower case.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PIECE = 1 << 19
#: Bits of a shingle's hash; the bits above hold the text that it belongs to.
OWNER_SHIFT = np.uint64(44)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(size: np.ndarray, most: int = 500_000):
    """Ranges of rows with about ``most`` characters together, and no more rows than that."""
    begin, total = 0, 0
    for i, n in enumerate(size):
        total += n + 1
        if total >= most:
            yield slice(begin, i + 1)
            begin, total = i + 1, 0
    if begin < len(size):
        yield slice(begin, len(size))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], raw > 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[: len(raw)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start]), start


def word_hashes(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words per text.

    Texts are joined up to about half a megabyte, which bounds the memory
    beyond the eight bytes that each word's hash takes.
    """
    hashes, counts = [], np.zeros(len(texts), np.int64)
    pending: list[bytes] = []
    owners: list[int] = []
    size = 0

    def flush():
        nonlocal pending, owners, size
        if pending:
            found, start = _hash_words(b"\n".join(pending))
            ends = np.cumsum([len(p) + 1 for p in pending])
            np.add.at(counts, np.array(owners)[np.searchsorted(ends, start, "right")], 1)
            hashes.append(found)
        pending, owners, size = [], [], 0

    for i, text in enumerate(texts):
        data = text.lower().encode("utf-8", "replace") if text else b""
        while data:
            cut = len(data)
            if cut > _PIECE:  # at a space, so that no word is split
                cut = data.find(b" ", _PIECE) + 1 or cut
            pending.append(data[:cut])
            owners.append(i)
            size += cut
            data = data[cut:]
            if size >= _PIECE:
                flush()
    flush()
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), counts


def shingles(texts, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and the text that each belongs to.

    A text of fewer words than a shingle has one shingle of all its words; a
    text without words has none.
    """
    hashed, counts = word_hashes(texts)
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    padded = np.concatenate([hashed, np.zeros(words, np.uint64)])
    take = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(texts)), take)
    at = np.repeat(first - np.concatenate([[0], np.cumsum(take)])[:-1], take) + np.arange(take.sum())
    total = np.zeros(len(at), np.uint64)
    length = np.minimum(counts, words)[owner]
    for k in range(words):
        total = total * _BASE + np.where(k < length, padded[at + k], np.uint64(0))
    return mix(total), owner


def weighted(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingles in order, with how often each occurs.

    A shingle is one number, ``OWNER_SHIFT`` bits of hash below its owner, so
    one plain sort groups the shingles of up to a million texts.
    """
    both = (owner.astype(np.uint64) << OWNER_SHIFT) | (hashes >> (np.uint64(64) - OWNER_SHIFT))
    both.sort()
    new = np.ones(len(both), bool)
    new[1:] = both[1:] != both[:-1]
    at = np.flatnonzero(new)
    return both[at], np.diff(np.append(at, len(both)))
