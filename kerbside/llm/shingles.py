"""Word shingles of many texts at once, their min-hashes, and exact set similarity."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd

from .runs import MULTIPLIER, hash_runs

SPACES, PUNCTUATION = b"\t\n\x0b\x0c\r", bytes(c for c in range(33, 127) if not chr(c).isalnum())
TO_SPACE = bytes.maketrans(SPACES, b" " * len(SPACES))

#: Shingles in more than so many sets are counted by matrix products, the others pair by pair.
FREQUENT = 48


def plain_words(text: str | None) -> bytes:
    """The text in lower case without ASCII punctuation, in UTF-8, with spaces for all white space."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(TO_SPACE, PUNCTUATION)


def shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of every run of ``width`` words, and their number per text.

    A text with fewer words, but at least one, has a single shingle of all of them.
    """
    letters = np.frombuffer(b" ".join([b"", *texts]), np.uint8)
    inside = letters != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1 if len(letters) else np.empty(0, np.int64)
    words = hash_runs((letters + np.uint64(1)) * inside, starts)
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    word_ends = np.searchsorted(starts, text_ends)
    n_words = np.diff(word_ends, prepend=0)
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    ends = np.cumsum(counts)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(word_ends - n_words - ends + counts, counts)
    last = np.repeat(word_ends, counts)
    total = np.zeros(len(at), np.uint64)
    words = np.append(words, np.zeros(width, np.uint64))
    for k, factor in enumerate(np.cumprod(np.full(width, MULTIPLIER, np.uint64))):
        total += np.where(at + k < last, words[at + k], np.uint64(0)) * factor
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32)), counts


def min_hashes(hashes: np.ndarray, counts: np.ndarray, number: int, seed: int) -> np.ndarray:
    """For each text with shingles, the least of its hashes under ``number`` different orders."""
    rng = np.random.default_rng(seed)
    values, starts = (hashes >> np.uint64(32)).astype(np.uint32), (np.cumsum(counts) - counts)[counts > 0]
    out = np.empty((len(starts), number), np.uint32)
    for at in range(number):
        factor, shift = rng.integers(0, 1 << 32, 2, dtype=np.uint32)
        out[:, at] = np.minimum.reduceat(values * (factor | np.uint32(1)) + shift, starts) if len(starts) else 0
    return out


def digests(texts: list[bytes]) -> list[bytes]:
    return [hashlib.blake2b(text, digest_size=16).digest() for text in texts]


def similar_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of whether two sets of distinct numbers have at least this Jaccard similarity."""
    n, sizes = len(sets), np.fromiter(map(len, sets), np.int64, len(sets))
    owners = np.repeat(np.arange(n), sizes)
    codes, distinct = pd.factorize(np.concatenate(sets) if n else np.empty(0, np.int32))
    seen = np.bincount(codes, minlength=len(distinct))
    shared = np.zeros((n, n), np.float32)

    often = np.flatnonzero(seen > FREQUENT)
    column = np.full(len(distinct), -1)
    column[often] = np.arange(len(often))
    entry = column[codes]
    for first in range(0, len(often), 2048):
        chosen = (entry >= first) & (entry < first + 2048)
        holds = np.zeros((n, min(2048, len(often) - first)), np.float32)
        holds[owners[chosen], entry[chosen] - first] = 1
        shared += holds @ holds.T

    rare = np.flatnonzero((seen[codes] > 1) & (seen[codes] <= FREQUENT))
    rare = rare[np.lexsort((codes[rare], seen[codes[rare]]))]
    flat = shared.reshape(-1)
    times = seen[codes[rare]]
    for number in np.unique(times):
        groups = owners[rare[times == number]].reshape(-1, number)
        for part in np.array_split(groups, 1 + len(groups) * number // 200_000 * number):
            np.add.at(flat, (part[:, :, None] * n + part[:, None, :]).reshape(-1), 1)

    alike = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(alike, False)
    return alike


def roots(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row of its connected component."""
    root = np.arange(len(alike))
    left = alike.any(1)
    while left.any():
        first = int(left.argmax())
        reached = edge = np.arange(len(alike)) == first
        while edge.any():
            edge = alike[edge].any(0) & ~reached
            reached = reached | edge
        root[reached] = first
        left &= ~reached
    return root
