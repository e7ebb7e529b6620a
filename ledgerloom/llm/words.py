"""Hashes of words, word sequences and word sets, computed over whole batches of texts.

A word is a run of bytes other than ASCII white space.  Texts come as one array of
UTF-8 bytes with the position at which each text starts, so that numpy works on
many documents at a time.  Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BLOCK = 1 << 15
SHINGLE_BITS = 52

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE, _BLOCK + 1), _powers(_BASE_INVERSE, _BLOCK + 1)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of several texts, in order.

    ``hashes`` and ``starts`` (byte positions) have an entry per word; words of text
    ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of all texts; ``lower`` folds A-Z first.

    A word is hashed as a polynomial of its bytes.  Sums over a block give every
    word's value at once; blocks end between words unless one word fills a block.
    """
    if lower:
        data = _LOWER[data]
    inside = ~_WHITE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    first[text_starts] = inside[text_starts]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = int(np.searchsorted(ends, at + _BLOCK, "right"))
        if j == i:  # a word longer than a block
            hashes[i] = _long_word(data[at:ends[i]])
            i += 1
            continue
        size = int(ends[j - 1] - at)
        terms = (data[at:ends[j - 1]].astype(np.uint64) + np.uint64(1)) * _UP[:size]
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        a, b = starts[i:j] - at, ends[i:j] - at
        hashes[i:j] = (sums[b] - sums[a]) * _DOWN[a]
        i = j
    return Words(mix64(hashes), starts, np.searchsorted(starts, offsets))


def _long_word(data: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for at in range(0, len(data), _BLOCK):
        part = data[at:at + _BLOCK].astype(np.uint64) + np.uint64(1)
        total += int(np.sum(part * _UP[:len(part)], dtype=np.uint64)) * scale
        scale = scale * int(_UP[_BLOCK]) % (1 << 64)
    return np.uint64(total % (1 << 64))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the position it starts at.

    Runs may cross from one text into the next; ``within`` tells which do not.
    """
    n = max(len(hashes) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * _BASE + hashes[k:k + n]
    return mix64(total)


def within(words: Words, length: int) -> np.ndarray:
    """Whether the run of ``length`` words starting at each position stays in one text."""
    n = max(len(words.hashes) - length + 1, 0)
    until = np.repeat(words.bounds[1:], words.counts)[:n]
    return np.arange(n) + length <= until


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (owner, hash), sorted by both.

    Shingle hashes have 52 bits; the rest numbers the texts, at most 4096 at a time.

    A text with fewer words than ``length`` has its whole sequence as one shingle; a
    text without words has none.
    """
    hashes, keep = sequence_hashes(words.hashes, length), within(words, length)
    owner = words.owner
    sets = [(owner[:len(keep)][keep], hashes[keep])]
    counts = words.counts
    for short in range(1, length):
        texts = np.flatnonzero(counts == short)
        if len(texts):
            at = words.bounds[texts]
            whole = np.zeros(len(texts), np.uint64)
            for k in range(short):
                whole = whole * _BASE + words.hashes[at + k]
            sets.append((texts, mix64(whole + np.uint64(short))))
    keys = np.concatenate([(texts.astype(np.uint64) << np.uint64(SHINGLE_BITS))
                           | (values >> np.uint64(64 - SHINGLE_BITS)) for texts, values in sets])
    keys.sort()
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    keys = keys[new]
    return (keys >> np.uint64(SHINGLE_BITS)).astype(np.int64), keys & np.uint64((1 << SHINGLE_BITS) - 1)


def word_group_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of each group of consecutive words; ``first`` has the groups' first positions."""
    if not len(first):
        return np.empty(0, np.uint64)
    place = np.arange(len(hashes)) - np.repeat(first, np.diff(first, append=len(hashes)))
    return mix64(np.add.reduceat(mix64(hashes + place.astype(np.uint64) * _BASE), first))
