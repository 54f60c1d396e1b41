"""Word shingles of many texts as 64-bit hashes, MinHash samples and odd sketches."""

from __future__ import annotations

import numpy as np

# Runs of bytes are hashed in blocks of about this size, so that memory stays
# bounded for texts of any length.
BLOCK_BYTES = 1 << 20
SAMPLES = 192
SKETCH_BITS = 512

_SEPARATORS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_random = np.random.default_rng(20_240_229)
_BYTE_VALUE = _random.integers(0, 2**64, 256, np.uint64)
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_FACTORS = _random.integers(0, 2**32, SAMPLES, np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, SAMPLES, np.uint32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that each bit depends on all bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base)]))


def _block_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of a block that ends with a separator."""
    gap = _SEPARATORS[data]
    before = np.concatenate([[True], gap[:-1]])
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(gap & ~before)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * _powers(_BASE, len(data)))])
    # A word's sum times the inverse power of its start doesn't depend on where it stands.
    return starts, mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """Hashes of the words of each text: runs without white space, A-Z in lower case."""
    raw = [(t or "").encode() + b" " for t in texts]
    data, borders = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    starts, hashes, begin = [], [], 0
    while begin < len(data):
        end = min(begin + BLOCK_BYTES, len(data))
        while not _SEPARATORS[data[end - 1]]:
            ahead = np.flatnonzero(_SEPARATORS[data[end:end + BLOCK_BYTES]])
            end = end + int(ahead[0]) + 1 if len(ahead) else min(end + BLOCK_BYTES, len(data))
        at, found = _block_words(data[begin:end])
        starts.append(at + begin)
        hashes.append(found)
        begin = end
    if not texts:
        return []
    return np.split(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), borders[1:-1]))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; of fewer words, one
    hash of them all; of none, nothing."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mixed(total * _BASE + words[k:len(words) - size + 1 + k])
    return np.unique(total)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """SAMPLES MinHash values of a set that isn't empty."""
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(SAMPLES, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 4096):
        part = short[start:start + 4096]
        least = np.minimum(least, (part * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1))
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap, as 64-bit integers: a bit is set if an odd number of samples fall on it."""
    keys = mixed(samples.astype(np.uint64) + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32)))
    odd = np.bincount((keys % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_different_bits(similarity: float) -> int:
    """Bits in which odd sketches of two sets of this similarity differ, on average."""
    differing = 2 * SAMPLES * (1 - similarity)
    return round(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing))
