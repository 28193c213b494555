"""Weighted MinHash signatures by throwing darts (DartMinHash), in numpy.

An element of weight w owns a region w wide. Hash-seeded darts fall on it with
one dart per unit of width and rank on average, the same darts in every set
that holds the element. Each dart names one coordinate of the signature; of
the darts that hit a set's regions, each coordinate keeps the one of least
rank. Two sets agree in a coordinate with the probability of their weighted
Jaccard similarity. Only darts up to a rank limit are thrown, so the cost is
near the size of the signature, not its product with the size of the set.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIERS = [np.uint64(m) for m in (
    0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    x = values.astype(np.uint64) + np.uint64(int(_MULTIPLIERS[0]) * (seed + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * _MULTIPLIERS[1]
    x = (x ^ (x >> np.uint64(27))) * _MULTIPLIERS[2]
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text that each is from.

    ``words`` holds the word hashes of all texts, ``starts`` where each text
    begins, with the end of the last. A text with fewer words is one run.
    """
    counts = np.diff(starts)
    text = np.repeat(np.arange(len(counts)), counts)
    words = words.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    place = np.arange(len(words))
    runs = np.zeros(len(words), np.uint64)
    left = np.repeat(starts[1:], counts) - place
    for i in range(size):
        runs = (runs ^ (runs >> np.uint64(29))) * _MULTIPLIERS[3]
        runs += np.where(left > i, padded[i:i + len(words)], np.uint64(0)) * _MULTIPLIERS[4]
    whole = (left >= size) | (place == np.repeat(starts[:-1], counts)) & (np.repeat(counts, counts) < size)
    return mix(runs[whole]), text[whole]


def regions(elements: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One id for each unit of an element's weight (its repeats in a set), with its set.

    The plain Jaccard similarity of two sets' ids is the weighted one of their elements.
    """
    order = np.lexsort((elements, sets))
    elements, sets = elements[order], sets[order]
    new = np.ones(len(elements), bool)
    new[1:] = (elements[1:] != elements[:-1]) | (sets[1:] != sets[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(elements)), 0))
    repeat = np.arange(len(elements)) - first
    return np.where(repeat == 0, elements, mix(elements + repeat.astype(np.uint64), 1)), sets


def signatures(ids: np.ndarray, sets: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """Signatures (``n_sets`` rows, ``size`` coordinates); all ones for an empty set."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    best = np.full(n_sets * size, empty)
    weight = np.bincount(sets, minlength=n_sets)
    limit = size * (np.log(size) + 3) / np.maximum(weight, 1)
    open_sets = weight > 0
    while open_sets.any():
        chosen = open_sets[sets]
        x, s = ids[chosen], sets[chosen]
        rank = np.zeros(len(x))
        throw = 0
        while len(x):  # each region's next dart, until its rank passes the limit
            throw += 1
            dart = mix(x, 2 * throw)
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
            near = rank <= limit[s]
            x, s, rank, dart = x[near], s[near], rank[near], mix(dart[near], 2 * throw + 1)
            value = (rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) \
                | (dart & np.uint64(0xFFFFFFFF))
            np.minimum.at(best, s * size + ((dart >> np.uint64(32)) % np.uint64(size)).astype(np.int64), value)
        # A coordinate that no dart hit: throw further for that set.
        open_sets &= (best.reshape(n_sets, size) == empty).any(axis=1)
        limit = np.where(open_sets, limit * 2, limit)
    return best.reshape(n_sets, size)


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` neighbouring coordinates."""
    n, size = signature.shape
    parts = signature.reshape(n, size // rows, rows)
    out = np.broadcast_to(np.arange(size // rows, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(rows):
        out = mix(out ^ parts[:, :, i])
    return out
