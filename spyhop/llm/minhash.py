"""Word n-gram hashing, MinHash signatures (Broder, 1997) and LSH banding for candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from spyhop.llm.arrays import (
    HASH_MULTIPLIER,
    expand_ranges,
    mix,
    ngram_hashes,
    prefix_sums,
)
from spyhop.llm.texts import TextBlock


@dataclass(frozen=True)
class Banding:
    """Two texts are candidates if all ``rows`` MinHash values match in any of ``bands`` bands."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that reaches ``recall`` for pairs at ``similarity``."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("the similarity lies in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach recall {recall} at {similarity}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(
        self, ngrams: np.ndarray, bounds: np.ndarray, seed: int
    ) -> np.ndarray:
        """Return one hash per band for each text that has n-grams. No two bands share a hash."""
        starts = bounds[:-1][np.diff(bounds) > 0]
        values = (mix(ngrams) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        random_values = mix(
            np.arange(self.bands * self.rows, dtype=np.uint64) + mix(np.array([~seed]))
        )
        multipliers = random_values.astype(np.uint32) | np.uint32(1)
        signatures = np.empty((len(multipliers), len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, min_hashes in zip(multipliers, signatures):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=min_hashes
            )

        hashes = mix(np.arange(1, self.bands + 1))[:, None]
        for row in signatures.reshape(self.rows, self.bands, len(starts)):
            hashes = mix(hashes + row)
        return hashes.T.view(np.int64)


def min_ngram_hashes(block: TextBlock, n: int) -> np.ndarray:
    """Return one MinHash value per text, shared by most near duplicates; 0 if it has no words."""
    hashes, bounds = hash_word_ngrams(block, n)
    min_hashes = np.zeros(len(block), np.uint64)
    has_words = np.diff(bounds) > 0
    min_hashes[has_words] = np.minimum.reduceat(mix(hashes), bounds[:-1][has_words])
    return min_hashes.view(np.int64)


def hash_word_ngrams(block: TextBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word n-grams, and each text's offset into them.

    A text with at least one but fewer than ``n`` words yields a single n-gram of all its words.
    """
    words = block.words()
    word_hashes = words.hashes()
    n_words = words.counts()
    counts = np.where(n_words > 0, np.maximum(n_words - n + 1, 1), 0)
    _, starts = expand_ranges(words.bounds[:-1], counts)
    hashes = ngram_hashes(np.append(word_hashes, np.full(n, HASH_MULTIPLIER)), n)[
        starts
    ]
    bounds = prefix_sums(counts)
    for row in np.flatnonzero((n_words > 0) & (n_words < n)):
        row_word_hashes = word_hashes[words.bounds[row] : words.bounds[row + 1]]
        hashes[bounds[row]] = ngram_hashes(row_word_hashes, len(row_word_hashes))[0]
    return hashes, bounds
