"""Group a text's sliding windows by minimizer (Schleimer et al., *Winnowing*, 2003).

A window's minimizer is its n-gram with the smallest hash. Identical windows have the same
minimizer regardless of position, and adjacent windows usually share one. A single fingerprint can
therefore represent a whole run of windows without missing any pair of identical windows.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from spyhop.llm.arrays import HASH_MULTIPLIER, run_start_mask, intersect_intervals
from spyhop.llm.texts import TextBlock

_WINDOW_BATCH_SIZE = 2**15


class MinimizerRuns(NamedTuple):
    """Runs of ``counts`` windows at block offsets ``starts``, in the texts indexed by ``rows``."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    fingerprints: np.ndarray


def find_minimizer_runs(
    block: TextBlock, window_size: int, ngram_size: int
) -> MinimizerRuns:
    """Split each text's sliding windows into runs that share a minimizer. Sizes are in bytes."""
    rows = np.flatnonzero(np.diff(block.offsets) >= window_size)
    if not len(rows):
        return MinimizerRuns(rows, rows, rows, rows)
    n_windows = len(block.data) - window_size + 1
    batch_runs = [
        _find_batch_runs(block.data, batch_start, window_size, ngram_size)
        for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE)
    ]
    starts, positions, fingerprints = map(np.concatenate, zip(*batch_runs))
    starts = starts[run_start_mask(positions)]
    fingerprints = fingerprints[run_start_mask(positions)]
    text_idx, run_idx, starts, stops = intersect_intervals(
        block.offsets[rows],
        block.offsets[rows + 1] - window_size + 1,
        starts,
        np.append(starts[1:], n_windows),
    )
    return MinimizerRuns(
        rows[text_idx], starts, stops - starts, fingerprints[run_idx].view(np.int64)
    )


def _find_batch_runs(
    data: np.ndarray, batch_start: int, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the run starts, minimizer positions and minimizer hashes for one batch of windows."""
    batch_bytes = _WINDOW_BATCH_SIZE + window_size - 1
    powers, inverse_powers = _hash_base_powers(batch_bytes)
    chunk = data[batch_start : batch_start + batch_bytes]
    prefix_hashes = np.zeros(len(chunk) + 1, np.uint64)
    np.cumsum(chunk * powers[: len(chunk)], out=prefix_hashes[1:])
    hashes = prefix_hashes[ngram_size:] - prefix_hashes[:-ngram_size]
    hashes *= inverse_powers[: len(hashes)]

    # Pack positions into the low bits so each minimum carries its index and the leftmost wins ties.
    position_mask = np.uint64(2 ** batch_bytes.bit_length() - 1)
    minima = hashes & ~position_mask
    minima |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step

    starts = np.flatnonzero(run_start_mask(minima))
    positions = (minima[starts] & position_mask).astype(np.int64)
    return starts + batch_start, positions + batch_start, hashes[positions]


@lru_cache(4)
def _hash_base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash base raised to the powers 1, 2, 3, ... and 0, -1, -2, ..., modulo 2**64."""
    inverse = pow(int(HASH_MULTIPLIER), -1, 2**64)
    return (
        np.cumprod(np.full(count, HASH_MULTIPLIER)),
        np.cumprod(np.full(count, inverse, np.uint64)) * HASH_MULTIPLIER,
    )
