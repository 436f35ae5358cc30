"""Small NumPy building blocks for the work inside tasks: hashes, ranges and intervals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SLICE_BYTES = 64


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:stop]`` that depends on those bytes alone."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes_at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = stops - starts
    hashes = mix(eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * HASH_MULTIPLIER

    unfinished = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SLICE_BYTES))
    for done in range(8, _SHORT_SLICE_BYTES, 8):
        left = lengths[unfinished] - done
        following = (
            eight_bytes_at[starts[unfinished] + done]
            & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        )
        hashes[unfinished] = mix(hashes[unfinished] ^ following)
        unfinished = unfinished[left > 8]
    for index in np.flatnonzero(lengths > _SHORT_SLICE_BYTES).tolist():
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : stops[index]])
    return hashes


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The rolling polynomial hash of every ``n`` consecutive values."""
    count = max(len(hashes) - n + 1, 0)
    rolled = hashes[:count].copy()
    for shift in range(1, n):
        rolled *= HASH_MULTIPLIER
        rolled += hashes[shift : shift + count]
    return rolled


def prefix_sums(amounts: np.ndarray) -> np.ndarray:
    """The sum of the amounts before each position, and last their total."""
    sums = np.zeros(len(amounts) + 1, np.int64)
    np.cumsum(amounts, out=sums[1:])
    return sums


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All members of the ranges ``[start, start + count)``: the range of each, and its value."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) + (starts - prefix_sums(counts)[:-1])[owners]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from their predecessor; the first one does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def collapse_spaces(codes: np.ndarray) -> np.ndarray:
    """Character codes without the blanks that follow a blank."""
    return codes[(codes != ord(" ")) | run_start_mask(codes)]


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number distinct values as they appear: each value's number, and each number's first place."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    numbers = array.dictionary_encode().indices.to_numpy()
    return numbers, np.flatnonzero(run_start_mask(np.maximum.accumulate(numbers)))


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open intervals, as sorted intervals that do not touch."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(stops[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def intersect_intervals(
    starts: np.ndarray,
    stops: np.ndarray,
    other_starts: np.ndarray,
    other_stops: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where two sorted lists of disjoint intervals overlap: index in either, start and stop."""
    first = np.searchsorted(other_stops, starts, side="right")
    own, other = expand_ranges(first, np.searchsorted(other_starts, stops) - first)
    return (
        own,
        other,
        np.maximum(starts[own], other_starts[other]),
        np.minimum(stops[own], other_stops[other]),
    )
