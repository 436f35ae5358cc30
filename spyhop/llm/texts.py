"""Represent a batch of texts as one contiguous byte array for vectorized NumPy processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from spyhop.llm.arrays import run_start_mask, hash_slices, prefix_sums

# Small enough for the arrays derived from a block to fit in the CPU cache.
BLOCK_BYTES = 2**18


@dataclass(frozen=True)
class TextBlock:
    """A batch of complete texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        """Create a zero-copy view of an Arrow string or binary array, which must have no nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        for start, stop in pairwise(self.offsets.tolist()):
            yield self.data[start:stop].tobytes()

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def split(self, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
        """Yield blocks of at most ``max_bytes``, in order. A longer text gets its own block."""
        start_row = 0
        while start_row < len(self):
            stop_row = (
                np.searchsorted(
                    self.offsets, self.offsets[start_row] + max_bytes, "right"
                )
                - 1
            )
            offsets = self.offsets[start_row : max(stop_row, start_row + 1) + 1]
            yield TextBlock(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            start_row += len(offsets) - 1

    def runs(self, byte_classes: np.ndarray) -> TextSlices:
        """Return the maximal runs of bytes with the same nonzero class within each text."""
        is_boundary = np.append(run_start_mask(byte_classes), True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[nonzero_runs]
        return TextSlices(
            self,
            starts,
            boundaries[nonzero_runs + 1],
            np.searchsorted(starts, self.offsets),
        )

    def words(self) -> TextSlices:
        """Tokenize on ASCII whitespace (space, and tab through carriage return)."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )


@dataclass(frozen=True)
class TextSlices:
    """Ordered slices of a block, where slices ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    block: TextBlock
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each slice belongs to."""
        return np.repeat(np.arange(len(self.block)), self.counts())

    def hashes(self) -> np.ndarray:
        return hash_slices(self.block.data, self.starts, self.stops)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one integer per slice) for each text."""
        return np.diff(prefix_sums(values)[self.bounds])
