"""Byte-level BPE encoding and decoding with a rank-based vocabulary."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, lru_cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.llm.arrays import hash_slices, prefix_sums
from spyhop.llm.perfect_hash import PerfectHash
from spyhop.llm.pretokens import STANDARD_PATTERN, pretokenize
from spyhop.llm.tasks import Columns, with_computed_columns, with_text_columns
from spyhop.llm.texts import TextBlock

# Each distinct pre-token of a block is looked up once, so blocks are larger than elsewhere.
_ENCODING_BLOCK_BYTES = 2**21
# Limits on the number and length of the pre-tokens whose ids each worker caches.
_MAX_CACHED_PIECES = 2**18
_MAX_CACHED_PIECE_BYTES = 32
_DECODE_BATCH_ROWS = 256


class Vocabulary:
    """BPE tokens, their ranks (also used as token ids) and the pre-tokenization pattern."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = STANDARD_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary holds all 256 single bytes")
        if len(set(ranks.values())) < len(ranks) or min(ranks.values()) < 0:
            raise ValueError("ranks must be distinct and not negative")
        self._ranks = dict(ranks)
        self._pattern = pattern
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        token_hashes = _hash_pieces(pa.array(list(ranks), pa.large_binary()))
        self._perfect_hash = PerfectHash(token_hashes)
        self._id_in_slot = np.empty(len(ranks), np.int32)
        self._id_in_slot[self._perfect_hash.slots(token_hashes)] = list(ranks.values())

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = STANDARD_PATTERN
    ) -> Vocabulary:
        """Load a local ``.tiktoken`` file. Each line holds a Base64 token, a space and its rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: TextBlock) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces, offsets = pretokenize(texts, self._pattern)
        dict_encoded = pieces.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        if tokens.null_count:
            raise ValueError(
                f"the vocabulary has no id {flat_ids.filter(tokens.is_null())[0]}"
            )
        token_block = TextBlock.of(tokens)
        offsets = prefix_sums(ids.value_lengths().fill_null(0).to_numpy())
        return TextBlock(token_block.data, token_block.offsets[offsets]).to_arrow()

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Look up single-token pieces by perfect hash and encode the rest with BPE merges."""
        candidate_ids = self._id_in_slot[self._perfect_hash.slots(_hash_pieces(pieces))]
        needs_merge = pc.not_equal(self._tokens.take(candidate_ids), pieces).to_numpy(
            zero_copy_only=False
        )
        cached_merge = self._merge
        rank_of = self._ranks.get
        merged = [
            (
                cached_merge(piece)
                if len(piece) <= _MAX_CACHED_PIECE_BYTES
                else _merge_bytes(rank_of, piece)
            )
            for piece in pieces.filter(needs_merge).to_numpy(zero_copy_only=False)
        ]
        token_counts = np.ones(len(pieces), np.int64)
        token_counts[needs_merge] = (
            np.fromiter(map(len, merged), np.int64, len(merged))
            // candidate_ids.itemsize
        )
        ids = np.repeat(candidate_ids, token_counts)
        ids[np.repeat(needs_merge, token_counts)] = np.frombuffer(
            b"".join(merged), np.int32
        )
        return pa.ListArray.from_arrays(prefix_sums(token_counts), ids)

    @cached_property
    def _merge(self) -> Callable[[bytes], bytes]:
        return lru_cache(_MAX_CACHED_PIECES)(partial(_merge_bytes, self._ranks.get))

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_merge"}


def encode(
    df: DataFrame, vocabulary: Vocabulary, text: str = "text", packed: bool = False
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, without a shuffle.

    There are no special tokens, and merges of equal rank are applied leftmost first. Null or empty
    text yields no ids, long text is never truncated, and invalid UTF-8 is replaced with U+FFFD.
    Every row is encoded, including duplicates, and empty input gives empty output. Other columns
    pass through unless an output column has the same name.

    With ``packed``, also add a binary ``packed_ids`` column of little-endian 32-bit ids.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_block(texts: TextBlock) -> Columns:
        ids = broadcast_vocab.value.encode(texts)
        return (
            {"token_ids": ids, "packed_ids": _pack_token_ids(ids)}
            if packed
            else {"token_ids": ids}
        )

    schema = (
        "token_ids array<int>, packed_ids binary" if packed else "token_ids array<int>"
    )
    return with_text_columns(
        df, F.make_valid_utf8(text), encode_block, schema, _ENCODING_BLOCK_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids") -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, replacing it if it exists.

    The result is binary because a list may end inside a multi-byte character. A null or empty list
    decodes to empty bytes. A null or out-of-vocabulary id fails the job.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(id_lists: pa.Array) -> Iterator[Columns]:
        for offset in range(0, len(id_lists), _DECODE_BATCH_ROWS):
            yield {
                "decoded": broadcast_vocab.value.decode(
                    id_lists.slice(offset, _DECODE_BATCH_ROWS)
                )
            }

    return with_computed_columns(df, F.col(ids), decode_batches, "decoded binary")


def round_trip(df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, with one Python worker per task instead of two."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: TextBlock) -> Columns:
        ids = broadcast_vocab.value.encode(texts)
        return {"token_ids": ids, "decoded": broadcast_vocab.value.decode(ids)}

    schema = "token_ids array<int>, decoded binary"
    valid_text = F.make_valid_utf8(text)
    return with_text_columns(
        df, valid_text, encode_and_decode, schema, _ENCODING_BLOCK_BYTES
    )


def _pack_token_ids(ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().to_numpy().astype("<u4")
    offsets = prefix_sums(ids.value_lengths().to_numpy())
    return TextBlock(flat_ids.view(np.uint8), offsets * flat_ids.itemsize).to_arrow()


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    block = TextBlock.of(pieces)
    return hash_slices(block.data, block.offsets[:-1], block.offsets[1:])


def _merge_bytes(rank_of: Callable[[bytes], int | None], piece: bytes) -> bytes:
    """Apply BPE merges to ``piece`` and return its packed token ids.

    The lowest-ranked adjacent pair is merged, leftmost first, until no pair forms a token. The
    parts are a doubly linked list over byte positions, and candidate merges are kept in a heap, so
    n bytes take O(n log n) steps. Stale candidates, whose parts have since changed, are skipped.
    """
    size = len(piece)
    next_pos = [*range(1, size + 1), -1]
    prev_pos = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := rank_of(piece[start : start + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, stop = heappop(merge_heap)
        middle = next_pos[start]
        if next_pos[middle] != stop:
            continue
        next_pos[start], next_pos[middle], prev_pos[stop] = stop, -1, start
        if start and (rank := rank_of(piece[prev_pos[start] : stop])) is not None:
            heappush(merge_heap, (rank, prev_pos[start], stop))
        if stop < size and (rank := rank_of(piece[start : next_pos[stop]])) is not None:
            heappush(merge_heap, (rank, start, next_pos[stop]))

    ids = array("i")
    start = 0
    while start < size:
        ids.append(rank_of(piece[start : next_pos[start]]))
        start = next_pos[start]
    return ids.tobytes()
