"""Pre-filter join inputs with a Bloom filter to avoid shuffling rows that cannot match."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.functions.quoting import identifier
from spyhop.llm.tasks import temp_column_name
from spyhop.scratch import ScratchSpace

MAX_FILTER_WORDS = 2**19


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A Bloom filter over join keys, stored as a ``table`` of at most ``words`` 64-bit words.

    This bounds the broadcast size. More keys raise the false positive rate, but there are never
    false negatives.
    """

    table: DataFrame
    words: int

    @classmethod
    def of(
        cls,
        keys_df: DataFrame,
        key: str,
        scratch: ScratchSpace,
        n_words: int = MAX_FILTER_WORDS,
    ) -> BloomFilter:
        bitset_df = keys_df.groupBy(_word_index(key, n_words).alias("word")).agg(
            F.bit_or(_bit_mask(key)).alias("set")
        )
        return cls(scratch.store(bitset_df), n_words)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and definite non-matches."""
        index_col = temp_column_name()
        bits_col = temp_column_name()
        mask = _bit_mask(key)
        bitset_df = F.broadcast(self.table.toDF(index_col, bits_col))
        joined_df = df.join(
            bitset_df, _word_index(key, self.words) == F.col(index_col), "left"
        )
        is_hit = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
        return joined_df.filter(is_hit).drop(index_col, bits_col), joined_df.filter(
            ~is_hit
        ).drop(index_col, bits_col)


def _word_index(key: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key), n_words)


def _bit_mask(key: str) -> Column:
    """Build a mask from three hashed bit positions. Only a shift amount's low six bits are used."""
    bit_positions = (
        f"int(shiftright(xxhash64({identifier(key)}), {shift}))"
        for shift in (40, 46, 52)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
