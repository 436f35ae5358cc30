"""Remove long duplicate substrings (Lee et al., *Deduplicating Training Data*, 2022)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.llm.arrays import (
    run_start_mask,
    expand_ranges,
    merge_intervals,
    prefix_sums,
)
from spyhop.llm.minimizers import find_minimizer_runs
from spyhop.llm.prefix_doubling import new_base, find_repeated_positions
from spyhop.llm.sieve import BloomFilter
from spyhop.llm.tasks import (
    SMALL_BATCH_CONF,
    Columns,
    map_batches,
    temp_column_name,
    to_utf8_bytes,
    with_computed_columns,
)
from spyhop.llm.texts import TextBlock
from spyhop.scratch import ScratchSpace
from spyhop.session import session_settings

MIN_LENGTH = 400
SEED_LENGTH = 50

_SPANS_TYPE = "array<struct<start: long, stop: long>>"
_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {_SPANS_TYPE}, kept_bytes binary"
)

# Texts are under 2**31 bytes, so two offsets, or a row index and an offset, pack into one long.
_HALF = 2**32


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    seed_length: int = SEED_LENGTH,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    All occurrences are removed, even if they overlap or are in the same text, so no tie-breaking
    is needed. Substrings are compared as UTF-8 bytes of the original input and never cross text
    boundaries. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal, half-open) and
    ``kept_bytes``. With ``whole_characters``, spans are expanded to character boundaries.

    Winnowing first prunes text that cannot contain a duplicate, then prefix doubling from
    ``seed_length`` bytes verifies the remaining candidates. Neither hashing nor ``seed_length``
    affects the result. A Bloom filter lets fully pruned texts bypass the joins and their shuffles.

    Null texts are treated as empty, long texts are not truncated, and empty input produces empty
    output. Each row is a separate text, so duplicate rows match each other. Keys may be null or
    non-unique, since they only distribute identical texts across tasks. Existing columns are
    preserved unless an added column has the same name.
    """
    if not 0 < min_length <= 2**14 or seed_length < 1:
        raise ValueError(
            "min_length lies between 1 and 16384, and seed_length is positive"
        )
    scratch = ScratchSpace(docs.sparkSession, "repeats")
    span = 2 ** max(13, min_length.bit_length() + 3)
    join_key = F.struct(
        F.xxhash64(key).alias("key"), F.xxhash64(to_utf8_bytes(text)).alias("text")
    )
    texts = docs.select(join_key.alias("doc"), to_utf8_bytes(text).alias("bytes"))

    with session_settings(docs.sparkSession, SMALL_BATCH_CONF):
        candidates_df = _find_candidate_spans(texts, min_length, scratch)
        bloom_filter = BloomFilter.of(candidates_df, "doc", scratch)
        regions_df = _extract_regions(
            bloom_filter.split(texts, "doc")[0].join(candidates_df, "doc"),
            min_length,
            span,
        )
        regions_df = scratch.store(regions_df.withColumn("base", new_base(span)))
        scratch.discard(candidates_df)
        duplicates_df = find_repeated_positions(
            regions_df, span, min_length, seed_length, scratch
        )
    start = F.col("start") + F.col("address") % span
    spans_df = (
        duplicates_df.withColumn("base", F.col("address") - F.col("address") % span)
        .join(regions_df.drop("bytes"), "base")
        .groupBy("doc")
        .agg(_collect_spans(start, start + F.col("count") + (min_length - 1)))
    )

    join_key_col = temp_column_name()
    spans_col = temp_column_name()
    candidate_docs_df, clean_docs_df = bloom_filter.split(
        docs.withColumn(join_key_col, join_key), join_key_col
    )
    joined_df = candidate_docs_df.join(
        spans_df.toDF(join_key_col, spans_col), join_key_col, "left"
    )
    udf_input = F.struct(
        to_utf8_bytes(text).alias("bytes"), F.col(spans_col).alias("spans")
    )
    remove_spans = partial(_remove_spans, whole_characters=whole_characters)
    deduped_df = with_computed_columns(
        joined_df, udf_input, remove_spans, _RESULT_SCHEMA
    ).drop(join_key_col, spans_col)
    passthrough_cols = {
        "n_bytes": F.length(to_utf8_bytes(text)).cast("long"),
        "n_removed": F.lit(0).cast("long"),
        "removed_spans": F.array().cast(_SPANS_TYPE),
        "kept_bytes": to_utf8_bytes(text),
    }
    return deduped_df.union(
        clean_docs_df.drop(join_key_col).withColumns(passthrough_cols)
    )


def _find_candidate_spans(
    texts: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``spans`` covering substrings with a repeated minimizer, grouped by ``doc``."""
    doc_type = texts.schema["doc"].dataType.simpleString()
    runs_df = scratch.store(
        map_batches(
            texts,
            partial(_compute_fingerprints, length=length),
            f"doc {doc_type}, start int, count int, fingerprint long",
        )
    )
    dup_fingerprints_df = scratch.store(
        runs_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    bloom_filter = BloomFilter.of(dup_fingerprints_df, "fingerprint", scratch)
    candidates_df = scratch.store(
        bloom_filter.split(runs_df, "fingerprint")[0]
        .join(dup_fingerprints_df, "fingerprint", "left_semi")
        .groupBy("doc")
        .agg(
            _collect_spans(
                F.col("start"), F.col("start") + F.col("count") + (length - 1)
            )
        )
    )
    scratch.discard(runs_df, dup_fingerprints_df, bloom_filter.table)
    return candidates_df


def _extract_regions(texts: DataFrame, length: int, span: int) -> DataFrame:
    """Merge each text's ``spans`` and extract them as regions shorter than ``span`` bytes."""
    return map_batches(
        texts,
        partial(_split_regions, length=length, max_bytes=span - 1),
        f"doc {texts.schema['doc'].dataType.simpleString()}, start long, bytes binary",
    )


def _compute_fingerprints(texts: pa.RecordBatch, length: int) -> Iterator[Columns]:
    doc_keys = texts["doc"]
    for block in TextBlock.of(texts["bytes"]).split(2**20):
        runs = find_minimizer_runs(block, length, length - length // 3)
        # Periodic text yields the same minimizer many times; two rows suffice to detect the repeat.
        is_group_start = run_start_mask(runs.fingerprints) | run_start_mask(runs.rows)
        keep_indices = np.flatnonzero(is_group_start | np.roll(is_group_start, 1))
        yield {
            "doc": doc_keys.take(runs.rows[keep_indices]),
            "start": (runs.starts - block.offsets[runs.rows])[keep_indices],
            "count": np.add.reduceat(runs.counts, keep_indices),
            "fingerprint": runs.fingerprints[keep_indices],
        }
        doc_keys = doc_keys[len(block) :]


def _split_regions(
    texts: pa.RecordBatch, length: int, max_bytes: int
) -> Iterator[Columns]:
    """Split long spans with ``length - 1`` bytes of overlap, so each substring is in one region."""
    block = TextBlock.of(texts["bytes"])
    rows, starts, stops = _merge_spans(texts["spans"])
    stride = max_bytes - length + 1
    span_indices, chunk_indices = expand_ranges(
        np.zeros_like(rows), (stops - starts - length) // stride + 1
    )
    rows = rows[span_indices]
    starts = starts[span_indices] + chunk_indices * stride
    stops = np.minimum(starts + max_bytes, stops[span_indices])
    byte_ranges = zip(
        (block.offsets[rows] + starts).tolist(), (block.offsets[rows] + stops).tolist()
    )
    yield {
        "doc": texts["doc"].take(rows),
        "start": starts,
        "bytes": [block.data[start:stop].data for start, stop in byte_ranges],
    }


def _remove_spans(marked: pa.Array, whole_characters: bool) -> Iterator[Columns]:
    spans = marked.field("spans")
    for block in TextBlock.of(marked.field("bytes")).split(2**20):
        rows, starts, stops = _merge_spans(spans[: len(block)])
        spans = spans[len(block) :]
        if whole_characters:
            rows, starts, stops = _expand_to_char_boundaries(block, rows, starts, stops)

        boundaries = np.stack([starts, stops], axis=1) + block.offsets[rows, None]
        segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(block.data))
        kept_bytes = block.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        list_offsets = np.searchsorted(rows, np.arange(len(block) + 1))
        cumulative_removed = prefix_sums(stops - starts)[list_offsets]
        yield {
            "n_bytes": np.diff(block.offsets),
            "n_removed": np.diff(cumulative_removed),
            "removed_spans": pa.ListArray.from_arrays(
                list_offsets,
                pa.StructArray.from_arrays([starts, stops], ["start", "stop"]),
            ),
            "kept_bytes": TextBlock(
                kept_bytes, block.offsets - cumulative_removed
            ).to_arrow(),
        }


def _expand_to_char_boundaries(
    block: TextBlock, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    is_continuation_byte = np.append((block.data & 0xC0) == 0x80, False)
    is_continuation_byte[block.offsets] = False
    for _ in range(3):
        starts = starts - is_continuation_byte[block.offsets[rows] + starts]
        stops = stops + is_continuation_byte[block.offsets[rows] + stops]
    return _merge_within_rows(rows, starts, stops)


def _collect_spans(start: Column, stop: Column) -> Column:
    """Collect a text's distinct spans as packed longs, which use less memory than the text."""
    return F.collect_set(start.cast("long") * _HALF + stop).alias("spans")


def _merge_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack and merge spans from :func:`_collect_spans`, returning rows, starts and stops."""
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return _merge_within_rows(rows, *np.divmod(spans.flatten().to_numpy(), _HALF))


def _merge_within_rows(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, stops = merge_intervals(rows * _HALF + starts, rows * _HALF + stops)
    return starts // _HALF, starts % _HALF, stops % _HALF
