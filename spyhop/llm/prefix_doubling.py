"""Find suffixes that share a prefix of a given length, using distributed prefix doubling.

As in Manber and Myers, *Suffix Arrays* (1993), each position has a rank that identifies its first
h bytes. Sorting and reranking the pairs ``(rank[p], rank[p + h])`` doubles h. Positions with a
unique rank are dropped, and iteration stops when none remain or h reaches the target length.

One row per position would be dozens of times the size of the text. However, consecutive positions
in a duplicated passage have consecutive ranks, and periodic text repeats the same ranks, so ranks
are run-length encoded. A row ``(places, skip, count, rank)`` holds a run and its repeats in one
region: starting ``skip`` bytes after each address in ``places``, ``count`` positions have
consecutive ranks beginning at ``rank``. Ranks are equal if and only if the bytes are equal, but
they do not follow lexicographic order.

Addresses and ranks both consist of a base (a multiple of ``span``) plus an offset below ``span``.
Work is grouped by base, so group size does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spyhop.llm.arrays import (
    run_start_mask,
    expand_ranges,
    factorize,
    intersect_intervals,
    merge_intervals,
    prefix_sums,
)
from spyhop.llm.minimizers import find_minimizer_runs
from spyhop.llm.tasks import Columns, map_batches, map_groups, to_numpy_columns
from spyhop.llm.texts import TextBlock
from spyhop.operators.skew import broadcast_if_small, sample_hot_keys
from spyhop.scratch import ScratchSpace

_PARTITION_BITS = 21
_SEGMENT_BLOCK_BYTES = 2**20
_SEGMENT_BATCH_SIZE = 2**16
_RUN_BATCH_SIZE = 2**17


def new_base(span: int) -> Column:
    """Generate a unique multiple of ``span`` per row. Materialize the rows before reusing it."""
    rows_per_partition = 2 ** (63 - _PARTITION_BITS) // span
    partition = F.spark_partition_id().cast("long")
    row = F.monotonically_increasing_id() % 2**33
    in_range = (partition < 2**_PARTITION_BITS) & (row < rows_per_partition)
    overflow = F.raise_error(
        F.lit("too many partitions, or rows in one, to give each an address")
    )
    return F.when(in_range, (partition * rows_per_partition + row) * span).otherwise(
        overflow
    )


def find_repeated_positions(
    regions: DataFrame, span: int, length: int, seed_length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(address, count)`` runs of positions that start a repeated ``length``-byte string.

    Each row of ``regions`` has a ``base`` and fewer than ``span`` ``bytes``. Substrings never cross
    a region boundary. Initial ranks come from directly comparing ``seed_length``-byte substrings.
    """
    prefix_length = min(seed_length, length)
    ranks, scratch_tables = _compute_seed_ranks(regions, prefix_length, scratch)
    while prefix_length < length:
        offset = min(prefix_length, length - prefix_length)
        prefix_length += offset
        build_pairs = partial(
            _build_rank_pairs,
            span=span,
            offset=offset,
            min_count=length - prefix_length + 1,
        )
        schema = "places array<long>, count int, rank long, distance long"
        pairs = scratch.store(_map_runs(ranks, span, build_pairs, schema))
        scratch.discard(*scratch_tables)
        if pairs.isEmpty():
            return pairs.selectExpr("places[0] AS address", "count")
        ranks, scratch_tables = _rerank(pairs, span, scratch)
    return _map_runs(ranks, span, _merge_runs, "address long, count int")


def _map_runs(
    ranks: DataFrame, span: int, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to run starts, ends and ranks in address order, never splitting a region."""

    def transform(batch: pa.RecordBatch) -> Iterator[Columns]:
        skips, counts, first_ranks = to_numpy_columns(batch, "skip", "count", "rank")
        rows = np.repeat(
            np.arange(len(batch)), batch["places"].value_lengths().to_numpy()
        )
        starts = batch["places"].flatten().to_numpy() + skips[rows]
        rows = rows[np.argsort(starts)]
        starts = np.sort(starts)
        splits = np.searchsorted(
            starts, starts[_RUN_BATCH_SIZE::_RUN_BATCH_SIZE] // span * span
        )
        for chunk_rows, addresses in zip(
            np.split(rows, splits), np.split(starts, splits)
        ):
            yield func(
                addresses, addresses + counts[chunk_rows], first_ranks[chunk_rows]
            )

    by_region = ranks.withColumn("region", F.expr(f"places[0] DIV {span}"))
    return map_groups(by_region, ["region"], transform, schema)


def _build_rank_pairs(
    addresses: np.ndarray,
    ends: np.ndarray,
    ranks: np.ndarray,
    span: int,
    offset: int,
    min_count: int,
) -> Columns:
    """Build runs with their ``rank`` and the ``distance`` to the rank ``offset`` bytes ahead."""
    rank_deltas = ranks - addresses
    is_run_start = run_start_mask(rank_deltas) | (addresses != np.roll(ends, 1))
    addresses = addresses[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    rank_deltas = rank_deltas[is_run_start]
    left_idx, right_idx, starts, stops = intersect_intervals(
        addresses, ends, addresses - offset, ends - offset
    )
    # A full-length repeat requires at least min_count consecutive candidate positions.
    merged_starts, merged_stops = merge_intervals(starts, stops)
    is_candidate = (merged_stops - merged_starts >= min_count)[
        np.searchsorted(merged_starts, starts, "right") - 1
    ]

    distances = rank_deltas[right_idx] - rank_deltas[left_idx] + offset
    runs = np.stack(
        [stops - starts, starts + rank_deltas[left_idx], distances, starts // span]
    )[:, is_candidate]
    order = np.lexsort(runs)
    distinct = np.flatnonzero(
        np.any([run_start_mask(values[order]) for values in runs], axis=0)
    )
    run_addresses = pa.ListArray.from_arrays(
        np.append(distinct, len(order)), starts[is_candidate][order]
    )
    return {
        "places": run_addresses,
        **dict(zip(("count", "rank", "distance"), runs[:, order[distinct]])),
    }


def _merge_runs(addresses: np.ndarray, ends: np.ndarray, _: np.ndarray) -> Columns:
    starts, stops = merge_intervals(addresses, ends)
    return {"address": starts, "count": stops - starts}


def _rerank(
    pairs: DataFrame, span: int, scratch: ScratchSpace
) -> tuple[DataFrame, list[DataFrame]]:
    """Sort the rank pairs, drop those that occur once, and assign new ranks to the rest.

    Runs share a pair where their distances match and their ranks overlap. A sweep line finds the
    overlaps: each run adds +1 at its first rank and -1 past its last. These deltas are aggregated
    before the shuffle, so even a pair shared by a third of the corpus is sorted as two rows. Also
    returns the scratch tables that the result depends on.
    """
    group_keys = ["rank_base", "distance"]
    rank_offset = F.col("rank") % span
    intervals = pairs.select(
        "places",
        "distance",
        (F.col("rank") - rank_offset).alias("rank_base"),
        rank_offset.alias("first"),
        (rank_offset + F.col("count")).alias("stop"),
    )
    deltas = (
        intervals.withColumn("n", F.size("places"))
        .select(*group_keys, F.expr("stack(2, first, n, stop, -n) AS (at, step)"))
        .groupBy(*group_keys, "at")
        .agg(F.sum("step").alias("step"))
    )
    sweep_window = Window.partitionBy(*group_keys).orderBy("at")
    cumulative_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    overlaps = scratch.store(
        deltas.withColumn("holders", F.sum("step").over(cumulative_window))
        .filter("(holders > 1) != (holders - step > 1)")
        .withColumn("until", F.lead("at").over(sweep_window))
        .filter("holders > 1")
        .select(*group_keys, "at", "until", new_base(span).alias("new_base"))
    )

    start = F.greatest("first", "at")
    stop = F.least("stop", "until")
    ranks = (
        intervals.join(overlaps, group_keys)
        .filter(start < stop)
        .select(
            "places",
            (start - F.col("first")).alias("skip"),
            (stop - start).alias("count"),
            (F.col("new_base") + start).alias("rank"),
        )
    )
    return ranks, [pairs, overlaps]


def _compute_seed_ranks(
    regions: DataFrame, length: int, scratch: ScratchSpace
) -> tuple[DataFrame, list[DataFrame]]:
    """Rank each repeated ``length``-byte substring by the address of its first occurrence.

    Substrings are shuffled in segments, one per minimizer, and bucketed by minimizer so identical
    substrings are colocated. Segments are deduplicated per batch before the shuffle. Also returns
    the scratch tables that the result depends on.
    """
    segments = scratch.store(
        map_batches(
            regions.select("base", "bytes"),
            partial(_split_into_segments, length=length),
            "bucket long, segment long, bytes binary, has_copies boolean, "
            "copies array<array<long>>",
        )
    )
    hot_buckets = scratch.store(sample_hot_keys(segments, "bucket").select("bucket"))
    shuffle_input = segments.drop("copies")
    if hot_buckets.isEmpty():
        ranked = _rank_by_bucket(shuffle_input, length)
    else:
        buckets = broadcast_if_small(hot_buckets)
        ranked = _rank_by_bucket(
            shuffle_input.join(buckets, "bucket", "anti"), length
        ).unionByName(
            _rank_oversized_buckets(
                shuffle_input.join(buckets, "bucket", "semi"), length, scratch
            )
        )

    duplicates = segments.filter("has_copies").select("segment", "copies")
    addresses = F.explode(F.coalesce("copies", F.array(F.array("segment")))).alias(
        "places"
    )
    ranks = ranked.join(duplicates, "segment", "left").select(
        addresses, "skip", "count", "rank"
    )
    return ranks, [segments, hot_buckets]


def _split_into_segments(regions: pa.RecordBatch, length: int) -> Iterator[Columns]:
    (bases,) = to_numpy_columns(regions, "base")
    for block in TextBlock.of(regions["bytes"]).split(_SEGMENT_BLOCK_BYTES):
        runs = find_minimizer_runs(block, length, max(length // 3, 1))
        addresses = bases[runs.rows] + runs.starts - block.offsets[runs.rows]
        bases = bases[len(block) :]

        max_size = 2 * length
        padded = np.concatenate([block.data, np.zeros(max_size, np.uint8)])
        windows = sliding_window_view(padded, max_size)
        # Periodic text yields nearly one segment per byte, so also limit batches by segment count.
        for batch_start in range(0, len(addresses), _SEGMENT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SEGMENT_BATCH_SIZE)
            sizes = runs.counts[batch] + length - 1
            data = windows[runs.starts[batch]][np.arange(max_size) < sizes[:, None]]
            segments = TextBlock(data, prefix_sums(sizes)).to_arrow()
            yield _deduplicate_segments(
                segments, addresses[batch], runs.rows[batch], runs.fingerprints[batch]
            )


def _deduplicate_segments(
    segments: pa.Array, addresses: np.ndarray, regions: np.ndarray, buckets: np.ndarray
) -> Columns:
    """Keep each segment's first occurrence and, if duplicated, list all its addresses by region."""
    codes, first_idx = factorize(segments)
    has_copies = np.bincount(codes) > 1
    copies = np.flatnonzero(has_copies[codes])
    copies = copies[np.argsort(codes[copies], kind="stable")]
    group_starts = np.flatnonzero(
        run_start_mask(codes[copies]) | run_start_mask(regions[copies])
    )
    by_region = pa.ListArray.from_arrays(
        np.append(group_starts, len(copies)), addresses[copies]
    )
    list_offsets = np.searchsorted(
        codes[copies[group_starts]], np.arange(len(first_idx) + 1)
    )
    return {
        "bucket": buckets[first_idx],
        "segment": addresses[first_idx],
        "bytes": segments.take(first_idx),
        "has_copies": has_copies,
        "copies": pa.ListArray.from_arrays(list_offsets, by_region),
    }


def _rank_by_bucket(segments: DataFrame, length: int) -> DataFrame:
    return map_groups(
        segments,
        ["bucket"],
        partial(_rank_strings, length=length),
        "segment long, skip int, count int, rank long",
        order=["segment"],
    )


def _rank_strings(buckets: pa.RecordBatch, length: int) -> Iterator[Columns]:
    addresses, has_copies = to_numpy_columns(buckets, "segment", "has_copies")
    segments = TextBlock.of(buckets["bytes"])
    segment_idx, starts = expand_ranges(
        segments.offsets[:-1], np.diff(segments.offsets) - length + 1
    )
    substrings = pa.py_buffer(
        sliding_window_view(segments.data, length)[starts].ravel()
    )
    codes, first_idx = factorize(
        pa.Array.from_buffers(pa.binary(length), len(starts), [None, substrings])
    )
    skips = starts - segments.offsets[segment_idx]
    repeated = np.flatnonzero(has_copies[segment_idx] | (np.bincount(codes) > 1)[codes])
    ranks = (addresses[segment_idx[first_idx]] + skips[first_idx])[codes[repeated]]
    segment_idx = segment_idx[repeated]
    skips = skips[repeated]
    indices = np.arange(len(repeated))
    run_starts = np.flatnonzero(
        run_start_mask(segment_idx)
        | run_start_mask(skips - indices)
        | run_start_mask(ranks - indices)
    )
    yield {
        "segment": addresses[segment_idx[run_starts]],
        "skip": skips[run_starts],
        "count": np.diff(run_starts, append=len(repeated)),
        "rank": ranks[run_starts],
    }


def _rank_oversized_buckets(
    segments: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute seed ranks for buckets too large for one task, using one row per substring."""
    skips = F.explode(F.sequence(F.lit(0), F.length("bytes") - length))
    substrings = segments.withColumn("skip", skips).select(
        "segment",
        "skip",
        "has_copies",
        F.substring("bytes", F.col("skip") + 1, length).alias("string"),
    )
    repeated = (
        substrings.groupBy("string")
        .agg(
            F.min(F.col("segment") + F.col("skip")).alias("rank"),
            ((F.count("*") > 1) | F.bool_or("has_copies")).alias("repeats"),
        )
        .filter("repeats")
    )
    ranked = substrings.join(scratch.store(repeated), "string")
    return ranked.select("segment", "skip", F.lit(1).alias("count"), "rank")
