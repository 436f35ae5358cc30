"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH banding.

Texts that share a band hash are candidates, and candidate pairs are verified on their full n-gram
sets. Bucket sizes are never capped. Instead, four lossless steps keep large buckets cheap:

1. Exact duplicates are collapsed to one representative.
2. Candidates with too many *exclusive* n-grams, those found in no other candidate, cannot reach the
   threshold and are pruned. This empties the buckets caused by boilerplate.
3. *Equivalent* candidates differ only in exclusive n-grams, like pages from one template, so they
   are equally similar to every other text. They are also collapsed to one representative.
4. The rest is split into blocks, and each pair of blocks with candidates forms a *tile*, a small
   unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.functions.chance import DEFAULT_SEED
from spyhop.llm.arrays import run_start_mask, factorize, mix, prefix_sums
from spyhop.llm.links import (
    TALLY_SCHEMA,
    LinkTally,
    deduplicate_exact,
    assign_duplicate_groups,
)
from spyhop.llm.minhash import Banding, hash_word_ngrams
from spyhop.llm.tasks import (
    Columns,
    map_groups,
    to_numpy_matrix,
    to_numpy_columns,
    temp_column_name,
    to_utf8_bytes,
    with_text_columns,
)
from spyhop.llm.texts import TextBlock
from spyhop.operators.skew import broadcast_if_small
from spyhop.scratch import ScratchSpace

# Block sizing counts each text as at least this many n-grams, which also bounds pairs per tile.
_MIN_TEXT_LOAD = 2**9
_COMPARISON_BATCH_WORDS = 2**16


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for linking texts whose word ``n``-gram similarity is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. Raising ``max_hashes`` reduces false-positive candidates. Candidates
    are compared in blocks of about ``block_ngrams`` n-grams, which does not affect the result.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 320
    block_ngrams: int = 2**19
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.n < 1:
            raise ValueError("an n-gram has at least one word")

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def jaccard_join(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``n_links``, ``class_id`` and ``kept`` for each integer ``key``.

    ``n_links`` counts the other documents that meet the threshold, including exact duplicates.
    ``class_id`` is the smallest key in the connected component, and that document is ``kept``.

    Exact duplicates and equivalent candidates need no comparisons. Counting the links among m other
    near duplicates takes m * m / 2 comparisons, distributed over the tiles.

    Words are split on ASCII whitespace and are case-sensitive. Long texts are not truncated, a text
    of fewer than ``n`` words is a single n-gram, and a text that is null or has no words has no
    links. Rows are deduplicated by key, keeping the text with the greatest hash. Rows with a null
    key are dropped. Other columns are ignored, and empty input gives an empty result.
    """
    scratch = ScratchSpace(docs.sparkSession, "jaccard")
    texts = docs.select(
        F.col(key).cast("long").alias("id"),
        F.xxhash64(to_utf8_bytes(text)).alias("digest"),
        to_utf8_bytes(text).alias("bytes"),
    )
    members, distinct_docs = deduplicate_exact(
        _compute_signatures(texts, settings), scratch
    )
    candidates = scratch.store(
        _find_candidates(texts, distinct_docs, settings.n, scratch)
    )
    equivalence_groups = _group_equivalent_candidates(
        candidates, settings.threshold, scratch
    )
    docs_to_compare = scratch.store(
        candidates.drop("copies").join(
            equivalence_groups.filter("id = first_twin").select("id", "copies"), "id"
        )
    )
    tallies = map_groups(
        _build_tiles(docs_to_compare, settings.block_ngrams, scratch),
        ["first_block", "second_block"],
        partial(_verify_tiles, threshold=settings.threshold),
        TALLY_SCHEMA,
        order=["block"],
    )

    representatives = distinct_docs.withColumnRenamed("copies", "exact").join(
        equivalence_groups, "id", "left"
    )
    representatives = representatives.selectExpr(
        "content", "coalesce(first_twin, id) AS id", "coalesce(copies, exact) AS copies"
    )
    groups = assign_duplicate_groups(members, representatives, tallies, scratch)
    scratch.discard(candidates, docs_to_compare)
    return groups.select(
        F.col("id").alias(key),
        "n_links",
        F.col("group").alias("class_id"),
        (F.col("id") == F.col("group")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row of ``docs``, with all columns, per duplicate group of :func:`jaccard_join`.

    If several rows share a kept key, the one whose text was compared is retained. Rows with a null
    key belong to no group; they are retained and deduplicated by exact text.
    """
    kept_docs = jaccard_join(docs, settings, key, text).filter("kept")
    join_key_col = temp_column_name()
    row_col = temp_column_name()
    digest = F.xxhash64(to_utf8_bytes(text))
    join_key = F.struct(
        F.col(key).cast("long").alias("id"),
        F.when(F.isnull(key), digest).alias("digest"),
    )
    kept_keys = kept_docs.select(
        F.struct(
            F.col(key).alias("id"), F.lit(None).cast("long").alias("digest")
        ).alias(join_key_col),
        "kept",
    )
    return (
        docs.select(
            join_key.alias(join_key_col),
            F.struct("*").alias(row_col),
            digest.alias("digest"),
        )
        .join(kept_keys, join_key_col, "left")
        .filter(F.col("kept") | F.isnull(F.col(join_key_col)["id"]))
        .groupBy(join_key_col)
        .agg(F.max_by(row_col, "digest").alias(row_col))
        .select(f"{row_col}.*")
    )


def _compute_signatures(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    banding = settings.banding

    def compute_band_hashes(block: TextBlock) -> Columns:
        ngrams, bounds = hash_word_ngrams(block, settings.n)
        offsets = prefix_sums((np.diff(bounds) > 0) * banding.bands)
        hashes = banding.band_hashes(ngrams, bounds, settings.seed)
        return {"bands": pa.ListArray.from_arrays(offsets, hashes.ravel())}

    content = F.struct("digest", F.xxhash64("bands").alias("sketch"))
    return with_text_columns(
        texts, "bytes", compute_band_hashes, "bands array<long>"
    ).select(
        "id",
        F.when(F.size("bands") > 0, content).alias("content"),
        F.col("bands").alias("item"),
    )


def _find_shared_buckets(signatures: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return a row per ``id`` and shared ``bucket``, with the bucket's minimum id as ``leader``."""
    entries = signatures.select("id", F.explode("bands").alias("bucket"))
    shared_buckets = scratch.store(
        entries.groupBy("bucket")
        .agg(F.min("id").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    return entries.join(broadcast_if_small(shared_buckets), "bucket")


def _find_candidates(
    texts: DataFrame, distinct_docs: DataFrame, n: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the distinct documents that share a bucket, with their sets of ``ngrams``."""

    def build_ngram_sets(block: TextBlock) -> Columns:
        hashes, bounds = hash_word_ngrams(block, n)
        sets = [
            ngrams[run_start_mask(ngrams)]
            for ngrams in map(np.sort, np.split(mix(hashes), bounds[1:-1]))
        ]
        sizes = np.array([len(ngrams) for ngrams in sets])
        return {
            "ngrams": pa.ListArray.from_arrays(
                prefix_sums(sizes), np.concatenate(sets).view("i8")
            ),
            "size": sizes,
            "set_hash": np.array(
                [np.bitwise_xor.reduce(ngrams) for ngrams in sets]
            ).view("i8"),
        }

    signatures = distinct_docs.select(
        "id", "content.digest", "copies", F.col("item").alias("bands")
    )
    candidates = signatures.join(
        _find_shared_buckets(signatures, scratch).select("id").distinct(), "id"
    )
    candidate_texts = texts.join(candidates, ["id", "digest"]).dropDuplicates(
        ["id", "digest"]
    )
    schema = "ngrams array<long>, size long, set_hash long"
    return with_text_columns(candidate_texts, "bytes", build_ngram_sets, schema).drop(
        "bytes", "digest"
    )


def _group_equivalent_candidates(
    candidates: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Map each ``id`` that can match to its group's minimum id (``first_twin``) and ``copies``.

    Equivalent candidates have the same shared n-grams and size, and meet the threshold with each
    other. Shared n-grams are fingerprinted by their XOR, computed by XORing the exclusive n-grams
    out of the hash of the full set.
    """
    exclusive_stats = (
        candidates.select("id", F.explode("ngrams").alias("ngram"))
        .groupBy("ngram")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("id")
        .agg(F.count("*").alias("n_private"), F.bit_xor("ngram").alias("private_hash"))
    )
    size = F.col("size")
    n_exclusive = F.col("n_private")
    singleton_id = F.when(
        (size - n_exclusive) / (size + n_exclusive) < threshold, F.col("id")
    )
    shared_hash = F.expr("set_hash ^ private_hash")
    group_key = F.struct(
        shared_hash.alias("shared"), size, n_exclusive, singleton_id.alias("apart")
    )
    keyed_candidates = scratch.store(
        candidates.join(exclusive_stats, "id", "left")
        .fillna(0, ["n_private", "private_hash"])
        .filter((size - n_exclusive) / size >= threshold)
        .select("id", "copies", group_key.alias("profile"))
    )
    groups = keyed_candidates.groupBy("profile").agg(
        F.min("id").alias("first_twin"), F.sum("copies").alias("copies")
    )
    return (
        keyed_candidates.drop("copies")
        .join(scratch.store(groups), "profile")
        .drop("profile")
    )


def _build_tiles(
    candidates: DataFrame, block_ngrams: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign each text to one block, and replicate it for each block in which it has a candidate.

    Texts are blocked by the smallest id in any of their buckets. Near duplicates mostly share that
    id, so a text is usually shuffled to a single tile, however many bands it shares.
    """
    bucket_members = _find_shared_buckets(candidates, scratch)
    load = F.greatest("size", F.lit(_MIN_TEXT_LOAD))
    leader_assignments = scratch.store(
        bucket_members.groupBy("id")
        .agg(F.min("leader").alias("leader"), F.collect_list("bucket").alias("buckets"))
        .join(candidates.select("id", load.alias("load")), "id")
    )
    n_blocks = F.ceil(F.sum("load") / block_ngrams).alias("n_blocks")
    oversized_groups = scratch.store(
        leader_assignments.groupBy("leader").agg(n_blocks).filter("n_blocks > 1")
    )
    salt = F.pmod(F.xxhash64("id"), F.coalesce("n_blocks", F.lit(1)))
    entries = leader_assignments.join(
        broadcast_if_small(oversized_groups), "leader", "left"
    ).select(
        "id",
        F.xxhash64("leader", salt).alias("block"),
        F.explode("buckets").alias("bucket"),
    )

    blocks_by_bucket = scratch.store(
        entries.groupBy("bucket").agg(F.collect_set("block").alias("blocks"))
    )
    neighbour_blocks = (
        entries.join(blocks_by_bucket, "bucket")
        .groupBy("id", "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("neighbours"))
    )
    return (
        candidates.join(neighbour_blocks, "id")
        .withColumn("neighbour", F.explode("neighbours"))
        .select(
            F.least("block", "neighbour").alias("first_block"),
            F.greatest("block", "neighbour").alias("second_block"),
            *("block", "id", "copies", "bands", "ngrams"),
        )
    )


def _verify_tiles(tiles: pa.RecordBatch, threshold: float) -> Iterator[Columns]:
    first_blocks, second_blocks, blocks = to_numpy_columns(
        tiles, "first_block", "second_block", "block"
    )
    bands = to_numpy_matrix(tiles["bands"])
    ngrams = tiles["ngrams"]
    tally = LinkTally(*to_numpy_columns(tiles, "id", "copies"))
    tile_starts = np.flatnonzero(
        run_start_mask(first_blocks) | run_start_mask(second_blocks)
    ).tolist()
    for start, stop in pairwise([*tile_starts, len(tiles)]):
        left, right = _find_colliding_pairs(bands[start:stop], blocks[start:stop])
        if len(left):
            is_match = (
                _compute_jaccard_similarities(ngrams[start:stop], left, right)
                >= threshold
            )
            tally.add(left[is_match] + start, right[is_match] + start)
    yield tally.summary()


def _find_colliding_pairs(
    bands: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that share a band hash, within a tile's single block or across its two."""
    right_start = int(np.searchsorted(blocks, blocks[-1]))
    left, right = (
        (bands[:right_start], bands[right_start:]) if right_start else (bands, bands)
    )
    batch_size = _COMPARISON_BATCH_WORDS // len(right) + 1
    collisions = np.concatenate(
        [
            (left[row : row + batch_size, None] == right).any(axis=2)
            for row in range(0, len(left), batch_size)
        ]
    )
    left_idx, right_idx = np.nonzero(
        collisions if right_start else np.triu(collisions, 1)
    )
    return left_idx, right_idx + right_start


def _compute_jaccard_similarities(
    sets: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities using a bitset of shared n-grams for each text."""
    sizes = sets.value_lengths().to_numpy()
    ngram_codes, _ = factorize(sets.flatten())
    is_shared = np.bincount(ngram_codes) > 1
    row_idx = np.repeat(np.arange(len(sets)), sizes)[is_shared[ngram_codes]]
    word_idx, bit_idx = np.divmod(
        prefix_sums(is_shared)[ngram_codes[is_shared[ngram_codes]]], 64
    )
    width = int(is_shared.sum()) // 64 + 1
    bitsets = np.zeros((len(sets), width), np.uint64)
    np.add.at(
        bitsets.ravel(),
        row_idx * width + word_idx,
        np.uint64(1) << bit_idx.astype(np.uint64),
    )

    intersection_sizes = np.empty(len(left), np.int64)
    batch_size = _COMPARISON_BATCH_WORDS // width + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        intersection_sizes[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
