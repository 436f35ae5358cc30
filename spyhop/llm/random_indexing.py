"""Learn word embeddings by random indexing (Kanerva et al., 2000) and pool them into text vectors.

Every word has a sparse random *index vector*. A frequent word also gets a *context vector*, the sum
of the index vectors of its neighbours, so words used in similar contexts get similar embeddings. A
word's embedding combines the two. Runs of punctuation are tokenized as words and case is preserved,
since both help distinguish low-quality text from prose.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.llm.tasks import Columns, map_batches, map_partitions, to_numpy_matrix
from spyhop.llm.texts import TextSlices, TextBlock

# Features appended to the mean word embedding in each text vector.
SUMMARY_FEATURES = (
    "likeness of any two words",
    "of neighbours",
    "of next but one",
    "log of the length",
)

_CONTEXT_OFFSETS = (1, 2)
_NONZEROS = 4
_OOV_BUCKETS = 2**14
_POOLING_BATCH_WORDS = 2**10
# Pooling is smoothed with this many zero vectors, so short texts do not produce spurious signals.
_PRIOR_WORDS = 8

_BYTE_KINDS = np.ones(256, np.uint8)
_BYTE_KINDS[list(string.whitespace.encode())] = 0
_BYTE_KINDS[list(string.punctuation.encode())] = 2


@dataclass(frozen=True)
class WordVectors:
    """Unit-length embeddings: one row per ``known`` word hash, then out-of-vocabulary buckets."""

    known: np.ndarray
    table: np.ndarray

    @classmethod
    def learn(
        cls, texts: DataFrame, vocab_size: int, dimensions: int, seed: int
    ) -> WordVectors:
        """Learn embeddings for the ``vocab_size`` most frequent words in the ``bytes`` column."""
        texts = texts.select("bytes")
        vocab_df = (
            map_batches(texts, _count_words, "word long, uses long")
            .groupBy("word")
            .agg(F.sum("uses").alias("uses"))
            .filter("uses > 1")
            .orderBy(F.desc("uses"), "word")
            .limit(vocab_size)
        )
        vocab = vocab_df.toArrow()["word"].to_numpy().view(np.uint64)
        shape = (len(vocab) + _OOV_BUCKETS, _NONZEROS)
        nonzero_indices = _sample_nonzero_indices(shape, dimensions, seed)

        partial_sums_df = map_partitions(
            texts,
            lambda batches: _sum_contexts(batches, vocab, nonzero_indices, dimensions),
            "word long, context array<long>",
        )
        sum_exprs = ", ".join(f"sum(context[{dim}])" for dim in range(dimensions))
        context_sums = (
            partial_sums_df.groupBy("word")
            .agg(F.expr(f"array({sum_exprs})").alias("context"))
            .toArrow()
        )

        embeddings = np.zeros((len(nonzero_indices), dimensions), np.float32)
        np.put_along_axis(
            embeddings,
            nonzero_indices,
            _alternating_signs()[None, :] / np.sqrt(_NONZEROS),
            axis=1,
        )
        if len(context_sums):
            context_sums = context_sums.sort_by("word")
            contexts = _l2_normalize_rows(
                to_numpy_matrix(context_sums["context"].combine_chunks()).astype(
                    np.float32
                )
            )
            embeddings[context_sums["word"].to_numpy()] += _l2_normalize_rows(
                contexts - contexts.mean(axis=0)
            )
        return cls(vocab, _l2_normalize_rows(embeddings))

    def pool(self, texts: TextBlock) -> np.ndarray:
        """Return each text's smoothed mean word embedding, followed by :data:`SUMMARY_FEATURES`."""
        words = _split_words(texts)
        word_ids = _lookup_embedding_rows(words, self.known)
        pooled = np.zeros((len(texts), self.table.shape[1] + len(SUMMARY_FEATURES)))
        for text_vector, (start, stop) in zip(pooled, pairwise(words.bounds.tolist())):
            vector_sum = text_vector[: -len(SUMMARY_FEATURES)]
            similarities = text_vector[-len(SUMMARY_FEATURES) : -1]
            for batch_start in range(start, stop, _POOLING_BATCH_WORDS):
                batch_stop = min(batch_start + _POOLING_BATCH_WORDS, stop)
                vectors = self.table.take(
                    word_ids[
                        batch_start : min(batch_stop + _CONTEXT_OFFSETS[-1], stop)
                    ],
                    axis=0,
                )
                vector_sum += np.einsum("ij->j", vectors[: batch_stop - batch_start])
                for offset in _CONTEXT_OFFSETS:
                    shifted = vectors[offset : batch_stop - batch_start + offset]
                    similarities[offset] += np.vdot(vectors[: len(shifted)], shifted)
            smoothed_count = stop - start + _PRIOR_WORDS
            similarities[0] = (
                vector_sum @ vector_sum - (stop - start)
            ) / smoothed_count
            text_vector /= smoothed_count
            text_vector[-1] = np.log(smoothed_count)
        return pooled


def _split_words(texts: TextBlock) -> TextSlices:
    return texts.runs(_BYTE_KINDS.take(texts.data))


def _lookup_embedding_rows(words: TextSlices, vocab: np.ndarray) -> np.ndarray:
    hashes = words.hashes()
    vocab_ids = pc.index_in(hashes, pa.array(vocab)).fill_null(-1).to_numpy()
    oov_ids = len(vocab) + (hashes % np.uint64(_OOV_BUCKETS)).astype(np.int64)
    return np.where(vocab_ids < 0, oov_ids, vocab_ids)


def _sample_nonzero_indices(
    shape: tuple[int, int], dimensions: int, seed: int
) -> np.ndarray:
    """Sample each index vector's nonzero positions, one per equal-sized segment of the vector."""
    rng = np.random.default_rng(seed)
    segment_size = dimensions // _NONZEROS
    indices = rng.integers(
        segment_size, size=shape, dtype=np.int32
    ) + segment_size * np.arange(_NONZEROS)
    return rng.permuted(indices.astype(np.int32), axis=1)


def _alternating_signs() -> np.ndarray:
    return np.resize([1, -1], _NONZEROS)


def _count_words(texts: pa.RecordBatch) -> Iterator[Columns]:
    for block in TextBlock.of(texts["bytes"]).split(2**22):
        word_hashes, counts = np.unique(
            _split_words(block).hashes(), return_counts=True
        )
        yield {"word": word_hashes.view(np.int64), "uses": counts}


def _sum_contexts(
    batches: Iterator[pa.RecordBatch],
    vocab: np.ndarray,
    nonzero_indices: np.ndarray,
    dimensions: int,
) -> Iterator[Columns]:
    contexts = np.zeros((len(vocab), dimensions), np.int64)
    for batch in batches:
        for block in TextBlock.of(batch["bytes"]).split():
            words = _split_words(block)
            word_ids = _lookup_embedding_rows(words, vocab)
            text_ids = words.rows()
            for offset in _CONTEXT_OFFSETS:
                is_same_text = text_ids[:-offset] == text_ids[offset:]
                left_ids = word_ids[:-offset][is_same_text]
                right_ids = word_ids[offset:][is_same_text]
                target_ids = np.append(left_ids, right_ids)
                context_ids = np.append(right_ids, left_ids)
                in_vocab = target_ids < len(vocab)
                flat_indices = (
                    target_ids[in_vocab] * dimensions
                    + nonzero_indices[context_ids[in_vocab]].T
                )
                for indices, sign in zip(flat_indices, _alternating_signs()):
                    np.add.at(contexts.ravel(), indices, sign)
    nonzero_rows = np.flatnonzero(contexts.any(axis=1))
    yield {
        "word": nonzero_rows,
        "context": pa.FixedSizeListArray.from_arrays(
            pa.array(contexts[nonzero_rows].ravel()), dimensions
        ),
    }


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.float32(1e-12)
    )
