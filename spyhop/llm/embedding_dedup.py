"""Find near-duplicate embeddings with an exact, tiled cosine similarity join in a PCA basis.

After a rotation onto the principal axes, the leading dimensions account for most of a dot product.
The remainder is bounded by the product of the two suffix norms, so most pairs are pruned early;
see Teflioudi et al., *LEMP* (2015), and Li et al., *FEXIPRO* (2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spyhop.llm.links import (
    TALLY_SCHEMA,
    LinkTally,
    deduplicate_exact,
    assign_duplicate_groups,
)
from spyhop.llm.tasks import (
    Columns,
    map_batches,
    map_partitions,
    to_numpy_matrix,
    with_computed_columns,
)
from spyhop.operators.running import running_totals
from spyhop.scratch import ScratchSpace

COSINE_THRESHOLD = 0.98
TILE_ROWS = 4096

_MAX_TILE_VALUES = 2**20
# Keeps the broadcast rotation matrix within 32 MB.
_MAX_PCA_DIMENSIONS = 2048
_COMPARISON_BATCH_ROWS = 256
# Fractions of the dimensions after which rows and columns that cannot match are pruned.
_PRUNING_FRACTIONS = (0.25, 0.5, 1.0)
# Allows for rounding error in the rotation, so that the bounds never prune a true link.
_TOLERANCE = 1e-9


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    within: str | None = "label",
    key: str = "vec_id",
    vector: str = "embedding",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each integer ``key``.

    Two rows are linked if they have the same ``within`` value and vector length, and a cosine
    similarity of at least ``threshold`` in double precision. Every such pair is found.
    ``component_id`` is the smallest key in the connected component, and that row is ``kept``.

    Each group, whatever its size, is sorted along one principal axis and split into tiles of
    ``tile_rows``. Only tiles close enough on that axis are compared, each pair as a small,
    independent unit of work. Identical vectors are always linked and need no comparison.

    A row has no links if its ``within`` value is null, or its vector is null, empty, zero or has a
    null or non-finite component. Rows are deduplicated by key, keeping the valid one with the
    greatest hash. Rows with a null key are dropped. Other columns are ignored, and empty input
    gives an empty result.
    """
    if not -1 <= threshold <= 1 or tile_rows < 1:
        raise ValueError(
            "a cosine lies between -1 and 1, and a tile has at least one row"
        )
    scratch = ScratchSpace(vectors.sparkSession, "embeddings")
    members, representatives = deduplicate_exact(
        _digest_vectors(vectors, within, key, vector), scratch
    )
    points = representatives.select("id", "copies", "item.label", "item.vector")
    axes = vectors.sparkSession.sparkContext.broadcast(_compute_principal_axes(points))

    tiles = scratch.store(_build_tiles(points, axes, tile_rows))
    radius = math.sqrt(2 - 2 * threshold + _TOLERANCE)
    tile_pairs = (
        _build_tile_pairs(tiles, radius)
        .join(
            tiles.select("space", "tile", F.col("points").alias("left")),
            ["space", "tile"],
        )
        .join(
            tiles.selectExpr("space", "tile AS other", "points AS right"),
            ["space", "other"],
        )
        .select(
            "left",
            F.when(F.col("tile") != F.col("other"), F.col("right")).alias("right"),
        )
    )
    tallies = map_batches(
        tile_pairs,
        lambda batch: _compare_tiles(batch, axes.value, threshold),
        TALLY_SCHEMA,
    )
    return assign_duplicate_groups(members, representatives, tallies, scratch).select(
        F.col("id").alias(key),
        "n_links",
        F.col("group").alias("component_id"),
        (F.col("id") == F.col("group")).alias("kept"),
    )


def _digest_vectors(
    vectors: DataFrame, within: str | None, key: str, vector: str
) -> DataFrame:
    label = F.lit(0) if within is None else F.col(within)
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    is_float32 = vectors.select(vector).dtypes[0][1] == "array<float>"
    values = F.col(vector) if is_float32 else F.col(vector).cast("array<double>")
    digest = F.struct(
        F.xxhash64(label, values).alias("a"), F.xxhash64(values, label).alias("b")
    )
    return vectors.select(
        F.col(key).cast("long").alias("id"),
        F.when(is_valid, digest).alias("content"),
        F.struct(label.alias("label"), values.alias("vector")).alias("item"),
    )


def _compute_principal_axes(points: DataFrame) -> np.ndarray:
    """Return the principal axes, as columns, of the normalized vectors of the most common length.

    The axis with the highest variance comes first; the others follow by descending eigenvalue.
    Vectors of any other length, or above ``_MAX_PCA_DIMENSIONS``, are compared without rotation,
    which is slower but still exact.
    """
    length_counts = points.groupBy(F.size("vector").alias("length")).count()
    length_counts = length_counts.filter(F.col("length") <= _MAX_PCA_DIMENSIONS)
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return np.eye(0)
    partial_sums = map_partitions(
        points.filter(F.size("vector") == most_common.length).select("vector"),
        partial(_compute_partition_moments, length=most_common.length),
        "cell long, amount double",
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    moments = (
        totals.sort_by("cell")["amount"].to_numpy().reshape(-1, most_common.length)
        / most_common["count"]
    )
    eigenvalues, axes = np.linalg.eigh(moments[:-1])
    eigenvalues[np.argmax(eigenvalues - (moments[-1] @ axes) ** 2)] = np.inf
    return axes[:, np.argsort(-eigenvalues)]


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    """Sum the outer products of a partition's unit vectors, with the vector sum as a final row."""
    sums = np.zeros((length + 1, length))
    for batch in batches:
        unit_vectors = _l2_normalize(_rescale_vectors(batch["vector"]))
        sums += np.vstack([unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)])
    if sums.any():
        yield {"cell": np.arange(sums.size), "amount": sums.ravel()}


def _project_onto_first_axis(vectors: pa.Array, axes: np.ndarray) -> Iterator[Columns]:
    lengths = vectors.value_lengths().to_numpy()
    projections = np.empty(len(vectors))
    for length in np.unique(lengths):
        unit_vectors = _l2_normalize(
            _rescale_vectors(vectors.filter(lengths == length))
        )
        projections[lengths == length] = (
            (unit_vectors * axes[:, 0]).sum(axis=1)
            if length == len(axes)
            else unit_vectors[:, 0]
        )
    yield {"position": projections}


def _build_tiles(points: DataFrame, axes: Broadcast, tile_rows: int) -> DataFrame:
    """Split each ``space`` (label and vector length) into numbered tiles along the first axis."""
    projected = with_computed_columns(
        points,
        F.col("vector"),
        lambda vectors: _project_onto_first_axis(vectors, axes.value),
        "position double",
    ).select(
        F.struct("label", F.size("vector").alias("length")).alias("space"),
        F.struct("id", "copies", "vector").alias("point"),
        "position",
        F.lit(1).alias("one"),
    )
    ranked = running_totals(
        projected, ["space"], F.struct("position", "point.id"), ["one"]
    )
    tile_size_sql = f"least({tile_rows}, {_MAX_TILE_VALUES} DIV space.length + 1)"
    return ranked.groupBy(
        "space", F.expr(f"(running_one - 1) DIV {tile_size_sql}").alias("tile")
    ).agg(
        F.min("position").alias("low"),
        F.max("position").alias("high"),
        F.collect_list("point").alias("points"),
    )


def _build_tile_pairs(tiles: DataFrame, radius: float) -> DataFrame:
    """Pair each tile with itself and with later tiles that start within ``radius`` of its end."""
    tile_starts = tiles.select("space", "tile", "low", F.lit(False).alias("is_reach"))
    search_limits = tiles.select("space", "tile", F.col("high") + radius, F.lit(True))
    axis_window = Window.partitionBy("space").orderBy("low")
    return (
        tile_starts.union(search_limits)
        .withColumn("last", F.max("tile").over(axis_window))
        .filter("is_reach")
        .select("space", "tile", F.explode(F.sequence("tile", "last")).alias("other"))
    )


def _compare_tiles(
    tile_pairs: pa.RecordBatch, axes: np.ndarray, threshold: float
) -> Iterator[Columns]:
    """Count the links across each pair of tiles, or within the left tile if the right is null."""
    for left, right in zip(tile_pairs["left"], tile_pairs["right"]):
        points = pa.concat_arrays(
            [tile.values for tile in (left, right) if tile.is_valid]
        )
        ids, copies, vectors = points.flatten()
        tally = LinkTally(ids.to_numpy(), copies.to_numpy())
        comparator = EarlyExitComparator(_rescale_vectors(vectors), axes, threshold)
        for rows in _iter_index_batches(0, len(left)):
            for columns in _iter_index_batches(
                len(left) if right.is_valid else rows[0], len(points)
            ):
                left_idx, right_idx = comparator.links(rows, columns)
                tally.add(
                    left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]
                )
        yield tally.summary()


class EarlyExitComparator:
    """Computes dot products in stages, pruning vectors that cannot reach the threshold."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray, threshold: float) -> None:
        length = vectors.shape[1]
        self._vectors = vectors
        self._norms = np.linalg.norm(vectors, axis=1)
        self._threshold = threshold
        rotated = (
            _l2_normalize(vectors) @ axes
            if length == len(axes)
            else _l2_normalize(vectors)
        )
        stage_bounds = sorted(
            {0, *(math.ceil(fraction * length) for fraction in _PRUNING_FRACTIONS)}
        )
        self._stages = [
            (rotated[:, start:stop].copy(), np.linalg.norm(rotated[:, stop:], axis=1))
            for start, stop in pairwise(stage_bounds)
        ]

    def survivors(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and columns that still have a candidate after upper-bound pruning."""
        dot_products = np.zeros((len(rows), len(columns)))
        for dimensions, suffix_norms in self._stages:
            dot_products += dimensions[rows] @ dimensions[columns].T
            upper_bounds = dot_products + np.outer(
                suffix_norms[rows], suffix_norms[columns]
            )
            is_candidate = upper_bounds >= self._threshold - _TOLERANCE
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            if not len(rows):
                break
            dot_products = dot_products[row_mask][:, column_mask]
        return rows, columns

    def links(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose cosine meets the threshold, verified on the unrotated vectors."""
        rows, columns = self.survivors(rows, columns)
        dot_products = self._vectors[rows] @ self._vectors[columns].T
        cosines = dot_products / np.outer(self._norms[rows], self._norms[columns])
        left_idx, right_idx = np.nonzero(cosines >= self._threshold)
        return rows[left_idx], columns[right_idx]


def _iter_index_batches(start: int, stop: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, stop, _COMPARISON_BATCH_ROWS):
        yield np.arange(batch_start, min(batch_start + _COMPARISON_BATCH_ROWS, stop))


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Cast to float64 and scale losslessly by a power of two, so that squaring cannot overflow."""
    values = to_numpy_matrix(vectors).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
