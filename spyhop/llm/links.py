"""Build near-duplicate groups from verified links between rows, without materializing every link.

Exact duplicates are compared once, through their *representative*, the copy with the smallest id.
A task that finds links emits only a link count and a component root for each row. A group of n near
duplicates therefore produces n output rows per task rather than n squared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.llm.tasks import Columns
from spyhop.scratch import ScratchSpace

TALLY_SCHEMA = "id long, n_links long, root long"


class LinkTally:
    """Tracks link counts, weighted by ``copies``, and union-find components for one tile's rows."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray) -> None:
        self._ids = ids
        self._copies = copies
        self._n_links = np.zeros(len(ids), np.int64)
        self._roots = np.arange(len(ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the rows at these indices. Each link must be added only once."""
        np.add.at(self._n_links, left, self._copies[right])
        np.add.at(self._n_links, right, self._copies[left])
        roots = self._roots
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots[:] = grandparents

    def summary(self) -> Columns:
        """Return linked rows in :data:`TALLY_SCHEMA`; ``root`` is the component's smallest id."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._roots, self._ids)
        has_links = self._n_links > 0
        return {
            "id": self._ids[has_links],
            "n_links": self._n_links[has_links],
            "root": min_ids[self._roots[has_links]],
        }


def deduplicate_exact(
    df: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate rows of ``id``, ``content`` and ``item`` by id, then by content; return both.

    ``content`` is a digest of ``item``, or null for a row that cannot be linked. Rows with a null
    id are dropped, and the greatest content is kept for each id. The second DataFrame, the
    representatives, also has the number of ``copies``.
    """
    members = scratch.store(
        df.dropna(subset="id")
        .groupBy("id")
        .agg(
            F.max("content").alias("content"), F.max_by("item", "content").alias("item")
        )
    )
    representatives = scratch.store(
        members.filter(F.isnotnull("content"))
        .groupBy("content")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("item").alias("item"),
        )
    )
    return members, representatives


def assign_duplicate_groups(
    members: DataFrame,
    representatives: DataFrame,
    tallies: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each member's ``id``, ``n_links`` and ``group``, the smallest id in its component.

    ``representatives`` maps each content to the id it was compared under and that id's ``copies``.
    """
    tallies = scratch.store(tallies)
    components = connected_components(tallies.select("id", "root"), scratch)
    link_counts = tallies.groupBy("id").agg(F.sum("n_links").alias("found"))
    groups_by_content = (
        representatives.join(
            scratch.store(link_counts.join(components, "id", "left")), "id", "left"
        )
        .select(
            "content",
            (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"),
            F.coalesce("root", "id").alias("group"),
        )
        .filter("n_links > 0")
    )
    return members.join(groups_by_content, "content", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("group", "id").alias("group"),
    )


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``id`` and ``root``, the smallest id in its component, for each non-root node.

    ``edges`` has two integer columns. Each iteration attaches every node to its smallest neighbour,
    shortcuts one level and rewires the other edges upward, until only stars remain; see Liu and
    Tarjan, *Simple Concurrent Labeling Algorithms for Connected Components* (2019). Adjacency lists
    are never collected, and Spark can split both joins when a high-degree node causes skew.
    """
    edges, checkpoints = _orient_edges(edges), []
    while True:
        endpoints = edges.unionByName(edges.select(F.col("parent").alias("id")), True)
        summary = endpoints.groupBy("id").agg(
            F.min("parent").alias("root"),
            ((F.min("parent") < F.max("parent")) | F.bool_or(F.isnull("parent"))).alias(
                "moves"
            ),
        )
        nodes = scratch.store(summary.dropna(subset="root"))
        roots = nodes.drop("moves")
        if nodes.filter("moves").isEmpty():
            scratch.discard(*checkpoints)
            return roots
        edges_with_roots = edges.join(roots, "id").join(
            roots.toDF("parent", "above"), "parent", "left"
        )
        source = F.when(F.col("parent") == F.col("root"), F.col("id")).otherwise(
            F.col("root")
        )
        rewired_edges = edges_with_roots.select(source, F.coalesce("above", "parent"))
        edges = scratch.store(_orient_edges(rewired_edges).distinct())
        scratch.discard(nodes, *checkpoints)
        checkpoints = [edges]


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("one", "other").filter("one != other")
    return endpoints.selectExpr(
        "greatest(one, other) AS id", "least(one, other) AS parent"
    )
