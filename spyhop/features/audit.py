"""Key uniqueness and referential integrity checks.

Duplicate keys and orphan rows silently distort aggregates.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.features.schema import Entity, EntitySet, Link
from spyhop.functions.numbers import zero_if_null
from spyhop.operators.reshape import union_all

_AUDIT_METRICS = (
    "child_rows",
    "repeated_keys",
    "null_links",
    "orphan_rows",
    "childless_parents",
    "largest_family",
)


def require_unique_keys(entities: EntitySet, trusted: Collection[str] = ()) -> None:
    """Raise ``ValueError`` if any entity not listed in ``trusted`` has duplicate keys."""
    entities_to_check = [
        e for e in entities.entities.values() if e.key and e.name not in trusted
    ]
    counts = union_all(
        _count_duplicate_keys(e).withColumn("entity", F.lit(e.name))
        for e in entities_to_check
    )
    violations = [
        f"{r.entity} has {r.repeated_keys}" for r in counts.collect() if r.repeated_keys
    ]
    if violations:
        raise ValueError(f"repeated keys: {', '.join(violations)}")


def audit_links(entities: EntitySet) -> DataFrame:
    """Return integrity metrics for each link, identified by ``child_table`` and ``parent_table``.

    ``child_rows`` is the child's raw row count and ``repeated_keys`` its number of duplicated keys.
    ``null_links`` counts rows with a null foreign key and ``orphan_rows`` those whose foreign key
    matches no parent. ``childless_parents`` counts parents with no child rows, and
    ``largest_family`` is the maximum number of child rows per parent.
    """
    defaults = dict.fromkeys(_AUDIT_METRICS, F.lit(0))
    stats_dfs = [
        stats_df.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in stats_df.columns
            }
            | {"child_table": F.lit(link.child), "parent_table": F.lit(link.parent)}
        )
        for link in entities.links
        for stats_df in (
            _compute_link_stats(entities, link),
            _count_duplicate_keys(entities[link.child]),
        )
    ]
    metrics = [zero_if_null(F.sum(name)).alias(name) for name in _AUDIT_METRICS]
    return union_all(stats_dfs).groupBy("child_table", "parent_table").agg(*metrics)


def _count_duplicate_keys(entity: Entity) -> DataFrame:
    df = entity.rows if entity.key else entity.rows.limit(0)
    key_counts = df.groupBy(*entity.key).agg(F.count("*").alias("_rows"))
    return key_counts.agg(F.count_if(F.col("_rows") > 1).alias("repeated_keys"))


def _compute_link_stats(entities: EntitySet, link: Link) -> DataFrame:
    """Compute link metrics with a union and one partially aggregated ``groupBy`` to avoid a join."""
    parent = entities[link.parent]
    parent_keys = parent.rows.select(
        F.col(parent.key[0]).alias("key"), F.lit(True).alias("is_parent")
    )
    foreign_keys = entities[link.child].rows.select(
        F.col(link.column).alias("key"), F.lit(False).alias("is_parent")
    )
    key_counts = (
        parent_keys.unionByName(foreign_keys)
        .groupBy("key")
        .agg(
            F.expr("count_if(is_parent) AS parents"),
            F.expr("count_if(NOT is_parent) AS size"),
        )
    )
    return key_counts.selectExpr(
        "sum(size) AS child_rows",
        "sum(size) FILTER (WHERE key IS NULL) AS null_links",
        "sum(size) FILTER (WHERE key IS NOT NULL AND parents = 0) AS orphan_rows",
        "sum(parents) FILTER (WHERE key IS NULL OR size = 0) AS childless_parents",
        "max(size) FILTER (WHERE key IS NOT NULL AND parents > 0) AS largest_family",
    )
