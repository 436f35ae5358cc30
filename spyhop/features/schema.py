"""Entities, their semantic column types and the parent-child links between them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


class Kind(str, Enum):
    """The semantic type of a column, which determines the primitives that apply to it."""

    NUMERIC = "numeric"
    BOOLEAN = "boolean"
    DISCRETE = "discrete"
    DATETIME = "datetime"
    TEXT = "text"
    # A partial aggregate, which only its own merge step can read.
    PARTIAL = "partial"


_KIND_OF_TYPE = (
    (NumericType, Kind.NUMERIC),
    (BooleanType, Kind.BOOLEAN),
    (StringType, Kind.DISCRETE),
    ((DateType, TimestampType, TimestampNTZType), Kind.DATETIME),
)


@dataclass(frozen=True, eq=False)
class Entity:
    """A table used in feature generation.

    Attributes:
        name: Prefixes the names of aggregates over the table, as in ``tx_sum_fee``.
        rows: The table's data. Filter it to the period that a model may see before declaring it.
        key: The primary key columns. A parent needs exactly one; a leaf may have none.
        kinds: Overrides for the kinds inferred from column types. None excludes a column.
            Primary and foreign key columns are excluded unless they are listed here.
        stems: Name prefixes for each column's transform features: with ``signup`` for
            ``signup_ts``, its month is named ``signup_month``.
        ancestor_keys: Maps a grandparent's name to a column that already holds its key. This
            avoids the join that would otherwise look it up.
        hot_parents: Maps a foreign key column to its hot keys. Joins on those keys are protected
            against skew; see :mod:`spyhop.operators.skew`. If none are given, they are detected
            by sampling before rows are joined to their ancestors, and adaptive query execution
            (AQE) handles skew in the joins for inherited features.
        bounded: Whether the row count stays small for any input, so the table can be broadcast.
        costly: Whether the rows come from a join or deduplication. If two passes need them, the
            required columns are materialized instead of being computed twice.
    """

    name: str
    rows: DataFrame
    key: tuple[str, ...] = ()
    kinds: Mapping[str, Kind | None] = field(default_factory=dict)
    stems: Mapping[str, str] = field(default_factory=dict)
    ancestor_keys: Mapping[str, str] = field(default_factory=dict)
    hot_parents: Mapping[str, Sequence] = field(default_factory=dict)
    bounded: bool = False
    costly: bool = False


@dataclass(frozen=True)
class Link:
    """A many-to-one relationship from ``child`` to ``parent`` through the foreign key ``column``.

    ``role`` is the parent's alias in this relationship. It prefixes the names of inherited
    features, as in ``cohort_index_mean``.
    """

    parent: str
    child: str
    column: str
    role: str


class EntitySet:
    """Entities and their links. A child may have several parents, but cycles are not allowed."""

    def __init__(self, entities: Iterable[Entity], links: Iterable[Link] = ()) -> None:
        self.entities = {entity.name: entity for entity in entities}
        self.links = tuple(links)
        for entity in self.entities.values():
            foreign_keys = [link.column for link in self.parent_links(entity.name)]
            missing = {*entity.key, *foreign_keys} - set(entity.rows.columns)
            if missing:
                raise ValueError(
                    f"{entity.name} has no column {', '.join(sorted(missing))}"
                )
        sorter = TopologicalSorter()
        for link in self.links:
            if len(self[link.parent].key) != 1:
                raise ValueError(f"the parent {link.parent} needs a key of one column")
            sorter.add(self[link.child].name, link.parent)
        sorter.prepare()

    def __getitem__(self, name: str) -> Entity:
        if name not in self.entities:
            raise ValueError(f"no entity is named {name}")
        return self.entities[name]

    def parent_links(self, name: str) -> list[Link]:
        return [link for link in self.links if link.child == name]

    def descendant_paths(self, name: str) -> Iterator[tuple[Link, ...]]:
        """Yield every path of links from the entity to one of its descendants."""
        for link in self.links:
            if link.parent == name:
                yield (link,)
                yield from (
                    (link, *subpath) for subpath in self.descendant_paths(link.child)
                )

    def column_kinds(self, name: str) -> dict[str, Kind]:
        """Return the kind of each column features may use, skipping underscore-prefixed ones."""
        entity = self[name]
        key_columns = {
            *entity.key,
            *entity.ancestor_keys.values(),
            *(link.column for link in self.parent_links(name)),
        }
        kinds = {}
        for column in entity.rows.schema:
            inferred_kind = next(
                (k for t, k in _KIND_OF_TYPE if isinstance(column.dataType, t)), None
            )
            kind = entity.kinds.get(
                column.name, None if column.name in key_columns else inferred_kind
            )
            if kind is not None and not column.name.startswith("_"):
                kinds[column.name] = kind
        return kinds
