"""Enumerate every feature that the primitives can build along the links, without reading data."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from spyhop.features.definitions import (
    Aggregated,
    Feature,
    Inherited,
    Stored,
    Transformed,
)
from spyhop.features.primitives import (
    DEFAULT_AGGREGATIONS,
    DEFAULT_TRANSFORMS,
    Aggregation,
    Transform,
)
from spyhop.features.schema import EntitySet, Kind, Link

MAX_DEPTH = 2

_MODEL_KINDS = (Kind.NUMERIC, Kind.BOOLEAN, Kind.DISCRETE)


def synthesize_features(
    entities: EntitySet,
    target: str,
    transforms: Sequence[Transform] = DEFAULT_TRANSFORMS,
    aggregations: Sequence[Aggregation] = DEFAULT_AGGREGATIONS,
    max_depth: int = MAX_DEPTH,
) -> list[Feature]:
    """List the features of ``target``: its own columns, then aggregates, then inherited features.

    Stored columns and their transforms have depth 0. Aggregating any descendant table, inheriting
    from a parent and transforming an aggregate each add 1. Features inherited from a parent are
    never aggregated back to that parent. Keys, raw datetimes and free text are excluded.
    """

    def get_applicable_transforms(source: Feature) -> list[Transform]:
        return [
            primitive for primitive in transforms if primitive.accepts is source.kind
        ]

    def build_aggregates(entity_name: str, depth: int) -> Iterator[Feature]:
        for path in entities.descendant_paths(entity_name) if depth > 0 else ():
            child = path[-1].child
            sources = build_features(child, depth - 1, incoming_link=path[-1])
            for source in (
                None,
                *sorted(sources, key=lambda f: list(Kind).index(f.kind)),
            ):
                for primitive in aggregations:
                    if primitive.accepts is (source and source.kind):
                        name = _build_feature_name(
                            child, primitive.name, source and source.name
                        )
                        yield Aggregated(name, primitive, path, source)

    def build_features(
        entity_name: str, depth: int, incoming_link: Link | None = None
    ) -> Iterator[Feature]:
        stored_features = [
            Stored(_build_feature_name(c), c, kind)
            for c, kind in entities.column_kinds(entity_name).items()
        ]
        yield from stored_features
        for source in stored_features:
            stem = entities[entity_name].stems.get(source.column, source.name)
            for primitive in get_applicable_transforms(source):
                yield Transformed(
                    _build_feature_name(stem, primitive.name), primitive, source
                )
        yield from build_aggregates(entity_name, depth)
        for source in build_aggregates(entity_name, depth - 1):
            for primitive in get_applicable_transforms(source):
                yield Transformed(
                    _build_feature_name(primitive.name, source.name), primitive, source
                )
        for link in entities.parent_links(entity_name) if depth > 0 else ():
            if link != incoming_link:
                for source in build_features(link.parent, depth - 1):
                    yield Inherited(
                        _build_feature_name(link.role, source.name), link, source
                    )

    return [
        feature
        for feature in build_features(target, max_depth)
        if feature.kind in _MODEL_KINDS
    ]


def _build_feature_name(*parts: str | None) -> str:
    """Join the parts into a name that needs no quoting, as MLlib does not support dots in names."""
    return re.sub(r"\W+", "_", "_".join(filter(None, parts)))
