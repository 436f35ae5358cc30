"""Serializable feature definitions that can be saved and recomputed on new data.

Every definition has a ``name``, which is its column in a feature matrix, and a human-readable
``label``, such as ``cohort.MEAN(tx.fee)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from typing import Any

from pyspark.sql import SparkSession

from spyhop.features.primitives import BUILT_IN, Aggregation, Transform
from spyhop.features.schema import Kind, Link
from spyhop.sources.files import read_json, write_json


@dataclass(frozen=True)
class Stored:
    """A column of the entity's own table."""

    name: str
    column: str
    kind: Kind

    @property
    def label(self) -> str:
        return self.column


@dataclass(frozen=True)
class Transformed:
    """A transform of another feature of the same row."""

    name: str
    primitive: Transform
    source: Feature

    @property
    def kind(self) -> Kind:
        return self.primitive.returns

    @property
    def label(self) -> str:
        return f"{self.primitive.name.upper()}({self.source.label})"


@dataclass(frozen=True)
class Aggregated:
    """An aggregate over the row's descendants at the end of ``path``."""

    name: str
    primitive: Aggregation
    path: tuple[Link, ...]
    source: Feature | None

    @property
    def kind(self) -> Kind:
        return self.primitive.returns

    @property
    def label(self) -> str:
        column = f".{self.source.label}" if self.source else ""
        return f"{self.primitive.name.upper()}({self.path[-1].child}{column})"


@dataclass(frozen=True)
class Inherited:
    """A parent feature propagated to its child rows."""

    name: str
    link: Link
    source: Feature

    @property
    def kind(self) -> Kind:
        return self.source.kind

    @property
    def label(self) -> str:
        return f"{self.link.role}.{self.source.label}"


@dataclass(frozen=True)
class Indicator:
    """A one-hot indicator: 1 if a discrete feature is in ``values``, inverted if ``unknown``."""

    name: str
    source: Feature
    values: tuple[Any, ...]
    unknown: bool = False

    kind = Kind.NUMERIC

    @property
    def condition(self) -> str:
        """The label suffix describing the condition on the source, such as ``=web``."""
        if self.unknown:
            return " is unknown"
        return f"={self.values[0]}" if self.values else " (spare slot)"

    @property
    def label(self) -> str:
        return self.source.label + self.condition


Feature = Stored | Transformed | Aggregated | Inherited | Indicator

_FEATURE_TYPES = {
    cls.__name__: cls for cls in (Stored, Transformed, Aggregated, Inherited, Indicator)
}


def get_feature_names(features: Iterable[Feature]) -> list[str]:
    return [feature.name for feature in features]


def select_features(
    features: Iterable[Feature], names: Iterable[str] | Mapping[str, str]
) -> list[Feature]:
    """Select features by name in the given order, renaming them if ``names`` is a mapping."""
    features_by_name = {feature.name: feature for feature in features}
    name_mapping = (
        names if isinstance(names, Mapping) else {name: name for name in names}
    )
    missing = [name for name in name_mapping if name not in features_by_name]
    if missing:
        raise ValueError(f"no feature is named {', '.join(missing)}")
    return [
        replace(features_by_name[name], name=new_name)
        for name, new_name in name_mapping.items()
    ]


def required_columns(target: str, features: Iterable[Feature]) -> dict[str, set[str]]:
    """Map each entity the features depend on to the stored columns they read from it."""
    required: dict[str, set[str]] = {target: set()}

    def visit(entity: str, feature: Feature | None) -> None:
        columns = required.setdefault(entity, set())
        match feature:
            case Stored():
                columns.add(feature.column)
            case Transformed() | Indicator():
                visit(entity, feature.source)
            case Inherited():
                visit(feature.link.parent, feature.source)
            case Aggregated():
                for link in feature.path[:-1]:
                    visit(link.child, None)
                visit(feature.path[-1].child, feature.source)

    for feature in features:
        visit(target, feature)
    return required


def save_definitions(
    spark: SparkSession, path: str, features: Sequence[Feature]
) -> None:
    """Write the definitions to a new JSON file, in order and with their learned category values."""
    write_json(spark, path, [{"label": f.label, **_to_record(f)} for f in features])


def load_definitions(
    spark: SparkSession,
    path: str,
    custom_primitives: Iterable[Transform | Aggregation] = (),
) -> list[Feature]:
    """Load saved definitions. Primitives are stored by name only, so pass in any custom ones."""
    primitives = {
        primitive.name: primitive for primitive in (*BUILT_IN, *custom_primitives)
    }
    return [_from_record(record, primitives) for record in read_json(spark, path)]


def _to_record(feature: Feature) -> dict[str, Any]:
    serializers = {
        "primitive": lambda primitive: primitive.name,
        "source": lambda source: source and _to_record(source),
        "link": asdict,
        "path": lambda path: [asdict(link) for link in path],
    }
    record: dict[str, Any] = {"step": type(feature).__name__}
    for field in fields(feature):
        value = getattr(feature, field.name)
        record[field.name] = (
            serializers[field.name](value) if field.name in serializers else value
        )
    return record


def _from_record(record: Mapping[str, Any], primitives: Mapping[str, Any]) -> Feature:
    if "primitive" in record and record["primitive"] not in primitives:
        raise ValueError(
            f"{record['name']} needs the custom primitive {record['primitive']}"
        )
    deserializers = {
        "primitive": primitives.get,
        "source": lambda source: source and _from_record(source, primitives),
        "link": lambda link: Link(**link),
        "path": lambda path: tuple(Link(**link) for link in path),
        "kind": Kind,
        "values": tuple,
    }
    feature_cls = _FEATURE_TYPES[record["step"]]
    values = {field.name: record[field.name] for field in fields(feature_cls)}
    return feature_cls(
        **{
            name: deserializers[name](v) if name in deserializers else v
            for name, v in values.items()
        }
    )
