"""Compute feature definitions as a matrix with one row per row of the target entity.

All aggregates over one descendant table share one or two ``groupBy`` steps, and all features
inherited from one parent share one join. Shuffles therefore scale with the number of links used,
not with the number of features.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.concurrency import map_concurrently
from spyhop.features.definitions import (
    Aggregated,
    Feature,
    Indicator,
    Inherited,
    Stored,
    Transformed,
    get_feature_names,
)
from spyhop.features.primitives import Aggregation
from spyhop.features.schema import EntitySet, Kind, Link
from spyhop.functions.quoting import identifier, literal
from spyhop.operators.layout import join_summary, estimate_task_count
from spyhop.operators.reshape import cast_decimals_to_double
from spyhop.operators.skew import (
    aggregate_children,
    broadcast_if_small,
    find_hot_keys,
    hot_flag_column_name,
    join_parents,
    left_join_parents,
)
from spyhop.scratch import materialize

_PARENT_KEY_COLUMN = "_parent_key"
_STRUCT_COLUMN = "_bundle"
_MAX_REPEATED_BUFFERS = 20
_MAX_FLAT_COLUMNS = 100


def feature_matrix(
    entities: EntitySet,
    target: str,
    features: Sequence[Feature],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the target's key, its ``keep`` columns and one column per feature.

    Only the tables and links that the features need are used. NaN and infinite inputs are treated
    as null, and nulls are not filled; see :func:`spyhop.features.encoding.to_zero_filled_numeric`.
    """
    passthrough = [*entities[target].key, *keep]
    matrix_df = _with_features(
        entities, target, features, {name: name for name in passthrough}
    )
    return cast_decimals_to_double(matrix_df, but=passthrough)


def indicator_sql(indicator: Indicator, value_sql: str) -> str:
    """Build the SQL that applies the indicator to the expression ``value_sql``.

    Unlike an IN list, an array is not inlined in the generated code, so models with different
    category values share one compiled class.
    """
    literals = ", ".join(map(literal, indicator.values))
    if any(isinstance(category, str) for category in indicator.values):
        value_sql = f"string({value_sql})"
    condition = (
        f"array_contains(array({literals}), {value_sql})" if literals else "false"
    )
    return f"if({condition}, 0, 1)" if indicator.unknown else f"if({condition}, 1, 0)"


def _with_features(
    entities: EntitySet,
    entity_name: str,
    features: Sequence[Feature],
    passthrough: dict[str, str],
) -> DataFrame:
    """Select the entity's ``passthrough`` columns under their aliases, followed by the features."""
    duplicates = [
        name
        for name, count in Counter(get_feature_names(features)).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"several features of {entity_name} are named {', '.join(duplicates)}"
        )
    df, joined_columns = _join_related_entities(entities, entity_name, features)
    dtypes = dict(entities[entity_name].rows.dtypes)

    def to_sql(feature: Feature) -> str:
        match feature:
            case Stored() if dtypes.get(feature.column) in ("double", "float"):
                column = identifier(feature.column)
                return f"if(abs({column}) < double('inf'), {column}, NULL)"
            case Stored():
                return identifier(feature.column)
            case Transformed():
                return feature.primitive.of(to_sql(feature.source))
            case Indicator():
                return indicator_sql(feature, to_sql(feature.source))
            case Aggregated():
                return f"coalesce({joined_columns[feature]}, {feature.primitive.empty})"
        return joined_columns[feature]

    return df.selectExpr(
        *[
            f"{identifier(column)} AS {identifier(alias)}"
            for column, alias in passthrough.items()
        ],
        *[f"{to_sql(feature)} AS {identifier(feature.name)}" for feature in features],
    )


def _join_related_entities(
    entities: EntitySet, entity_name: str, features: Sequence[Feature]
) -> tuple[DataFrame, dict[Feature, str]]:
    """Join the required aggregates and parent features onto the entity.

    Returns the joined DataFrame and a mapping from feature to joined column name.
    """
    by_path = defaultdict(list)
    by_link = defaultdict(list)
    columns = {}
    base_features = list(dict.fromkeys(map(_unwrap_row_level_features, features)))
    rewritten_features = _rewrite_as_partial_aggregates(entities, base_features)
    for index, (feature, rewritten) in enumerate(
        zip(base_features, rewritten_features)
    ):
        columns[feature] = columns[rewritten] = f"_joined_{index}"
        if isinstance(rewritten, Aggregated):
            by_path[rewritten.path].append(rewritten)
        elif isinstance(rewritten, Inherited):
            by_link[rewritten.link].append(rewritten)

    entity = entities[entity_name]
    df, num_tasks = entity.rows, None
    if by_path and not entity.bounded:
        num_tasks = estimate_task_count(
            df, *[entities[path[-1].child].rows for path in by_path]
        )
    for path, path_features in by_path.items():
        for group, descendant_df in _plan_aggregation_passes(
            entities, path, path_features
        ):
            summary_df = _aggregate_by_parent(descendant_df, group).toDF(
                *entity.key, *map(columns.get, group)
            )
            df = join_summary(
                df, _pack_wide_table(summary_df), entity.key[0], num_tasks
            )
    for link, group in by_link.items():
        parent_df = _get_parent_features(entities, link, group)
        parent_df = _pack_wide_table(
            parent_df.toDF(link.column, *map(columns.get, group))
        )
        df = left_join_parents(
            df, parent_df, link.column, entity.hot_parents.get(link.column, ())
        )
    struct_columns = {_STRUCT_COLUMN + column for column in columns.values()}
    unpack_exprs = [f"{column}.*" for column in df.columns if column in struct_columns]
    return df.select("*", *unpack_exprs) if unpack_exprs else df, columns


def _pack_wide_table(df: DataFrame) -> DataFrame:
    """Pack a wide table's non-key columns into a struct, so joins copy them as a single value."""
    key, *value_columns = df.columns
    if len(value_columns) <= _MAX_FLAT_COLUMNS:
        return df
    return df.selectExpr(
        identifier(key),
        f"struct({', '.join(value_columns)}) AS {_STRUCT_COLUMN}{value_columns[0]}",
    )


def _rewrite_as_partial_aggregates(
    entities: EntitySet, features: Sequence[Feature]
) -> Iterator[Feature]:
    """Rewrite aggregates over grandchildren as a partial aggregate per child followed by a merge.

    The grandchildren are then read once, together with any stacked aggregates, and never joined.
    This only helps if they would otherwise need a join and every aggregate on their path is
    mergeable.
    """
    aggregates = [feature for feature in features if isinstance(feature, Aggregated)]
    eligible_paths = {
        f.path
        for f in aggregates
        if len(f.path) > 1 and not _find_ancestor_key_column(entities, f.path)
    }
    eligible_paths -= {
        feature.path for feature in aggregates if not feature.primitive.in_two_steps
    }
    for index, feature in enumerate(features):
        if not isinstance(feature, Aggregated) or feature.path not in eligible_paths:
            yield feature
            continue
        partial_sql, merge_sql = feature.primitive.in_two_steps
        partial_agg = Aggregation(
            "partial", feature.primitive.accepts, Kind.PARTIAL, partial_sql
        )
        merge_agg = replace(feature.primitive, sql=merge_sql, in_two_steps=None)
        partial_feature = Aggregated(
            f"_partial_{index}", partial_agg, feature.path[-1:], feature.source
        )
        yield Aggregated(feature.name, merge_agg, feature.path[:-1], partial_feature)


def _plan_aggregation_passes(
    entities: EntitySet, path: tuple[Link, ...], features: list[Aggregated]
) -> list[tuple[list[Aggregated], DataFrame]]:
    """Split a path's aggregates into passes and pair each with its input DataFrame."""
    groups = _group_aggregations(features)
    if len(groups) == 1 or not entities[path[-1].child].costly:
        return [
            (group, _get_descendant_rows(entities, path, _get_source_features(group)))
            for group in groups
        ]
    materialized_df = materialize(
        _get_descendant_rows(entities, path, _get_source_features(features)).drop(
            hot_flag_column_name(_PARENT_KEY_COLUMN)
        )
    )
    return [(group, materialized_df) for group in groups]


def _group_aggregations(features: list[Aggregated]) -> list[list[Aggregated]]:
    """Group a path's aggregates into one pass, or two if distinct counts make it too wide.

    With a distinct count present, Spark keeps the buffers of all other aggregates once per distinct
    value instead of once per parent. With many buffers, a second, narrow pass is cheaper.
    """
    distinct_aggs = [
        feature
        for feature in features
        if "DISTINCT" in _aggregation_sql(feature, "").upper()
    ]
    other_aggs = [feature for feature in features if feature not in distinct_aggs]
    return (
        [other_aggs, distinct_aggs]
        if len(other_aggs) * len(distinct_aggs) > _MAX_REPEATED_BUFFERS
        else [features]
    )


def _aggregation_sql(feature: Aggregated, value_sql: str) -> str:
    """Build the SQL that aggregates ``value_sql``, in its cheaper form if the source allows it."""
    source = feature.source
    while isinstance(source, Inherited):
        source = source.source
    small_codes = isinstance(source, Transformed) and source.primitive.small_codes
    return feature.primitive.of(value_sql, small_codes)


def _unwrap_row_level_features(feature: Feature) -> Feature:
    while isinstance(feature, (Transformed, Indicator)):
        feature = feature.source
    return feature


def _get_source_features(features: Sequence[Aggregated | Inherited]) -> list[Feature]:
    return list(dict.fromkeys(feature.source for feature in features if feature.source))


def _get_parent_features(
    entities: EntitySet, link: Link, features: Sequence[Inherited]
) -> DataFrame:
    """Return the parent's key and the source column of each inherited feature.

    Hot parent keys skew this join, so the parent is broadcast if it is small enough. Spark
    estimates a plain table's size from its files. A parent with derived features is materialized
    and measured; if it is too large, materializing it is what lets adaptive query execution (AQE)
    split the join's skewed partitions.
    """
    parent = entities[link.parent]
    sources = _get_source_features(features)
    df = _with_features(
        entities, parent.name, sources, {parent.key[0]: _PARENT_KEY_COLUMN}
    )
    df = df.selectExpr(
        _PARENT_KEY_COLUMN, *[identifier(feature.source.name) for feature in features]
    )
    if parent.bounded:
        return F.broadcast(df)
    if all(
        isinstance(_unwrap_row_level_features(source), Stored) for source in sources
    ):
        return df
    return broadcast_if_small(materialize(df))


def _find_ancestor_key_column(
    entities: EntitySet, path: tuple[Link, ...]
) -> str | None:
    """Return the column of the last entity in ``path`` that holds the root entity's key, if any."""
    return entities[path[-1].child].ancestor_keys.get(path[0].parent)


def _get_descendant_rows(
    entities: EntitySet, path: tuple[Link, ...], sources: list[Feature]
) -> DataFrame:
    """Return the source features of the last entity in ``path``, with the root entity's key."""
    descendant = entities[path[-1].child]
    if len(path) > 1 and (ancestor_key := _find_ancestor_key_column(entities, path)):
        return _with_features(
            entities, descendant.name, sources, {ancestor_key: _PARENT_KEY_COLUMN}
        )
    passthrough = {path[-1].column: _PARENT_KEY_COLUMN}
    if (
        len(path) == 1
        and hot_flag_column_name(path[0].column) in descendant.rows.columns
    ):
        passthrough[hot_flag_column_name(path[0].column)] = hot_flag_column_name(
            _PARENT_KEY_COLUMN
        )
    df = _with_features(entities, descendant.name, sources, passthrough)
    for child_link, parent_link in pairwise(reversed(path)):
        intermediate = entities[parent_link.child]
        key_lookup_df = intermediate.rows.select(
            intermediate.key[0], parent_link.column
        ).toDF(_PARENT_KEY_COLUMN, "_next_key")
        hot_keys = entities[child_link.child].hot_parents.get(child_link.column)
        df = join_parents(df, key_lookup_df, _PARENT_KEY_COLUMN, hot_keys=hot_keys)
        # Hot and non-hot parents may share a grandparent, so drop the hot flag along with its key.
        df = df.drop(
            _PARENT_KEY_COLUMN, hot_flag_column_name(_PARENT_KEY_COLUMN)
        ).withColumnRenamed("_next_key", _PARENT_KEY_COLUMN)
    return df


def _aggregate_by_parent(df: DataFrame, features: Sequence[Aggregated]) -> DataFrame:
    """Aggregate descendant rows by parent, returning the parent key and the features in order."""
    in_memory_aggs = [
        feature for feature in features if feature.primitive.for_hot_parents
    ]
    hot_keys = []
    if in_memory_aggs:
        df = materialize(
            df.dropna(subset=_PARENT_KEY_COLUMN).drop(
                hot_flag_column_name(_PARENT_KEY_COLUMN)
            )
        )
        hot_keys = find_hot_keys(df, _PARENT_KEY_COLUMN)
        df = df.withColumn("_is_hot", F.col(_PARENT_KEY_COLUMN).isin(hot_keys))
    dtypes = dict(df.dtypes)

    def to_sql(feature: Aggregated) -> str:
        source = feature.source
        if source is None:
            return feature.primitive.sql
        value_sql = identifier(source.name)
        if source.kind is Kind.NUMERIC and not dtypes[source.name].startswith(
            "decimal"
        ):
            value_sql = f"double({value_sql})"
        if feature in in_memory_aggs:
            value_sql = f"if(_is_hot, NULL, {value_sql})"
        return _aggregation_sql(feature, value_sql)

    aliases = {feature: f"_value_{index}" for index, feature in enumerate(features)}
    summary_df = aggregate_children(
        df,
        _PARENT_KEY_COLUMN,
        [F.expr(f"{to_sql(f)} AS {aliases[f]}") for f in aliases],
    )
    if not hot_keys:
        return summary_df

    def aggregate_hot_keys(feature: Aggregated) -> DataFrame:
        hot_df = df.filter("_is_hot").select(
            _PARENT_KEY_COLUMN, F.col(feature.source.name).alias("value")
        )
        return feature.primitive.for_hot_parents(hot_df, [_PARENT_KEY_COLUMN]).select(
            _PARENT_KEY_COLUMN, "value"
        )

    hot_summaries = map_concurrently(
        df.sparkSession, aggregate_hot_keys, in_memory_aggs
    )
    for feature, hot_summary_df in zip(in_memory_aggs, hot_summaries):
        summary_df = (
            summary_df.join(F.broadcast(hot_summary_df), _PARENT_KEY_COLUMN, "left")
            .withColumn(aliases[feature], F.coalesce("value", aliases[feature]))
            .drop("value")
        )
    return summary_df
