"""Encode a feature matrix numerically by one-hot encoding categories and filling nulls with 0."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spyhop.features.definitions import Feature, Indicator
from spyhop.features.matrix import feature_matrix, indicator_sql
from spyhop.features.schema import EntitySet, Kind
from spyhop.functions.quoting import identifier, literal

CATEGORY_SLOTS = 10

Vocabulary = Mapping[str, Sequence[Any]]


def rank_categories(
    df: DataFrame, columns: Sequence[str], max_categories: int = CATEGORY_SLOTS
) -> DataFrame:
    """Rank the most frequent non-null values of each of ``columns`` in a single pass.

    Returns ``feature``, ``slot`` (1-based rank), ``category`` (the value as a string), ``number``
    (the value, for integer columns) and ``count``. Ties are broken by ascending number, then by
    string in code point order. Spark applies the top-k limit to each partition before ranking,
    so a high-cardinality column is never sorted in a single task.
    """
    dtypes = dict(df.dtypes)
    integer_types = ("tinyint", "smallint", "int", "bigint")
    stack_args = ", ".join(
        f"{literal(name)}, string({identifier(name)}), "
        f"bigint({identifier(name) if dtypes[name] in integer_types else 'NULL'})"
        for name in columns
    )
    rank_window = Window.partitionBy("feature").orderBy(
        F.desc("count"), "number", "category"
    )
    return (
        df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (feature, category, number)"
        )
        .filter(F.col("category").isNotNull())
        .groupBy("feature", "category", "number")
        .count()
        .withColumn("slot", F.row_number().over(rank_window))
        .filter(F.col("slot") <= max_categories)
    )


def compute_category_coverage(
    df: DataFrame, columns: Sequence[str], max_categories: int = CATEGORY_SLOTS
) -> DataFrame:
    """Return the top categories, plus a slot 0 per feature that counts all remaining rows."""
    ranked = rank_categories(df, columns, max_categories).select(
        "feature", "slot", "category", "count"
    )
    total_counts = df.agg(F.count("*").alias("count")).select(
        F.explode(F.lit(list(columns))).alias("feature"),
        F.lit(0).alias("slot"),
        "count",
    )
    is_other = F.col("slot") == 0
    other_count = F.sum(F.when(is_other, F.col("count")).otherwise(-F.col("count")))
    return ranked.unionByName(total_counts, allowMissingColumns=True).withColumn(
        "count",
        F.when(is_other, other_count.over(Window.partitionBy("feature"))).otherwise(
            F.col("count")
        ),
    )


def fit_vocabulary(
    matrix: DataFrame, features: Sequence[Feature], max_categories: int = CATEGORY_SLOTS
) -> Vocabulary:
    """Map each discrete feature name to its most frequent values, for one-hot encoding."""
    discrete_cols = [
        feature.name for feature in features if feature.kind is Kind.DISCRETE
    ]
    vocabulary = defaultdict(list)
    ranked = (
        rank_categories(matrix, discrete_cols, max_categories).collect()
        if discrete_cols
        else []
    )
    for row in sorted(ranked, key=lambda row: row.slot):
        vocabulary[row.feature].append(
            row.category if row.number is None else row.number
        )
    return {name: vocabulary[name] for name in discrete_cols}


def with_indicators(
    features: Sequence[Feature], vocabulary: Vocabulary, min_slots: int = CATEGORY_SLOTS
) -> list[Feature]:
    """Replace each discrete feature with an indicator per known value and one for unknown values.

    A feature with fewer than ``min_slots`` values is padded with all-zero indicators, so the
    encoded matrix has the same schema for every population.
    """
    encoded: list[Feature] = []
    for feature in features:
        if feature.kind is not Kind.DISCRETE:
            encoded.append(feature)
            continue
        categories = tuple(vocabulary[feature.name])
        for slot in range(max(len(categories), min_slots)):
            encoded.append(
                Indicator(
                    f"{feature.name}_{slot + 1}", feature, categories[slot : slot + 1]
                )
            )
        encoded.append(
            Indicator(f"{feature.name}_unknown", feature, categories, unknown=True)
        )
    return encoded


def to_zero_filled_numeric(
    matrix: DataFrame, features: Sequence[Feature], keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and the features as numbers, mapping booleans to 1 or 0 and nulls to 0.

    Indicators missing from the matrix are derived from their source columns. Apply this step
    last: filling nulls earlier would distort the minimum and mean of stacked aggregates.
    """
    dtypes = dict(matrix.dtypes)

    def to_numeric_sql(feature: Feature) -> str:
        if isinstance(feature, Indicator) and feature.name not in dtypes:
            return indicator_sql(feature, identifier(feature.source.name))
        column = identifier(feature.name)
        return (
            f"if({column}, 1, 0)"
            if feature.kind is Kind.BOOLEAN
            else f"coalesce({column}, 0)"
        )

    return matrix.selectExpr(
        *map(identifier, keep_cols),
        *[f"{to_numeric_sql(f)} AS {identifier(f.name)}" for f in features],
    )


def compute_zero_filled_matrix(
    entities: EntitySet,
    target: str,
    features: Sequence[Feature],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute a matrix of numeric, boolean or indicator features, filling nulls with 0."""
    matrix = feature_matrix(entities, target, features, keep_cols)
    return to_zero_filled_numeric(matrix, features, [*entities[target].key, *keep_cols])


def encode(
    matrix: DataFrame, features: Sequence[Feature], keep_cols: Sequence[str]
) -> tuple[DataFrame, list[Feature]]:
    """Fit the category vocabulary and return the encoded matrix with its feature definitions.

    The matrix is read twice, so materialize it first.
    """
    encoded = with_indicators(features, fit_vocabulary(matrix, features))
    return to_zero_filled_numeric(matrix, encoded, keep_cols), encoded
