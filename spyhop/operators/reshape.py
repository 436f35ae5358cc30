"""DataFrame helpers for unions, casts, unpivoting and top-N selection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spyhop.functions.quoting import identifier, literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match the DDL ``schema``."""
    return df.selectExpr(
        *[
            f"CAST({identifier(field.name)} AS {field.dataType.simpleString()}) AS {identifier(field.name)}"
            for field in StructType.fromDDL(schema)
        ]
    )


def cast_decimals_to_double(df: DataFrame, but: Sequence[str] = ()) -> DataFrame:
    """Cast decimal columns to double, except those listed in ``but``.

    Monetary amounts are summed as decimals and passed downstream as doubles.
    """
    decimal_cols = {
        name for name, dtype in df.dtypes if dtype.startswith("decimal")
    } - set(but)
    return df.withColumns(
        {name: F.col(identifier(name)).cast("double") for name in decimal_cols}
    )


def unpivot_features(
    df: DataFrame,
    feature_cols: Sequence[str],
    keep: Sequence[str] = (),
    display_names: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot a wide feature matrix to the ``keep`` columns, ``feature`` and a double ``value``.

    ``feature`` holds the source column name, or the matching entry of ``display_names`` if given.
    """
    stack_args = ", ".join(
        f"{literal(display_name)}, double({identifier(name)})"
        for name, display_name in zip(
            feature_cols, display_names or feature_cols, strict=True
        )
    )
    return df.selectExpr(
        *keep, f"stack({len(feature_cols)}, {stack_args}) AS (feature, value)"
    )


def extremes(df: DataFrame, column: str, key: str, n: int = 5) -> DataFrame:
    """Return the top and bottom ``n`` rows by a numeric ``column``, adding ``side`` and ``place``.

    ``side`` is 'high' or 'low', and a row may appear under both. ``place`` is the rank, starting at
    1 for the most extreme value, with ties broken by the lower ``key``. Each partition contributes
    only its own top N rows, which avoids a global sort.
    """

    def select_top_n(side: str, sort_key: Column) -> DataFrame:
        top_df = df.where(sort_key.isNotNull()).orderBy(sort_key, key).limit(n)
        entry = F.struct(sort_key.alias("extremity"), key, F.struct("*").alias("row"))
        return (
            top_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
            .select(F.posexplode("entries.row").alias("position", "row"))
            .select(
                F.lit(side).alias("side"),
                (F.col("position") + 1).alias("place"),
                "row.*",
            )
        )

    return select_top_n("high", -F.col(column)).unionByName(
        select_top_n("low", F.col(column))
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
