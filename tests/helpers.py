"""Test helpers for comparing tables, running reference SQL and computing brute-force statistics."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spyhop.operators.reshape import create_literal_df
from spyhop.operators.skew import HOT_KEY_SETTING
from spyhop.queries.plain_sql import load_plain_sql
from tests.odd_tables import ALL_SCHEMAS

# Force large-data query plans on small tables: disable auto-broadcast, lower the hot-key threshold.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_SETTING: "20"}


def run_concurrently(
    job: Callable[[str], object], names: Iterable[str]
) -> Callable[[str], object]:
    """Run ``job`` for each name concurrently, since a single small job leaves most cores idle.

    The returned function looks up a job's result by name, or re-raises its exception.
    """
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(job, name) for name in names}
    return lambda name: futures[name].result()


def create_raw_df(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame with a raw table's schema. Omitted columns default to null."""
    columns = StructType.fromDDL(ALL_SCHEMAS[table]).names
    values = [[row.get(name) for name in columns] for row in rows]
    return create_literal_df(spark, values, ALL_SCHEMAS[table])


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ALL_SCHEMAS:
            source = f"read_parquet('{data_dir}/{table}.parquet', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {table} AS FROM {source}")
        return pa.table(connection.sql(load_plain_sql(query_name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match in any order, with a tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    sort_keys = [(name, "ascending") for name in columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in columns:
        for row_idx, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_equal(
                *pair
            ), f"{name} is {pair[0]!r}, not {pair[1]!r}, in sorted row {row_idx}"


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    positives = scores[labels == 1].to_numpy()[:, None]
    negatives = scores[labels == 0].to_numpy()
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)


def rank_correlation(first: pd.Series, second: pd.Series) -> float:
    return first.rank().corr(second.rank())


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action on ``df``, this is the executed plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def largest_partition_share(df: DataFrame) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)
