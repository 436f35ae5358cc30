"""Transform and aggregation primitives for building features.

A primitive is a Spark SQL expression over ``{x}`` together with the kind of column it accepts.
Custom primitives are defined the same way, using any built-in or registered function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from spyhop.features.schema import Kind
from spyhop.operators.order_statistics import exact_median, exact_mode


@dataclass(frozen=True)
class Transform:
    """A row-level primitive that maps one value to another.

    Attributes:
        small_codes: Whether every result is an integer from 0 to 63.
    """

    name: str
    accepts: Kind
    returns: Kind
    sql: str
    small_codes: bool = False

    def of(self, value_sql: str) -> str:
        """Build the SQL that applies this transform to the expression ``value_sql``."""
        return f"({self.sql.replace('{x}', value_sql)})"


@dataclass(frozen=True)
class Aggregation:
    """A primitive that aggregates child rows into one value per parent.

    Attributes:
        accepts: The kind of column aggregated, or None to aggregate the rows themselves.
        empty: SQL for the default result when there is nothing to aggregate.
        small_code_sql: A cheaper form of ``sql`` for integers from 0 to 63.
        for_hot_parents: Hot-key fallback, required if ``sql`` buffers a parent's values in memory.
            It receives the key columns and ``value`` of the rows with hot parent keys, and
            returns one ``value`` per key without buffering them.
        in_two_steps: SQL for a partial aggregate, and SQL that merges partial aggregates ``{x}``.
            These let grandchildren be pre-aggregated to one row per child before they are
            shuffled by ancestor key.
    """

    name: str
    accepts: Kind | None
    returns: Kind
    sql: str
    empty: str = "NULL"
    small_code_sql: str | None = None
    for_hot_parents: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None
    in_two_steps: tuple[str, str] | None = None

    def of(self, value_sql: str, small_codes: bool = False) -> str:
        """Build the SQL that aggregates the expression ``value_sql``."""
        optimized_sql = self.small_code_sql if small_codes else None
        return (optimized_sql or self.sql).replace("{x}", value_sql)


def _make_associative_aggregation(function_name: str) -> Aggregation:
    """Create a numeric aggregation whose SQL function also merges its own partial results."""
    partial_sql = f"{function_name}({{x}})"
    final_sql = f"double({partial_sql})"
    return Aggregation(
        function_name,
        Kind.NUMERIC,
        Kind.NUMERIC,
        final_sql,
        in_two_steps=(partial_sql, final_sql),
    )


DAY = Transform(
    "day", Kind.DATETIME, Kind.DISCRETE, "dayofmonth({x})", small_codes=True
)
WEEK = Transform(
    "week", Kind.DATETIME, Kind.DISCRETE, "weekofyear({x})", small_codes=True
)
MONTH = Transform("month", Kind.DATETIME, Kind.DISCRETE, "month({x})", small_codes=True)
WEEKDAY = Transform(
    "weekday", Kind.DATETIME, Kind.DISCRETE, "weekday({x})", small_codes=True
)
WEEKEND = Transform("weekend", Kind.DATETIME, Kind.BOOLEAN, "weekday({x}) >= 5")

_MERGED_MEAN = "try_divide(double(sum({x}.total)), sum({x}.n))"

COUNT = Aggregation(
    "count",
    None,
    Kind.NUMERIC,
    "count(*)",
    empty="0",
    in_two_steps=("count(*)", "sum({x})"),
)
# Decimals are summed as decimals, so monetary totals are exact and do not depend on row order.
SUM = replace(_make_associative_aggregation("sum"), empty="0")
STD = Aggregation(
    "std", Kind.NUMERIC, Kind.NUMERIC, "if(max({x}) = min({x}), 0, stddev_pop({x}))"
)
MAX = _make_associative_aggregation("max")
MIN = _make_associative_aggregation("min")
# avg() would limit the mean of monetary values to six decimal places.
MEAN = Aggregation(
    "mean",
    Kind.NUMERIC,
    Kind.NUMERIC,
    "try_divide(double(sum({x})), count({x}))",
    in_two_steps=("struct(sum({x}) AS total, count({x}) AS n)", _MERGED_MEAN),
)
PERCENT_TRUE = Aggregation(
    "percent_true",
    Kind.BOOLEAN,
    Kind.NUMERIC,
    "avg(if({x}, 1, 0))",
    in_two_steps=("struct(count_if({x}) AS total, count(*) AS n)", _MERGED_MEAN),
)
# Small codes are counted with a bigint bitmap, which avoids the shuffle of a distinct count.
NUM_UNIQUE = Aggregation(
    "num_unique",
    Kind.DISCRETE,
    Kind.NUMERIC,
    "count(DISTINCT {x})",
    empty="0",
    small_code_sql="bigint(bit_count(bit_or(shiftleft(1L, {x}))))",
)

SAMPLE_STD = Aggregation("sample_std", Kind.NUMERIC, Kind.NUMERIC, "stddev_samp({x})")
MEDIAN = Aggregation(
    "median",
    Kind.NUMERIC,
    Kind.NUMERIC,
    "median(double({x}))",
    for_hot_parents=exact_median,
)
MODE = Aggregation(
    "mode", Kind.DISCRETE, Kind.DISCRETE, "mode({x}, true)", for_hot_parents=exact_mode
)

DEFAULT_TRANSFORMS = (DAY, WEEK, MONTH, WEEKDAY, WEEKEND)
DEFAULT_AGGREGATIONS = (COUNT, SUM, STD, MAX, MIN, MEAN, PERCENT_TRUE, NUM_UNIQUE)
BUILT_IN = (*DEFAULT_TRANSFORMS, *DEFAULT_AGGREGATIONS, SAMPLE_STD, MEDIAN, MODE)
