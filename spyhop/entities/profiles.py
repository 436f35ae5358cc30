"""Predefined per-user trading summaries for analysis outside the training job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.entities.linked import build_trade_entity_set
from spyhop.entities.population import Population
from spyhop.entities.transactions import get_observed_trades
from spyhop.features.definitions import Feature, select_features
from spyhop.features.encoding import compute_zero_filled_matrix
from spyhop.features.primitives import MAX, MEAN, NUM_UNIQUE, SUM
from spyhop.features.synthesis import synthesize_features
from spyhop.functions.numbers import zero_if_null
from spyhop.operators.skew import aggregate_children

# All aggregates of individual trades, followed by the top-ranked features in most models.
TRADE_FEATURES = (
    "trade_count",
    *(
        f"{aggregate}_{column}"
        for column in ("amount", "fee", "return_pct")
        for aggregate in ("sum", "std", "max", "min", "mean")
    ),
    "percent_true_is_real",
    "num_unique_instrument_id",
)
LEADING_FEATURES = ("age", "trade_count", "sum_amount", "sum_fee", "max_amount")

ACTIVITY_SCHEMA = "trade_count bigint, active_days bigint, sum_fee double, mean_amount double, max_amount double"


def with_short_names(features: Sequence[Feature]) -> list[Feature]:
    """Shorten names (``trades_sum_fee`` to ``sum_fee``) when trades are the only child table."""

    def shorten(name: str) -> str:
        return "trade_count" if name == "trades_count" else name.removeprefix("trades_")

    return [replace(feature, name=shorten(feature.name)) for feature in features]


def build_trade_profiles(
    population: Population,
    trades: DataFrame,
    feature_names: Sequence[str],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the named features from users and their observed trades, filling nulls with 0."""
    entities = build_trade_entity_set(population, trades)
    features = select_features(
        with_short_names(synthesize_features(entities, "users")), feature_names
    )
    return compute_zero_filled_matrix(entities, "users", features, keep_cols)


def build_activity_aggregates(days: int) -> list[Column]:
    """Build the ``ACTIVITY_SCHEMA`` aggregates over a user's trades in their first ``days`` days.

    Active days are counted with a bitmap, one bit per calendar day since signup, so all five
    metrics come from a single ``groupBy`` without a distinct count.
    """
    in_window = f"ts < signup_ts + INTERVAL {days:d} DAYS"
    day_offset = "datediff(date(ts), date(signup_ts))"
    days_per_word = [
        NUM_UNIQUE.of(
            f"if({in_window} AND {day_offset} DIV 64 = {word}, {day_offset} % 64, NULL)",
            small_codes=True,
        )
        for word in range(days // 64 + 1)
    ]
    fee = f"if({in_window}, fee, NULL)"
    amount = f"if({in_window}, amount, NULL)"
    return [
        F.expr(f"count_if({in_window})").alias("trade_count"),
        sum(zero_if_null(F.expr(count)) for count in days_per_word).alias(
            "active_days"
        ),
        zero_if_null(F.expr(SUM.of(fee))).alias("sum_fee"),
        zero_if_null(F.expr(MEAN.of(amount))).alias("mean_amount"),
        zero_if_null(F.expr(MAX.of(amount))).alias("max_amount"),
    ]


def compute_activity_by_window_length(
    population: Population, trades: DataFrame, weeks: int
) -> DataFrame:
    """Compute activity over the first 1 to ``weeks`` weeks, one row per user and ``window_weeks``.

    Trades are scanned once, for the longest window, and are not duplicated for the shorter ones.
    """
    windows = F.array(
        *[
            F.struct(*build_activity_aggregates(7 * week))
            for week in range(1, weeks + 1)
        ]
    )
    observed_trades = get_observed_trades(
        replace(population, observed_days=7 * weeks), trades
    )
    return (
        population.users_with(
            aggregate_children(observed_trades, "user_id", [windows.alias("windows")])
        )
        .withColumn("window_weeks", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
        .withColumn("window", F.element_at("windows", F.col("window_weeks")))
        .select("user_id", "window_weeks", "window.*")
        .fillna(0)
    )
