"""Deduplicated trades and events within each user's observation window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.entities.population import Population
from spyhop.functions.numbers import zero_if_null
from spyhop.functions.times import seconds_between
from spyhop.operators.skew import aggregate_children

DAILY_KEY = ("user_id", "trade_date")
DAILY_SCHEMA = (
    "user_id bigint, trade_date date, trade_count bigint, amount decimal(24,2), "
    "fee decimal(24,2), any_real boolean"
)

_SECONDS_PER_DAY = 24 * 60 * 60


def get_observed_trades(population: Population, trades: DataFrame) -> DataFrame:
    return population.observed(trades, distinct_on=["trade_id"])


def get_observed_events(population: Population, events: DataFrame) -> DataFrame:
    """Return deduplicated observed events, ignoring ``received_ts`` since devices resend events."""
    payloads = events.drop("received_ts")
    return population.observed(payloads, distinct_on=payloads.drop("user_id").columns)


def day_number() -> Column:
    """Return the number of full 24-hour periods between signup and an observed row's ``ts``."""
    elapsed_seconds = seconds_between(F.col("signup_ts"), F.col("ts"))
    return F.floor(elapsed_seconds / _SECONDS_PER_DAY).cast("int")


def aggregate_daily_totals(
    trades: DataFrame, keep_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate deduplicated trades by user and calendar day, summing money as exact decimals.

    ``keep_cols`` lists columns to pass through. They must be constant across a user's trades.
    """
    totals = [
        F.count("*").alias("trade_count"),
        zero_if_null(F.sum("amount")).alias("amount"),
        zero_if_null(F.sum("fee")).alias("fee"),
        F.bool_or(F.col("is_real").eqNullSafe(True)).alias("any_real"),
    ]
    trade_date = F.col("ts").cast("date").alias("trade_date")
    return aggregate_children(
        trades, "user_id", totals, also_by=[trade_date, *keep_cols]
    )
