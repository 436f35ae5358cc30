"""Streaming jobs that replay historical data and stop once it has all been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spyhop.entities.population import Population
from spyhop.operators.reshape import cast_decimals_to_double
from spyhop.plans.merging import DAILY
from spyhop.scratch import new_scratch_path
from spyhop.sources.store import TableStore
from spyhop.sources.tables import RawTables
from spyhop.streaming.daily import maintain_daily_transactions
from spyhop.streaming.milestones import MILESTONE_TIMES, track_milestones
from spyhop.streaming.sources import replay
from spyhop.streaming.values import USER_VALUES, maintain_value_labels
from spyhop.streaming.windows import RELEASED, release_window_features


def stream_daily_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily transactions table from a stream of trades."""
    tables = RawTables.in_folder(spark, data_dir)
    folder = new_scratch_path(spark, "daily")
    trades = _select_trades(tables, "ts", "amount", "fee", "is_real")
    population = Population.of(tables["app_users"])
    replay(
        trades,
        "loaded_ts",
        lambda stream: maintain_daily_transactions(stream, population, folder),
    )
    daily_totals = TableStore(spark, folder).read(DAILY)
    return cast_decimals_to_double(daily_totals.drop("first_load", "last_load"))


def stream_time_to_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the time to each milestone from a stream of out-of-order app events."""
    tables = RawTables.in_folder(spark, data_dir)
    folder = new_scratch_path(spark, "milestones")
    events = tables["app_events"].select("user_id", "ts", "received_ts", "event_type")
    population = Population.of(tables["app_users"]).with_hot_users_of(events)
    replay(
        events,
        "received_ts",
        lambda stream: track_milestones(stream, population, folder),
    )
    return TableStore(spark, folder).read(MILESTONE_TIMES)


def stream_value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each trader's value, tier and the load in which they became a whale."""
    tables = RawTables.in_folder(spark, data_dir)
    folder = new_scratch_path(spark, "values")
    trades = _select_trades(tables, "fee")
    population = Population(tables["app_users"])
    replay(
        trades,
        "loaded_ts",
        lambda stream: maintain_value_labels(stream, population, folder),
    )
    return TableStore(spark, folder).read(USER_VALUES).drop("fees", "last_loaded_ts")


def stream_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each trader's features once, after their three-week window and two-day grace period."""
    tables = RawTables.in_folder(spark, data_dir)
    folder = new_scratch_path(spark, "released")
    trades = _select_trades(tables, "ts", "amount", "fee")
    population = Population.of(tables["app_users"])
    replay(
        trades,
        "loaded_ts",
        lambda stream: release_window_features(stream, population, folder),
    )
    return TableStore(spark, folder).read(RELEASED)


def _select_trades(tables: RawTables, *columns: str) -> DataFrame:
    return tables["trades"].select("trade_id", "user_id", "loaded_ts", *columns)
