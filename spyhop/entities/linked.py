"""The trading app's tables, declared as entity sets for feature generation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from spyhop.concurrency import map_concurrently
from spyhop.entities.cohorts import get_signup_cohorts, with_market_features
from spyhop.entities.population import Population
from spyhop.entities.transactions import (
    DAILY_KEY,
    aggregate_daily_totals,
    get_observed_events,
    get_observed_trades,
)
from spyhop.entities.users import MILESTONE_COLUMNS, build_user_table
from spyhop.features.definitions import Feature, required_columns
from spyhop.features.schema import Entity, EntitySet, Kind, Link
from spyhop.features.synthesis import synthesize_features
from spyhop.operators.skew import hot_flag_column_name
from spyhop.scratch import materialize
from spyhop.sources.tables import RawTables

COHORT_USERS = Link("cohorts", "users", "cohort_start", role="cohort")
USER_DAYS = Link("users", "tx", "user_id", role="user")
USER_TRADES = Link("users", "trades", "user_id", role="user")
USER_EVENTS = Link("users", "events", "user_id", role="user")
USER_DEPOSITS = Link("users", "deposits", "user_id", role="user")
INSTRUMENT_TRADES = Link("instruments", "trades", "instrument_id", role="instrument")

_COHORT_ANCESTOR_KEYS = {"cohorts": "cohort_start"}


def build_cohorts_entity(df: DataFrame) -> Entity:
    """Build the cohorts entity, which is bounded: one row per period regardless of data volume."""
    key = "cohort_start"
    return Entity(
        "cohorts", df, (key,), {key: Kind.DATETIME}, {key: "start"}, bounded=True
    )


def build_users_entity(df: DataFrame) -> Entity:
    kinds = {"landing_url": Kind.TEXT, "cohort_start": None}
    return Entity("users", df, ("user_id",), kinds, stems={"signup_ts": "signup"})


def build_daily_transactions_entity(df: DataFrame) -> Entity:
    date_col = "trade_date"
    return Entity(
        "tx",
        df,
        DAILY_KEY,
        {date_col: Kind.DATETIME},
        {date_col: ""},
        _COHORT_ANCESTOR_KEYS,
    )


def build_trades_entity(df: DataFrame, costly: bool = True) -> Entity:
    kinds = {
        "instrument_id": Kind.DISCRETE,
        "trade_note": Kind.TEXT,
        "loaded_ts": None,
        "signup_ts": None,
    }
    stems = {"ts": "", "trade_note": "note"}
    return Entity(
        "trades", df, ("trade_id",), kinds, stems, _COHORT_ANCESTOR_KEYS, costly=costly
    )


def build_events_entity(df: DataFrame, costly: bool = True) -> Entity:
    kinds = {"detail_text": Kind.TEXT, "event_id": None, "signup_ts": None}
    return Entity(
        "events", df, (), kinds, {"ts": ""}, _COHORT_ANCESTOR_KEYS, costly=costly
    )


def build_deposits_entity(df: DataFrame) -> Entity:
    kinds = {"signup_ts": None}
    return Entity(
        "deposits", df, ("deposit_id",), kinds, {"ts": ""}, _COHORT_ANCESTOR_KEYS
    )


def build_instruments_entity(df: DataFrame) -> Entity:
    return Entity("instruments", df, ("instrument_id",), {"ticker": Kind.TEXT})


def build_trade_entity_set(population: Population, trades: DataFrame) -> EntitySet:
    """Build an entity set of users and their individual trades in the observation window."""
    trades_entity = build_trades_entity(get_observed_trades(population, trades))
    return EntitySet(
        [build_users_entity(population.users), trades_entity], [USER_TRADES]
    )


def get_default_model_features(spark: SparkSession) -> list[Feature]:
    """Derive the default user features for :func:`build_model_entity_set` from schemas alone."""
    tables = RawTables.empty(spark)
    entity_set = _build_model_entity_set(
        tables, Population.of(tables["app_users"]), None, lambda df: df
    )
    return synthesize_features(entity_set, "users")


def build_model_entity_set(
    tables: RawTables, population: Population, features: Sequence[Feature] | None = None
) -> EntitySet:
    """Build the entity set used by models: cohorts, users and daily transactions (``tx``).

    If ``features`` is given, only their dependencies are built and other raw tables are not read.
    The user and transaction tables each feed several aggregations, so they are materialized here.
    """
    required_by_entity = (
        None if features is None else required_columns("users", features)
    )
    return _build_model_entity_set(tables, population, required_by_entity, materialize)


def build_full_entity_set(tables: RawTables, population: Population) -> EntitySet:
    """Build an entity set of cohorts, users, instruments and observed trades, events and deposits."""
    users, trades, events, deposits = map_concurrently(
        tables.spark,
        lambda df: materialize(df.drop(hot_flag_column_name("user_id"))),
        [
            build_user_table(population, tables["deposits"], tables["app_events"]),
            get_observed_trades(population, tables["trades"]).drop("trade_note"),
            get_observed_events(population, tables["app_events"]).drop("detail_text"),
            population.observed(tables["deposits"]),
        ],
    )
    cohorts = with_market_features(
        get_signup_cohorts(users), tables["market_quotes"], population.grain
    )
    return EntitySet(
        [
            build_cohorts_entity(cohorts),
            build_users_entity(users),
            build_trades_entity(trades, costly=False),
            build_events_entity(events, costly=False),
            build_deposits_entity(deposits),
            build_instruments_entity(tables["instruments"]),
        ],
        [COHORT_USERS, USER_TRADES, USER_EVENTS, USER_DEPOSITS, INSTRUMENT_TRADES],
    )


def _build_model_entity_set(
    tables: RawTables,
    population: Population,
    required_by_entity: Mapping[str, set[str]] | None,
    materialize_func: Callable[[DataFrame], DataFrame],
) -> EntitySet:
    def load_if_required(name: str, columns: Sequence[str]) -> DataFrame | None:
        return (
            tables[name]
            if required_by_entity is None
            or required_by_entity["users"].intersection(columns)
            else None
        )

    def build_users() -> DataFrame:
        deposits = load_if_required("deposits", ["initial_deposit"])
        return build_user_table(
            population, deposits, load_if_required("app_events", MILESTONE_COLUMNS)
        )

    def build_daily_totals() -> DataFrame:
        return aggregate_daily_totals(
            get_observed_trades(population, tables["trades"]), ("cohort_start",)
        )

    builders = (
        [build_users, build_daily_totals]
        if required_by_entity is None or "tx" in required_by_entity
        else [build_users]
    )
    users, *daily_totals = map_concurrently(
        tables.spark, lambda build: materialize_func(build()), builders
    )

    cohorts = get_signup_cohorts(users)
    if required_by_entity is None or required_by_entity.get("cohorts", set()) - {
        "cohort_start"
    }:
        cohorts = with_market_features(
            cohorts, tables["market_quotes"], population.grain
        )
    entities = [build_cohorts_entity(cohorts), build_users_entity(users)]
    links = [COHORT_USERS]
    if daily_totals:
        entities.append(build_daily_transactions_entity(daily_totals[0]))
        links.append(USER_DAYS)
    return EntitySet(entities, links)
