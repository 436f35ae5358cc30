"""Feature matrices for the trading app, covering several target entities and source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.entities import linked
from spyhop.entities.cohorts import get_signup_cohorts, with_market_features
from spyhop.entities.history import compute_point_in_time_features, get_logged_cutoffs
from spyhop.entities.population import Population
from spyhop.entities.profiles import (
    TRADE_FEATURES,
    compute_activity_by_window_length,
    build_trade_profiles,
    with_short_names,
)
from spyhop.entities.transactions import get_observed_events, get_observed_trades
from spyhop.features import encoding
from spyhop.features.definitions import (
    Indicator,
    select_features,
    load_definitions,
    get_feature_names,
    save_definitions,
)
from spyhop.features.matrix import feature_matrix as compute_matrix
from spyhop.features.primitives import MEDIAN, MODE, Aggregation, Transform
from spyhop.features.schema import Entity, EntitySet, Kind
from spyhop.features.synthesis import synthesize_features
from spyhop.operators.reshape import unpivot_features, union_all
from spyhop.operators.skew import find_hot_keys
from spyhop.periods import Grain
from spyhop.plans.training import build_all_features
from spyhop.queries.standard import TRAINING_SIGNUPS
from spyhop.scratch import materialize, new_scratch_path
from spyhop.sources.tables import RawTables

CHOSEN_FEATURES = (
    "tx_sum_fee",
    "tx_max_fee",
    "tx_mean_fee",
    "tx_std_fee",
    "tx_sum_amount",
    "tx_max_amount",
    "tx_mean_amount",
    "tx_min_amount",
    "initial_deposit",
    "tx_sum_trade_count",
    "tx_count",
    "tx_percent_true_any_real",
    "tx_num_unique_week",
    "tx_percent_true_weekend",
    "age",
    "channel",
    "signup_weekday",
    "cohort_users_count",
    "cohort_users_mean_initial_deposit",
    "cohort_tx_mean_fee",
)

HOUR = Transform("hour", Kind.DATETIME, Kind.DISCRETE, "hour({x})", small_codes=True)
LENGTH = Transform("length", Kind.TEXT, Kind.NUMERIC, "char_length({x})")
SPAN = Aggregation("span", Kind.NUMERIC, Kind.NUMERIC, "double(max({x}) - min({x}))")

_STATISTICS = ("sum", "std", "max", "min", "mean")
_CALENDAR_PARTS = ("day", "week", "month", "weekday", "weekend")

# Cohort-level aggregates over users and their trades, mapped to their short names.
_COHORT_METRICS = {
    "users_count": "cohort_users",
    **{
        f"users_{x}": x
        for x in ("mean_age", "percent_true_referred", "num_unique_country")
    },
    "trades_count": "trade_count",
    **{
        f"trades_{x}": x
        for x in ("sum_amount", "mean_amount", "std_amount", "max_amount")
    },
    "trades_num_unique_instrument_id": "num_unique_instrument_id",
}


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 112 unencoded features per user from cohorts, users and daily transactions."""
    tables = RawTables.in_folder(spark, data_dir)
    return build_all_features(tables, Population.of(tables["app_users"]))[0]


def encoded_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the full feature matrix as 222 numeric columns.

    Each categorical feature is one-hot encoded into 11 indicators, and nulls are filled with 0.
    """
    tables = RawTables.in_folder(spark, data_dir)
    matrix, features = build_all_features(tables, Population.of(tables["app_users"]))
    return encoding.encode(materialize(matrix), features, ["user_id"])[0]


def selected_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the 20 selected features, without reading the unused events and quotes."""
    tables = RawTables.in_folder(spark, data_dir)
    features = select_features(
        linked.get_default_model_features(spark), CHOSEN_FEATURES
    )
    entities = linked.build_model_entity_set(
        tables, Population.of(tables["app_users"]), features
    )
    return compute_matrix(entities, "users", features)


def deep_feature_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all unencoded user features up to depth three across all six related tables."""
    tables = RawTables.in_folder(spark, data_dir)
    entities = linked.build_full_entity_set(tables, Population.of(tables["app_users"]))
    return compute_matrix(
        entities, "users", synthesize_features(entities, "users", max_depth=3)
    )


def trade_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all eight aggregations to each user's first three weeks of individual trades."""
    tables = RawTables.in_folder(spark, data_dir)
    return build_trade_profiles(
        Population.of(tables["app_users"]), tables["trades"], TRADE_FEATURES
    )


def calendar_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user distinct trading day, week, month and weekday counts, and weekend share."""
    tables = RawTables.in_folder(spark, data_dir)
    feature_names = [
        *(f"num_unique_{part}" for part in _CALENDAR_PARTS[:-1]),
        "percent_true_weekend",
    ]
    return build_trade_profiles(
        Population.of(tables["app_users"]), tables["trades"], feature_names
    )


def window_length_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity features over one to four weeks, to assess how early scoring can start."""
    tables = RawTables.in_folder(spark, data_dir)
    return compute_activity_by_window_length(
        Population.of(tables["app_users"]), tables["trades"], weeks=4
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time trading and app usage features for each user and scoring date."""
    tables = RawTables.in_folder(spark, data_dir)
    cutoffs = get_logged_cutoffs(tables["prediction_log"], tables["app_users"])
    return compute_point_in_time_features(
        cutoffs, tables["trades"], tables["app_events"]
    )


def cohort_aggregate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user with aggregates over all users and trades in their cohort."""
    entities = _build_cohort_entities(RawTables.in_folder(spark, data_dir))
    aliases = {
        f"cohort_{name}": short_name for name, short_name in _COHORT_METRICS.items()
    }
    return _build_filled_matrix(entities, "users", aliases, keep=["cohort_start"])


def cohort_grain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prior market features and user and trade aggregates for daily and weekly cohorts."""
    tables = RawTables.in_folder(spark, data_dir)

    def build_cohort_features(grain: Grain) -> DataFrame:
        cohort_metrics = _build_filled_matrix(
            _build_cohort_entities(tables, grain), "cohorts", _COHORT_METRICS
        )
        cohorts = with_market_features(cohort_metrics, tables["market_quotes"], grain)
        metric_cols = list(_COHORT_METRICS.values())
        other_cols = cohorts.drop(*metric_cols).columns
        return cohorts.select(
            F.lit(grain.value).alias("grain"), *other_cols, *metric_cols
        )

    return union_all(map(build_cohort_features, (Grain.DAY, Grain.WEEK)))


def cohort_stacked_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up per-user aggregates to each cohort, such as the mean of per-user sums."""
    aliases = {
        f"users_{outer}_trades_{inner}": f"{outer}_{inner}"
        for inner in ("count", "sum_amount", "mean_amount", "max_amount")
        for outer in _STATISTICS
    }
    return _build_filled_matrix(
        _build_cohort_entities(RawTables.in_folder(spark, data_dir)), "cohorts", aliases
    )


def second_parent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trades to the instruments table and aggregate the instrument attributes per user."""
    tables = RawTables.in_folder(spark, data_dir)
    population = Population.of(tables["app_users"])
    entities = EntitySet(
        [
            linked.build_users_entity(population.users),
            linked.build_trades_entity(
                get_observed_trades(population, tables["trades"])
            ),
            linked.build_instruments_entity(tables["instruments"]),
        ],
        [linked.USER_TRADES, linked.INSTRUMENT_TRADES],
    )
    agg_specs = [
        *((statistic, "spread_bps") for statistic in _STATISTICS),
        ("percent_true", "is_leveraged"),
        ("num_unique", "asset_class"),
    ]
    aliases = {
        f"trades_{agg}_instrument_{column}": f"{agg}_{column}"
        for agg, column in agg_specs
    }
    return _build_filled_matrix(
        entities, "users", {"trades_count": "trade_count", **aliases}
    )


def trade_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-trade features: date parts plus user and instrument attributes."""
    tables = RawTables.in_folder(spark, data_dir)
    trades = Entity(
        "trades",
        tables["trades"].dropDuplicates(["user_id", "trade_id"]),
        key=("trade_id",),
        hot_parents={
            "user_id": find_hot_keys(tables["trades"], "user_id", with_null=True)
        },
    )
    entities = EntitySet(
        [
            linked.build_users_entity(tables["app_users"]),
            linked.build_instruments_entity(tables["instruments"]),
            trades,
        ],
        [linked.USER_TRADES, linked.INSTRUMENT_TRADES],
    )
    feature_names = [
        *(f"ts_{part}" for part in _CALENDAR_PARTS),
        "user_country",
        "user_age",
        *(f"user_signup_{part}" for part in _CALENDAR_PARTS),
        "instrument_asset_class",
    ]
    return compute_matrix(
        entities,
        "trades",
        select_features(synthesize_features(entities, "trades"), feature_names),
    )


def two_entity_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all features from two related tables: users and their first three weeks of events."""
    tables = RawTables.in_folder(spark, data_dir)
    users = tables["app_users"].select("user_id", "age", "referred", "signup_ts")
    population = Population.of(users)
    events = linked.build_events_entity(
        get_observed_events(population, tables["app_events"])
    )
    entities = EntitySet(
        [linked.build_users_entity(population.users), events], [linked.USER_EVENTS]
    )
    return compute_matrix(entities, "users", synthesize_features(entities, "users"))


def custom_primitive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features from custom primitives: hour, text length, median, span and mode."""
    tables = RawTables.in_folder(spark, data_dir)
    entities = linked.build_trade_entity_set(
        Population.of(tables["app_users"]), tables["trades"]
    )
    features = synthesize_features(
        entities, "users", [HOUR, LENGTH], [MEDIAN, SPAN, MODE]
    )
    feature_names = [
        *(
            f"{agg}_{column}"
            for agg in ("median", "span")
            for column in ("amount", "fee", "note_length")
        ),
        "mode_hour",
        "mode_instrument_id",
    ]
    return compute_matrix(
        entities, "users", select_features(with_short_names(features), feature_names)
    )


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users for the ten most frequent values of each categorical column.

    Slot 0 counts the users outside the top ten.
    """
    users = RawTables.in_folder(spark, data_dir)["app_users"]
    coverage = encoding.compute_category_coverage(
        users, ["country", "platform", "channel", "landing_url"]
    )
    return coverage.withColumnRenamed("count", "user_count")


def saved_feature_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save feature definitions on training users, then reload and apply to later users."""
    tables = RawTables.in_folder(spark, data_dir)
    users = tables["app_users"]
    trades = tables["trades"]
    path = f"{new_scratch_path(spark, 'definitions')}/features.json"

    training_entities = linked.build_trade_entity_set(
        Population.of(users, TRAINING_SIGNUPS), trades
    )
    all_features = with_short_names(synthesize_features(training_entities, "users"))
    categorical_features = select_features(
        all_features, ["country", "channel", "signup_month"]
    )
    training_matrix = compute_matrix(training_entities, "users", categorical_features)
    vocabulary = encoding.fit_vocabulary(training_matrix, categorical_features)
    indicators = encoding.with_indicators(categorical_features, vocabulary, min_slots=0)
    numeric_features = select_features(
        all_features, ["trade_count", "sum_fee", "mean_amount"]
    )
    save_definitions(spark, path, [*indicators, *numeric_features])

    scoring_entities = linked.build_trade_entity_set(
        Population.of(users, TRAINING_SIGNUPS.afterwards()), trades
    )
    loaded_features = load_definitions(spark, path)
    matrix = encoding.compute_zero_filled_matrix(
        scoring_entities, "users", loaded_features
    )
    display_names = [
        f.source.name + f.condition if isinstance(f, Indicator) else f.name
        for f in loaded_features
    ]
    unpivoted_df = unpivot_features(
        matrix, get_feature_names(loaded_features), ["user_id"], display_names
    )
    return unpivoted_df.withColumnRenamed("value", "feature_value")


def _build_cohort_entities(tables: RawTables, grain: Grain = Grain.MONTH) -> EntitySet:
    population = Population.of(tables["app_users"], grain=grain)
    return EntitySet(
        [
            linked.build_cohorts_entity(get_signup_cohorts(population.users)),
            linked.build_users_entity(population.users),
            linked.build_trades_entity(
                get_observed_trades(population, tables["trades"])
            ),
        ],
        [linked.COHORT_USERS, linked.USER_TRADES],
    )


def _build_filled_matrix(
    entities: EntitySet,
    target: str,
    aliases: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    features = select_features(synthesize_features(entities, target), aliases)
    return encoding.compute_zero_filled_matrix(entities, target, features, keep)
