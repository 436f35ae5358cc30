"""Data preparation queries that build populations, entities and labels from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.entities import labels
from spyhop.entities.cohorts import (
    estimate_distinct_counts,
    normalize_quotes,
    get_signup_cohorts,
    with_market_features,
)
from spyhop.entities.population import COHORT_SIZE, Population, sample_cohorts
from spyhop.entities.transactions import (
    aggregate_daily_totals,
    day_number,
    get_observed_trades,
)
from spyhop.entities.users import (
    get_first_deposits,
    compute_time_to_milestones,
    build_user_table,
)
from spyhop.features.audit import audit_links
from spyhop.features.schema import Entity, EntitySet, Link
from spyhop.operators.reshape import cast_decimals_to_double
from spyhop.operators.sampling import assign_split
from spyhop.queries.standard import ROLLING_CALENDAR, RUN_DATE
from spyhop.sources.tables import RawTables

_SMALL_COHORT_SIZE = 10


def cohorts_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly signup cohort with the previous month's market volatility."""
    tables = RawTables.in_folder(spark, data_dir)
    cohorts = get_signup_cohorts(Population.of(tables["app_users"]).users)
    return with_market_features(cohorts, tables["market_quotes"])


def market_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each volatility series to a z-score over its trailing 30-day window."""
    return normalize_quotes(RawTables.in_folder(spark, data_dir)["market_quotes"])


def cohort_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the high-cardinality distinct counts per cohort and across all cohorts."""
    tables = RawTables.in_folder(spark, data_dir)
    return estimate_distinct_counts(
        Population.of(tables["app_users"]), tables["trades"]
    )


def users_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's attributes, cohort, first deposit and time to each milestone."""
    tables = RawTables.in_folder(spark, data_dir)
    population = Population.of(tables["app_users"])
    return cast_decimals_to_double(
        build_user_table(population, tables["deposits"], tables["app_events"])
    )


def initial_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first settled deposit within three weeks of signup, or nulls if none."""
    tables = RawTables.in_folder(spark, data_dir)
    population = Population.of(tables["app_users"])
    deposits = get_first_deposits(population, tables["deposits"])
    return population.users.select("user_id").join(deposits, "user_id", "left")


def time_to_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's time to each milestone, if reached within three weeks of signup."""
    tables = RawTables.in_folder(spark, data_dir)
    return compute_time_to_milestones(
        Population.of(tables["app_users"]), tables["app_events"]
    )


def window_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades in the model's observation window: the three weeks after each user's signup."""
    tables = RawTables.in_folder(spark, data_dir)
    trades = get_observed_trades(Population.of(tables["app_users"]), tables["trades"])
    detail_columns = ["instrument_id", "amount", "fee", "is_real", "trade_note"]
    return trades.select(
        "trade_id", "user_id", "ts", day_number().alias("day_number"), *detail_columns
    )


def daily_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's trades by calendar day over their first three weeks."""
    tables = RawTables.in_folder(spark, data_dir)
    trades = get_observed_trades(Population.of(tables["app_users"]), tables["trades"])
    return cast_decimals_to_double(aggregate_daily_totals(trades))


def value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's fees to date, with its whale and tier labels and their class names."""
    tables = RawTables.in_folder(spark, data_dir)
    return labels.build_labels_to_date(
        Population(tables["app_users"]), tables["trades"]
    ).withColumns(
        {
            "whale_name": labels.class_name(
                F.col("binaryclass_label"), labels.WHALE_NAMES
            ),
            "tier_name": labels.class_name(
                F.col("multiclass_label"), labels.TIER_NAMES
            ),
        }
    )


def label_window_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels from fees in weeks 4 to 25 only, so they never overlap the feature window."""
    tables = RawTables.in_folder(spark, data_dir)
    return labels.build_forward_window_labels(
        Population.of(tables["app_users"]),
        labels.filter_paid_trades(tables["trades"]),
        "fee",
        distinct_on=("trade_id",),
        as_of=RUN_DATE,
    )


def rolling_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time training labels as of the start of each month in the rolling run."""
    tables = RawTables.in_folder(spark, data_dir)
    population = Population.of(tables["app_users"], ROLLING_CALENDAR.trained_signups())
    return labels.build_monthly_point_in_time_labels(
        population, tables["trades"], ROLLING_CALENDAR
    )


def rolling_window_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users in the training and scoring sets for each month of the rolling run."""
    users = RawTables.in_folder(spark, data_dir)["app_users"]
    return ROLLING_CALENDAR.members(Population.of(users).users)


def cohort_cap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 3,000 and 10 users per signup month; the smaller is a prefix of the larger."""
    users = Population.of(RawTables.in_folder(spark, data_dir)["app_users"]).users
    return (
        sample_cohorts(users, COHORT_SIZE)
        .withColumn("cohort_size", F.explode(F.lit([COHORT_SIZE, _SMALL_COHORT_SIZE])))
        .filter(F.col("draw_number") <= F.col("cohort_size"))
        .withColumn("draw_number", F.col("draw_number").cast("int"))
        .select("cohort_size", "cohort_start", "draw_number", "cohort_users", "user_id")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all accounts to a reproducible random 70/30 train/test split."""
    users = RawTables.in_folder(spark, data_dir)["app_users"]
    return users.select("user_id", assign_split("user_id").alias("subset"))


def entity_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, orphan rows and fan-out for each link between the raw tables."""
    tables = RawTables.in_folder(spark, data_dir)
    child_tables = ["trades", "app_events", "deposits", "user_labels"]
    entities = [
        Entity(name, tables[name], key=(tables[name].columns[0],))
        for name in ("app_users", "instruments", *child_tables)
    ]
    links = [Link("app_users", child, "user_id", role="user") for child in child_tables]
    links.append(Link("instruments", "trades", "instrument_id", role="instrument"))
    return audit_links(EntitySet(entities, links))
