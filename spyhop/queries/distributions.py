"""Distributions of the leading features across users, and their drift over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.entities.population import Population
from spyhop.entities.profiles import (
    LEADING_FEATURES,
    TRADE_FEATURES,
    build_trade_profiles,
)
from spyhop.evaluation import distributions
from spyhop.operators.reshape import extremes
from spyhop.periods import DateRange
from spyhop.queries.standard import TRAINING_SIGNUPS
from spyhop.scratch import materialize
from spyhop.sources.tables import RawTables


def quartile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin five features by exact quartiles and return each bin's frequency, mean and stddev."""
    bins = distributions.compute_quartile_bins(
        _build_leading_features(spark, data_dir), LEADING_FEATURES
    )
    return bins.select(
        "feature",
        "bin",
        "bin_low",
        "bin_high",
        "user_count",
        "frequency",
        "bin_mean",
        "bin_std",
    )


def quartile_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of all 18 trade aggregates in a single pass, without sorting."""
    tables = RawTables.in_folder(spark, data_dir)
    matrix = build_trade_profiles(
        Population.of(tables["app_users"]), tables["trades"], TRADE_FEATURES
    )
    return distributions.compute_approx_quartiles(matrix, TRADE_FEATURES)


def extreme_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five users by total fees in the observation window."""
    return extremes(_build_leading_features(spark, data_dir), "sum_fee", "user_id")


def scoring_population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each later month's feature drift from the training users, to show when to retrain."""
    tables = RawTables.in_folder(spark, data_dir)
    population = Population.of(tables["app_users"], DateRange(TRAINING_SIGNUPS.first))
    passthrough_cols = ["signup_ts", "cohort_start"]
    matrix = materialize(
        build_trade_profiles(
            population, tables["trades"], LEADING_FEATURES, passthrough_cols
        )
    )
    in_training_range = TRAINING_SIGNUPS.contains(F.col("signup_ts"))
    return distributions.compute_population_drift(
        matrix.filter(in_training_range),
        matrix.filter(~in_training_range),
        LEADING_FEATURES,
    )


def _build_leading_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = RawTables.in_folder(spark, data_dir)
    population = Population.of(tables["app_users"])
    return materialize(
        build_trade_profiles(population, tables["trades"], LEADING_FEATURES)
    )
