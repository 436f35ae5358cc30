"""Signup cohorts and their market features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spyhop.entities.population import Population
from spyhop.functions.numbers import deviation, is_finite, zero_if_null
from spyhop.operators.reshape import create_literal_df
from spyhop.periods import Grain

MAIN_SERIES = "vol_main"
TRAILING_DAYS = 30

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14

_STATISTICS = {"mean": F.avg, "min": F.min, "max": F.max, "std": deviation}


def normalize_quotes(
    quotes: DataFrame, trailing_days: int = TRAILING_DAYS
) -> DataFrame:
    """Return each series' daily close with ``z``, its z-score over the trailing calendar days.

    Uses the last valid quote of each day. ``window_days`` is the number of quoted days in the
    window, and ``z`` is null if their closes are all equal. No row depends on later data.

    Quotes are first reduced to one per day, so each window partition has at most one row per date.
    """
    close_level = F.col("close_level")
    daily_closes = (
        quotes.dropna(subset=["series_name", "quote_date"])
        .filter(is_finite(close_level))
        .groupBy("series_name", "quote_date")
        .agg(F.max_by(close_level, "quote_id").alias("close_level"))
    )
    window = (
        Window.partitionBy("series_name")
        .orderBy(F.unix_date("quote_date"))
        .rangeBetween(1 - trailing_days, 0)
    )
    has_variance = F.max(close_level).over(window) > F.min(close_level).over(window)
    z_score = F.try_divide(
        close_level - F.avg(close_level).over(window),
        F.stddev_pop(close_level).over(window),
    )
    return daily_closes.select(
        "*",
        F.count("*").over(window).cast("int").alias("window_days"),
        F.when(has_variance, z_score).alias("z"),
    )


def get_signup_cohorts(users: DataFrame) -> DataFrame:
    """Return one ``cohort_start`` for each period with at least one signup."""
    return users.select("cohort_start").distinct()


def with_market_features(
    cohorts: DataFrame,
    quotes: DataFrame,
    grain: Grain = Grain.MONTH,
    series: str = MAIN_SERIES,
) -> DataFrame:
    """Add close (``index_``) and z-score (``index_z_``) statistics for each cohort's prior period.

    Cohorts with no quotes in that period are kept, with null features.
    """
    period_stats = (
        normalize_quotes(quotes.filter(F.col("series_name") == series))
        .groupBy(grain.next_start(F.col("quote_date")).alias("cohort_start"))
        .agg(
            *[
                agg_func(F.col(column)).alias(f"{prefix}_{name}")
                for prefix, column in (("index", "close_level"), ("index_z", "z"))
                for name, agg_func in _STATISTICS.items()
            ]
        )
    )
    # Safe to broadcast: at most one row per calendar day, regardless of quote volume.
    return cohorts.join(F.broadcast(period_stats), "cohort_start", "left")


def estimate_distinct_counts(population: Population, trades: DataFrame) -> DataFrame:
    """Return user and approximate distinct counts per ``cohort`` (``YYYY-MM``) and for ``all``.

    The estimates cover landing pages, users with an observed trade, and those users' trading days
    and instruments. HyperLogLog sketches ignore duplicates, so trades need no deduplication, and
    the per-cohort sketches merge into the overall row without a second pass.
    """

    def build_sketch(*columns: Column | str) -> Column:
        return F.hll_sketch_agg(
            F.when(F.isnotnull(columns[-1]), F.xxhash64(*columns)), _SKETCH_BITS
        )

    user_aggregates = population.users.groupBy("cohort_start").agg(
        F.count("*").alias("user_count"),
        build_sketch("landing_url").alias("landing_urls"),
    )
    trade_aggregates = (
        population.observed(trades)
        .groupBy("cohort_start")
        .agg(
            build_sketch("user_id").alias("traders"),
            build_sketch("user_id", F.col("ts").cast("date")).alias("trader_days"),
            build_sketch("user_id", "instrument_id").alias("trader_instruments"),
        )
    )
    month = F.regexp_replace(F.col("cohort_start").cast("string"), "-01$", "")
    overall_row = create_literal_df(trades.sparkSession, [("all",)], "cohort string")
    sketch_columns = ["landing_urls", "traders", "trader_days", "trader_instruments"]
    return (
        user_aggregates.unionByName(trade_aggregates, allowMissingColumns=True)
        .withColumn("cohort", F.explode(F.array(month, F.lit("all"))))
        .unionByName(overall_row, allowMissingColumns=True)
        .groupBy("cohort")
        .agg(
            zero_if_null(F.sum("user_count")).alias("user_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
                for name in sketch_columns
            ],
        )
    )
