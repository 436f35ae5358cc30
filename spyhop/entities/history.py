"""Point-in-time features at per-user cutoff dates, for replaying past scoring runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spyhop.entities.population import Population
from spyhop.functions.numbers import zero_if_null, divide_or_zero, variance
from spyhop.operators.layout import repartition_by_key, estimate_task_count
from spyhop.scratch import materialize

_CUMULATIVE_COLUMNS = (
    "trades",
    "fee",
    "real",
    "amounts",
    "amount",
    "instruments",
    "events",
    "screens",
)


def get_logged_cutoffs(prediction_log: DataFrame, app_users: DataFrame) -> DataFrame:
    """Return the distinct logged (``user_id``, ``cutoff_date``) for known users and valid dates."""
    is_iso_date = F.col("report_date").rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    cutoff = F.col("report_date").try_cast("date").alias("cutoff_date")
    valid_cutoffs = (
        prediction_log.filter(is_iso_date).select("user_id", cutoff).dropna().distinct()
    )
    return valid_cutoffs.join(app_users, "user_id", "semi")


def compute_point_in_time_features(
    cutoffs: DataFrame, trades: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate the activity available before each distinct (``user_id``, ``cutoff_date``).

    A row is available once both its event time and its ingestion time have passed, so
    late-arriving data never changes a result. Features with no input values default to 0.

    Activity is pre-aggregated by user and availability date, and running totals then cover all of
    a user's cutoffs. This avoids duplicating rows per cutoff, and bounds the window partition of
    even the most active user by the number of dates.
    """
    cutoffs = materialize(cutoffs.select("user_id", "cutoff_date").dropna().distinct())
    population = Population(cutoffs.select("user_id").distinct())
    available_trades = materialize(
        population.ever(trades.dropna(subset="ts"), distinct_on=["trade_id"]).select(
            "user_id",
            _first_available_date("loaded_ts"),
            "fee",
            "amount",
            "is_real",
            "instrument_id",
        )
    )
    available_events = events.dropna(subset=["user_id", "ts"]).select(
        "*", _first_available_date("received_ts")
    )

    timeline = cutoffs.select(
        "user_id", F.col("cutoff_date").alias("day"), F.lit(True).alias("asked")
    )
    for daily_increments in (
        _aggregate_daily_trades(available_trades),
        _count_first_seen_values(available_trades, "instrument_id", "instruments"),
        _count_first_seen_values(available_events, "event_id", "events"),
        _count_first_seen_values(available_events, "screen", "screens"),
    ):
        timeline = timeline.unionByName(daily_increments, allowMissingColumns=True)
    timeline = repartition_by_key(timeline, "user_id", estimate_task_count(timeline))

    running_window = Window.partitionBy("user_id").orderBy("day")
    totals = timeline.select(
        "*",
        *[
            F.sum(name).over(running_window).alias(f"all_{name}")
            for name in _CUMULATIVE_COLUMNS
        ],
    )
    max_amount = F.max("highest").over(running_window)
    min_amount = F.min("lowest").over(running_window)
    std_amount = F.sqrt(
        divide_or_zero(
            F.sum(_squared_deviation_increment()).over(running_window),
            F.col("all_amounts"),
        )
    )
    features = {
        "trade_count": F.col("all_trades"),
        "sum_fee": F.col("all_fee").cast("double"),
        "mean_amount": divide_or_zero(
            F.col("all_amount").cast("double"), F.col("all_amounts")
        ),
        "std_amount": F.when(max_amount > min_amount, std_amount),
        "max_amount": max_amount.cast("double"),
        "min_amount": min_amount.cast("double"),
        "percent_true_is_real": divide_or_zero(F.col("all_real"), F.col("all_trades")),
        "num_unique_instrument_id": F.col("all_instruments"),
        "event_count": F.col("all_events"),
        "num_unique_screen": F.col("all_screens"),
    }
    return (
        totals.withColumns(
            {name: zero_if_null(expr) for name, expr in features.items()}
        )
        .filter("asked")
        .select("user_id", F.col("day").alias("cutoff_date"), *features)
    )


def _first_available_date(ingestion_ts_col: str) -> Column:
    """Return the earliest cutoff date at which a row is available."""
    return F.date_add(F.greatest("ts", ingestion_ts_col).cast("date"), 1).alias("day")


def _aggregate_daily_trades(trades: DataFrame) -> DataFrame:
    return trades.groupBy("user_id", "day").agg(
        F.count("*").alias("trades"),
        F.sum("fee").alias("fee"),
        F.count_if("is_real").alias("real"),
        F.count("amount").alias("amounts"),
        F.sum("amount").alias("amount"),
        (variance(F.col("amount")) * F.count("amount")).alias("squares"),
        F.max("amount").alias("highest"),
        F.min("amount").alias("lowest"),
    )


def _count_first_seen_values(
    df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Count the values of ``value_col`` seen for the first time, per user and day."""
    first_seen = (
        df.dropna(subset=value_col)
        .groupBy("user_id", value_col)
        .agg(F.min("day").alias("day"))
    )
    return first_seen.groupBy("user_id", "day").agg(F.count("*").alias(output_col))


def _squared_deviation_increment() -> Column:
    """Return a day's contribution to the running sum of squared deviations of trade amounts.

    Uses the pairwise variance update of Chan, Golub and LeVeque (1983).
    """
    count, total = F.col("amounts"), F.col("amount")
    prior_count = F.col("all_amounts") - count
    prior_total = F.col("all_amount") - total
    mean_delta = divide_or_zero(total.cast("double"), count) - divide_or_zero(
        prior_total.cast("double"), prior_count
    )
    return F.col("squares") + mean_delta * mean_delta * prior_count * divide_or_zero(
        count, F.col("all_amounts")
    )
