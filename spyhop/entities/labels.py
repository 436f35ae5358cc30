"""User value labels for regression, binary (whale) and three-tier classification."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spyhop.entities.population import Population
from spyhop.functions.numbers import is_finite, zero_if_null
from spyhop.functions.times import days, to_timestamp_literal, month_start
from spyhop.operators.skew import aggregate_children
from spyhop.periods import RollingCalendar

# Class names, ordered by class index.
WHALE_NAMES = ("non_whale", "whale")
TIER_NAMES = ("low", "medium", "high")

LABEL_DAYS = 22 * 7


@dataclass(frozen=True)
class ValueTiers:
    """Inclusive lower bounds of the medium and high value tiers. High-value users are whales."""

    medium: float = 5
    high: float = 50

    def __post_init__(self) -> None:
        if self.medium > self.high:
            raise ValueError("the medium tier must not start above the high tier")

    def labels(self, value: Column) -> list[Column]:
        """Return ``reg_label``, ``binaryclass_label`` and ``multiclass_label``; null counts as 0."""
        value = zero_if_null(value)
        is_medium = (value >= self.medium).cast("int")
        is_high = (value >= self.high).cast("int")
        return [
            value.cast("double").alias("reg_label"),
            is_high.alias("binaryclass_label"),
            (is_medium + is_high).alias("multiclass_label"),
        ]


def class_name(class_index: Column, names: tuple[str, ...]) -> Column:
    return F.get(F.lit(list(names)), class_index)


def filter_paid_trades(trades: DataFrame) -> DataFrame:
    """Filter out trades without a fee at scan time, since they do not contribute to user value."""
    return trades.filter(F.col("fee") != 0)


def build_labels_to_date(
    population: Population, trades: DataFrame, tiers: ValueTiers = ValueTiers()
) -> DataFrame:
    """Label each user by the exact sum of their fees to date."""
    paid_trades = population.ever(filter_paid_trades(trades), distinct_on=["trade_id"])
    return _label_users(population, paid_trades, "fee", tiers).drop("signup_ts")


def build_forward_window_labels(
    population: Population,
    revenue: DataFrame,
    amount_col: str,
    *,
    distinct_on: tuple[str, ...] = (),
    label_days: int = LABEL_DAYS,
    tiers: ValueTiers = ValueTiers(),
    as_of: date | None = None,
) -> DataFrame:
    """Label each user by total ``amount_col`` in the ``label_days`` after their observation window.

    Labels and features share no input rows. ``window_closed`` flags whether the label window had
    ended by ``as_of`` (default: today); users with an open window are labelled by the total so far.
    """
    end_day = population.observed_days + label_days
    valid_revenue = revenue.filter(is_finite(F.col(amount_col)))
    window_revenue = population.during(
        valid_revenue, population.observed_days, end_day, distinct_on
    )
    is_closed = F.col("signup_ts") + days(end_day) <= to_timestamp_literal(
        as_of or date.today()
    )
    labels = _label_users(population, window_revenue, amount_col, tiers)
    return labels.withColumn("window_closed", is_closed).drop("signup_ts")


def build_monthly_point_in_time_labels(
    population: Population,
    trades: DataFrame,
    calendar: RollingCalendar,
    tiers: ValueTiers = ValueTiers(),
) -> DataFrame:
    """Label each month's training users by the fees loaded before that month.

    Trades are read once and summed by the first ``score_month`` in which they are available. A
    running sum per user, over at most two rows per month, then gives each month's value.
    """
    loaded_trades = filter_paid_trades(trades).filter(
        F.col("loaded_ts") < to_timestamp_literal(calendar.last_month)
    )
    first_available_month = F.greatest(
        F.add_months(month_start(F.col("loaded_ts")), 1), F.lit(calendar.first_month)
    )
    monthly_fees = (
        population.ever(loaded_trades, distinct_on=["trade_id"])
        .groupBy("user_id", first_available_month.alias("score_month"))
        .agg(F.sum("fee").alias("fee"))
    )
    training_users = calendar.training_members(population.users).select(
        "user_id", "score_month", F.lit(True).alias("is_member")
    )
    cumulative_fees = F.sum("fee").over(
        Window.partitionBy("user_id").orderBy("score_month")
    )
    return (
        training_users.unionByName(monthly_fees, allowMissingColumns=True)
        .withColumn("value", cumulative_fees)
        .filter("is_member")
        .select("score_month", "user_id", *tiers.labels(F.col("value")))
    )


def _label_users(
    population: Population, revenue: DataFrame, amount_col: str, tiers: ValueTiers
) -> DataFrame:
    user_totals = aggregate_children(
        revenue, "user_id", [F.sum(amount_col).alias("_value")]
    )
    return population.users_with(user_totals).select(
        "user_id", "signup_ts", *tiers.labels(F.col("_value"))
    )
