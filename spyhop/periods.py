"""Signup date ranges and the calendar for monthly rolling training and scoring."""

from __future__ import annotations

import operator
from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.functions.times import days, to_timestamp_literal

ONE_DAY = timedelta(days=1)


def shift_month(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``, open-ended if ``last`` is None."""

    first: date
    last: date | None = None

    def __post_init__(self) -> None:
        if self.last is not None and self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def month_of(cls, day: date) -> DateRange:
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    def contains(self, timestamp: Column) -> Column:
        """Check that ``timestamp`` is in range, using literals to allow predicate pushdown."""
        on_or_after_start = timestamp >= to_timestamp_literal(self.first)
        return (
            on_or_after_start
            if self.last is None
            else on_or_after_start
            & (timestamp < to_timestamp_literal(self.last) + days(1))
        )

    def months(self) -> list[date]:
        """Return the first day of every month that overlaps the range."""
        last = self._end()
        num_months = (
            (last.year - self.first.year) * 12 + last.month - self.first.month + 1
        )
        return [shift_month(self.first, offset) for offset in range(num_months)]

    def afterwards(self) -> DateRange:
        """Return the open-ended range that starts the day after this one ends."""
        return DateRange(self._end() + ONE_DAY)

    def extended(self, num_days: int) -> DateRange:
        """Return a range ending ``num_days`` later, or open-ended if that exceeds ``date.max``."""
        if self.last is None or date.max - self.last < num_days * ONE_DAY:
            return DateRange(self.first)
        return DateRange(self.first, self.last + num_days * ONE_DAY)

    def _end(self) -> date:
        if self.last is None:
            raise ValueError(f"the range from {self.first} has no last day")
        return self.last


@dataclass(frozen=True)
class DateRanges:
    """A collection of bounded date ranges, letting a job skip the gaps between them."""

    ranges: tuple[DateRange, ...]

    @classmethod
    def of_months(cls, months: Iterable[date]) -> DateRanges:
        """Build ranges covering the months of the given dates, merging consecutive months."""
        ranges: list[DateRange] = []
        for month_start in sorted({shift_month(day, 0) for day in months}):
            range_start = (
                ranges.pop().first
                if ranges and ranges[-1].last + ONE_DAY == month_start
                else month_start
            )
            ranges.append(DateRange(range_start, DateRange.month_of(month_start).last))
        return cls(tuple(ranges))

    def contains(self, timestamp: Column) -> Column:
        return reduce(
            operator.or_,
            (date_range.contains(timestamp) for date_range in self.ranges),
            F.lit(False),
        )

    def months(self) -> list[date]:
        return sorted(
            {month for date_range in self.ranges for month in date_range.months()}
        )

    def extended(self, num_days: int) -> DateRanges:
        return DateRanges(
            tuple(date_range.extended(num_days) for date_range in self.ranges)
        )

    @property
    def last(self) -> date | None:
        return max((date_range.last for date_range in self.ranges), default=None)


class Grain(str, Enum):
    """The time granularity of a cohort. Weeks run from Monday through Sunday."""

    DAY = "day"
    WEEK = "week"
    MONTH = "month"

    def start(self, timestamp: Column) -> Column:
        """Return the first day of the period containing ``timestamp``."""
        day = timestamp.cast("date")
        return day if self is Grain.DAY else F.trunc(day, self.value)

    def next_start(self, timestamp: Column) -> Column:
        """Return the first day of the period after the one containing ``timestamp``."""
        if self is Grain.MONTH:
            return F.add_months(self.start(timestamp), 1)
        return F.date_add(self.start(timestamp), 1 if self is Grain.DAY else 7)

    @property
    def most_per_month(self) -> int:
        """The maximum number of periods that can overlap one month."""
        return {Grain.DAY: 31, Grain.WEEK: 6, Grain.MONTH: 1}[self]


@dataclass(frozen=True)
class RollingCalendar:
    """The signup windows used for training and scoring in each month of a rolling run.

    The training window spans ``train_months`` and ends ``gap_months`` before the scoring month, so
    that the training users' value labels have had time to mature.
    """

    first_month: date
    last_month: date
    train_months: int = 12
    gap_months: int = 6

    def __post_init__(self) -> None:
        if self.first_month.day != 1 or self.last_month.day != 1:
            raise ValueError("scoring months are given by their first day")
        if self.last_month < self.first_month:
            raise ValueError("the last scoring month lies before the first")
        if self.train_months < 1 or self.gap_months < 0:
            raise ValueError(
                "training needs at least one month and must end before scoring"
            )

    def months(self) -> list[date]:
        return self.scored_signups().months()

    def training_range(self, score_month: date) -> DateRange:
        end = shift_month(score_month, -self.gap_months)
        return DateRange(shift_month(end, -self.train_months), end - ONE_DAY)

    def scored_signups(self) -> DateRange:
        """Return the signup date range covered by all scoring months."""
        return DateRange(self.first_month, DateRange.month_of(self.last_month).last)

    def trained_signups(self) -> DateRange:
        """Return the signup date range covered by all training windows."""
        return DateRange(
            self.training_range(self.first_month).first,
            self.training_range(self.last_month).last,
        )

    def training_members(self, users_df: DataFrame) -> DataFrame:
        """Explode each user to one row per ``score_month`` that trains on their ``cohort_start``.

        The months are derived from the user's own row, which avoids a range join and a shuffle.
        """
        lags = F.sequence(
            F.lit(self.gap_months + 1), F.lit(self.gap_months + self.train_months)
        )
        return (
            users_df.withColumn("_lag", F.explode(lags))
            .withColumn("score_month", F.add_months("cohort_start", F.col("_lag")))
            .filter(F.col("score_month").between(self.first_month, self.last_month))
            .drop("_lag")
        )

    def members(self, users_df: DataFrame) -> DataFrame:
        """Return one row per month and user in its ``train`` or ``score`` set, with that set's range."""
        train_df = self.training_members(users_df).select(
            "score_month",
            "user_id",
            F.lit("train").alias("side"),
            F.add_months("score_month", -self.gap_months - self.train_months).alias(
                "range_from"
            ),
            F.date_sub(F.add_months("score_month", -self.gap_months), 1).alias(
                "range_till"
            ),
        )
        score_df = users_df.filter(
            self.scored_signups().contains(F.col("signup_ts"))
        ).select(
            F.col("cohort_start").alias("score_month"),
            "user_id",
            F.lit("score").alias("side"),
            F.col("cohort_start").alias("range_from"),
            F.last_day("cohort_start").alias("range_till"),
        )
        return train_df.unionByName(score_df)
