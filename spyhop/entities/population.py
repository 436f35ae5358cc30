"""Select a job's user population and filter its activity to windows relative to signup."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.functions.chance import DEFAULT_SEED
from spyhop.functions.times import days
from spyhop.operators.layout import join_summary, estimate_task_count
from spyhop.operators.sampling import draw
from spyhop.operators.skew import find_hot_keys, broadcast_join_parents, join_parents
from spyhop.periods import DateRange, DateRanges, Grain
from spyhop.scratch import materialize

OBSERVED_DAYS = 21
COHORT_SIZE = 3000
MAX_BROADCAST_USERS = 1_000_000


def sample_cohorts(
    users: DataFrame, cohort_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``cohort_size`` users per cohort, adding ``draw_number`` and ``cohort_users``."""
    sampled_users = draw(
        users,
        "user_id",
        ["cohort_start"],
        size=cohort_size,
        seed=seed,
        purpose="cohort",
    )
    return sampled_users.withColumnRenamed("group_rows", "cohort_users")


@dataclass(frozen=True, eq=False)
class Population:
    """A set of users, each with an observation window of ``observed_days`` starting at signup.

    Attributes:
        users: One row per user, with ``user_id`` and ``signup_ts``. :meth:`of` adds the
            ``cohort_start`` that features need, and drops users without a signup time.
        signups: A date range covering every signup. Lets scans prune out-of-range activity.
        max_users: A data-independent upper bound on the number of users.
        hot_users: High-activity users that skew joins. If None, they are detected per table.
        grain: The cohort granularity: day, week or month.
    """

    users: DataFrame
    signups: DateRange | DateRanges | None = None
    observed_days: int = OBSERVED_DAYS
    max_users: int | None = None
    hot_users: Sequence[int] | None = None
    grain: Grain = Grain.MONTH

    @classmethod
    def of(
        cls,
        app_users: DataFrame,
        signups: DateRange | DateRanges | None = None,
        observed_days: int = OBSERVED_DAYS,
        grain: Grain = Grain.MONTH,
    ) -> Population:
        """Select users who signed up within ``signups``, or by default all with a signup time."""
        signup_ts = F.col("signup_ts")
        users = app_users.filter(
            signup_ts.isNotNull() if signups is None else signups.contains(signup_ts)
        )
        users_with_cohort = users.withColumn("cohort_start", grain.start(signup_ts))
        return cls(users_with_cohort, signups, observed_days, grain=grain)

    def capped(
        self, cohort_size: int = COHORT_SIZE, seed: int = DEFAULT_SEED
    ) -> Population:
        """Randomly downsample each cohort so that campaign months do not dominate training."""
        sampled_users = materialize(
            sample_cohorts(self.users, cohort_size, seed).select(self.users.columns)
        )
        has_end_date = self.signups is not None and self.signups.last is not None
        max_users_per_month = cohort_size * self.grain.most_per_month
        max_users = (
            max_users_per_month * len(self.signups.months()) if has_end_date else None
        )
        return replace(self, users=sampled_users, max_users=max_users)

    def with_hot_users_of(self, activity: DataFrame) -> Population:
        """Detect hot user keys once, for reuse across joins or on a stream of similar activity."""
        return replace(self, hot_users=find_hot_keys(activity, "user_id"))

    def observed(
        self, activity: DataFrame, distinct_on: Sequence[str] = ()
    ) -> DataFrame:
        """Filter ``activity`` to each user's observation window; see :meth:`during`."""
        return self.during(activity, 0, self.observed_days, distinct_on)

    def during(
        self,
        activity: DataFrame,
        start_day: int,
        end_day: int,
        distinct_on: Sequence[str] = (),
    ) -> DataFrame:
        """Return rows with ``ts`` in [signup + ``start_day`` days, signup + ``end_day`` days).

        Adds the user's ``signup_ts`` and ``cohort_start`` to each row. If ``distinct_on`` is
        given, each user's rows are deduplicated on those columns.
        """
        event_ts = F.col("ts")
        signup_ts = F.col("signup_ts")
        if self.signups is not None:
            activity = activity.filter(
                self.signups.extended(end_day).contains(event_ts)
            )
        in_window = (event_ts >= signup_ts + days(start_day)) & (
            event_ts < signup_ts + days(end_day)
        )
        joined = self._join(activity, ["signup_ts"], in_window, distinct_on)
        return joined.withColumn("cohort_start", self.grain.start(signup_ts))

    def ever(self, activity: DataFrame, distinct_on: Sequence[str] = ()) -> DataFrame:
        """Filter ``activity`` to this population's users, with no time restriction."""
        return self._join(activity, [], None, distinct_on)

    def users_with(self, *summaries: DataFrame) -> DataFrame:
        """Left join users to summary tables that have at most one row per ``user_id``."""
        num_partitions = (
            None if self._are_few else estimate_task_count(self.users, *summaries)
        )
        users = self.users
        for summary in summaries:
            users = join_summary(users, summary, "user_id", num_partitions)
        return users

    @property
    def _are_few(self) -> bool:
        return self.max_users is not None and self.max_users <= MAX_BROADCAST_USERS

    def _join(
        self,
        activity: DataFrame,
        user_columns: Sequence[str],
        predicate: Column | None,
        distinct_on: Sequence[str],
    ) -> DataFrame:
        users = self.users.select("user_id", *user_columns)
        if self._are_few:
            return broadcast_join_parents(
                activity, users, "user_id", keep=predicate, distinct_on=distinct_on
            )
        return join_parents(
            activity,
            users,
            "user_id",
            keep=predicate,
            distinct_on=distinct_on,
            hot_keys=self.hot_users,
        )
