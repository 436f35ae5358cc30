"""Build the user table from user attributes, first deposits and time to each milestone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.entities.population import Population
from spyhop.functions.times import seconds_between
from spyhop.operators.skew import aggregate_children

DETAILS = ("country", "platform", "channel", "age", "referred")
MILESTONES = ("tutorial_done", "identity_verified", "friend_invited")
MILESTONE_COLUMNS = tuple(
    f"{measure}_{event}"
    for measure in ("seconds_to", "reached")
    for event in MILESTONES
)


def get_first_deposits(population: Population, deposits: DataFrame) -> DataFrame:
    """Return the earliest settled deposit in each user's observation window, if there is one.

    Ties are broken by the lowest ``deposit_id``. The amount is returned as ``initial_deposit``.
    """
    settled = deposits.filter(
        (F.col("pay_status") == "settled") & F.col("amount").isNotNull()
    )
    sort_key = F.struct("ts", "deposit_id")
    agg_exprs = [
        F.min_by("deposit_id", sort_key).alias("deposit_id"),
        F.min("ts").alias("deposit_ts"),
        F.min_by("amount", sort_key).alias("initial_deposit"),
        F.min_by("pay_method", sort_key).alias("pay_method"),
    ]
    return aggregate_children(population.observed(settled), "user_id", agg_exprs)


def filter_milestone_events(
    population: Population, events: DataFrame, milestones: Sequence[str] = MILESTONES
) -> DataFrame:
    """Return the milestone events within each user's observation window."""
    return population.observed(events.filter(F.col("event_type").isin(*milestones)))


def compute_time_to_milestones(
    population: Population, events: DataFrame, milestones: Sequence[str] = MILESTONES
) -> DataFrame:
    """Compute ``first_ts``, ``seconds_to_event`` and ``reached`` per user and milestone."""
    first_times = _get_first_milestone_times(population, events, milestones)
    per_milestone = population.users.join(first_times, "user_id", "left").unpivot(
        ["user_id", "signup_ts"], list(milestones), "event_type", "first_ts"
    )
    first_ts = F.col("first_ts")
    return per_milestone.select(
        "user_id",
        "event_type",
        first_ts,
        seconds_between(F.col("signup_ts"), first_ts).alias("seconds_to_event"),
        first_ts.isNotNull().alias("reached"),
    )


def build_user_table(
    population: Population, deposits: DataFrame | None, events: DataFrame | None
) -> DataFrame:
    """Build one row per user, active or not, omitting the columns of any input that is ``None``.

    Each milestone has a ``reached_`` flag alongside its elapsed seconds, because filling nulls
    with 0 would make "never reached" indistinguishable from "reached immediately".
    """
    summaries = []
    columns = ["user_id", "cohort_start", "signup_ts", *DETAILS]
    if deposits is not None:
        summaries.append(
            get_first_deposits(population, deposits).select(
                "user_id", "initial_deposit"
            )
        )
    if events is not None:
        summaries.append(_get_first_milestone_times(population, events, MILESTONES))
    users = replace(population, users=population.users.select(columns)).users_with(
        *summaries
    )
    if events is None:
        return users
    elapsed_seconds = [
        seconds_between(F.col("signup_ts"), F.col(event)) for event in MILESTONES
    ]
    reached_flags = [F.col(event).isNotNull() for event in MILESTONES]
    return users.withColumns(
        dict(zip(MILESTONE_COLUMNS, elapsed_seconds + reached_flags))
    ).drop(*MILESTONES)


def _get_first_milestone_times(
    population: Population, events: DataFrame, milestones: Sequence[str]
) -> DataFrame:
    agg_exprs = [
        F.min(F.when(F.col("event_type") == m, F.col("ts"))).alias(m)
        for m in milestones
    ]
    return aggregate_children(
        filter_milestone_events(population, events, milestones), "user_id", agg_exprs
    )
