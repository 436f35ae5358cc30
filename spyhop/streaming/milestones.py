"""Track the time from signup to each user milestone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spyhop.entities.population import Population
from spyhop.entities.users import filter_milestone_events
from spyhop.functions.times import seconds_between
from spyhop.sources.store import StoredTable
from spyhop.streaming.runner import Changes, commit_batches, start

MILESTONE_TIMES = StoredTable(
    "milestone_times",
    "user_id bigint, event_type string, first_ts timestamp_ntz, seconds_to_event bigint, "
    "known_since timestamp_ntz",
    key=("user_id", "event_type"),
)


def track_milestones(
    events: DataFrame, population: Population, folder: str, every: str | None = None
) -> StreamingQuery:
    """Update ``MILESTONE_TIMES`` from a possibly out-of-order stream of app events.

    There is no watermark, since an earlier event must correct its row however late it arrives.
    State is one small row per user and milestone reached, and each batch writes only updated rows.
    A stream cannot be sampled for hot keys, so list very active users in ``population.hot_users``.
    """
    first_events_df = (
        filter_milestone_events(population, events)
        .groupBy(*MILESTONE_TIMES.key)
        .agg(
            F.min("ts").alias("first_ts"),
            F.min(seconds_between(F.col("signup_ts"), F.col("ts"))).alias(
                "seconds_to_event"
            ),
            F.min("received_ts").alias("known_since"),
        )
    )
    writer = commit_batches(
        first_events_df,
        folder,
        lambda batch_df, _: Changes(add={MILESTONE_TIMES: batch_df}),
    )
    return start(events.sparkSession, writer.outputMode("update"), folder, every)
