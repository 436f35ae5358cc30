"""Emit each user's trading features once, after their observation window and grace period end."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spyhop.entities.population import Population
from spyhop.entities.profiles import ACTIVITY_SCHEMA, build_activity_aggregates
from spyhop.functions.times import days, to_timestamp_literal
from spyhop.sources.store import StoredTable, TableStore
from spyhop.streaming.runner import Changes, commit_batches, start

log = logging.getLogger(__name__)

GRACE_DAYS = 2
MISSED_TRADES = "missed_trades"

RELEASED = StoredTable(
    "released", f"user_id bigint, deadline timestamp_ntz, {ACTIVITY_SCHEMA}"
)
_PENDING_TRADES = StoredTable(
    "waiting_trades",
    "trade_id bigint, user_id bigint, signup_ts timestamp_ntz, deadline timestamp_ntz, "
    "ts timestamp_ntz, amount decimal(14,2), fee decimal(14,2)",
)


def release_window_features(
    trades: DataFrame,
    population: Population,
    folder: str,
    grace_days: int = GRACE_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Append per-user features to ``RELEASED`` from a trade stream ordered by ``loaded_ts``.

    Trades are included if they are loaded before their user's ``deadline``. The watermark is the
    maximum ``loaded_ts`` seen so far. Each micro-batch emits only the users whose deadline the
    watermark passed in that batch, so no user is emitted twice. Until then, trades are buffered in
    a state table. Emitted users are evicted once per watermark day to keep the state bounded.

    If files arrive out of order, a trade that was loaded on time can arrive after its user was
    emitted. These late trades are logged and counted under ``MISSED_TRADES`` in ``store.notes``.
    """
    deadline = F.col("deadline")
    deadline_offset = days(population.observed_days + grace_days)

    def compute_batch_changes(batch_df: DataFrame, store: TableStore) -> Changes:
        prev_watermark = store.notes.get("clock")
        max_ts = F.max("loaded_ts")
        max_ts = (
            max_ts
            if prev_watermark is None
            else F.greatest(max_ts, to_timestamp_literal(prev_watermark))
        )
        watermark, watermark_date, is_out_of_order = batch_df.select(
            max_ts.cast("string"),
            max_ts.cast("date").cast("string"),
            (
                F.lit(False)
                if prev_watermark is None
                else F.min("loaded_ts") < to_timestamp_literal(prev_watermark)
            ),
        ).first()
        if watermark is None:
            return Changes()

        pending_df = store.read(_PENDING_TRADES)
        eligible_df = (
            population.observed(batch_df)
            .withColumn("deadline", F.col("signup_ts") + deadline_offset)
            .filter(F.col("loaded_ts") < deadline)
            .select(pending_df.columns)
        )
        unreleased_df = pending_df.unionByName(eligible_df)
        late_count = 0
        if prev_watermark is not None:
            unreleased_df = unreleased_df.filter(
                deadline >= to_timestamp_literal(prev_watermark)
            )
        if is_out_of_order:
            late_count = (
                eligible_df.filter(deadline < to_timestamp_literal(prev_watermark))
                .distinct()
                .count()
            )
        if late_count:
            log.warning(
                "%d trades arrived out of order, after their users' release", late_count
            )
        is_due = deadline < to_timestamp_literal(watermark)
        features_df = (
            unreleased_df.filter(is_due)
            .distinct()
            .groupBy("user_id", "deadline")
            .agg(*build_activity_aggregates(population.observed_days))
        )
        notes = {"clock": watermark, "day": watermark_date}
        notes[MISSED_TRADES] = store.notes.get(MISSED_TRADES, 0) + late_count
        if watermark_date == store.notes.get("day"):
            return Changes(
                {RELEASED: features_df, _PENDING_TRADES: eligible_df.filter(~is_due)},
                notes=notes,
            )
        return Changes(
            {RELEASED: features_df},
            {_PENDING_TRADES: unreleased_df.filter(~is_due)},
            notes,
        )

    return start(
        trades.sparkSession,
        commit_batches(trades, folder, compute_batch_changes),
        folder,
        every,
    )
