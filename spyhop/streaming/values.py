"""Keep every user's value and tier current, and note when they first became a whale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spyhop.entities.labels import ValueTiers
from spyhop.entities.population import Population
from spyhop.functions.numbers import zero_if_null
from spyhop.operators.running import running_total_by_key
from spyhop.operators.skew import find_hot_keys
from spyhop.plans.merging import PROCESSED_TRADES, filter_unprocessed_trades
from spyhop.scratch import materialize
from spyhop.sources.store import StoredTable, TableStore
from spyhop.streaming.runner import Changes, commit_batches, start

USER_VALUES = StoredTable(
    "user_values",
    "user_id bigint, reg_label double, binaryclass_label int, multiclass_label int, "
    "whale_since timestamp_ntz, fees decimal(34,2), last_loaded_ts timestamp_ntz",
    key=("user_id",),
)


def maintain_value_labels(
    trades: DataFrame,
    population: Population,
    folder: str,
    tiers: ValueTiers = ValueTiers(),
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``USER_VALUES`` current from a stream of trades in ``loaded_ts`` order.

    ``whale_since`` is the first load after which a user's fees reached the high tier. It stays
    when refunds later lower them. Only that column relies on the order; no trade is dropped.

    Copies are removed within each batch and then against the ids already counted. A stream's own
    de-duplication would send all copies of a trade to one task, without merging them first.
    """

    def changes_for(batch: DataFrame, store: TableStore) -> Changes:
        distinct = population.ever(batch, distinct_on=["trade_id"])
        fresh = filter_unprocessed_trades(
            store, distinct.select("trade_id", "user_id", "loaded_ts", "fee")
        )
        fees = zero_if_null(F.sum("fee")).alias("fees")
        loads = materialize(fresh.groupBy("user_id", "loaded_ts").agg(fees))
        values = _update_running_totals(store.lookup(USER_VALUES, loads), loads, tiers)
        return Changes(add={USER_VALUES: values, PROCESSED_TRADES: fresh})

    return start(
        trades.sparkSession, commit_batches(trades, folder, changes_for), folder, every
    )


def _update_running_totals(
    stored: DataFrame, loads: DataFrame, tiers: ValueTiers
) -> DataFrame:
    """Continue the stored users' running totals through their new ``loads``.

    A batch may end in the middle of a load. So a user's stored total re-enters as part of their
    last load, and reaching the tier in that load is decided again.
    """
    settled = F.when(
        F.col("whale_since") < F.col("last_loaded_ts"), F.col("whale_since")
    )
    opening = stored.select(
        "user_id",
        F.col("last_loaded_ts").alias("loaded_ts"),
        "fees",
        settled.alias("settled"),
    )
    steps = opening.unionByName(loads, allowMissingColumns=True)
    hot_users = find_hot_keys(loads, "user_id")
    reached = F.when(F.col("running_fees") >= tiers.high, F.col("loaded_ts"))
    return (
        running_total_by_key(steps, "user_id", F.col("loaded_ts"), "fees", hot_users)
        .groupBy("user_id")
        .agg(
            F.sum("fees").alias("fees"),
            F.min(F.least("settled", reached)).alias("whale_since"),
            F.max("loaded_ts").alias("last_loaded_ts"),
        )
        .select("*", *tiers.labels(F.col("fees")))
    )
