"""Incremental, idempotent merges into stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.entities.population import Population
from spyhop.entities.transactions import (
    DAILY_KEY,
    DAILY_SCHEMA,
    aggregate_daily_totals,
    get_observed_trades,
)
from spyhop.evaluation.logged import latest_prediction
from spyhop.functions.numbers import is_finite
from spyhop.operators.skew import broadcast_if_small
from spyhop.scratch import materialize
from spyhop.sources.store import StoredTable, TableStore, to_epoch_day

DAILY = StoredTable(
    "daily",
    f"{DAILY_SCHEMA}, first_load bigint, last_load bigint",
    DAILY_KEY,
    "trade_date",
)
PROCESSED_TRADES = StoredTable(
    "counted_trades", "trade_id bigint, loaded_ts timestamp_ntz", dated_by="loaded_ts"
)

CURRENT_SCORES = StoredTable(
    "current_scores",
    "topic_type string, model_type string, user_id bigint, first_report_date string, "
    "report_date string, class_prediction double",
    key=("topic_type", "model_type", "user_id"),
)


def filter_unprocessed_trades(store: TableStore, trades_df: DataFrame) -> DataFrame:
    """Return the trades not yet in ``PROCESSED_TRADES``. ``trades_df`` must be deduplicated.

    To avoid double counting, add them to that table in the same commit as their aggregates.
    Duplicates share the original's ``loaded_ts``, so only the matching days of the table are read.
    """
    incoming_df = materialize(trades_df)
    (load_days,) = incoming_df.agg(F.collect_set(to_epoch_day("loaded_ts"))).first()
    processed_df = broadcast_if_small(
        store.read_days(PROCESSED_TRADES, load_days).select("trade_id")
    )
    return incoming_df.join(processed_df, "trade_id", "anti")


def merge_trades(
    store: TableStore, population: Population, trades_df: DataFrame, load: int
) -> None:
    """Merge the trades of load number ``load`` into ``DAILY``, including late-arriving trades.

    Already processed trades are skipped, and only the days that change are written.
    """
    columns = ["trade_id", "loaded_ts", "user_id", "ts", "amount", "fee", "is_real"]
    new_trades_df = filter_unprocessed_trades(
        store, get_observed_trades(population, trades_df).select(columns)
    )
    new_totals_df = materialize(aggregate_daily_totals(new_trades_df))
    if new_totals_df.isEmpty():
        return

    merged_df = (
        new_totals_df.withColumns({"first_load": F.lit(load), "last_load": F.lit(load)})
        .unionByName(store.lookup(DAILY, new_totals_df))
        .groupBy(*DAILY_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in ("trade_count", "amount", "fee")],
            F.bool_or("any_real").alias("any_real"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
    )
    store.commit(add={DAILY: merged_df, PROCESSED_TRADES: new_trades_df})


def merge_action(load: int) -> Column:
    """Label a ``DAILY`` row as inserted, updated or unchanged by ``load``, the latest load number."""
    return (
        F.when(F.col("last_load") != load, "unchanged")
        .when(F.col("first_load") == load, "inserted")
        .otherwise("updated")
    )


def merge_scores(store: TableStore, predictions_df: DataFrame) -> None:
    """Upsert the latest prediction per topic, model and user into ``CURRENT_SCORES``.

    Ties on report date are broken by the highest value, so the merge is idempotent and independent
    of batch order. Rows without a finite prediction are ignored. Only changed rows are written.
    """
    key_cols = list(CURRENT_SCORES.key)
    incoming_df = materialize(
        predictions_df.filter(is_finite(F.col("class_prediction")))
        .groupBy(key_cols)
        .agg(
            F.min("report_date").alias("earliest"), latest_prediction().alias("latest")
        )
    )
    stored_first_date = F.col("first_report_date")
    stored_latest = F.when(
        stored_first_date.isNotNull(), F.struct("report_date", "class_prediction")
    )
    first_date = F.least(stored_first_date, "earliest")
    latest = F.greatest(stored_latest, "latest")
    changed_df = (
        incoming_df.join(store.lookup(CURRENT_SCORES, incoming_df), key_cols, "left")
        .filter(
            ~(
                first_date.eqNullSafe(stored_first_date)
                & latest.eqNullSafe(stored_latest)
            )
        )
        .select(
            *key_cols, first_date.alias("first_report_date"), latest.alias("latest")
        )
        .select(*key_cols, "first_report_date", "latest.*")
    )
    store.commit(add={CURRENT_SCORES: changed_df})
