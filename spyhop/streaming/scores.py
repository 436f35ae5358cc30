"""Score eligible users as they arrive on a stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spyhop.models.saved import Model
from spyhop.operators.skew import broadcast_if_small
from spyhop.periods import DateRange, DateRanges
from spyhop.plans.scoring import build_model_inputs, build_prediction_records
from spyhop.scratch import materialize
from spyhop.sources.store import StoredTable, TableStore
from spyhop.sources.tables import PREDICTION_SCHEMA, RawTables
from spyhop.streaming.runner import Changes, commit_batches, start

PREDICTIONS = StoredTable("predictions", PREDICTION_SCHEMA)


def score_arriving_users(
    users: DataFrame,
    tables: RawTables,
    model: Model,
    first_signup: date,
    folder: str,
    run_date: date | None = None,
) -> StreamingQuery:
    """Append a prediction record for each streamed user who signed up on or after ``first_signup``.

    The job processes all available data and stops; restart it to score new arrivals. Each batch
    builds features from ``tables`` only for its users' cohorts, but includes all cohort members so
    that scores do not depend on batch boundaries. A user missing from ``tables`` fails the batch,
    which is retried on the next run.
    """

    def build_changes(batch_df: DataFrame, _: TableStore) -> Changes:
        signup_ts = F.col("signup_ts")
        eligible_df = batch_df.filter(DateRange(first_signup).contains(signup_ts))
        cohort_bounds = F.array(
            model.grain.start(signup_ts),
            F.date_sub(model.grain.next_start(signup_ts), 1),
        )
        boundary_days_df = eligible_df.select(F.explode(cohort_bounds).alias("day"))
        (months,) = boundary_days_df.agg(F.collect_set(F.trunc("day", "month"))).first()
        if not months:
            return Changes()
        cohort_inputs_df = build_model_inputs(
            tables, model, DateRanges.of_months(months)
        )
        user_ids_df = eligible_df.select("user_id")
        inputs_df = materialize(
            cohort_inputs_df.join(broadcast_if_small(user_ids_df), "user_id")
        )
        if missing_user := user_ids_df.join(inputs_df, "user_id", "anti").first():
            raise LookupError(
                f"user {missing_user.user_id} is not in the static tables"
            )
        return Changes(
            add={PREDICTIONS: build_prediction_records(model, inputs_df, run_date)}
        )

    return start(
        users.sparkSession, commit_batches(users, folder, build_changes), folder, None
    )


def read_streamed_scores(spark: SparkSession, folder: str) -> DataFrame:
    return TableStore(spark, folder).read(PREDICTIONS)
