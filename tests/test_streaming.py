"""Tests that streaming jobs match batch results across micro-batch sizes, failures and restarts."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spyhop.entities.population import Population
from spyhop.models.forest import ForestSettings
from spyhop.operators.reshape import cast_decimals_to_double
from spyhop.periods import DateRange
from spyhop.plans.merging import DAILY
from spyhop.plans.scoring import score
from spyhop.plans.training import TrainingSettings, train
from spyhop.queries.standard import RUN_DATE, TRAINING_SIGNUPS
from spyhop.sources.files import Journal
from spyhop.sources.store import TableStore
from spyhop.sources.tables import SCHEMAS, RawTables
from spyhop.streaming.daily import maintain_daily_transactions
from spyhop.streaming.milestones import MILESTONE_TIMES, track_milestones
from spyhop.streaming.runner import start
from spyhop.streaming.scores import read_streamed_scores, score_arriving_users
from spyhop.streaming.sources import read_landing_stream, replay
from spyhop.streaming.values import USER_VALUES, maintain_value_labels
from spyhop.streaming.windows import MISSED_TRADES, RELEASED, release_window_features
from tests.helpers import (
    assert_same_rows,
    create_raw_df,
    run_reference_sql,
    run_concurrently,
)

# Reference SQL name -> (job, output table, source table, required sort column).
JOBS = {
    "stream_daily_transactions": (maintain_daily_transactions, DAILY, "trades", None),
    "stream_time_to_event": (track_milestones, MILESTONE_TIMES, "app_events", None),
    "stream_value_labels": (maintain_value_labels, USER_VALUES, "trades", "loaded_ts"),
    "stream_window_features": (
        release_window_features,
        RELEASED,
        "trades",
        "loaded_ts",
    ),
}


class LandingZone:
    """Streaming source directory for one raw table, with one Parquet file per micro-batch."""

    def __init__(self, spark, folder, table):
        self.folder, self.files = folder / "landing", 0
        self.folder.mkdir()
        self.stream = read_landing_stream(
            spark, str(self.folder), SCHEMAS[table], files_per_batch=1
        )

    def deliver(self, *batches):
        for batch in batches:
            self.files += 1
            pq.write_table(batch, self.folder / f"{self.files}.parquet")
            os.utime(self.folder / f"{self.files}.parquet", (self.files, self.files))


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_crashes_before_and_after_commit(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job, table, source, sort_col = JOBS[name]
    rows = pq.read_table(f"{odd_dir}/{source}.parquet")
    rows = rows.sort_by(sort_col) if sort_col else rows
    batch_size = rows.num_rows // 4 + 1
    landing = LandingZone(spark, tmp_path, source)
    folder = str(tmp_path / "job")
    population = Population(RawTables.in_folder(spark, odd_dir)["app_users"])
    original_append = Journal.append

    def run_stream():
        job(landing.stream, population, folder).awaitTermination()

    landing.deliver(rows[:batch_size], rows[:0])
    run_stream()
    landing.deliver(*[rows[n * batch_size : (n + 1) * batch_size] for n in (1, 2, 3)])
    for failing_append in (
        lambda *_: 1 / 0,
        lambda *args: original_append(*args) or 1 / 0,
    ):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Journal, "append", failing_append)
            run_stream()
    run_stream()

    expected = run_reference_sql(name, odd_dir)
    actual_df = TableStore(spark, folder).read(table).select(expected.column_names)
    assert_same_rows(cast_decimals_to_double(actual_df), expected)


SIGNUP_TIME = datetime(2018, 1, 1)


def trades(spark, *rows):
    """Build an Arrow table of trades at signup time from (ID, user ID, load delay hours, fee)."""
    return create_raw_df(
        spark,
        "trades",
        *[
            {
                "trade_id": trade_id,
                "user_id": user_id,
                "ts": SIGNUP_TIME,
                "fee": Decimal(fee),
            }
            | {"loaded_ts": SIGNUP_TIME + timedelta(hours=delay_hours)}
            for trade_id, user_id, delay_hours, fee in rows
        ],
    ).toArrow()


def test_refund_reverts_whale_status_only_at_same_load_timestamp(spark, tmp_path):
    users_df = create_raw_df(spark, "app_users", {"user_id": 1}, {"user_id": 2})
    landing = LandingZone(spark, tmp_path, "trades")
    folder = str(tmp_path / "job")
    landing.deliver(
        trades(spark, (1, 1, 5, 60), (2, 2, 5, 60)),
        trades(spark, (2, 2, 5, 60), (3, 1, 5, -20), (4, 2, 6, -20)),
    )
    maintain_value_labels(
        landing.stream, Population(users_df), folder
    ).awaitTermination()
    user_values = (
        TableStore(spark, folder).read(USER_VALUES).orderBy("user_id").collect()
    )
    assert [(row.reg_label, row.whale_since) for row in user_values] == [
        (40, None),
        (40, SIGNUP_TIME + timedelta(hours=5)),
    ]


def test_user_features_are_emitted_once_when_any_trade_loads_after_deadline(
    spark, tmp_path
):
    population = Population.of(
        create_raw_df(spark, "app_users", {"user_id": 1, "signup_ts": SIGNUP_TIME})
    )
    landing = LandingZone(spark, tmp_path, "trades")
    folder = str(tmp_path / "job")
    deadline_hours = 23 * 24

    def ingest_and_read_fee_totals(*rows):
        landing.deliver(trades(spark, *rows))
        release_window_features(landing.stream, population, folder).awaitTermination()
        return [
            row.sum_fee for row in TableStore(spark, folder).read(RELEASED).collect()
        ]

    assert ingest_and_read_fee_totals((1, 1, 1, 1), (2, 1, deadline_hours - 2, 2)) == []
    assert (
        ingest_and_read_fee_totals(
            (2, 1, deadline_hours - 2, 2), (3, 1, deadline_hours - 1, 4)
        )
        == []
    )
    assert ingest_and_read_fee_totals((4, 1, deadline_hours, 8)) == []
    assert ingest_and_read_fee_totals((5, None, deadline_hours + 1, 16)) == [7]
    assert ingest_and_read_fee_totals(
        (6, 1, 3, 32), (7, None, deadline_hours + 50, 64)
    ) == [7]
    assert TableStore(spark, folder).notes[MISSED_TRADES] == 1


def test_replay_emits_all_rows_in_ordered_batches(spark, tiny_dir, tmp_path):
    trades_df = RawTables.in_folder(spark, tiny_dir)["trades"]
    batch_stats = []

    def record_batch_stats(batch_df, _):
        batch_stats.append(
            batch_df.selectExpr("min(loaded_ts)", "max(loaded_ts)", "count(*)").first()
        )

    def start_query(stream_df):
        return start(
            spark,
            stream_df.writeStream.foreachBatch(record_batch_stats),
            str(tmp_path),
            every=None,
        )

    replay(trades_df, "loaded_ts", start_query)
    assert (
        len(batch_stats) == 3
        and sum(stats[2] for stats in batch_stats) == trades_df.count()
    )
    assert all(
        earlier[1] <= later[0] for earlier, later in zip(batch_stats, batch_stats[1:])
    )


@pytest.fixture(scope="module")
def tables(spark, tiny_dir):
    return RawTables.in_folder(spark, tiny_dir)


@pytest.fixture(scope="module")
def model(tables):
    settings = TrainingSettings(
        forest=ForestSettings(trees=5, max_depth=3), kept_features=3
    )
    return train(tables, TRAINING_SIGNUPS, settings=settings).model


REPLAY_CASES = [(name, batches) for batches in (7, 3, 2) for name in (*JOBS, "scores")]
FIRST_SCORING_DATE = date(2016, 1, 1)


@pytest.fixture(scope="module")
def replayed(spark, tables, model, tmp_path_factory):
    root = tmp_path_factory.mktemp("replays")
    population = Population(tables["app_users"])

    def run_replay(case):
        name, batches = case
        folder = f"{root}/{name}-{batches}"
        if name == "scores":
            job = partial(
                score_arriving_users,
                tables=tables,
                model=model,
                first_signup=FIRST_SCORING_DATE,
            )
            replay(
                tables["app_users"], "signup_ts", partial(job, folder=folder), batches
            )
            return read_streamed_scores(spark, folder)
        job, table, source, _ = JOBS[name]
        arrival_col = "loaded_ts" if source == "trades" else "received_ts"
        replay(
            tables[source],
            arrival_col,
            lambda stream_df: job(stream_df, population, folder),
            batches,
        )
        return cast_decimals_to_double(TableStore(spark, folder).read(table))

    return run_concurrently(run_replay, REPLAY_CASES)


@pytest.mark.parametrize(("name", "batches"), REPLAY_CASES)
def test_results_are_independent_of_batch_count(
    replayed, tables, model, tiny_dir, name, batches
):
    if name == "scores":
        records_df = score(tables, model, DateRange(FIRST_SCORING_DATE)).records
        expected = records_df.drop("report_date").toArrow()
    else:
        expected = run_reference_sql(name, tiny_dir)
    assert_same_rows(replayed((name, batches)).select(expected.column_names), expected)


def test_streamed_users_are_scored_once_and_unknown_users_are_retried_on_restart(
    spark, tables, model, tiny_dir, tmp_path
):
    folder = str(tmp_path / "job")
    first_signup = date(2018, 1, 1)
    users = pq.read_table(f"{tiny_dir}/app_users.parquet")
    landing = LandingZone(spark, tmp_path, "app_users")

    def run_stream(static_tables):
        query = score_arriving_users(
            landing.stream, static_tables, model, first_signup, folder, RUN_DATE
        )
        query.awaitTermination()

    landing.deliver(users[::2])
    run_stream(tables)
    landing.deliver(users[1::2])
    with pytest.raises(StreamingQueryException, match="is not in the static tables"):
        run_stream(RawTables.empty(spark))
    run_stream(tables)
    expected_df = score(
        tables, model, DateRange(first_signup), run_date=RUN_DATE
    ).records
    assert_same_rows(read_streamed_scores(spark, folder), expected_df)
