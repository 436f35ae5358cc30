"""Test date ranges, SQL literals, concurrent jobs, scratch storage and session settings."""

import time
from contextlib import ExitStack
from datetime import date
from types import SimpleNamespace

import pytest

from spyhop.concurrency import map_concurrently
from spyhop.functions.quoting import literal
from spyhop.periods import DateRange, DateRanges, RollingCalendar
from spyhop.scratch import ScratchSpace, new_scratch_path, get_shared_folder
from spyhop.session import session_settings
from spyhop.sources.files import exists


@pytest.mark.parametrize(
    ("month", "first", "last"),
    [
        (date(2016, 1, 1), date(2014, 7, 1), date(2015, 6, 30)),
        (date(2016, 9, 1), date(2015, 3, 1), date(2016, 2, 29)),
        (date(2018, 4, 1), date(2016, 10, 1), date(2017, 9, 30)),
    ],
)
def test_training_range_is_one_year_ending_six_months_earlier(month, first, last):
    assert RollingCalendar(month, month).training_range(month) == DateRange(first, last)


def test_rejects_invalid_date_ranges():
    with pytest.raises(ValueError, match="before it starts"):
        DateRange(date(2018, 2, 1), date(2018, 1, 31))
    with pytest.raises(ValueError, match="first day"):
        RollingCalendar(date(2018, 1, 15), date(2018, 2, 1))


def test_sql_literals_round_trip_through_spark(spark):
    values = ["", "it's", "back\\slash", "${spark.master}", "📈\n", -(2**63), 0.1, True]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_concurrent_jobs_preserve_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "growth")
    results = map_concurrently(
        spark, lambda n: (n, context.getLocalProperty("team")), range(12)
    )
    assert results == [(n, "growth") for n in range(12)]


def test_first_failure_cancels_pending_jobs(spark):
    started = []

    def run_job(job_id):
        started.append(job_id)
        if job_id == 0:
            raise KeyError("broken")
        time.sleep(0.2)

    with pytest.raises(KeyError):
        map_concurrently(spark, run_job, range(50), parallelism=2)
    assert len(started) < 10


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second
    assert spark.conf.get("spark.checkpoint.dir") in first


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_consecutive_months_merge_into_one_range():
    days = [
        date(2018, 1, 31),
        date(2017, 12, 5),
        date(2018, 3, 1),
        date(2018, 1, 1),
        date.max,
    ]
    assert DateRanges.of_months(days).extended(1).ranges == (
        DateRange(date(2017, 12, 1), date(2018, 2, 1)),
        DateRange(date(2018, 3, 1), date(2018, 4, 1)),
        DateRange(date(9999, 12, 1)),
    )


def test_scratch_space_deletes_only_its_own_tables(spark):
    scratch = ScratchSpace(spark, "test")
    other_scratch = ScratchSpace(spark, "test")
    first_df = scratch.store(spark.range(3))
    second_df = scratch.store(spark.range(4))
    with pytest.raises(KeyError):
        other_scratch.discard(second_df)
    files = first_df.inputFiles()
    scratch.discard(first_df)
    assert not any(exists(spark, file) for file in files) and second_df.count() == 4


def test_overlapping_setting_overrides_restore_original_value(spark):
    first, second = (
        session_settings(spark, {"spark.spyhop.test": value}) for value in "ab"
    )
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("spark.spyhop.test") == "b"
    assert spark.conf.get("spark.spyhop.test", None) is None
