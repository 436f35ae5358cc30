"""Test that stored tables stay consistent after interrupted, replayed and out-of-order merges."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from spyhop.entities.population import Population
from spyhop.operators.reshape import cast_decimals_to_double, create_literal_df
from spyhop.plans.merging import DAILY, merge_trades
from spyhop.sources import store as store_module
from spyhop.sources.files import Journal
from spyhop.sources.store import DAYS_PER_FOLDER, StoredTable, TableStore
from spyhop.sources.tables import RawTables
from tests.helpers import assert_same_rows, run_reference_sql

LATEST_TABLE = StoredTable("latest", "id int, step int", key=("id",))
HISTORY_TABLE = StoredTable("history", "id int, step int")


def test_compaction_keeps_latest_row_per_key_and_all_unkeyed_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "PARTS_PER_LEVEL", 3)
    store = TableStore(spark, str(tmp_path))
    written_rows = []
    for step in range(13):
        written_rows.append((step * step % 7, step))
        batch_df = create_literal_df(spark, written_rows[-1:], LATEST_TABLE.schema)
        store.commit(
            add={LATEST_TABLE: batch_df, HISTORY_TABLE: batch_df}, notes={"step": step}
        )
        assert sorted(map(tuple, store.read(LATEST_TABLE).collect())) == sorted(
            dict(written_rows).items()
        )

    reopened = TableStore(spark, str(tmp_path))
    assert sorted(map(tuple, reopened.read(HISTORY_TABLE).collect())) == sorted(
        written_rows
    )
    assert (
        len(
            {
                file.rsplit("/", 1)[0]
                for file in reopened.read(HISTORY_TABLE).inputFiles()
            }
        )
        == 3
    )
    assert reopened.notes == {"step": 12}


def test_rejects_commit_from_concurrent_writer(spark, tmp_path):
    first = TableStore(spark, str(tmp_path))
    second = TableStore(spark, str(tmp_path))
    first.commit(notes={"by": "first"})
    with pytest.raises(OSError, match="another job"):
        second.commit(notes={"by": "second"})
    assert TableStore(spark, str(tmp_path)).notes == {"by": "first"}


def test_overlapping_interrupted_and_replayed_loads_count_each_trade_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = RawTables.in_folder(spark, odd_dir)
    store_dir = str(tmp_path)
    population = Population.of(tables["app_users"])
    trades_df = tables["trades"]
    merge_trades(
        TableStore(spark, store_dir),
        population,
        trades_df.filter("trade_id % 3 < 2"),
        load=1,
    )
    first_snapshot = TableStore(spark, store_dir).read(DAILY).toArrow()

    second_batch_df = trades_df.filter("trade_id % 3 > 0")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Journal, "append", lambda *_: 1 / 0)
        merge_trades(TableStore(spark, store_dir), population, second_batch_df, load=2)
    assert_same_rows(TableStore(spark, store_dir).read(DAILY), first_snapshot)

    store = TableStore(spark, store_dir)
    merge_trades(store, population, second_batch_df, load=2)
    second_snapshot = store.read(DAILY)
    merge_trades(store, population, second_batch_df, load=3)
    assert_same_rows(store.read(DAILY), second_snapshot)
    totals_df = cast_decimals_to_double(second_snapshot.drop("first_load", "last_load"))
    assert_same_rows(totals_df, run_reference_sql("daily_transactions", odd_dir))


def test_single_day_merge_prunes_other_weekly_partitions(spark, tiny_dir, tmp_path):
    tables = RawTables.in_folder(spark, tiny_dir)
    store = TableStore(spark, str(tmp_path))
    population = Population.of(tables["app_users"])
    trades_df = tables["trades"]
    day = date(2017, 3, 20)
    is_new = F.expr(
        f"date(ts) <=> '{day}' AND date(loaded_ts) = '{day}' AND trade_id % 2 = 0"
    )
    merge_trades(store, population, trades_df.filter(~is_new), load=1)

    # Corrupt the files in all other weekly partitions so the merge fails if it reads any of them.
    period = (day - date(1970, 1, 1)).days // DAYS_PER_FOLDER * DAYS_PER_FOLDER
    other_files = [
        f for f in tmp_path.rglob("*.parquet") if f.parent.name != f"_period={period}"
    ]
    original_contents = [file.read_bytes() for file in other_files]
    for file in other_files:
        file.write_bytes(b"unreadable")
    merge_trades(store, population, trades_df.filter(is_new), load=2)
    for file, content in zip(other_files, original_contents):
        file.write_bytes(content)

    assert (
        len(other_files) > 50
        and not store.read(DAILY).filter("first_load < last_load").isEmpty()
    )
    totals_df = cast_decimals_to_double(
        store.read(DAILY).drop("first_load", "last_load")
    )
    assert_same_rows(totals_df, run_reference_sql("daily_transactions", tiny_dir))


def test_reopened_journal_finds_last_entry_after_each_append(spark, tmp_path):
    for entry_count in range(10):
        journal = Journal(spark, str(tmp_path))
        assert (journal.length, journal.last()) == (entry_count, entry_count or None)
        journal.append(entry_count + 1)
