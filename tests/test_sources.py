"""Tests for reading and writing catalog tables, database tables and files."""

from datetime import date
from math import nan

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spyhop.operators.reshape import create_literal_df
from spyhop.queries.standard import SCORING_SIGNUPS
from spyhop.session import session_settings
from spyhop.sources import label_files
from spyhop.sources.database import Database, embedded_database
from spyhop.sources.destinations import CatalogTable, DatabaseTable, scratch_table
from spyhop.sources.predictions import (
    read_range_csv,
    write_monthly_csv,
    write_range_csv,
)
from spyhop.sources.tables import PREDICTION_SCHEMA, RawTables
from tests.helpers import assert_same_rows

SCHEMA = "id bigint, name string, score double"
EXISTING_ROWS = [(1, "old", 0.5)]


@pytest.fixture
def database(spark, tmp_path):
    config_path = str(tmp_path / "connection.json")
    with embedded_database(
        spark, config_path, {"scores": create_literal_df(spark, EXISTING_ROWS, SCHEMA)}
    ):
        yield Database.from_file(spark, config_path)


@pytest.fixture(params=["catalog", "database"])
def table(spark, request):
    if request.param == "database":
        yield DatabaseTable(request.getfixturevalue("database"), "scores")
        return
    with scratch_table(spark, "scores", SCHEMA) as catalog_table:
        catalog_table.load(create_literal_df(spark, EXISTING_ROWS, SCHEMA))
        yield catalog_table


def read_sorted_rows(table):
    return [tuple(row) for row in table.read().orderBy("id").collect()]


def test_load_appends_by_column_name(spark, table):
    batch_df = create_literal_df(
        spark, [(nan, 2), (0.25, 3), (0.25, 3)], "SCORE double, id int"
    )
    assert table.load(batch_df) == 3
    assert read_sorted_rows(table) == [
        *EXISTING_ROWS,
        (2, None, None),
        (3, None, 0.25),
        (3, None, 0.25),
    ]


def test_load_rejects_unknown_column_before_truncating(spark, table):
    with pytest.raises(ValueError, match="has no column rank"):
        table.load(
            create_literal_df(spark, [(2, 1)], "id int, rank int"), truncate=True
        )
    assert read_sorted_rows(table) == EXISTING_ROWS


def test_truncate_and_load_replaces_rows_and_preserves_schema(spark, table):
    original_dtypes = table.read().dtypes
    new_rows = [(2, "new", 1.0)]
    for _ in range(2):
        assert (
            table.load(create_literal_df(spark, new_rows, SCHEMA), truncate=True) == 1
        )
        assert read_sorted_rows(table) == new_rows
    assert table.load(create_literal_df(spark, [], SCHEMA), truncate=True) == 0
    assert (read_sorted_rows(table), table.read().dtypes) == ([], original_dtypes)


def test_truncate_and_load_clears_all_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    table = CatalogTable(spark, "scores_by_name")
    new_df = create_literal_df(spark, [(2, "new", 1.0)], SCHEMA)
    writer = create_literal_df(spark, EXISTING_ROWS, SCHEMA).write.partitionBy("name")
    writer.saveAsTable(table.name, path=str(tmp_path / "table"))
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert table.load(new_df, truncate=True) == 1
        assert_same_rows(table.read(), new_df)
        assert table.load(new_df.limit(0), truncate=True) == table.read().count() == 0
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"


def test_load_evaluates_batch_once(spark, table):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    assert (
        table.load(spark.range(5).mapInArrow(count_rows, "id bigint"))
        == row_counter.value
        == 5
    )


def test_task_retry_does_not_load_duplicate_rows(spark, database, monkeypatch):
    original_write = Database.write
    pending_retries = [True]

    def write_with_simulated_retry(self, df, table, mode="errorifexists"):
        original_write(self, df, table, mode)
        if mode == "append" and pending_retries and pending_retries.pop():
            original_write(self, df, table, mode)

    monkeypatch.setattr(Database, "write", write_with_simulated_retry)
    table = DatabaseTable(database, "scores")
    assert table.load(create_literal_df(spark, [(2, "new", 1.0)], SCHEMA)) == 1
    assert not pending_retries and read_sorted_rows(table) == [
        *EXISTING_ROWS,
        (2, "new", 1.0),
    ]
    assert (
        database.query(
            "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        ).count()
        == 1
    )


def test_truncate_and_load_rolls_back_on_constraint_violation(spark, database):
    database.execute('ALTER TABLE scores ADD CHECK ("score" <= 1)')
    table = DatabaseTable(database, "scores")
    with pytest.raises(Py4JJavaError, match="check constraint"):
        table.load(
            create_literal_df(spark, [(2, "fine", 1.0), (3, "high", 2.0)], SCHEMA),
            truncate=True,
        )
    assert read_sorted_rows(table) == EXISTING_ROWS


def test_partitioned_jdbc_read_returns_all_raw_table_rows(spark, odd_dir, tmp_path):
    config_path = str(tmp_path / "db.json")
    lines_df = RawTables.in_folder(spark, odd_dir)["label_lines"]
    with embedded_database(spark, config_path, {"label_lines": lines_df}):
        actual_df = RawTables.in_database(Database.from_file(spark, config_path))[
            "label_lines"
        ]
        assert actual_df.rdd.getNumPartitions() == 8
        assert_same_rows(actual_df, lines_df)


def test_reads_raw_tables_from_catalog(spark):
    create_literal_df(spark, EXISTING_ROWS, SCHEMA).createOrReplaceGlobalTempView(
        "trades"
    )
    assert RawTables.in_catalog(spark, "global_temp")["trades"].count() == 1


def test_database_requires_url_and_omits_password_from_repr(spark, tmp_path):
    # The password is a dummy value for this test.
    (tmp_path / "a.json").write_text(
        '{"url": "jdbc:derby:memory:x", "password": "made-up"}'
    )
    (tmp_path / "b.json").write_text('{"user": "nobody"}')
    assert "made-up" not in repr(Database.from_file(spark, str(tmp_path / "a.json")))
    with pytest.raises(ValueError, match="no database url"):
        Database.from_file(spark, str(tmp_path / "b.json"))


def test_prediction_csv_has_header_and_standard_quoting(spark, tmp_path):
    record = ("t", "2018-06-01", 'say "a,b"', 7, 1 / 3, 0.0)
    records_df = create_literal_df(spark, [record], PREDICTION_SCHEMA)
    write_range_csv(
        records_df.select(records_df.columns[::-1]), str(tmp_path), SCORING_SIGNUPS
    )
    (csv_path,) = tmp_path.glob("results2018-04-01-2018-04-30/*.csv")
    assert csv_path.read_text().splitlines() == [
        "topic_type,report_date,model_type,user_id,class_prediction,prob",
        't,2018-06-01,"say ""a,b""",7,0.3333333333333333,0.0',
    ]


def test_monthly_export_overwrites_only_exported_months(spark, tmp_path):
    def export(*user_months):
        rows = [
            ("t", "d", "m", user_id, 0.5, 0.0, date(2018, month, 1))
            for user_id, month in user_months
        ]
        records_df = create_literal_df(
            spark, rows, f"{PREDICTION_SCHEMA}, cohort_start date"
        )
        write_monthly_csv(records_df, str(tmp_path))

    export((1, 1), (2, 2), (3, 2))
    export((4, 2), (5, 3))
    assert sorted(
        read_range_csv(spark, str(tmp_path)).select("user_id", "folder").collect()
    ) == [
        (1, "results2018-01-01-2018-01-31"),
        (4, "results2018-02-01-2018-02-28"),
        (5, "results2018-03-01-2018-03-31"),
    ]


HEADER = "user_id,reg_label,binaryclass_label,multiclass_label"


def test_read_labels_uses_per_file_header_across_input_splits(spark, tmp_path):
    extra_lines = "".join(f'"a, ""b""",0,{user_id},1,\n' for user_id in range(100, 300))
    (tmp_path / "plain.csv").write_text(
        f"\ufeff{HEADER}\r\n1,2.5,1.0,2.0\r\n\r\n-2,1e-3,,-1\r\n"
    )
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "other.csv").write_text(
        f'note,"Multiclass_Label", user_id ,binaryclass_label,reg_label\n, 1,"3",0, "-7" \n{extra_lines}'
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = label_files.read_labels(spark, str(tmp_path)).collect()
    expected = [(-2, 0.001, None, -1), (1, 2.5, 1, 2), (3, -7.0, 0, 1)]
    assert sorted(actual) == expected + [
        (user_id, None, 1, 0) for user_id in range(100, 300)
    ]


# The malformed lines are synthetic test data.
@pytest.mark.parametrize(
    "line",
    [
        "1,ten,0,0",
        "1,2,0.5,0",
        "1,2,5,0,0",
        "1,2,0",
        ",2,0,0",
        "9" * 20 + ",2,0,0",
        "1,2d,,",
    ],
)
def test_malformed_label_raises_even_when_column_is_not_selected(spark, tmp_path, line):
    (tmp_path / "labels.csv").write_text(f"{HEADER}\n{line}\n")
    with pytest.raises(SparkRuntimeException, match="malformed line"):
        label_files.read_labels(spark, str(tmp_path)).select(
            F.max("multiclass_label")
        ).collect()


def test_read_labels_rejects_file_with_missing_label_column(spark, tmp_path):
    (tmp_path / "short.csv").write_text("user_id,reg_label,multiclass_label\n")
    with pytest.raises(ValueError, match="short.csv has no column binaryclass_label"):
        label_files.read_labels(spark, str(tmp_path))


def test_read_labels_supports_ingested_and_consolidated_output(spark, tmp_path):
    upload_rows = [
        (3, "b", "1,9,1,2"),
        (1, "a", "1,2,0,0"),
        (2, "a", "2,3,0,1"),
        (4, "b", "1;broken"),
    ]
    lines_df = create_literal_df(
        spark, upload_rows, "line_id bigint, file_name string, line_text string"
    )
    uploaded_df = label_files.ingest_label_lines(lines_df, f"{tmp_path}/ingested")
    ingested_df = label_files.read_labels(spark, f"{tmp_path}/ingested")
    assert sorted(ingested_df.collect()) == [(1, 9.0, 1, 2), (2, 3.0, 0, 1)]

    exported_df = create_literal_df(
        spark, [(2, 0.1 + 0.2, None, 7)], ingested_df.schema.simpleString()
    )
    consolidated_df = label_files.consolidate_labels(
        exported_df, uploaded_df, f"{tmp_path}/all"
    )
    assert sorted(consolidated_df.collect()) == [
        (1, 9.0, 1, 2, "upload"),
        (2, 0.1 + 0.2, None, 7, "export"),
    ]
    assert_same_rows(
        label_files.read_labels(spark, f"{tmp_path}/all"),
        consolidated_df.drop("source"),
    )


def test_malformed_label_lines_are_quarantined_verbatim_or_fail_strict_read(
    spark, tmp_path
):
    # The malformed line is synthetic test data.
    upload_path = tmp_path / "upload.csv"
    upload_path.write_text(
        "user_id,reg_label,binaryclass_label,multiclass_label\n1,2.5,0,1\n2;3;1;2\n"
    )
    lines_df = label_files.read_label_lines(spark, str(upload_path))
    assert label_files.ingest_label_lines(lines_df, str(tmp_path / "out")).count() == 2
    (valid_row,) = (
        spark.read.parquet(str(tmp_path / "out/labels")).drop("line_id").collect()
    )
    (quarantined_row,) = (
        spark.read.parquet(str(tmp_path / "out/quarantine")).drop("line_id").collect()
    )
    assert tuple(valid_row) == ("upload.csv", 1, 2.5, 0, 1)
    assert tuple(quarantined_row) == ("upload.csv", "2;3;1;2")
    with pytest.raises(
        SparkRuntimeException, match="malformed line in .*upload.csv: 2;3;1;2"
    ):
        label_files.read_label_csv(spark, str(upload_path)).collect()
