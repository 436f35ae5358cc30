"""Build six-column prediction records and export them as CSV."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.operators.reshape import create_literal_df
from spyhop.operators.skew import partitioned_writer
from spyhop.periods import DateRange
from spyhop.sources.files import exists, list_names, resolve_hadoop_path, rename
from spyhop.sources.tables import PREDICTION_SCHEMA

WHALE_TOPIC = "clv_prediction"
MODEL_TYPE = "randomforest"
BOOSTED_MODEL_TYPE = "boostedtrees"
RECORD_COLUMNS = [
    "topic_type",
    "report_date",
    "model_type",
    "user_id",
    "class_prediction",
    "prob",
]

_RANGE_PREFIX = "results"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def record_columns(
    prediction_col: str,
    run_date: date | None = None,
    model_type: Column | None = None,
    key_col: str = "user_id",
) -> list[Column]:
    """Build the columns of a prediction record from ``key_col`` and ``prediction_col``.

    ``class_prediction`` holds the model output: a probability, a class or an amount.
    ``prob`` is unused downstream and always 0. The run date defaults to today.
    """
    return [
        F.lit(WHALE_TOPIC).alias("topic_type"),
        F.lit((run_date or date.today()).isoformat()).alias("report_date"),
        (F.lit(MODEL_TYPE) if model_type is None else model_type).alias("model_type"),
        F.col(key_col).alias("user_id"),
        F.col(prediction_col).cast("double").alias("class_prediction"),
        F.lit(0.0).alias("prob"),
    ]


def write_range_csv(
    records_df: DataFrame, folder: str, signup_range: DateRange
) -> None:
    """Write the records for one signup date range, overwriting any previous output for it.

    The output subfolder is named after the range, such as ``results2018-04-01-2018-04-30``.
    """
    path = f"{folder}/{_RANGE_PREFIX}{signup_range.first}-{signup_range.last or ''}"
    records_df.select(RECORD_COLUMNS).write.csv(path, mode="overwrite", **_CSV_OPTIONS)


def write_monthly_csv(records_df: DataFrame, folder: str) -> None:
    """Write one subfolder per ``cohort_start`` month, named as in :func:`write_range_csv`.

    All months are written in one pass to a hidden staging folder, then renamed into place. A
    month's previous export is kept as a hidden backup with the prefix ``_replaced``.
    """
    spark = records_df.sparkSession
    run_id = uuid.uuid4().hex[:12]
    staging_path = f"{folder}/_export-{run_id}"
    date_range = F.concat_ws("-", "cohort_start", F.last_day("cohort_start")).alias(
        "days"
    )
    partitioned_writer(records_df.select(*RECORD_COLUMNS, date_range), "days").csv(
        staging_path, **_CSV_OPTIONS
    )
    for partition in list_names(spark, staging_path):
        name = _RANGE_PREFIX + partition.removeprefix("days=")
        if exists(spark, f"{folder}/{name}"):
            rename(spark, f"{folder}/{name}", f"{folder}/_replaced-{run_id}-{name}")
        rename(spark, f"{staging_path}/{partition}", f"{folder}/{name}")
    fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
    fs.delete(hadoop_path, True)


def read_range_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records under ``folder``, adding their subfolder name as a ``folder`` column."""
    range_paths = [
        f"{folder}/{n}"
        for n in list_names(spark, folder)
        if n.startswith(_RANGE_PREFIX)
    ]
    if not range_paths:
        return create_literal_df(spark, [], f"folder string, {PREDICTION_SCHEMA}")
    records_df = spark.read.csv(
        range_paths,
        schema=PREDICTION_SCHEMA,
        header=True,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )
    folder_name = F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(-2))
    # The CSV reader parses empty strings as null, but a record's string columns are never null.
    return records_df.select(folder_name.alias("folder"), *RECORD_COLUMNS).fillna("")
