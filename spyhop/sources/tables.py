"""Schemas and readers for the trading app's raw tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spyhop.operators.reshape import create_literal_df
from spyhop.sources.database import Database

LABEL_SCHEMA = (
    "user_id bigint, reg_label double, binaryclass_label int, multiclass_label int"
)
PREDICTION_SCHEMA = (
    "topic_type string, report_date string, model_type string, user_id bigint, "
    "class_prediction double, prob double"
)

SCHEMAS = {
    "app_users": (
        "user_id bigint, signup_ts timestamp_ntz, country string, platform string, "
        "channel string, age int, referred boolean, landing_url string"
    ),
    "trades": (
        "trade_id bigint, user_id bigint, ts timestamp_ntz, loaded_ts timestamp_ntz, "
        "instrument_id bigint, amount decimal(14,2), fee decimal(14,2), return_pct double, "
        "is_real boolean, trade_note string"
    ),
    "app_events": (
        "event_id bigint, user_id bigint, ts timestamp_ntz, received_ts timestamp_ntz, "
        "event_type string, screen string, seconds_open int, from_push boolean, "
        "detail_text string"
    ),
    "deposits": (
        "deposit_id bigint, user_id bigint, ts timestamp_ntz, amount decimal(14,2), "
        "pay_status string, pay_method string"
    ),
    "market_quotes": "quote_id bigint, series_name string, quote_date date, close_level double",
    "instruments": (
        "instrument_id bigint, ticker string, asset_class string, spread_bps int, "
        "is_leveraged boolean"
    ),
    "label_lines": "line_id bigint, file_name string, line_text string",
    "user_labels": LABEL_SCHEMA,
    "prediction_log": PREDICTION_SCHEMA,
}

# The partition column used to parallelize database reads of each table.
_SPLIT_COLUMNS = {
    "app_users": "user_id",
    "trades": "trade_id",
    "app_events": "event_id",
    "deposits": "deposit_id",
    "market_quotes": "quote_id",
    "instruments": "instrument_id",
    "label_lines": "line_id",
    "user_labels": "user_id",
    "prediction_log": "user_id",
}


class RawTables:
    """Lazily loaded tables, accessed by name as in ``tables["trades"]``."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> RawTables:
        """Read tables from ``folder/NAME.parquet``, each a single file or a folder of files."""

        def open_table(name: str) -> DataFrame:
            reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
            return reader.parquet(f"{folder}/{name}.parquet")

        return cls(spark, open_table)

    @classmethod
    def empty(cls, spark: SparkSession) -> RawTables:
        """Return empty tables with the raw schemas, for listing features without reading data."""
        return cls(spark, lambda name: create_literal_df(spark, [], SCHEMAS[name]))

    @classmethod
    def in_catalog(cls, spark: SparkSession, namespace: str) -> RawTables:
        """Read tables registered in the Spark catalog as ``namespace.NAME``."""
        return cls(spark, lambda name: spark.table(f"{namespace}.{name}"))

    @classmethod
    def in_database(cls, database: Database) -> RawTables:
        """Read tables from a SQL database, each over parallel connections."""
        return cls(
            database.spark, lambda name: database.table(name, _SPLIT_COLUMNS.get(name))
        )
