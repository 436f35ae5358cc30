"""JDBC access to SQL databases.

Spark converts JDBC timestamps using the JVM's default time zone, so run the JVMs with
``-Duser.timezone=UTC`` when a database has ``TIMESTAMP`` columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from spyhop.periods import ONE_DAY, DateRange
from spyhop.sources.files import read_json, write_json

_DEFAULT_OPTIONS = {
    "queryTimeout": "600",
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
    "numPartitions": "8",
}

_DERBY_DROPPED = "08006"


def quoted(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """A database and its Spark JDBC options; ``numPartitions`` limits concurrent connections."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Database:
        """Load ``url``, ``user``, ``password`` and any other JDBC options from a JSON file."""
        options = {name: str(value) for name, value in read_json(spark, path).items()}
        if "url" not in options:
            raise ValueError(f"{path} names no database url")
        return cls(spark, {**_DEFAULT_OPTIONS, **options})

    def table(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally range-partitioned on the integer column ``split_by``."""
        reader = self._reader(name)
        if split_by is None:
            return reader.load()
        column = quoted(split_by)
        lower_bound, upper_bound = self.query(
            f"SELECT MIN({column}) lo, MAX({column}) hi FROM {name}"
        ).first()
        if lower_bound is None:
            return reader.load()
        return reader.options(
            partitionColumn=split_by, lowerBound=lower_bound, upperBound=upper_bound
        ).load()

    def query(self, sql: str, split_by: str | None = None) -> DataFrame:
        """Push a query down to the database and return the result as a DataFrame."""
        return self.table(f"({sql}) q", split_by)

    def write(self, df: DataFrame, table: str, mode: str = "errorifexists") -> None:
        df.write.format("jdbc").options(**self.options, dbtable=table).mode(mode).save()

    def execute(self, *statements: str) -> int:
        """Run statements in a single transaction and return the last one's affected row count."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            counts = [
                connection.createStatement().executeLargeUpdate(sql)
                for sql in statements
            ]
            connection.commit()
            return counts[-1]
        finally:
            connection.rollback()
            connection.close()

    def _reader(self, relation: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options, dbtable=relation)


def extract_signups(
    database: Database, signups: DateRange, table: str = "app_users"
) -> DataFrame:
    """Read the users in a signup range, using predicate pushdown to transfer only matching rows."""
    predicate = f"\"signup_ts\" >= '{signups.first} 00:00:00'"
    if signups.last is not None:
        predicate += f" AND \"signup_ts\" < '{signups.last + ONE_DAY} 00:00:00'"
    users = database.query(
        f"SELECT * FROM {table} WHERE {predicate}", split_by="user_id"
    )
    return users.withColumn("signup_ts", F.col("signup_ts").cast("timestamp_ntz"))


@contextmanager
def embedded_database(
    spark: SparkSession, settings_path: str, tables: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Load ``tables`` into an in-memory Derby database and write its settings to ``settings_path``.

    The database opens no port and is dropped on exit. It is visible only to the driver JVM, so it
    works only in local mode; on a cluster, point the settings file at an external database instead.
    """
    java_system = spark._jvm.java.lang.System
    if java_system.getProperty("derby.stream.error.file") is None:
        java_system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    url = f"jdbc:derby:memory:spyhop{uuid.uuid4().hex}"
    write_json(spark, settings_path, {"url": url})
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        for name, df in tables.items():
            _load_embedded(Database.from_file(spark, settings_path), name, df)
        yield
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby signals a successful drop by raising an exception with this SQLSTATE.
            if error.java_exception.getSQLState() != _DERBY_DROPPED:
                raise


def _load_embedded(database: Database, name: str, df: DataFrame) -> None:
    """Write ``df`` to the embedded database, storing ``timestamp_ntz`` columns as ISO strings.

    ISO strings compare in the same order as timestamps and are unaffected by the JVM time zone.
    """
    timestamp_columns = [
        column for column, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    if not timestamp_columns:
        database.write(df, name)
        return
    converted_df = df.withColumns(
        {column: F.col(column).cast("string") for column in timestamp_columns}
    )
    database.write(converted_df, f"{name}_stored")
    select_list = ", ".join(
        (
            f"CAST({quoted(c)} AS VARCHAR(40)) AS {quoted(c)}"
            if c in timestamp_columns
            else quoted(c)
        )
        for c in df.columns
    )
    database.execute(f"CREATE VIEW {name} AS SELECT {select_list} FROM {name}_stored")
