"""Read, validate and write label CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.concurrency import map_concurrently
from spyhop.operators.skew import broadcast_if_small
from spyhop.scratch import materialize
from spyhop.sources.files import list_names
from spyhop.sources.tables import LABEL_SCHEMA

# (name, validation regex, data type) for each field of a label line, in order.
_FIELDS = (
    ("user_id", r"[0-9]{1,18}", "bigint"),
    ("reg_label", r"(-?[0-9]{1,18}(\.[0-9]+)?)?", "double"),
    ("binaryclass_label", r"([01](\.0)?)?", "int"),
    ("multiclass_label", r"([012](\.0)?)?", "int"),
)
_FIELD_NAMES = [name for name, _, _ in _FIELDS]
_ORIGIN_SCHEMA = "line_id bigint, file_name string"

_CSV_FIELD = r',( *+"(?:[^"]++|"")*+" *+(?=,|\z)|[^,]*+)'
_INTEGER_PATTERN = r"\A([-+]?[0-9]+)(\.0*)?\z"
_NUMBER_PATTERN = (
    r"(?i)\A([-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?|inf|infinity)|nan)\z"
)


def write_label_csv(labels_df: DataFrame, path: str) -> None:
    labels_df.select(_FIELD_NAMES).write.csv(path, header=True)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read labels from CSV files or from a folder written by :func:`ingest_label_lines`."""
    for table_path in (f"{path}/labels", path):
        if any(name.endswith(".parquet") for name in list_names(spark, table_path)):
            return get_latest_labels(spark.read.parquet(table_path))
    return read_label_csv(spark, path)


def read_label_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files recursively from ``path``, one record per line, using each file's header.

    Columns may be in any order and extra columns are ignored. Fields may be quoted or padded,
    empty labels become null, and integers may end in ``.0``. A file missing a label column
    raises ``ValueError``, and a malformed line fails the job that reads it. Use
    :func:`ingest_label_lines` for untrusted uploads.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.col("value").alias("line"),
    )
    lines_df = lines_df.filter(F.trim("line") != "")
    headers_df = materialize(
        lines_df.groupBy("file")
        .agg(F.min_by("line", "place").alias("header"))
        .withColumn("names", _split_csv_fields(F.lower("header")))
    )
    missing_columns_df = headers_df.withColumn(
        "lacks", F.array_except(F.lit(_FIELD_NAMES), "names")
    )
    if invalid_header := missing_columns_df.filter(F.size("lacks") > 0).first():
        raise ValueError(
            f"{invalid_header.file} has no column {', '.join(invalid_header.lacks)}"
        )

    def get_field(name: str) -> Column:
        return F.get("fields", (F.array_position("names", name) - 1).cast("int"))

    typed_columns = []
    is_valid = (F.size("fields") == F.size("names")) & (get_field("user_id") != "")
    for name, _, data_type in _FIELDS:
        pattern = _NUMBER_PATTERN if data_type == "double" else _INTEGER_PATTERN
        value = F.regexp_extract(get_field(name), pattern, 1).try_cast(data_type)
        typed_columns.append(value.alias(name))
        is_valid &= value.isNotNull() | (get_field(name) == "")
    is_header = F.col("line") == F.col("header")
    parse_error = F.raise_error(
        F.format_string("malformed line in %s: %.200s", "file", "line")
    )
    return (
        lines_df.join(broadcast_if_small(headers_df), "file")
        .withColumn("fields", _split_csv_fields(F.col("line")))
        .filter(F.when(is_header, False).when(is_valid, True).otherwise(parse_error))
        .select(typed_columns)
    )


def get_latest_labels(uploaded_df: DataFrame) -> DataFrame:
    """Return all three labels from each user's valid line with the highest ``line_id``."""
    latest = F.max_by(F.struct(*_FIELD_NAMES), "line_id").alias("latest")
    return (
        uploaded_df.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(latest)
        .select("latest.*")
    )


def consolidate_labels(
    exported_df: DataFrame, uploaded_df: DataFrame, path: str
) -> DataFrame:
    """Write one label CSV row per user, with its ``source``, preferring exports over uploads."""
    combined_df = exported_df.withColumn("source", F.lit("export")).unionByName(
        get_latest_labels(uploaded_df).withColumn("source", F.lit("upload"))
    )
    preferred = F.min(F.struct("source", *_FIELD_NAMES)).alias("preferred")
    labels_df = combined_df.groupBy("user_id").agg(preferred).select("preferred.*")
    labels_df = materialize(labels_df.select(*_FIELD_NAMES, "source"))
    labels_df.write.csv(path, header=True)
    return labels_df


def read_label_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read uploaded files as raw lines, each with a unique ``line_id`` and its ``file_name``."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def parse_label_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the typed labels to each line, dropping blank lines and headers.

    Every comma is a delimiter. Each field is stripped of surrounding spaces, then of one pair of
    enclosing quotes. Empty labels become null, as do all fields of a malformed line.
    """
    line = F.col("line_text")
    is_header = line.rlike(rf"\A{_build_field_pattern('user_id')}(,|\z)")
    is_valid = line.rlike(
        rf"\A{','.join(_build_field_pattern(pattern) for _, pattern, _ in _FIELDS)}\z"
    )
    # In a valid line, spaces and quotes only appear around fields, so they are safe to remove.
    fields = F.when(F.col("is_valid"), F.split(F.translate(line, ' "', ""), ","))

    def parse_field(index: int, name: str, data_type: str) -> Column:
        text = F.get("_fields", index)
        return (
            (text.substr(1, 1) if data_type == "int" else text)
            .try_cast(data_type)
            .alias(name)
        )

    return (
        lines_df.filter((F.trim(line) != "") & ~is_header)
        .withColumn("is_valid", is_valid)
        .withColumn("_fields", fields)
        .select(
            *lines_df.columns,
            "is_valid",
            *[
                parse_field(i, name, data_type)
                for i, (name, _, data_type) in enumerate(_FIELDS)
            ],
        )
    )


def ingest_label_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write parsed valid lines to ``folder/labels`` and raw invalid lines to ``folder/quarantine``.

    Returns one row per line written to either table, with ``is_valid`` and the typed labels.
    """
    spark = lines_df.sparkSession
    parsed_df = parse_label_lines(lines_df)
    outputs = {
        f"{folder}/labels": parsed_df.filter("is_valid").select(
            "line_id", "file_name", *_FIELD_NAMES
        ),
        f"{folder}/quarantine": parsed_df.filter("NOT is_valid").select(
            "line_id", "file_name", "line_text"
        ),
    }
    map_concurrently(spark, lambda path: outputs[path].write.parquet(path), outputs)

    valid_df = spark.read.schema(f"{_ORIGIN_SCHEMA}, {LABEL_SCHEMA}").parquet(
        f"{folder}/labels"
    )
    invalid_df = spark.read.schema(_ORIGIN_SCHEMA).parquet(f"{folder}/quarantine")
    ingested_df = valid_df.withColumn("is_valid", F.lit(True)).unionByName(
        invalid_df.withColumn("is_valid", F.lit(False)), allowMissingColumns=True
    )
    return ingested_df.select("line_id", "file_name", "is_valid", *_FIELD_NAMES)


def _split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, stripping surrounding spaces and quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD))
    return F.transform(
        fields, lambda text: F.trim(F.regexp_replace(text, r'\A *"(.*)" *\z', "$1"))
    )


def _build_field_pattern(pattern: str) -> str:
    """Extend ``pattern`` to allow quotes and padding, matching spaces without backtracking."""
    return f' *+(?:"{pattern}"|{pattern}) *+'
