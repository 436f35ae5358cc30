"""Write web pages to indexed WARC archives, and read selected records back by byte range.

A collection is a folder with ``archives/*.warc.gz`` and a Parquet table ``index``. Tasks open the
archives through PyArrow, so the folder must be accessible to both PyArrow and Spark.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.llm import warc_records
from spyhop.llm.tasks import Columns, map_batches, map_partitions, to_utf8_bytes
from spyhop.llm.warc_records import RESPONSE, REVISIT, Page, Record
from spyhop.operators.skew import broadcast_if_small
from spyhop.scratch import ScratchSpace
from spyhop.sources.files import resolve_hadoop_path

ARCHIVE_BYTES = 2**30

_INDEX_SCHEMA = (
    "page_id long, url string, record_type string, payload_digest string, "
    "file string, offset long, length long"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)

# Reading through a gap of this size costs about as much as a new request.
_MAX_GAP_BYTES = 2**16
_MAX_REQUEST_BYTES = 2**21
_TASK_BYTES = 2**26
_BATCH_ROWS = 256


@dataclass(frozen=True)
class WarcCollection:
    """WARC archives and their index, stored in ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        min_revisit_bytes: int = 0,
        fetched_at: datetime | None = None,
        archive_bytes: int = ARCHIVE_BYTES,
    ) -> WarcCollection:
        """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
        gets a response record and the others get revisit records that refer to it. Rows that tie
        for that id, including duplicate rows, all get responses; a null id sorts lowest. Null html
        is written as an empty payload, and long pages are never split. Spaces and control
        characters in a record's URL are percent-encoded, and a null or empty URL is read back as
        null. Other columns are ignored. Empty input produces an empty index.

        Each task attempt writes uniquely named archives, and Spark commits the index rows of only
        one attempt, so orphaned files from a lost executor are never read.
        """
        collection = cls(pages.sparkSession, folder)
        fetched_at_utc = (fetched_at or datetime.now(timezone.utc)).astimezone(
            timezone.utc
        )
        write_partition = partial(
            _write_archives,
            folder=collection._archives(),
            date=fetched_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ"),
            archive_bytes=archive_bytes,
        )
        index_df = map_partitions(
            _deduplicate_payloads(pages, min_revisit_bytes),
            write_partition,
            _INDEX_SCHEMA,
        )
        index_df.write.parquet(f"{folder}/index")
        return collection

    def index(self) -> DataFrame:
        """Return each record's page id, URL, type, payload digest, file, offset and length."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self, selection: DataFrame | None = None) -> DataFrame:
        """Read the records in ``selection``, a subset of :meth:`index`, or all records by default.

        Byte ranges are sorted by file and offset, and nearby ranges are coalesced into one request.
        Large archives are split across tasks. A corrupt record fails the job. The output columns
        match the fields of :class:`Record`.
        """
        index_df = self.index() if selection is None else selection
        ranges_df = index_df.select("file", "offset", "length").dropna()
        # Spark would size partitions by the small index rows, not by the records they point to.
        (total_bytes,) = ranges_df.agg(F.sum("length")).first()
        num_partitions = max(
            (total_bytes or 0) // _TASK_BYTES,
            self.spark.sparkContext.defaultParallelism,
        )
        offset_bucket = F.floor(F.col("offset") / _MAX_REQUEST_BYTES)
        partitioned_df = ranges_df.repartition(num_partitions, "file", offset_bucket)
        sorted_df = partitioned_df.sortWithinPartitions("file", "offset")
        return map_batches(
            sorted_df, partial(_read_ranges, folder=self._archives()), _RECORD_SCHEMA
        )

    def responses_for(self, selection: DataFrame) -> DataFrame:
        """Return the index rows of the responses that hold the payloads of ``selection``."""
        responses_df = self.index().filter(F.col("record_type") == RESPONSE)
        digests_df = selection.select("payload_digest").distinct()
        return responses_df.join(digests_df, "payload_digest", "left_semi")

    def _archives(self) -> str:
        fs, path = resolve_hadoop_path(self.spark, f"{self.folder}/archives")
        return quote(fs.makeQualified(path).toString(), safe="/:@")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
    max_gap: int = _MAX_GAP_BYTES,
    max_request: int = _MAX_REQUEST_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges so that each group is fetched in one request."""
    request: list[tuple[int, int]] = []
    for offset, length in ranges:
        if request and (
            offset - sum(request[-1]) > max_gap
            or offset + length - request[0][0] > max_request
        ):
            yield request
            request = []
        request.append((offset, length))
    if request:
        yield request


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload and, for revisits, the original page it duplicates."""
    hashed_df = pages.select(
        F.struct(
            F.col("page_id").cast("long").alias("page_id"),
            F.make_valid_utf8("url").alias("url"),
        ).alias("page"),
        to_utf8_bytes("html").alias("payload"),
        F.unhex(F.sha1(to_utf8_bytes("html"))).alias("content"),
    )
    duplicates_df = (
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    originals_df = ScratchSpace(pages.sparkSession, "warc").store(
        duplicates_df.drop("n_pages")
    )
    is_revisit = ~F.col("page.page_id").eqNullSafe(F.col("original.page_id"))
    return hashed_df.join(broadcast_if_small(originals_df), "content", "left").select(
        "page", "payload", F.when(is_revisit, F.col("original")).alias("original")
    )


def _write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
        for row in batch.slice(start, _BATCH_ROWS).to_pylist()
    )
    for first_row in rows:
        entries = _write_archive(
            itertools.chain([first_row], rows), folder, date, archive_bytes
        )
        while chunk := list(itertools.islice(entries, _BATCH_ROWS)):
            yield {name: [entry[name] for entry in chunk] for name in chunk[0]}


def _write_archive(
    rows: Iterator[dict], folder: str, date: str, archive_bytes: int
) -> Iterator[dict]:
    """Write rows to a new archive until it reaches ``archive_bytes``, yielding index entries."""
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    file_name = f"{uuid.uuid4().hex}.warc.gz"
    with fs.open_output_stream(
        f"{path}/{file_name}", None, _MAX_REQUEST_BYTES
    ) as archive:
        offset = archive.write(warc_records.build_info_record(file_name, date))
        for row in rows:
            original = row["original"] and Page(**row["original"])
            page, payload = Page(**row["page"]), row["payload"]
            digest = warc_records.digest(payload)
            length = archive.write(
                warc_records.build_page_record(page, payload, digest, date, original)
            )
            yield {
                **row["page"],
                "record_type": REVISIT if original else RESPONSE,
                "payload_digest": digest,
                "file": file_name,
                "offset": offset,
                "length": length,
            }
            offset += length
            if offset >= archive_bytes:
                return


def _read_ranges(ranges: pa.RecordBatch, folder: str) -> Iterator[Columns]:
    fs, path = FileSystem.from_uri(folder)
    for file_name, file_ranges in itertools.groupby(
        ranges.to_pylist(), itemgetter("file")
    ):
        with fs.open_input_file(f"{path}/{file_name}") as archive:
            for request in coalesce_ranges(
                map(itemgetter("offset", "length"), file_ranges)
            ):
                start = request[0][0]
                buffer = memoryview(archive.read_at(sum(request[-1]) - start, start))
                records = [
                    warc_records.parse_record(
                        buffer[offset - start : offset - start + length]
                    )
                    for offset, length in request
                ]
                yield dict(zip(Record._fields, zip(*records)))
