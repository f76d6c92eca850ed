"""Write pages to ``.warc.gz`` archives and read archives, one file per task.

Tasks open the files through Arrow, so the folder must be on a file system that Arrow can access
from every executor: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import string
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsieve.llm import warc_records
from newsieve.llm.staging import Stage, scratch_tables, staged
from newsieve.llm.warc_records import CorruptRecordError, Record, parse_int64
from newsieve.sources import files

MANIFEST_FILE = "manifest.parquet"

_RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, url string, date string, "
    "page_id long, refers_to long, refers_to_record string, payload_bytes long, "
    "payload_digest string, payload binary, fault string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 2**23
_ROW_BYTES = 2**10


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
    compression: int = 3,
) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html``; return each file's ``path``.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records that refer to it. A null
    html is written as an empty payload and a null url as ``about:blank``. Null ids sort lowest,
    and rows tied for the largest id are all responses. Other columns are ignored, and empty input
    produces no files.

    Each task attempt writes its own files, and only those from successful attempts are added to
    the folder's manifest, which `list_archives` reads. A folder can be written only once.
    """
    spark = pages.sparkSession
    files.ensure_dir(spark, folder)
    folder = files.qualify_path(spark, folder)
    crawl_id = uuid.uuid4()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 64]
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        records = (
            _build_page_record(page, crawl_id, date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        members = (
            warc_records.serialize_record(*record, compression) for record in records
        )
        for first_member in members:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            file_system, fs_path = _locate(path)
            with file_system.open_output_stream(fs_path, None, _BATCH_BYTES) as archive:
                for member in chain([first_member], members):
                    archive.write(member)
                    if archive.tell() >= file_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    with scratch_tables(spark) as stage:
        archives = _with_originals(pages, min_revisit_bytes, stage).mapInArrow(
            write_partition, "path string"
        )
        return staged(archives, f"{folder}/{MANIFEST_FILE}")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's ``path`` from the manifest, falling back to a recursive listing."""
    if files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        return spark.read.schema("path string").parquet(f"{folder}/{MANIFEST_FILE}")
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return reader.format("binaryFile").load(folder).select("path")


def read_archives(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the files in ``path`` into one row per record, verifying framing and digests.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for a revisit, whose
    ``payload`` is null and whose ``refers_to`` is the page id of the response. Page ids are null
    in third-party archives. A corrupt record fails the job if `strict`; otherwise it becomes a
    row with ``path``, ``offset`` and ``fault``. Null paths and other columns are ignored, a path
    listed twice is read twice, and an empty file or DataFrame produces no rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_file(path: str) -> Iterator[dict]:
        file_system, fs_path = _locate(path)
        with io.BufferedReader(
            file_system.open_input_file(fs_path), _BATCH_BYTES
        ) as archive:
            for record in warc_records.read_records(archive):
                if strict and record.fault:
                    raise CorruptRecordError(
                        f"{path} at byte {record.offset}: {record.fault}"
                    )
                yield _record_to_row(path, record)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (
            path for batch in batches for path in batch["path"].drop_null().to_pylist()
        )
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(read_file, paths)):
            rows.append(row)
            buffered_bytes += _ROW_BYTES + len(row["payload"] or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        archives.select("path")
        .repartition(max(archives.count(), 1))
        .mapInArrow(read_partition, _RECORD_SCHEMA)
    )


def _with_originals(
    pages: DataFrame, min_revisit_bytes: int, stage: Stage
) -> DataFrame:
    """Return pages with their ``payload`` and, for duplicates, the ``original`` id and url."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicates_df = (
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .where(F.col("n_pages") > 1)
    )
    # Materialize the aggregate so Spark can split skewed join partitions for very common payloads.
    return hashed_df.join(stage(duplicates_df.drop("n_pages")), "content", "left")


def _build_page_record(
    page: dict, crawl_id: uuid.UUID, date: str
) -> tuple[dict, bytes]:
    """Return the WARC header fields and content block for a page."""

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(crawl_id, page['content'].hex() + str(page_id)).urn}>"

    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_uri(page["url"]),
        "WARC-Payload-Digest": warc_records.sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if not is_revisit:
        return fields, http_header + payload
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original["page_id"]),
        "WARC-Refers-To-Target-URI": _escape_header_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return fields, http_header


def _record_to_row(path: str, record: Record) -> dict:
    fields, payload = record.fields, record.payload
    content_length = parse_int64(record.http_fields.get("content-length"))
    return {
        "path": path,
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": parse_int64(fields.get("page-id")),
        "refers_to": parse_int64(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": content_length if payload is None else len(payload),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": payload,
        "fault": record.fault,
    }


def _escape_header_uri(url: str | None) -> str:
    """Percent-encode any URL characters that could break a header line."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )
