"""Writing web pages to Zstandard WARC archives, and reading such archives as a table of validated records."""

import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from cartcast.llm.documents import sanitize_text
from cartcast.llm.warc_format import (
    ArchiveError,
    format_digest_field,
    parse_record,
    read_frames,
    serialize_record,
    split_http,
    start_archive,
    parse_sha1_digest,
    parse_int64,
)
from cartcast.operators.skew import lookup_join, salted_join
from cartcast.schemas import LONG, TEXT, schema
from cartcast.sources.scratch import Scratch, write_table
from cartcast.sources.stages import resolve_hadoop_path

REVISIT_BYTES = 1_000
SUFFIX = ".warc.zst"

RECORDS = schema(
    archive=TEXT,
    offset=LONG,
    record_type=TEXT,
    record_id=TEXT,
    date=TEXT,
    url=TEXT,
    page_id=LONG,
    refers_to_record=TEXT,
    refers_to=LONG,
    payload_bytes=LONG,
    payload_digest=TEXT,
    payload=BinaryType(),
    error=TEXT,
)
_MANIFEST = schema(archive=TEXT, records=LONG, bytes=LONG)

# The standard WARC profile URI for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_SAMPLE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = REVISIT_BYTES,
    archive_bytes: int = 16 << 20,
    level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder and return the archive manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is the response and
    the others are revisits. Null html becomes an empty payload and a null url becomes ``about:blank``. A page with
    a null id is always a response, and duplicate rows produce duplicate records.

    Tasks write through PyArrow, so the folder must be accessible to both PyArrow and Spark. Each file is renamed
    to its final name once complete. Task retries are idempotent: they write the same bytes under the same names.
    """
    fs, path = resolve_hadoop_path(pages.sparkSession, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    folder_uri = fs.makeQualified(path).toUri().toString()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        col("page_id").cast(LONG),
        col("url").cast(TEXT),
        sanitize_text("html").cast("binary"),
    )
    df = df.withColumn("content", unhex(sha2("html", 256)))
    candidates = df.where(
        (F.length("html") >= min_revisit_bytes) & col("page_id").isNotNull()
    )
    groups = candidates.groupBy("content").agg(
        F.max(struct("page_id", "url")).alias("response"), F.count("*").alias("n")
    )
    with Scratch(pages.sparkSession, "revisits") as scratch:
        responses = scratch.store(groups.where(col("n") > 1).drop("n"))
        sorted_pages = lookup_join(df, responses, ["content"]).sortWithinPartitions(
            "page_id", "content", "url"
        )
        write = partial(
            _write_partition,
            folder=folder_uri,
            date=date,
            archive_bytes=archive_bytes,
            level=level,
        )
        return write_table(
            sorted_pages.drop("content").mapInArrow(write, _MANIFEST),
            f"{folder}/manifest",
        )


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    payloads: bool = True,
    max_record_bytes: int = 1 << 30,
    whole_file_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` as one ``RECORDS`` row per record. Each file is read by one task.

    Frames, headers, lengths and SHA-1 digests are validated. Invalid data fails the job if ``strict`` is set, and
    otherwise yields a row with an ``error``. ``payload`` is null for revisits, and for all rows if ``payloads`` is
    false, but ``payload_bytes`` and ``payload_digest`` still describe the full payload. Spark loads files of up to
    ``whole_file_bytes`` into memory, and larger ones are streamed through PyArrow.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    archive_path = col("_metadata.file_path").alias("archive")
    is_small = col("length") <= whole_file_bytes
    sources = files.where(is_small).select(archive_path, "content")
    sources = sources.unionByName(
        files.where(~is_small).select(archive_path), allowMissingColumns=True
    )
    read = partial(
        _read_partition, strict=strict, payloads=payloads, max_bytes=max_record_bytes
    )
    return sources.mapInArrow(read, RECORDS)


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload`` from the response it refers to, or with null if that response is missing."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where(col("record_type") == "response").dropDuplicates(
        ["record_id"]
    )
    responses = responses.select(col("record_id").alias("refers_to_record"), "payload")
    restored = salted_join(
        records.where(is_revisit).drop("payload"), responses, ["refers_to_record"]
    )
    return records.where(~is_revisit).unionByName(restored)


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    task, (fs, root) = TaskContext.get(), FileSystem.from_uri(folder)
    pages = (
        page
        for batch in batches
        for chunk in pa.table(batch).to_batches(256)
        for page in chunk.to_pylist()
    )
    records = (_page_record(page, date) for page in pages)
    for archive_index in count():
        samples = _take_until_size(
            ((record, len(record)) for record in records), _SAMPLE_BYTES
        )
        if not samples:
            return
        filename = f"pages-{task.partitionId():06d}-{archive_index:04d}{SUFFIX}"
        temp_path = f"{root}/_{filename}.{task.taskAttemptId()}"
        dictionary_frame, compressor = start_archive(
            [sample[:_SAMPLE_BYTES] for sample in samples], level
        )
        fs.create_dir(root)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            bytes_written = stream.write(dictionary_frame)
            for records_written, record in enumerate(chain(samples, records), 1):
                bytes_written += stream.write(compressor.compress(record))
                if bytes_written >= archive_bytes and records_written >= len(samples):
                    break
        fs.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch(
            [[f"{folder}/{filename}"], [records_written], [bytes_written]],
            _MANIFEST.names,
        )


def _page_record(page: dict, date: str) -> bytes:
    payload, response = page["html"], page["response"]
    digest = format_digest_field(payload)
    http_header = _HTTP_HEAD % len(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if response is None or page["page_id"] in (None, response["page_id"]):
        return serialize_record(fields, http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(response, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(response),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": response["page_id"],
    }
    return serialize_record(fields, http_header)


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", _URL_PUNCTUATION)


def _record_id(page: dict, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join([_target_uri(page), str(page['page_id']), digest, date])).urn}>"


def _read_partition(
    batches: Iterator[pa.RecordBatch], strict: bool, payloads: bool, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows_with_sizes(
        archive: str, stream: BinaryIO
    ) -> Iterator[tuple[dict, int]]:
        for offset, content in read_frames(stream, max_bytes):
            try:
                if isinstance(content, ArchiveError):
                    raise content
                row, size = _record_to_row(content, payloads), len(content)
            except ArchiveError as error:
                if strict:
                    raise ArchiveError(f"{archive} at byte {offset}: {error}") from None
                row, size = {"error": str(error)}, len(archive)
            yield {"archive": archive, "offset": offset, **row}, size

    arrow_schema = to_arrow_schema(RECORDS)
    for batch in batches:
        for archive, content in zip(batch["archive"].to_pylist(), batch["content"]):
            with (
                io.BytesIO(content.as_py())
                if content.is_valid
                else _open_archive(archive)
            ) as stream:
                rows = iter_rows_with_sizes(archive, stream)
                while chunk := _take_until_size(rows, _BATCH_BYTES):
                    yield pa.RecordBatch.from_pylist(chunk, arrow_schema)


def _record_to_row(record: bytes, payloads: bool) -> dict:
    fields, block = parse_record(record)
    if (
        expected := parse_sha1_digest(fields.get("warc-block-digest"))
    ) and expected != hashlib.sha1(block).hexdigest():
        raise ArchiveError("the block does not match its digest")
    is_http = fields.get("content-type", "").startswith("application/http")
    length, payload = split_http(block) if is_http else (None, block)
    digest = expected = parse_sha1_digest(fields.get("warc-payload-digest"))
    if fields["warc-type"] == "revisit":
        payload = None
    else:
        length = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if expected not in (None, digest):
            raise ArchiveError("the payload does not match its digest")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": parse_int64(fields.get("page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": parse_int64(fields.get("refers-to-page-id")),
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload if payloads else None,
    }


def _open_archive(archive: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(archive)
    return io.BufferedReader(fs.open_input_file(path), _BATCH_BYTES)


def _take_until_size[Item](
    items_with_sizes: Iterable[tuple[Item, int]], target_size: int
) -> list[Item]:
    """Consume and return items until their total size reaches ``target_size``."""
    items = []
    for item, size in items_with_sizes:
        items.append(item)
        target_size -= size
        if target_size <= 0:
            break
    return items
