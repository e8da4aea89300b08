"""Tests for WARC round trips and error handling. Pages are synthetic, and some archives are deliberately corrupt."""

import io
from hashlib import sha1

import pytest
import zstandard

from cartcast.llm import warc
from cartcast.llm.warc_format import (
    ArchiveError,
    parse_record,
    read_frames,
    serialize_record,
    start_archive,
)
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, collect_rows

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-04-02T09:30:00Z",
}
RECORD = serialize_record(FIELDS, b"hello")


def read_archive_records(archive: bytes, max_bytes: int = 1 << 20) -> list:
    frames = read_frames(io.BytesIO(archive), max_bytes)
    return [str(item) if isinstance(item, ArchiveError) else item for _, item in frames]


def test_pages_round_trip_with_large_duplicate_payloads_as_revisits(
    spark, tmp_path, either_plan
):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    htmls = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        warc_like_html,
        *(generate_text(n, 120_000) for n in range(5)),
    ]
    rows = [
        *(
            (n, html, f"http://example.com/ü {n}\r\nX: 1")
            for n, html in enumerate(htmls)
        ),
        (None, large_html, None),
    ]
    pages_df = documents(spark, [*rows, rows[0]], ", url string").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    archive_dir = f"{tmp_path}/crawl 1"
    manifest = warc.write_archives(
        pages_df.coalesce(1), archive_dir, archive_bytes=1
    ).collect()
    assert (
        len(manifest) > 1
        and sum(archive.records for archive in manifest) == len(rows) + 1
    )

    expected = []
    for page_id, html, _ in [*rows, rows[0]]:
        payload = (html or "").encode()
        type_and_reference = ("revisit", 2) if page_id in (0, 1) else ("response", None)
        url = (
            "about:blank"
            if page_id is None
            else f"http://example.com/%C3%BC%20{page_id}%0D%0AX:%201"
        )
        expected.append(
            (
                page_id,
                url,
                *type_and_reference,
                len(payload),
                sha1(payload).hexdigest(),
                payload,
            )
        )
    min_archive_bytes = min(archive.bytes for archive in manifest)
    records_df = warc.restore_payloads(
        warc.read_archives(spark, archive_dir, whole_file_bytes=min_archive_bytes)
    )
    columns = [
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    assert_same_rows(records_df.select(*columns), expected)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir)


def test_frames_require_leading_dictionary_either_plain_or_compressed():
    compressed_dict_frame, compressor = start_archive([RECORD], 3)
    frame = compressor.compress(RECORD)
    dictionary = zstandard.decompress(compressed_dict_frame[8:])
    plain_dict_frame = (
        b"\x5d\x2a\x4d\x18" + len(dictionary).to_bytes(4, "little") + dictionary
    )
    extension_frame = b"\x50\x2a\x4d\x18\x02\x00\x00\x00hi"
    assert compressed_dict_frame[:4] == plain_dict_frame[:4]
    assert (
        read_archive_records(compressed_dict_frame + frame + extension_frame + frame)
        == read_archive_records(plain_dict_frame + frame * 2)
        == [RECORD] * 2
    )
    assert (
        "ictionary" in read_archive_records(frame)[0]
        and "not at the start"
        in read_archive_records(extension_frame + compressed_dict_frame + frame)[0]
    )


def test_reader_continues_after_corrupt_frame_and_detects_truncation():
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    frame = compressor.compress(RECORD)
    oversized_frame = compressor.compress(bytes(1 << 21))
    unknown_size_frame = zstandard.ZstdCompressor(write_content_size=False).compress(
        RECORD
    )
    results = read_archive_records(
        frame[:-4] + bytes(4) + oversized_frame + unknown_size_frame + frame[:-1]
    )
    assert (
        "checksum" in results[0]
        and "limit" in results[1]
        and results[2] == RECORD
        and "ends within" in results[3]
    )
    assert (
        "no Zstandard frame" in read_archive_records(frame + b"junk")[1]
        and read_archive_records(b"") == []
    )


@pytest.mark.parametrize(
    ("record", "fault"),
    [
        (RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "no WARC header"),
        (RECORD.replace(b"WARC-Type:", b"WARC Type"), "not a field"),
        (serialize_record(FIELDS | {"WARC-Date": None}, b""), "warc-date is missing"),
        (serialize_record(FIELDS | {"WARC-Date": "today"}, b""), "date is not valid"),
        (
            serialize_record(FIELDS | {"WARC-Type": "response"}, b""),
            "warc-target-uri is missing",
        ),
        (RECORD.replace(b"Length: 5", b"Length: 4"), "stated length"),
        (RECORD.replace(b"Length: 5", b"Length: five"), "stated length"),
        (RECORD[:-1] + b"x", "stated length"),
        (RECORD * 2, "stated length"),
    ],
)
def test_rejects_malformed_record(record, fault):
    with pytest.raises(ArchiveError, match=fault):
        parse_record(record)


def test_corrupt_records_raise_when_strict_and_become_error_rows_otherwise(
    spark, tmp_path
):
    bad_digest_record = serialize_record(
        FIELDS | {"WARC-Payload-Digest": f"sha1:{sha1(b'other').hexdigest()}"}, b"hello"
    )
    frames = [zstandard.compress(record) for record in (bad_digest_record, RECORD)]
    (tmp_path / "foreign.warc.zst").write_bytes(b"".join(frames))
    actual = collect_rows(
        warc.read_archives(spark, str(tmp_path), strict=False).select(
            "offset", "payload", "error"
        )
    )
    assert actual == [
        (0, None, "the payload does not match its digest"),
        (len(frames[0]), b"hello", None),
    ]
    with pytest.raises(Exception, match="foreign.warc.zst at byte 0"):
        warc.read_archives(spark, str(tmp_path)).collect()
