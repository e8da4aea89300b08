"""Encoding and decoding of WARC 1.1 records and Zstandard WARC files.

A file may begin with a skippable frame containing an optionally compressed dictionary. Each record is stored
in its own frame, so a corrupt record does not necessarily make the others unreadable.
"""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from typing import BinaryIO

import zstandard

# Magic numbers for Zstandard frames, skippable frames and the dictionary frame.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D

_DICTIONARY_BYTES = 64 << 10
_RLE_BLOCK_TYPE = 1
_BLANK_LINE = b"\r\n\r\n"
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):(.*)")

# Header fields required for every record, and additional required fields by record type.
_REQUIRED_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_REQUIRED_FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a WARC record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(
        [_SUPPORTED_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate exactly one record and return its header fields, with lowercase names, and its content block."""
    header, separator, remainder = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _SUPPORTED_VERSIONS or not separator:
        raise ArchiveError("the record has no WARC header")
    matches = [_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(matches):
        raise ArchiveError("a header line is not a field")
    fields = {match[1].lower(): match[2].strip() for match in matches}
    for name in (
        *_REQUIRED_FIELDS,
        *_REQUIRED_FIELDS_BY_TYPE.get(fields.get("warc-type"), ()),
    ):
        if not fields.get(name):
            raise ArchiveError(f"the field {name} is missing")
    try:
        datetime.fromisoformat(fields["warc-date"])
    except ValueError:
        raise ArchiveError("the date is not valid") from None
    length = len(remainder) - len(_BLANK_LINE)
    if parse_int64(fields["content-length"]) != length or not remainder.endswith(
        _BLANK_LINE
    ):
        raise ArchiveError(
            f"the block does not have the stated length of {fields['content-length']} bytes"
        )
    return fields, remainder[:length]


def split_http(block: bytes) -> tuple[int | None, bytes]:
    """Return the declared Content-Length, if any, and the body of an HTTP message."""
    header, _, body = block.partition(_BLANK_LINE)
    length_match = re.search(
        rb"\r\ncontent-length:[ \t]*([0-9]+)", header, re.IGNORECASE
    )
    return length_match and parse_int64(length_match[1].decode()), body


def format_digest_field(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_sha1_digest(field: str | None) -> str | None:
    """Convert a Base32 or Base16 digest field to hex. Return ``None`` if it is missing or not SHA-1."""
    algorithm, _, value = (field or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    try:
        return (
            base64.b32decode(value, casefold=True)
            if len(value) == 32
            else bytes.fromhex(value)
        ).hex()
    except ValueError:
        raise ArchiveError("a digest cannot be read") from None


def parse_int64(field: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer. Return ``None`` if it is missing, invalid or out of range."""
    number = int(field) if field and re.fullmatch("-?[0-9]{1,19}", field) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def start_archive(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on the samples and return its frame and a compressor that emits one frame per record."""
    # The trainer needs several samples, even if there are only one or two records.
    training_samples = list(samples) * -(-16 // len(samples))
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, training_samples, k=256, d=8, level=level
    )
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = (
        _DICTIONARY_MAGIC.to_bytes(4, "little")
        + len(compressed).to_bytes(4, "little")
        + compressed
    )
    return frame, zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )


def read_frames(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, bytes | ArchiveError]]:
    """Yield the offset of each record's frame with either its decompressed content or an ``ArchiveError``.

    Reading continues after a frame fails to decompress, but stops if frame boundaries can no longer be determined.
    """
    decoder, offset = zstandard.ZstdDecompressor(), 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _FRAME_MAGIC:
                frame = _read_remaining_frame(magic_bytes, stream, max_bytes)
                try:
                    content = _decompress_frame(frame, decoder, max_bytes)
                except (ArchiveError, zstandard.ZstdError) as error:
                    content = ArchiveError(str(error))
                yield offset, content
            elif magic in _SKIPPABLE_MAGICS:
                data = _read_exact(
                    stream, int.from_bytes(_read_exact(stream, 4), "little"), max_bytes
                )
                if magic == _DICTIONARY_MAGIC:
                    if offset:
                        raise ArchiveError(
                            "a dictionary is not at the start of the file"
                        )
                    data = (
                        _decompress_frame(data, decoder, max_bytes)
                        if data.startswith(zstandard.FRAME_HEADER)
                        else data
                    )
                    decoder = zstandard.ZstdDecompressor(
                        dict_data=zstandard.ZstdCompressionDict(data)
                    )
            else:
                raise ArchiveError("no Zstandard frame begins here")
            offset = stream.tell()
    except (ArchiveError, zstandard.ZstdError) as error:
        yield offset, ArchiveError(f"{error}; the rest of the file is lost")


def _read_remaining_frame(
    magic_bytes: bytes, stream: BinaryIO, max_bytes: int
) -> bytes:
    """Return the complete frame, using the sizes in its block headers to find its end (RFC 8878)."""
    frame = bytearray(magic_bytes + _read_exact(stream, 1))
    frame += _read_exact(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        frame += _read_exact(stream, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last = header & 1
        size = 1 if header >> 1 & 3 == _RLE_BLOCK_TYPE else header >> 3
        frame += _read_exact(stream, size, max_bytes - len(frame))
    return bytes(frame + _read_exact(stream, 4 * has_checksum))


def _decompress_frame(
    frame: bytes, decoder: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ArchiveError("a frame is larger than the limit")
    return decoder.decompress(frame, max_output_size=max_bytes)


def _read_exact(stream: BinaryIO, size: int, limit: int | None = None) -> bytes:
    if limit is not None and size > limit:
        raise ArchiveError("a frame is larger than the limit")
    data = stream.read(size)
    if len(data) < size:
        raise ArchiveError("the file ends within a frame")
    return data
