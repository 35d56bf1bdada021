"""Binary format of a Zstandard web archive: an optional dictionary frame followed by one frame per WARC record."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from typing import BinaryIO

import zstandard

# Magic numbers for a compressed frame and for two of the sixteen skippable frame types.
DATA_FRAME = bytes.fromhex("28b52ffd")
PADDING_FRAME = bytes.fromhex("502a4d18")
DICTIONARY_FRAME = bytes.fromhex("5d2a4d18")

_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):([^\r\n]*)")
_MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DICTIONARY_BYTES = 32 << 10


class CorruptArchiveError(ValueError):
    """Raised when a frame or record violates the archive format."""


def serialise_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields that are None and adding Content-Length."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def serialise_archive(records: Sequence[bytes], level: int = 3) -> bytes:
    """Compress records into an archive, using a dictionary trained on them if there are enough samples."""
    samples = [record[:2048] for record in records[:: 1 + len(records) // 512]]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, level=level
        )
        content = zstandard.compress(dictionary.as_bytes())
        dictionary_frame = (
            DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )
    return b"".join([dictionary_frame, *map(compressor.compress, records)])


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Yield each record with its frame's `offset` and `length`, keeping only one record in memory at a time.

    A corrupt record yields an `error` entry, and reading continues at the next frame. Corrupt framing or a corrupt
    dictionary yields a final error and stops the read, because the rest of the stream cannot be trusted.
    """
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    try:
        while magic := stream.read(4):
            frame = _read_frame(stream, magic, max_record_bytes)
            if magic == DICTIONARY_FRAME:
                _expect(offset == 0, "a dictionary frame that does not lead the file")
                content = frame[8:]
                if content.startswith(DATA_FRAME):
                    content = _decompress(decompressor, content, max_record_bytes)
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(content)
                )
            elif magic == DATA_FRAME:
                try:
                    record = _parse_record(
                        _decompress(decompressor, frame, max_record_bytes)
                    )
                except (ValueError, zstandard.ZstdError) as exc:
                    record = {"error": str(exc)}
                yield {"offset": offset, "length": len(frame), **record}
            offset += len(frame)
    except (CorruptArchiveError, zstandard.ZstdError) as exc:
        yield {"offset": offset, "error": str(exc)}


def _expect(condition: object, message: str) -> None:
    if not condition:
        raise CorruptArchiveError(message)


def _read_frame(stream: BinaryIO, magic: bytes, max_bytes: int) -> bytes:
    """Read one frame, finding its end from block headers (RFC 8878) so corrupt content cannot affect the next frame."""
    frame = bytearray(magic)

    def read_exact(n_bytes: int) -> bytes:
        _expect(len(frame) + n_bytes <= max_bytes, f"a frame of over {max_bytes} bytes")
        data = stream.read(n_bytes)
        _expect(len(data) == n_bytes, "the file ends inside a frame")
        frame.extend(data)
        return data

    if magic != DATA_FRAME:
        _expect(
            magic[1:] == PADDING_FRAME[1:] and magic[0] >> 4 == 5,
            "not a Zstandard frame",
        )
        read_exact(int.from_bytes(read_exact(4), "little"))
        return bytes(frame)
    has_checksum = read_exact(1)[0] & 4
    read_exact(zstandard.frame_header_size(bytes(frame)) - len(frame))
    is_last_block = False
    while not is_last_block:
        header = int.from_bytes(read_exact(3), "little")
        is_last_block = header & 1
        is_rle_block = header >> 1 & 3 == 1
        read_exact(1 if is_rle_block else header >> 3)
    read_exact(4 if has_checksum else 0)
    return bytes(frame)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    _expect(
        zstandard.frame_content_size(frame) <= max_bytes,
        f"a record of over {max_bytes} bytes",
    )
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _parse_record(record: bytes) -> dict:
    header, _, rest = record.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    length = fields["content-length"]
    _expect(length.isascii() and length.isdigit(), "Content-Length is not a number")
    block = rest[: int(length)]
    trailer = rest[int(length) :]
    _expect(trailer == _BLANK_LINE, "Content-Length does not match the frame")
    _parse_digest(fields.get("warc-block-digest"), block)

    status_match, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        status_match = re.match(rb"HTTP/[0-9.]+ ([0-9]{3})", http_header)
    is_partial = (
        fields["warc-type"] == "revisit"
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    )
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "headers": fields,
        "http_status": status_match and int(status_match[1]),
        "payload_digest": _parse_digest(
            fields.get("warc-payload-digest"), None if is_partial else payload
        ),
        "payload": payload,
    }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse and validate header fields, keyed by lowercase name. Values of a repeated field are joined with commas."""
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    _expect(version in ("WARC/1.0", "WARC/1.1"), "no WARC version line")
    fields = {}
    for field_match in map(_FIELD.fullmatch, lines):
        _expect(field_match, "a malformed header line")
        name = field_match[1].lower()
        value = field_match[2].strip(" \t")
        _expect(
            name not in fields or name not in _MANDATORY_FIELDS,
            f"{name} is given twice",
        )
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name in _MANDATORY_FIELDS:
        _expect(fields.get(name), f"{name} is missing")
    _expect(
        fields["warc-type"] not in _TYPES_WITH_TARGET or fields.get("warc-target-uri"),
        "the target URI is missing",
    )
    _expect(
        re.fullmatch(r"<\S+>", fields["warc-record-id"]),
        "the record id is not a URI in angle brackets",
    )
    datetime.fromisoformat(fields["warc-date"])
    return fields


def _parse_digest(declared: str | None, content: bytes | None) -> str | None:
    """Normalise a base32 or hex digest to `algorithm:hex`, verifying it against `content` if provided."""
    algorithm, _, value = (declared or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return declared
    actual = hashlib.new(algorithm, content or b"").hexdigest()
    value = value.rstrip("=")
    if len(value) != len(actual):
        value = base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    _expect(content is None or value == actual, "a digest does not match its content")
    return f"{algorithm}:{value}"
