"""Read and write Zstandard web archives (`.warc.zst`) on any file system that Spark supports."""

import base64
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.frames import prepare, stored_steps, text_or_empty
from tiffin.llm.warc_format import (
    PADDING_FRAME,
    CorruptArchiveError,
    serialise_archive,
    read_records,
    serialise_record,
)
from tiffin.operators.joins import lookup
from tiffin.workspace import Scratch

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

PAGE_ID_FIELD = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_OUTPUT_BYTES = 8 << 20


def read_archives(
    spark: SparkSession,
    location: str,
    strict: bool = True,
    max_record_bytes: int = 256 << 20,
    max_loaded_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the archives in a file, directory or glob, returning one `RECORD_SCHEMA` row per WARC record.

    Validates frame checksums, the version line, mandatory fields, Content-Length and declared digests. A record that
    is invalid or would decompress to more than `max_record_bytes` fails the job if `strict` is set, and otherwise
    produces a row with an `error`. `payload` is the body for HTTP messages and the whole block for other records.
    Header names are lowercased. Empty files and directories produce no rows, and records are not deduplicated.

    Each file is read by one task. Spark loads files of up to `max_loaded_bytes` into memory. Larger files are streamed
    record by record, which requires a file system that PyArrow supports.
    """

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file in _iter_rows(batches):
            with _open_archive(**file) as stream:
                for record in read_records(stream, max_record_bytes):
                    if strict and "error" in record:
                        raise CorruptArchiveError(
                            f"{file['path']} at byte {record['offset']}: {record['error']}"
                        )
                    yield {"path": file["path"], **record}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunk_by_size(
            iter_records(batches),
            lambda row: 1024 + len(row.get("payload", b"")),
            _OUTPUT_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = prepare(spark).read.format("binaryFile").load(location)
    small_files = files.where(F.col("length") <= max_loaded_bytes).select(
        "path", "content"
    )
    large_files = files.where(F.col("length") > max_loaded_bytes).select("path")
    return small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        decode, from_arrow_schema(RECORD_SCHEMA)
    )


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 32 << 20,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one WARC record per row to a new directory of archives.

    Each archive has its own compression dictionary and holds about `file_bytes` of uncompressed data.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response record and the others as revisit records that refer to it. Rows tied for the largest id are all responses,
    and null ids sort lowest. The id is stored in a `Page-ID` field. Null HTML becomes an empty payload, and a null or
    empty URL becomes `about:blank`. Other columns are ignored.

    Files go through Spark's commit protocol, so a task that runs twice leaves one copy and a failed job leaves none.
    """
    spark = pages.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _chunk_by_size(
            (_build_page_record(date, **page) for page in _iter_rows(batches)),
            len,
            file_bytes,
        ):
            yield pa.record_batch({"archive": [serialise_archive(records)]})

    payload = text_or_empty(html).cast("binary")
    pages = pages.select(
        F.col(page_id).alias("page_id"),
        text_or_empty(url).alias("url"),
        payload.alias("payload"),
    )
    pages = pages.withColumn("digest", F.sha1("payload"))
    large_pages = pages.where(F.length("payload") >= min_revisit_bytes)
    digest_groups = large_pages.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    with stored_steps(spark), Scratch(spark) as scratch:
        originals = scratch.keep(digest_groups.where("copies > 1").drop("copies"))
        archives = lookup(pages, originals, ["digest"], "left").mapInArrow(
            encode, "archive binary"
        )
        # The text writer passes bytes through but appends a separator to each row, so use an empty skippable frame.
        writer = archives.select(F.col("archive").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(
            location, compression="none", lineSep=(PADDING_FRAME + bytes(4)).decode()
        )
    _rename_archive_files(spark, location)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record each revisit refers to, or null if it is missing."""
    originals = records.where("record_type != 'revisit'").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = originals.agg(F.first(F.struct(*columns)).alias("original"))
    records = records.drop("original")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    resolved = lookup(records.where(is_revisit), originals, ["refers_to"], "left")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _build_page_record(
    date: str, page_id: object, url: str, payload: bytes, digest: str, original: object
) -> bytes:
    def build_record_id(id_value: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{id_value}/{digest}').urn}>"

    is_revisit = original is not None and original != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") or "about:blank",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(original) if is_revisit else None,
        "Page-ID": None if page_id is None else quote(str(page_id)),
        "Content-Type": "application/http; msgtype=response",
    }
    return serialise_record(
        fields,
        _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + (b"" if is_revisit else payload),
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _chunk_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Yield chunks of consecutive items, ending each chunk once its total size reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    fs, fs_path = FileSystem.from_uri(quote(path, safe="/:@"))
    return fs.open_input_stream(fs_path, compression=None, buffer_size=1 << 20)


def _rename_archive_files(spark: SparkSession, directory: str) -> None:
    """Change the extension of the committed files from the text writer's `.txt` to `.warc.zst`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    fs = hadoop_path(directory).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(hadoop_path(directory)):
        old_path = status.getPath()
        stem, _, extension = old_path.getName().rpartition(".")
        if extension == "txt" and not fs.rename(
            old_path, hadoop_path(old_path.getParent(), f"{stem}.warc.zst")
        ):
            raise OSError(f"Could not rename {old_path}.")
