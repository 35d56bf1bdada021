"""The pages in these tests are synthetic, and some archives are intentionally corrupted."""

import io
from collections import Counter

import pytest
import zstandard

from tests.llm.corpora import generate_text, fetch_sql_rows, with_conflicting_columns
from tiffin.definitions import read_raw_definition
from tiffin.llm import jobs, warc
from tiffin.llm.warc_format import (
    DICTIONARY_FRAME,
    serialise_archive,
    read_records,
    serialise_record,
)

PAGES_SCHEMA = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
    "WARC-Target-URI": "https://site.example/",
}
VALID_RECORD = serialise_record(FIELDS, b"body\r\n\r\nWARC/1.1\r\n")


def read(archive: bytes, max_record_bytes: int = 1 << 20) -> list[dict]:
    return list(read_records(io.BytesIO(archive), max_record_bytes))


@pytest.mark.parametrize("max_loaded_bytes", [1 << 26, 0])
def test_pages_round_trip_through_dictionary_compressed_archives(
    spark, tmp_path, max_loaded_bytes
):
    pages = [
        (
            n,
            f"https://site.example/{n}",
            f"<html><body>{generate_text(n, 60)}</body></html>",
        )
        for n in range(400)
    ]
    archive_dir = tmp_path / "my archives"
    warc.write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1),
        str(archive_dir),
        file_bytes=200_000,
    )
    first_file, *other_files = sorted(archive_dir.glob("part-*.warc.zst"))
    assert other_files and first_file.read_bytes().startswith(DICTIONARY_FRAME)
    records = warc.read_archives(
        spark, str(archive_dir), max_loaded_bytes=max_loaded_bytes
    ).collect()
    assert (
        sorted(
            (int(row.headers["page-id"]), row.target_uri, row.payload.decode())
            for row in records
        )
        == pages
    )
    assert {(row.record_type, row.http_status, row.error) for row in records} == {
        ("response", 200, None)
    }


def test_edge_case_pages_round_trip_matches_sql_definition(
    scattered, data_dir, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = generate_text(1, 300_000)
    pages = [
        (1, "a b\r\nX: y", large_html),
        (7, None, large_html),
        (7, None, large_html),
        (None, "", large_html),
        (3, "u", large_html),
    ]
    pages += [
        (4, "u", small_html),
        (5, "u", small_html),
        (6, "u", None),
        (8, "u", ""),
        (8, "u", "\r\n\r\n\x00"),
        (9, "u", long_html),
    ]
    pages += [(None, "u", "n" * 1000)] * 2
    with_conflicting_columns(
        scattered.createDataFrame(pages, PAGES_SCHEMA), "digest", "payload"
    ).write.parquet(str(tmp_path / "pages.parquet"))
    rows = jobs.archive_round_trip(scattered, str(tmp_path)).collect()
    sql = read_raw_definition(jobs.archive_round_trip).replace(
        "FROM pages", f"FROM '{tmp_path}/pages.parquet/*.parquet'"
    )
    assert Counter(map(tuple, rows)) == Counter(
        fetch_sql_rows(f"{data_dir}/sf0.001", sql)
    )
    assert Counter(row.refers_to for row in rows) == {7: 3, None: 10}


def test_pages_table_round_trip_matches_sql_definition(spark, data_dir):
    expected = fetch_sql_rows(
        f"{data_dir}/sf0.01", read_raw_definition(jobs.archive_round_trip)
    )
    assert (
        sorted(jobs.archive_round_trip(spark, f"{data_dir}/sf0.01").collect())
        == sorted(expected)
        != []
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert jobs.archive_round_trip(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "old, new, error",
    [
        (b"WARC/1.1\r\nWARC-T", b"HTTP/1.1\r\nWARC-T", "version"),
        (b"Length: 18", b"Length: 17", "does not match"),
        (b"Length: 18", b"Length: 19", "does not match"),
        (b"Length: 18", b"Length: -1", "not a number"),
        (b"WARC-Date", b"Other-Date", "warc-date is missing"),
        (b"2024-01-02", b"2024-13-02", "month"),
        (b"WARC-Target-URI:", b"WARC-Type:", "twice"),
        (b"WARC-Target-URI:", b"no field", "malformed"),
        (
            b"Content-",
            b"WARC-Block-Digest: sha1:" + b"A" * 32 + b"\r\nContent-",
            "digest",
        ),
        (VALID_RECORD, VALID_RECORD + VALID_RECORD, "does not match"),
    ],
)
def test_reader_reports_malformed_record_and_continues(old, new, error):
    malformed, valid = read(
        serialise_archive([VALID_RECORD.replace(old, new), VALID_RECORD])
    )
    assert (
        error in malformed["error"] and valid["payload"] == b"body\r\n\r\nWARC/1.1\r\n"
    )
    assert valid["offset"] == malformed["offset"] + malformed["length"]


def test_reader_reports_corrupt_frames():
    frame = serialise_archive([VALID_RECORD])
    corrupt_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    assert ["error" in record for record in read(corrupt_frame + frame)] == [
        True,
        False,
    ]
    assert "ends inside" in read(frame + frame[:-9])[1]["error"]
    assert "not a Zstandard" in read(b"plain text")[0]["error"]
    assert "does not lead" in read(frame + DICTIONARY_FRAME + bytes(4))[1]["error"]
    assert (
        "over 1000"
        in read(serialise_archive([serialise_record(FIELDS, bytes(500_000))]), 1000)[0][
            "error"
        ]
    )


def test_reader_supports_uncompressed_dictionary_and_frames_without_content_size():
    records = [
        serialise_record(
            FIELDS | {"Note": "folded\r\n\tline"}, generate_text(n, 50).encode()
        )
        for n in range(200)
    ]
    dictionary = zstandard.train_dictionary(2048, records)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = b"".join(map(compressor.compress, records))
    parsed_records = read(
        DICTIONARY_FRAME
        + len(dictionary).to_bytes(4, "little")
        + dictionary.as_bytes()
        + frames
    )
    assert [record["payload"].decode() for record in parsed_records] == [
        generate_text(n, 50) for n in range(200)
    ]
    assert parsed_records[0]["headers"]["note"] == "folded line"
    assert all("error" in record for record in read(frames))


def test_strict_mode_raises_on_truncated_archive(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        serialise_archive([VALID_RECORD, VALID_RECORD])[:-5]
    )
    permissive_rows = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert [row.error for row in permissive_rows] == [
        None,
        "the file ends inside a frame",
    ]
    with pytest.raises(Exception, match="cut.warc.zst at byte"):
        warc.read_archives(spark, str(tmp_path)).collect()
